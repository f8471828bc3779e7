"""Personal data against plain patterns, and the words that would give it away. All values are made up for the tests."""

import random
import re

from tillbank.llm import disclosure
from tillbank.llm.queries import find_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, text):
    digits = [int(d) for d in re.findall("[0-9]", text)]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(d if n % 2 == 0 else sum(divmod(2 * d, 10)) for n, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data_equals_the_plain_patterns():
    chosen = random.Random(5)
    pieces = ["a.b", "x", "@", "@", ".", "_", "-", " ", "+", "(", ")", "1", "25", "256", "0007", "4111 1111 1111 1111", "mail.example", "é", "\n", "+1 (555) 010-0199"]
    for _ in range(20_000):
        text = "".join(chosen.choices(pieces, k=chosen.randint(1, 14)))
        plain = [(kind, *m.span()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text) if holds(kind, m[0])]
        assert [span[:3] for span in disclosure.find_personal_data(text)] == plain


def test_long_runs_take_linear_time():
    for run in ("a" * 10**6, "1" * 10**6, "a@" * 10**5, "1." * 10**5, "+1" + " " * 10**6, "1 " * 10**5):
        disclosure.find_personal_data(run + "@")


VOCABULARY = [f"word{chr(97 + n // 26)}{chr(97 + n % 26)}" for n in range(300)]


def filler(seed, count=60):
    return random.Random(seed).choices(VOCABULARY, k=count)


def documents():
    """Three people write mails; one signs with a rare name, and a passage with another's address is copied often."""
    texts = [" ".join([*filler(n), "Zorblatt flat 70413 ann@mail.example", *filler(n + 999)]) for n in range(6)]
    texts += [" ".join([*filler(n), f"flat 70{n}", *filler(n + 99)]) for n in range(100, 160)]
    copied = " ".join([*filler(7_000), "Quibbler bob@mail.example", *filler(7_001)])
    texts += [copied, *(f"{copied} {n}" for n in range(40))]
    texts += [" ".join([*filler(n), "+1 555 0100 199", *filler(n + 5)]) for n in range(500, 510)]
    return [*texts, None, "", "Zorblatt came.", "1.2.3.4"]


def test_words_that_give_a_value_away_are_removed(spark):
    texts = documents()
    docs = spark.createDataFrame([(n, t, [n]) for n, t in enumerate(texts)], "doc_id long, text string, spans array<long>").repartition(3)
    rows = {r["doc_id"]: r for r in disclosure.sanitize(docs).collect()}
    assert len(rows) == len(texts)
    for n, text in enumerate(texts):
        terms = [text[s["start"] : s["end"]] for s in rows[n]["spans"] if s["kind"] == "term"]
        assert terms == (["Zorblatt", "70413"] if n < 6 else [])
    assert "[REMOVED] flat 70*** [EMAIL]" in rows[0]["sanitized"]
    assert "Quibbler [EMAIL]" in rows[70]["sanitized"] and rows[len(texts) - 1]["sanitized"] == "[IP]"
    assert all(not rows[n]["spans"] and rows[n]["sanitized"] is None for n in range(len(texts) - 4, len(texts) - 1))


def test_repeated_rows_and_none(spark, tmp_path):
    docs = spark.createDataFrame([(1, "ann@mail.example"), (1, "ann@mail.example"), (None, "at 1.2.3.4, +1 555 0100 199")], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(find_personal_data(spark, str(tmp_path)).collect(), key=lambda r: r["doc_id"] or 0)
    assert [r["spans"] for r in rows] == ["ip:3:10,phone:12:27", "email:0:16", "email:0:16"]
    assert [tuple(r[1:5]) for r in rows] == [(0, 1, 0, 1), (1, 0, 0, 0), (1, 0, 0, 0)]
    assert disclosure.sanitize(docs.limit(0)).count() == 0
