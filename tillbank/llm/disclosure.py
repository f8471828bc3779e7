"""Personal data in texts, and the words around it that would give it away once it is masked."""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbank.llm.tables import materialize

#: Words on either side of a mention that count as its company.
CONTEXT_WORDS = 20
#: Passages that must agree before a word counts as telling; copies of one passage count about once.
LEAST_PASSAGES = 3
#: A word gives a value away if it yields this share of the information that the value itself carries.
DISCLOSED_SHARE = 0.9
#: Distinct words whose document counts a task holds before it passes them on.
COUNTED_AT_ONCE = 500_000

# A run that cannot start a match is consumed whole, so that no text costs more than linear time.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
ADDRESS = re.compile(r"[0-9]++(\.[0-9]+\.[0-9]+\.[0-9]+)?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W_]+(?:['’-][^\W_]+)*")
KINDS = ("email", "ip", "card", "phone", "term")


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = "0246813579"
    return sum(int(doubled[int(d)]) if n % 2 else int(d) for n, d in enumerate(reversed(digits))) % 10 == 0


def find_personal_data(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and normal form of every mail address, IP address, card number and phone number."""
    found = []
    if "@" in text:
        found += [("email", *m.span(), m[0].lower()) for m in EMAIL.finditer(text) if m[1]]
    for m in ADDRESS.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")] if m[1] else []
        if parts and all(len(part) < 4 and int(part or 0) < 256 for part in parts):
            found.append(("ip", *m.span(), m[0]))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span(), digits))
    for m in PHONE.finditer(text):
        if 9 <= len(digits := _digits(m[0])) <= 15:
            found.append(("phone", *m.span(), "+" + digits))
    return found


def generalize(word: str) -> str | None:
    """A wider form of a word with a number in it: the digits of its second half are masked. Others have none."""
    half = len(word) // 2
    wider = word[:half] + re.sub(r"\d", "*", word[half:])
    return wider if wider != word and half else None


def with_wider_forms(words: set[str]) -> set[str]:
    return words | {wider for word in words if not word.isalpha() and (wider := generalize(word))}


def company(text: str, spans: list[dict], size: int) -> Iterator[tuple[str, str, int]]:
    """Each value in a text with each word near it, once, and a number that copies of the passage mostly share."""
    words = [(m.start(), m.end(), m[0].lower()) for m in WORD.finditer(text)]
    masked = np.zeros(len(text) + 1, bool)
    for span in spans:
        masked[span["start"] : span["end"]] = True
    words = [word for word in words if not masked[word[0] : word[1]].any()]
    starts, near = [word[0] for word in words], {}
    for span in spans:
        place = bisect_left(starts, span["start"])
        around = {word[2] for word in words[max(0, place - size) : place + size]}
        if around:
            passage = min(zlib.crc32(word.encode()) for word in around)
            for word in with_wider_forms(around):
                near.setdefault((span["value"], word), passage)
    for (value, word), passage in near.items():
        yield value, word, passage


def _companies(size: int):
    def list_near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch[start : start + 500]
                rows = [(row, *near) for row, text, spans in zip(part["row"], part["text"], part["found"], strict=True) for near in company(text.decode("utf-8", "replace"), spans, size)]
                yield pd.DataFrame(rows, columns=["row", "value", "term", "passage"])

    return list_near


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many documents hold each word or wider form, as far as a task has seen."""
    counts: Counter[str] = Counter()

    def out() -> pd.DataFrame:
        return pd.DataFrame({"term": list(counts.keys()), "docs": list(counts.values())})

    for batch in batches:
        for text in batch["text"]:
            if text:
                counts.update(with_wider_forms(set(WORD.findall(text.decode("utf-8", "replace").lower()))))
            if len(counts) > COUNTED_AT_ONCE:
                yield out()
                counts.clear()
    yield out()


def telling_words(near: DataFrame, texts: DataFrame, known: DataFrame, *, least_passages: float, share: float) -> DataFrame:
    """``value`` and ``term`` for every word that gives a value away.

    With N documents, a value found in v of them carries log(N / v) bits. A word found in w documents and
    near the value in b of them yields their pointwise mutual information, log(b * N / (v * w)).
    ``near`` has the words near each value, ``texts`` all documents, and ``known`` the values of each.
    """
    passages = near.groupBy("value", "term", "passage").agg(F.count(F.lit(1)).alias("docs"))
    spread = F.sum("docs") * F.sum("docs") / F.sum(F.col("docs") * F.col("docs"))
    joint = passages.groupBy("value", "term").agg(F.sum("docs").alias("both"), spread.alias("passages"))
    joint = materialize(joint.where(F.col("passages") >= least_passages).drop("passages"), "words-near-values")
    counted = texts.select("text").mapInPandas(_count_words, "term string, docs long")
    words = counted.join(joint.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("docs").alias("with_term"))
    values = known.select(F.explode(F.array_distinct("found.value")).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("with_value"))
    total = F.lit(float(known.count()))
    yielded = F.log(F.col("both") * total / (F.col("with_value") * F.col("with_term")))
    telling = (yielded > 0) & (yielded >= share * F.log(total / F.col("with_value")))
    return joint.join(words, "term").join(values, "value").where(telling).select("value", "term")


def mask(text: str, found: list[dict], terms: set[str]) -> tuple[list[tuple], str]:
    """All spans of a text, telling words included, and the text with each replaced.

    A telling word becomes its wider form if that one tells nothing, and goes otherwise.
    """
    spans = [(span["kind"], span["start"], span["end"], f"[{span['kind'].upper()}]") for span in found]
    if terms:
        for m in WORD.finditer(text):
            if (word := m[0].lower()) in terms:
                wider = generalize(word)
                spans.append(("term", *m.span(), wider if wider and wider not in terms else "[REMOVED]"))
    spans.sort(key=lambda span: (KINDS.index(span[0]), span[1]))
    parts, end = [], 0
    for _, start, stop, shown in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= end:
            parts += [text[end:start], shown]
        end = max(end, stop)
    return spans, "".join(parts) + text[end:]


def sanitize(
    docs: DataFrame, *, context_words: int = CONTEXT_WORDS, least_passages: float = LEAST_PASSAGES, share: float = DISCLOSED_SHARE
) -> DataFrame:
    """Find personal data in every document, and the words that would give it away if only it were masked.

    Words near a value are weighed by how often the whole corpus has them in its company and elsewhere;
    copies of a passage count about once. Telling words are marked in the documents that hold the value near
    them. One row per row of ``docs``: ``doc_id``, ``spans`` (kind, start, end, replacement; code points, end
    exclusive; by kind and start) and ``sanitized``, the text with the replacements, null where nothing was
    found. Null and empty texts have no spans. Repeated rows give a row each; other columns are ignored.
    """
    found = "array<struct<kind: string, start: long, end: long, value: string>>"

    @F.pandas_udf(found)
    def search(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "value")
        return pd.Series([[dict(zip(names, span, strict=True)) for span in find_personal_data((t or b"").decode("utf-8", "replace"))] for t in texts])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    searched = texts.withColumn("found", search("text")).withColumn("row", F.monotonically_increasing_id())
    text = F.when(F.size("found") > 0, F.col("text")).alias("text")
    known = materialize(searched.select("row", "doc_id", "found", text), "personal-data")
    private = known.where("text is not null")
    near = materialize(private.mapInPandas(_companies(context_words), "row long, value string, term string, passage long"), "company")
    telling = telling_words(near, texts, known, least_passages=least_passages, share=share)
    by_row = near.join(telling, ["value", "term"]).groupBy("row").agg(F.collect_set("term").alias("terms"))

    @F.pandas_udf("spans array<struct<kind: string, start: long, end: long, replacement: string>>, sanitized string")
    def replace(texts: pd.Series, founds: pd.Series, terms: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found, telling in zip(texts, founds, terms, strict=True):
            known = set(() if telling is None else telling)
            spans, shown = mask(text.decode("utf-8", "replace"), found, known) if text else ([], None)
            rows.append(([dict(zip(("kind", "start", "end", "replacement"), span, strict=True)) for span in spans], shown))
        return pd.DataFrame(rows, columns=["spans", "sanitized"])

    return known.join(by_row, "row", "left").select("doc_id", replace("text", "found", "terms").alias("s")).select("doc_id", "s.*")
