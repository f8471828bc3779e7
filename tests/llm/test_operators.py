"""Every text operator on invented odd rows: nulls, empty, long and repeated texts, clashing columns, no rows."""

import hashlib
import itertools
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbank.llm import decontamination, html_text, language_id, licenses, packing, quality, simhash, toxicity, warc
from tillbank.llm.token_ids import TextEncoder, tokenizer_text

SCHEMA = "doc_id long, text string, lang string, score double, fingerprint string, length int"


def words(seed, count, vocabulary="alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(vocabulary) for _ in range(count))


def odd_rows():
    texts = [None, "", " \n ", "one", words(1, 80), words(1, 80), words(2, 9_000), "!?", "x" * 5_000, "Ünï\tcödé  a"]
    rows = [(n, text, None if n % 3 else "en", None, "f", 1) for n, text in enumerate(texts)]
    return [*rows, rows[4], (None, words(3, 60), "en", 1.0, None, None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def brute_repeats(text):
    parts = (text or "").encode().split()
    windows = [tuple(parts[n : n + 3]) for n in range(len(parts) - 2)]
    return len({n + k for n, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_quality_counts_equal_a_plain_count(odd, none):
    texts = ["a b c a b c d", "a a a a a", "x y z\nx y z\n\nx y z #*", None, words(5, 70)]
    docs = odd.sparkSession.createDataFrame([(n, t, "en", 0.0, "", 0) for n, t in enumerate(texts)], SCHEMA)
    for row in quality.judge_quality(docs).collect():
        text = texts[row["doc_id"]] or ""
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert row["n_words"] == len(text.encode().split())
        assert row["n_repeat_words"] == brute_repeats(text)
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>")
        assert row["base_failed"] == (row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"])
    assert quality.judge_quality(odd).count() == odd.count()
    assert quality.judge_quality(none).count() == 0


def test_distance_rejects_text_unlike_its_language(spark):
    usual = "the cat and the dog of the house is in a garden that was for us "
    rows = [(n, (usual * 2 + words(n, 90)) + ".", "en") for n in range(30)]
    shouted = " ".join(w.upper() + "!!" for w in words(7, 130).split())
    rows += [(99, shouted, "en"), (100, shouted, None), (101, usual * 2 + words(5, 90) + ".", None)]
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not kept[99] and not kept[100] and kept[101]


def test_languages_without_listed_words_are_not_rejected(spark):
    usual = "the cat and the dog of the house is in a garden that was for us "
    russian = "и в не на я что он с как это по но они мы из у за то же дом сад река окно город книга".split()
    rows = [(n, usual * 2 + words(n, 90) + ".", "en") for n in range(30)]
    rows += [(100 + n, words(n, 130, russian) + ".", "ru") for n in range(30)] + [(200, words(1, 130, russian) + ".", "bg")]
    rows.append((300, " ".join(w.upper() + "!!" for w in words(7, 130).split()), "ru"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in quality.judge_quality(docs).where("kept").collect()}
    assert kept >= {*range(100, 130), 200} and 300 not in kept
    assert set(quality.count_common_words(docs, ["en"])) == {"ru"}


def brute_fingerprint(text):
    parts = (text or "").encode().lower().split()
    shingles = [b" ".join(parts[n : n + 3]) for n in range(len(parts) - 2)] or [b" ".join(parts)][: len(parts)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, bits=3):
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in itertools.combinations(prints, 2):
        if (a ^ b).bit_count() <= bits:
            root[max(find(a), find(b))] = min(find(a), find(b))
    return {p: find(p) for p in prints}


def test_near_duplicates_equal_brute_force(spark, odd, none):
    base = words(11, 400)
    texts = [None, "", base, base, *(base + f" tail{n}" for n in range(25)), *(words(n, 30) for n in range(50, 90))]
    docs = spark.createDataFrame([(n + 5, t) for n, t in enumerate(texts)], "doc_id long, text string")
    prints = {n + 5: brute_fingerprint(t) for n, t in enumerate(texts)}
    groups, least = components(sorted(set(prints.values()))), {}
    for doc, value in sorted(prints.items()):
        least.setdefault(groups[value], doc)
    for row in simhash.near_duplicates(docs).collect():
        assert int(row["fingerprint"], 16) == prints[row["doc_id"]]
        assert row["component_id"] == least[groups[prints[row["doc_id"]]]]
    assert simhash.near_duplicates(odd).count() == odd.count()
    assert simhash.near_duplicates(none).count() == 0


@pytest.mark.parametrize("block", [4, 1_000])
def test_every_link_is_found_however_large_an_anchor(spark, block):
    chosen = random.Random(3)
    centres = [chosen.getrandbits(63) for _ in range(40)]
    near = [centres[0] ^ 1 << a ^ 1 << b for a, b in itertools.combinations(range(12), 2)]
    far = [c ^ sum(1 << b for b in chosen.sample(range(63), k)) for c in centres for k in (1, 2, 3, 4)]
    prints = sorted({*centres, *near, *far})
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), block=block)
    assert all((r["a"] ^ r["b"]).bit_count() <= 3 for r in links.collect())
    roots = {r["node"]: r["root"] for r in simhash.connected_components(links).collect()}
    assert {p: roots.get(p, p) for p in prints} == components(prints)


def test_one_document_of_each_group_stays(odd, none):
    kept = simhash.without_near_duplicates(odd)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == odd.columns and ids.count(4) == 1 and 5 not in ids and ids.count(None) == 1
    assert simhash.without_near_duplicates(none).count() == 0


def test_different_texts_with_one_id_or_none_are_told_apart(spark):
    one, two, three = words(1, 90), words(2, 90), words(3, 90)
    rows = [(1, one), (1, two), (2, two), (None, three), (None, three), (None, one)]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r["text"] for r in kept.collect()) == sorted([one, two, three])


def test_token_ids_are_the_tokenizers_own():
    file = tokenizer_text()
    plain = Tokenizer.from_str(file)
    encoder = TextEncoder(file)
    for text in ["", " a  b\n", "<|endoftext|> don't", "a <|endoftext|><|endoftext|>\n b", "<|endoftext", "Ünï 123 日本", words(1, 50)]:
        assert encoder.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packing_is_a_round_trip(odd, none):
    file, size = tokenizer_text(), 64
    rows = packing.pack_documents(odd, file, size=size).collect()
    encoder, left = TextEncoder(file), {}
    for row in rows:
        left.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for parts in left.values():
        parts.sort()
        assert parts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in itertools.pairwise(parts))
        assert sum(parts[-1]) <= size
    for doc_id, text in {r[0]: r[1] for r in odd_rows() if r[0] not in (None, 4)}.items():
        ids = np.append(encoder.encode(text or ""), 0).astype("<u4")
        own = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        assert sum(r["length"] for r in own) == len(ids)
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]]) for r in own)
        assert len(own) == max(1, -(-len(ids) // size))
    tokens = sum(r["length"] for r in rows)
    assert len(left) <= tokens / size * 1.02 + 3
    assert packing.pack_documents(none, file).count() == 0


def test_pages_survive_the_archive(spark, tmp_path):
    rows = [(1, "http://a/", "p" * 200), (2, None, "p" * 200), (3, "x\ny", None), (4, "u", "short"), (5, "u", "short"), (2, None, "p" * 200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {(r["page_id"], r["record_type"], r["payload_bytes"], r["refers_to"]) for r in warc.archive_pages(spark, pages).collect()}
    assert found == {(1, "response", 200, None), (2, "revisit", 200, 1), (3, "response", 0, None), (4, "response", 5, None), (5, "response", 5, None)}
    assert warc.archive_pages(spark, pages.limit(0)).count() == 0


class Memory:
    """A file in memory with the one method that the reader uses."""

    def __init__(self, data):
        self.data = data

    def read_at(self, count, place):
        return self.data[place : place + count]


@pytest.mark.parametrize("plain", [False, True])
def test_damage_costs_only_the_records_it_hits(plain):
    """The archive is deliberately corrupted here."""
    records = [warc.record_bytes(n, "u", f"page {n} ".encode() * n, "0" * 63, 1, None) for n in range(1, 40)]
    records = [zlib.decompress(r, 31) if plain else r for r in records]
    starts = list(itertools.accumulate(map(len, records), initial=0))
    for seed in range(30):
        chosen, data = random.Random(seed), bytearray(b"".join(records))
        place = chosen.randrange(len(data))
        data[place : place + 7] = chosen.randbytes(7)[: len(data) - place]
        data += b"junk" * chosen.randrange(3)
        found = list(warc.salvage(warc.Window(Memory(bytes(data)), len(data))))
        good = {f["start"] for f in found if f["record_type"] == "response"}
        hit = {s for s, e in itertools.pairwise(starts) if s < place + 7 and e > place}
        assert good >= set(starts[:-1]) - hit
        assert sum(f["length"] for f in found) == len(data)


def salvaged(data):
    return list(warc.salvage(warc.Window(Memory(data), len(data))))


@pytest.mark.parametrize("held", [0, 1 << 23])
def test_every_record_of_one_member_is_read(held, monkeypatch):
    """A whole archive as one gzip member, also when it is too large to hold; then deliberately cut short."""
    monkeypatch.setattr(warc, "HELD_BYTES", held)
    payloads = [random.Random(n).randbytes(3_000 * n) for n in range(9)]
    plain = [zlib.decompress(warc.record_bytes(n, "u", p, hashlib.sha256(p).hexdigest(), len(p), None), 31) for n, p in enumerate(payloads)]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    member = packer.compress(b"".join(plain)) + packer.flush()
    other = warc.record_bytes(50, "u", b"after", "", 5, None)
    found = salvaged(member + other)
    assert [f["payload"] for f in found] == [*payloads, b"after"]
    assert {f["start"] for f in found[:-1]} == {0} and found[-1]["start"] == len(member)
    found = salvaged(member[: len(member) // 2] + other)
    recovered = [f for f in found if f["record_type"] == "response"]
    assert [f["payload"] for f in recovered[:-1]] == payloads[: len(recovered) - 1] and len(recovered) > 4
    assert recovered[-1]["payload"] == b"after" and sum(f["length"] for f in found) == len(member) // 2 + len(other)


def test_older_versions_are_read():
    record = zlib.decompress(warc.record_bytes(1, "u", b"old", "", 3, None), 31).replace(b"WARC/1.1", b"WARC/0.18", 1)
    assert [f["record_type"] for f in salvaged(b"junk" + record + record)] == ["gap", "response", "response"]


def test_main_text_is_the_article():
    page = """<html><head><title>T</title><style>p{}</style></head><body><div class="cookie-notice">We use cookies.</div>
    <header>Site, name.</header><ul class="menu"><li><a href="/">Home</a></li></ul>
    <article><h1>A &amp; B</h1><p><b>First   line.<br><p>Second,\nwith <a href="x">a link</a> in it.</p><p>Ti.</article>
    <section id="comments"><p>I disagree, strongly, with all of this, and more.</p></section><footer>&copy; us</footer>"""
    assert html_text.main_text(page) == "A & B\nFirst line.\nSecond, with a link in it.\nTi."
    bare = "<div><ul><li><a href=a>One</a><li><a href=b>Two</a></ul><div><p>Long text, with commas, and more.</p><p>Again, a text.</p></div></div>"
    assert html_text.main_text(bare) == "Long text, with commas, and more.\nAgain, a text."
    assert html_text.main_text("") == html_text.main_text("<script>x") == ""


@pytest.mark.parametrize("wrapper", ['div class="layout has-sidebar"', 'div class="content no-sidebar"', "form", 'article class="post category-social"'])
def test_an_article_stays_whatever_its_wrapper_is_called(wrapper):
    text, tag = "<h1>Title</h1><p>First, a text.</p><p>Then, more text.</p>", wrapper.split()[0]
    comments = '<div id="comments"><article class="comment"><p>No, I disagree.</p></article></div>'
    inner = text if tag == "article" else f"<article>{text}</article>"
    assert html_text.main_text(f"<body><{wrapper}>{inner}</{tag}>{comments}") == "Title\nFirst, a text.\nThen, more text."
    bare = f"<body><{wrapper}>{text}</{tag}><div class=sidebar><p>About us.</p></div>"
    assert html_text.main_text(bare) == "Title\nFirst, a text.\nThen, more text."


def test_short_parts_of_an_article_without_an_article_element_stay():
    long = "<p>" + "A long sentence of the text, with a comma, goes here. " * 6 + "</p>"
    parts = "<ul>" + "<li>a short list item" * 5 + "</ul><table><tr><td>12<td>cell</table><pre>x = 1</pre>"
    page = f"<body><div><ul><li><a href=a>Home</a><li><a href=b>News</a></ul></div><div>{long * 3}{parts}{long * 3}</div><div><p>(c) us</p><b>foot</b></div>"
    lines = html_text.main_text(page).split("\n")
    assert lines.count("a short list item") == 5 and {"12", "cell", "x = 1"} <= set(lines)
    assert not {"Home", "News", "foot"} & set(lines)


def test_pages_without_html(spark):
    pages = spark.createDataFrame([(1, None, None), (1, "u", ""), (None, "u", "<p>a b")], "page_id long, url string, html string")
    assert sorted(r["n_chars"] for r in html_text.extract_pages(pages).collect()) == [0, 0, 3]
    assert html_text.extract_pages(pages.limit(0)).count() == 0


def test_licences_are_told_apart_by_wording(spark, odd, none):
    texts = ["Licensed under CC BY-NC 4.0.\nmore", "a\nLicensed under CC BY 4.0.", "Our licensed plumber came.", None,
             "This work is licensed under the GNU General Public License, version 2."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["license"], r["start"]) for r in licenses.find_licenses(docs).collect()}
    assert found == {(0, "CC-BY-NC-4.0", 0), (1, "CC-BY-4.0", 2), (4, "GPL-2.0", 0)}
    assert licenses.find_licenses(odd).count() == licenses.find_licenses(none).count() == 0


def licences_in(text):
    return [found["license"] for found in licenses.NoticeScanner(licenses.TEMPLATES).scan(text)]


def test_wrapped_and_reworded_notices_are_found():
    bsd = " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided"
    mpl = "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy"
    gpl = """This program is free software: you can redistribute it and/or modify\n it under the terms of the GNU General Public License
    as published by\n the Free Software Foundation, either version {} of the License, or\n (at your option) any later version."""
    assert licences_in(bsd) == ["BSD"] and licences_in(mpl) == ["MPL-2.0"]
    assert licences_in(gpl.format(3)) == ["GPL-3.0"] and licences_in(gpl.format(2)) == ["GPL-2.0"]
    assert licences_in(gpl.split(" as published")[0].split("\n    as")[0]) == ["GPL-1.0-or-later"]
    assert licences_in("Published under the MIT Licence.") == ["MIT"]
    assert licences_in("Licensed under the Apache License, Version 1.1.") == licences_in("Licensed under CC BY 2.1.") == []


def test_every_notice_of_a_long_line_is_found():
    line = "The licence " + "of this long text follows below " * 5 + "and then again Licensed under CC BY 4.0. " + "More text. " * 9
    assert licences_in(line) == ["CC-BY-4.0"]
    assert licences_in("Released under the MIT License. Licensed under the Apache License, Version 2.0.") == ["MIT", "Apache-2.0"]


def test_language_network_on_held_out_text(spark, odd, none):
    english, greek = "the quick brown fox jumps over lazy dogs".split(), "το και της ένα είναι για με από".split()
    rows = [(n, words(n, 60, (english, greek)[n % 2]), ("en", "el")[n % 2]) for n in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = language_id.fit_language_network(docs.where("doc_id < 80"))
    predict = language_id.predict_language(F.col("text"), net)
    assert all(r["lang"] == r["p"]["lang_pred"] for r in docs.where("doc_id >= 80").select("lang", predict.alias("p")).collect())
    results = {r["text"]: r["p"] for r in odd.select("text", predict.alias("p")).collect()}
    assert all(results[t]["lang_pred"] == "und" and results[t]["score"] == 0 for t in (None, "", "!?"))
    assert none.select(predict).count() == 0 and language_id.fit_language_network(none) is None


def test_toxic_sentences_are_found_from_document_labels(spark, odd, none):
    """The insult is made up for the test."""
    rows = [(n, f"{words(n, 20)}. {words(-n, 9)}{' zorkhead' * (n % 3 == 0)} mu. {words(n + 500, 15)}.") for n in range(1, 240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 3 == 0)) for n, _ in rows[:160]] + [(1, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity_model(docs, labels)
    for row in docs.where("doc_id > 160").select("doc_id", toxicity.score_toxicity(F.col("text"), model).alias("s")).collect():
        assert (row["s"]["score"] >= 0.5) == (row["doc_id"] % 3 == 0)
        assert all("zorkhead" in s["text"] for s in row["s"]["sentences"])
    assert all(0 <= r[0]["score"] < 0.5 for r in odd.select(toxicity.score_toxicity(F.col("text"), model)).collect())
    assert toxicity.fit_toxicity_model(none, labels) is None and none.select(toxicity.score_toxicity(F.col("text"), None)).count() == 0


def test_benchmark_items_are_found_in_any_surrounding(spark, odd, none):
    names = [f"w{n}" for n in range(400)]
    items = [(n, words(n, 25, names) + ". " + words(n + 999, 8, names) + ".") for n in range(60)] + [(7, None), (None, "x")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(n, words(n + 5_000, 40 * (n % 7), names)) for n in range(60)]
    rows += [(100 + n, f"{words(n, n * 9, names)} {items[n][1].replace('. ', '.' + chr(10))} {words(-n, 70, names)}") for n in range(0, 60, 4)]
    rows += [(900, items[3][1].split(". ")[0])]  # a question without its answer
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_benchmark_items(docs, benchmark).collect()}
    assert found == {(100 + n, n) for n in range(0, 60, 4)}
    parts = list(decontamination.item_indexes(benchmark, per_index=20))
    assert len(parts) > 1 and sum(len(p.items) for p in parts) == 60
    kept = decontamination.without_benchmark_items(odd, benchmark)
    assert kept.count() == odd.count() and kept.columns == odd.columns
    assert decontamination.find_benchmark_items(none, benchmark).count() == decontamination.find_benchmark_items(docs, benchmark.limit(0)).count() == 0


def test_one_changed_word_does_not_hide_a_benchmark_item():
    names = [f"w{n}" for n in range(400)]
    items = [(n, words(n, 40, names) + ". " + words(n + 999, 4, names) + ".") for n in range(30)]
    index = decontamination.ItemIndex(items)
    for place in range(44):
        copy = items[3][1].split()
        copy[place] = "changed."[: 8 if copy[place].endswith(".") else 7]
        assert [m["item_id"] for m in index.matches(f"{words(1, 90, names)} {' '.join(copy)} {words(2, 90, names)}")] == [3]
    question = items[3][1].split(". ")[0]
    assert index.matches(f"{question}. {words(5, 60)}") == []


def test_odd_markup_does_not_stop_a_page():
    """The pages are deliberately broken."""
    assert html_text.main_text("<p>a, b.</p><![foo[x]]><![if !IE]><p>c, d.</p><![endif]><![CDATA[ > ]]><p>e, f.</p><![") == "a, b.\nc, d.\ne, f."
    chosen = random.Random(4)
    for _ in range(300):
        html_text.main_text("".join(chosen.choices(["<", ">", "![", "]]>", "<!", "--", "/", "p", "<div>", "</div>", "<a href='", "&#", "x", " ", "\0", "é"], k=60)))
    assert html_text.main_text("<div>a, " * 100_000).count("\n") == 99_999


def test_languages_are_chosen_only_where_they_can_be_told(spark, odd, none):
    english, greek = "the quick brown fox jumps over lazy dogs".split(), "το και της ένα είναι για με από".split()
    rows = [(n, words(n, 60, (english, greek)[n % 2]), ("en", "el")[n % 2]) for n in range(80)] + [(90, "½ ② 3", "en"), (91, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = language_id.fit_language_network(docs)
    kept = lambda *args, **options: {r["doc_id"] for r in language_id.keep_languages(*args, **options).collect()}
    assert kept(docs, net) == kept(docs, None) == set(range(80))
    assert kept(docs, net, wanted=["el"]) == set(range(1, 80, 2)) and kept(docs, net, least_score=1.1) == set()
    assert docs.where("doc_id = 90").select(language_id.predict_language(F.col("text"), net)["lang_pred"]).first()[0] == "und"
    assert language_id.keep_languages(odd, None).columns == odd.columns and kept(none, None) == set()


def test_offending_sentences_stand_as_in_the_text():
    """The insult is made up for the test."""
    model = toxicity.SentenceModel({"zorkhead": 30.0})
    text = "İstanbul İzmir. You are a zorkhead. Other fine words."
    odds, starts = model.scores(text)
    assert [s["text"] for s in toxicity.locate(text, odds, starts, 0.5)] == ["You are a zorkhead."]


def test_matches_do_not_depend_on_the_number_of_indexes(spark):
    names = [f"w{n}" for n in range(200)]
    items = [(n, words(n, 20, names) + ". " + words(n + 999, 6, names) + ".") for n in range(50)] + [(70, "Paris"), (71, "Who was it? Paris.")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [f"{words(n, 50, names)} Who was it? Paris. {items[n][1]} {words(-n, 30, names)}" for n in range(0, 50, 3)]

    def found(per_index):
        indexes = list(decontamination.item_indexes(benchmark, per_index=per_index))
        return len(indexes), [sorted((m["item_id"], round(m["score"], 6)) for index in indexes for m in index.matches(text)) for text in texts]

    (one, whole), (several, parts) = found(1_000), found(12)
    assert one == 1 and several > 3 and whole == parts
    assert [[item for item, _ in matches] for matches in whole] == [[n] for n in range(0, 50, 3)]
    assert {r["item_id"] for r in decontamination.short_items(benchmark).collect()} == {70, 71}


def test_retrieval_equals_scoring_every_item():
    """Plain BM25 of every passage against every item, without an index."""
    names = [f"w{n}" for n in range(60)]
    items = [(n, words(n, 12 + n % 20, names)) for n in range(40)]
    index, split = decontamination.ItemIndex(items), {n: decontamination.words_of(t) for n, t in items}
    mean = sum(map(len, split.values())) / len(split)
    held = {w: sum(w in t for t in split.values()) for w in names}

    def worth(item, word):
        count, length = split[item].count(word), len(split[item]) / mean
        rarity = np.log1p((len(items) - held[word] + 0.5) / (held[word] + 0.5))
        return rarity * count * 2.2 / (count + 1.2 * (0.25 + 0.75 * length)) if count else 0.0

    for seed in range(30):
        text = decontamination.words_of(words(seed + 900, 90, names) + " " + items[seed][1])
        passages = [set(text[start : start + 2 * index.half]) for start in range(0, len(text), index.half)]
        want = {}
        for item, own in split.items():
            best = max(sum(worth(item, word) for word in passage) for passage in passages)
            if best >= 0.7 * sum(worth(item, word) for word in set(own)):
                want[item] = best
        got = {index.items[n][0]: score for n, score in index.candidates(text).items()}
        assert got.keys() == want.keys() and all(abs(got[n] - want[n]) < 1e-6 for n in got)
