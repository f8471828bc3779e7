"""Token alignment against a comparison of all token pairs' byte ranges."""

import itertools
import random
from collections import Counter

import pytest

from tillbank.llm import token_alignment
from tillbank.llm.token_ids import tokenizer_text

TEXTS = [None, "", " ", "Tokenizers disagree, wonderfully!", "Tokenizers disagree.", "日本語のテキスト 𝔘🙂", "a  b\n\n\tc   ", "<|endoftext|> <s> 1234567",
         "a ▁ b", "x" * 300, "Tokenizers disagree.", "naïve café déjà-vu"]


@pytest.fixture(scope="module")
def aligner():
    return token_alignment.TokenAligner(tokenizer_text(), token_alignment.piece_model())


def ranges(ids, entries):
    ends = list(itertools.accumulate(len(entries[n]) for n in ids))
    return list(zip([0, *ends], ends, ids, strict=False))


def brute(aligner, text):
    """Groups and linked id pairs of a text, from byte ranges alone."""
    ids_a, ids_b = aligner.encoding.encode_ordinary(" " + text), aligner.model.encode(text)
    if not text or b"".join(aligner.pieces[n] for n in ids_b) != (" " + text).encode():
        return [], []
    tokens_a, tokens_b = ranges(ids_a, aligner.entries), ranges(ids_b, aligner.pieces)
    cuts = sorted({end for _, end, _ in tokens_a} & {end for _, end, _ in tokens_b})
    groups = []
    for low, high in itertools.pairwise([0, *cuts]):
        groups.append(tuple([n for start, end, n in tokens if low <= start and end <= high] for tokens in (tokens_a, tokens_b)))
    return groups, [pair for a, b in groups for pair in itertools.product(a, b)]


@pytest.mark.parametrize("block_pairs", [1, 1_000_000])
def test_alignment_equals_a_comparison_of_byte_ranges(spark, aligner, block_pairs):
    docs = spark.createDataFrame([(n, t, "clash") for n, t in enumerate(TEXTS)], "doc_id long, text string, groups string").repartition(3)
    plain = [brute(aligner, text or "") for text in TEXTS]
    held = Counter(pair for _, links in plain for pair in set(links))
    most = {a: max(held[p] for p in held if p[0] == a) for a, _ in held}
    rows = token_alignment.align_tokens(docs, tokenizer_text(), token_alignment.piece_model(), block_pairs=block_pairs).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        groups, links = plain[row["doc_id"]]
        assert row["groups"] == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert row["n_groups"] == len(groups) and row["n_links"] == len(links)
        assert (row["n_a"], row["n_b"]) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert row["n_best"] == sum(held[pair] == most[pair[0]] for pair in links)
        assert row["count_sum"] == sum(held[pair] for pair in links)
    assert not plain[8][0] and plain[5][0]


@pytest.mark.parametrize("large", [1, 10**6])
def test_parts_of_a_text_have_the_tokens_of_the_whole(aligner, large, monkeypatch):
    monkeypatch.setattr(token_alignment, "LARGE_GROUP", large)
    aligner.known.clear()
    chosen = random.Random(8)
    pieces = [" ", "  ", "\n", "\t", "a", "the", "'s", "12", "é", "日本", "🙂", "\u00a0", "\u2003", "\x1c", ".", "<s>"]
    for _ in range(3_000):
        text = "".join(chosen.choices(pieces, k=chosen.randint(1, 12)))
        groups, links = brute(aligner, text)
        found = aligner.align(text)
        aligner.known.clear() if chosen.random() < 0.1 else None
        assert found[4] == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert dict(zip(found[5].tolist(), found[6].tolist(), strict=True)) == Counter(a * token_alignment.PIECES + b for a, b in links)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    aligned = token_alignment.align_tokens(none, tokenizer_text(), token_alignment.piece_model(), keep_groups=str.title)
    assert aligned.count() == 0
