"""Token counts from flat files against a plain split, for blocks of any size."""

import random

import numpy as np
import pytest

from tillbank.llm.separator_scan import count_document_tokens


@pytest.mark.parametrize("block", [1, 7, 1_000_000])
def test_counts_equal_a_plain_split(spark, tmp_path, block):
    chosen, expected = random.Random(1), set()
    for name, ended in (("a", True), ("b", False), ("c", True), ("d", True)):
        lengths = [] if name == "c" else [chosen.choice([0, 1, 3, 20]) for _ in range(12)] + [4]
        ids = np.concatenate([np.zeros(0, int), *(np.r_[np.full(n, 256), 0] for n in lengths)])
        (tmp_path / name).write_bytes((ids if ended else ids[:-1]).astype("<u2").tobytes())
        expected |= {(name, n, length) for n, length in enumerate(lengths)}
    found = count_document_tokens(spark, str(tmp_path), block=block).collect()
    assert {(r["file"].rpartition("/")[2], r["document"], r["n_tokens"]) for r in found} == expected
    assert len(found) == len(expected)
