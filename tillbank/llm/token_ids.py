"""Token ids of whole texts with a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import os

import numpy as np
import tiktoken

#: How the tokenizer splits a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_text(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file's content, read once on the driver and sent to the tasks with their code."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_of_letter() -> dict[str, int]:
    """The letters that stand for bytes in the file: printable Latin-1 for itself, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(0x100 + n): byte for n, byte in enumerate(others)}


class TextEncoder:
    """Gives the ids that ``tokenizers`` gives with the same file and none added at the ends, in a third of the time.

    Where a text holds one of the file's added tokens, such as ``<|endoftext|>``, it gets that token's own id.
    """

    def __init__(self, tokenizer_json: str):
        file, letters = json.loads(tokenizer_json), byte_of_letter()
        special = {token["content"]: token["id"] for token in file["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, k)): v for k, v in file["model"]["vocab"].items() if k not in special}
        self.encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit integers; none for an empty text."""
        return self.encoding.encode_to_numpy(text, allowed_special="all")
