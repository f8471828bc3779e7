"""Licence notices in documents, told apart by how well each template helps to compress them."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GNU = "you can redistribute it and/or modify it under the terms of the GNU"
_FSF = "as published by the Free Software Foundation"


def _gnu(kind: str, version: str) -> tuple[str, ...]:
    """The wordings of notices for one of the GNU licences."""
    return (
        f"This work is licensed under the GNU {kind} License, version {version}.",
        f"This program is free software: {_GNU} {kind} License {_FSF}, either version {version} of the License, or (at your option) any later version.",
        f"This program is free software; {_GNU} {kind} License version {version} {_FSF}.",
        f"under the terms of the GNU {kind} License, version {version}",
    )


def _creative_commons(parts: str, name: str, version: str, area: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {parts} {version}.",
        f"This work is licensed under a Creative Commons {name} {version} {area} License.",
        f"creativecommons.org/licenses/{parts.lower()}/{version}/",
    )


_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted"
_BSD_2 = f"""{_BSD} provided that the following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution."""
_ADVERTISING = """All advertising materials mentioning features or use of this software must display the following acknowledgement:
This product includes software developed by the"""
_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_CC_NAMES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_AREAS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic", "1.0": "Generic"}
#: Notices as they are commonly worded, by SPDX identifier. ``BSD`` is the opening alone, which several licences share.
TEMPLATES = {
    "0BSD": (f"{_ISC}. The software is provided as is and the author disclaims all warranties",),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",),
    "BSD": (_BSD,),
    "BSD-2-Clause": (_BSD_2,),
    "BSD-3-Clause": (f"{_BSD_2}\n{_ENDORSEMENT}",),
    "BSD-4-Clause": (f"{_BSD_2}\n{_ADVERTISING}\n{_ENDORSEMENT}",),
    "BSL-1.0": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy",
        "Distributed under the Boost Software License, Version 1.0.",
    ),
    "CC0-1.0": ("Released under CC0 1.0.", "To the extent possible under law, the author has waived all copyright"),
    "EPL-2.0": ("made available under the terms of the Eclipse Public License 2.0",),
    "GPL-1.0-or-later": (f"This program is free software; {_GNU} General Public License",),
    "GPL-2.0": _gnu("General Public", "2"),
    "GPL-3.0": _gnu("General Public", "3"),
    "ISC": (f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies.", "Released under the ISC License."),
    "LGPL-2.0": _gnu("Library General Public", "2"),
    "LGPL-2.1": _gnu("Lesser General Public", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public", "3"),
    "AGPL-3.0": _gnu("Affero General Public", "3"),
    "MIT": ("Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
} | {
    f"CC-{parts}-{version}": _creative_commons(parts, name, version, area)
    for parts, name in _CC_NAMES.items()
    for version, area in _CC_AREAS.items()
}
#: A file's tag names its licence; the opening that BSD licences share has none.
TEMPLATES = {name: (*wordings, f"SPDX-License-Identifier: {name}") if name != "BSD" else wordings for name, wordings in TEMPLATES.items()}
#: Every notice holds one of these, also when one of its words is changed.
CUES = "licens licenc copyright permission hereby redistribut binary released cc0 mozilla waived spdx".split() + ["cc by", "cc-by", "cc\nby"]
CUE = re.compile("|".join(map(re.escape, CUES)), re.IGNORECASE)
WORD = re.compile(r"non[- ]?commercial|share[- ]?alike|no[- ]?deriv\w*|\bv(?=\.?\s?\d)|[^\W_]+(?:\.[^\W_]+)*", re.IGNORECASE)
SAME = {"licence": "license", "licenced": "licensed", "v": "version"}
#: Words that make another licence of a notice, as numbers do: a notice has those of its template and no others.
DECISIVE = frozenset(
    """apache bsd 0bsd boost bsl mit isc mozilla mpl eclipse epl gnu gpl lgpl agpl lesser library affero
    cc cc0 by nc sa nd attribution noncommercial sharealike noderivatives organization""".split()
)
#: These turn a notice into its opposite: within it, or among so many words before it in its clause.
NEGATIONS, NEGATED_WORDS = frozenset("not never neither nor longer cannot isn aren wasn weren".split()), 4
CLAUSE_END = re.compile(r"[.,;:!?]|\n\s*\n")
#: An SPDX identifier that goes on so is another licence's.
LONGER_TAG = re.compile(r"-(?!only|or-later)\w")
#: Share of a template's words that a notice may change, add or leave out; one word always may be.
MOST_CHANGED = 0.2


def plain_word(word: str) -> str:
    """A word as it is compared: spellings of the same word are one, and 2.0 is 2."""
    word = re.sub(r"[- ]", "", word.lower())
    if word[0].isdigit():
        return re.sub(r"(?:\.0)+$", "", word)
    return "noderivatives" if word.startswith("noderiv") else SAME.get(word, word)


def notice_words(text: str) -> tuple[list[re.Match], list[str]]:
    """The words of a text, where they stand and as they are compared, without the numbers of list items."""
    places, words = [], []
    for place in WORD.finditer(text):
        word = plain_word(place.group())
        if place.group().isdigit() and len(word) < 3 and text[place.end() : place.end() + 1] in (".", ")"):
            before = text[places[-1].end() : place.start()] if places else "\n"
            if re.search(r"[\n.:;(]", before) and words[-1:] not in (["version"], ["license"]):
                continue
        places.append(place)
        words.append(word)
    return places, words


def decisive(words: list[str]) -> list[str]:
    return [word for word in words if word in DECISIVE or word[0].isdigit()]


def differences(words: np.ndarray, wording: np.ndarray, *, anywhere: bool) -> np.ndarray:
    """The fewest words to change, add or leave out to turn ``wording`` into a stretch ending before each place.

    The stretch starts at any word, or else at the first. Places count from 0 to the number of words.
    """
    places = np.arange(len(words) + 1)
    row = np.zeros_like(places) if anywhere else places
    for word in wording:
        step = row + 1
        step[1:] = np.minimum(step[1:], row[:-1] + (words != word))
        row = np.minimum.accumulate(step - places) + places
    return row


class Template:
    """A wording with its words and a compressor that has them as raw zstandard dictionary."""

    def __init__(self, name: str, wording: str, vocabulary: dict[str, int]):
        _, words = notice_words(wording)
        self.name, self.decisive = name, decisive(words)
        self.numbers = np.array([vocabulary.setdefault(word, len(vocabulary)) for word in words])
        self.distinct, self.negated = frozenset(words), not NEGATIONS.isdisjoint(words)
        self.most = max(1, int(MOST_CHANGED * len(words)))
        content = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=content)

    def may_be_in(self, present: frozenset[str]) -> bool:
        """Whether a block with these words can hold the notice at all."""
        return present.issuperset(self.decisive) and len(self.distinct - present) <= self.most

    def confirm(self, words: list[str], numbers: np.ndarray, cue: int) -> tuple[int, int, int] | None:
        """First word, end and differences of the stretch around word ``cue`` that is this notice, if there is one."""
        changed = differences(numbers, self.numbers, anywhere=True)
        least = np.minimum(np.append(changed[1:], len(words)), np.append(len(words), changed[:-1]))
        ends = cue + 1 + np.flatnonzero(((changed <= self.most) & (changed <= least))[cue + 1 :])
        for end in ends[np.argsort(changed[ends], kind="stable")].tolist():
            before = numbers[max(0, end - len(self.numbers) - self.most) : end][::-1]
            start = end - int(differences(before, self.numbers[::-1], anywhere=False).argmin())
            if start <= cue and decisive(words[start:end]) == self.decisive:
                return start, end, int(changed[end])
        return None


#: Compression level: high ones find the short matches that tell similar wordings apart.
LEVEL = 12


class NoticeScanner:
    """Compresses the words around each cue with every template and confirms the template that helps most."""

    def __init__(self, templates: dict[str, tuple[str, ...]]):
        self.plain = zstandard.ZstdCompressor(level=LEVEL)
        self.vocabulary: dict[str, int] = {}
        self.templates = [Template(name, wording, self.vocabulary) for name, wordings in templates.items() for wording in wordings]
        self.reach = max((len(t.numbers) + t.most for t in self.templates), default=0)

    def ranked(self, words: list[str]) -> list[Template]:
        """The templates by how much smaller each makes the compressed block, best first.

        A block that can hold no template's notice is not compressed.
        """
        present = frozenset(words)
        if not any(template.may_be_in(present) for template in self.templates):
            return []
        block = " ".join(words).encode("utf-8", "replace")
        sizes = [len(template.compressor.compress(block)) for template in self.templates]
        order = sorted(range(len(sizes)), key=sizes.__getitem__)
        return [self.templates[n] for n in order if self.templates[n].may_be_in(present)]

    def scan(self, text: str) -> list[dict]:
        """Every notice in the text, in order.

        A block is as many words on both sides of a cue as the longest notice has, from the end of the notice before it
        on. Line breaks and comment marks are no words, so a notice may run over any number of lines.
        """
        lower = text.lower()
        if not any(cue in lower for cue in CUES):  # much faster than the search for places
            return []
        places, words = notice_words(text)
        starts, found, done = [place.start() for place in places], [], 0
        for cue in sorted({bisect_right(starts, cue.start()) - 1 for cue in CUE.finditer(text)}):
            if cue < done:
                continue
            first = max(done, cue - self.reach)
            block = words[first : cue + self.reach]
            numbers = np.array([self.vocabulary.get(word, -1) for word in block], np.int64)
            for template in self.ranked(block):
                if notice := template.confirm(block, numbers, cue - first):
                    start, done, changed = first + notice[0], first + notice[1], notice[2]
                    if not is_denied(template, text, places, words, start, done):
                        begin, saved = starts[start], self.saving(template, words[start:done])
                        block_text = text[begin : places[done - 1].end()]
                        found.append({"license": template.name, "start": begin, "block": block_text, "saved": saved, "changed_words": changed})
                    break
        return found

    def saving(self, template: Template, words: list[str]) -> float:
        """The share of the words' compressed size that the template saves."""
        data = " ".join(words).encode("utf-8", "replace")
        size = len(self.plain.compress(data))
        return (size - len(template.compressor.compress(data))) / size


def is_denied(template: Template, text: str, places: list[re.Match], words: list[str], start: int, end: int) -> bool:
    """Whether the sentence says that the notice does not hold, or its tag goes on to name another licence."""
    if words[start] == "spdx" and LONGER_TAG.match(text, places[end - 1].end()):
        return True
    if not template.negated and not NEGATIONS.isdisjoint(words[start:end]):
        return True
    for place in range(start - 1, max(-1, start - 1 - NEGATED_WORDS), -1):
        if CLAUSE_END.search(text, places[place].end(), places[place + 1].start()):
            return False
        if words[place] in NEGATIONS:
            return words[place + 1] not in ("only", "just")
    return False


RESULT = "array<struct<license: string, start: long, block: string, saved: double, changed_words: int>>"


def find_licenses(docs: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """One row per licence notice in a document: doc_id, license, start, block, saved and changed_words.

    ``block`` is the notice as it stands in the text and ``start`` its first character, ``saved`` the share of
    its compressed size that the template saves, ``changed_words`` how many words differ from the template.
    Null and empty texts have none; repeated rows give theirs each; other columns are ignored.
    """

    @F.pandas_udf(RESULT)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = NoticeScanner(templates)
        for batch in batches:
            yield pd.Series([scanner.scan((text or b"").decode("utf-8", "replace")) for text in batch])

    notice = F.explode(scan(F.col("text").cast("binary"))).alias("notice")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), notice).select("doc_id", "notice.*")
