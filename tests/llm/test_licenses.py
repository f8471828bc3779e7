"""Licence notices: wordings that differ little, denials, tags, and the word differences against a plain count."""

import random

import numpy as np
import pytest

from tillbank.llm import licenses

SCANNER = licenses.NoticeScanner(licenses.TEMPLATES)
#: Made-up copyright line before real licence wordings.
HEAD = "Copyright (c) 2019, Some One. All rights reserved.\n\n"
TAIL = "\n\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\"."
CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
ADVERTISING = """3. All advertising materials mentioning features or use of this software must display the
   following acknowledgement: This product includes software developed by the Some Group.
"""
ENDORSEMENT = """{}. Neither the name of the University of Somewhere nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


def names(text):
    return [found["license"] for found in SCANNER.scan(text)]


def test_bsd_licences_are_told_apart_by_their_conditions():
    assert names(HEAD + CONDITIONS + TAIL) == ["BSD-2-Clause"]
    assert names(HEAD + CONDITIONS + ENDORSEMENT.format(3) + TAIL) == ["BSD-3-Clause"]
    assert names(HEAD + CONDITIONS + ADVERTISING + ENDORSEMENT.format(4) + TAIL) == ["BSD-4-Clause"]


@pytest.mark.parametrize("name", licenses.TEMPLATES)
def test_every_wording_is_found_as_its_own_licence(name):
    for wording in licenses.TEMPLATES[name]:
        assert names(f"Some text. {wording} More text.") == [name]
        assert names("Some text.\n\n# " + wording.replace(" ", "\n#   ").upper()) == [name]


@pytest.mark.parametrize(
    "text",
    [
        "It is not released under the MIT License.",
        "This work is not licensed under the GNU General Public License, version 3.",
        "It is no longer licensed under CC BY 4.0.",
        "SPDX-License-Identifier: MIT-0",
        "SPDX-License-Identifier: Zlib",
        "Licensed under the Apache License, Version 1.1.",
    ],
)
def test_denied_and_unknown_licences_are_not_reported(text):
    assert names(text) == []


def test_a_denial_ends_with_its_clause():
    assert names("This is not a toy. Released under the MIT License.") == ["MIT"]
    assert names("It is not only released under the MIT License.") == ["MIT"]
    assert names("Not released under the MIT License. Licensed under CC BY 4.0.") == ["CC-BY-4.0"]


def test_tags_may_name_later_versions():
    assert names("// SPDX-License-Identifier: GPL-2.0-or-later") == ["GPL-2.0"]


def test_repeated_notices_are_all_found_where_they_stand():
    text = "Licensed under CC BY 4.0. " * 40
    found = SCANNER.scan(text)
    assert [row["start"] for row in found] == list(range(0, len(text), 26))
    assert all(row["block"] == "Licensed under CC BY 4.0" and row["changed_words"] == 0 for row in found)


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_word_differences_equal_a_plain_count():
    draw = random.Random(4)
    for _ in range(60):
        words, wording = ([draw.randrange(4) for _ in range(draw.randrange(1, 10))] for _ in range(2))
        anywhere = licenses.differences(np.array(words), np.array(wording), anywhere=True)
        first = licenses.differences(np.array(words), np.array(wording), anywhere=False)
        for end in range(len(words) + 1):
            assert anywhere[end] == min(plain_distance(words[start:end], wording) for start in range(end + 1))
            assert first[end] == plain_distance(words[:end], wording)
