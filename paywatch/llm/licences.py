"""Licence notices in texts, by Dice coefficient over word bigrams.

Texts and templates are brought to lower-case words without marks. A passage
is compared with a template by twice the shared bigrams over the bigrams of
both. It can only reach the wanted similarity if its size lies within a factor
of the template's, and if the template's bigrams occur often enough in it; all
other places are left out. Foreign words may stand anywhere in a passage.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from functools import cache
from math import ceil
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.llm.batches import bound_batches

MIN_DICE = 0.8

_AS_IS = ('THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED '
          "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR "
          "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, "
          "NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
        "the following disclaimer in the documentation and/or other materials provided with the distribution. ")
_BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
              "derived from this software without specific prior written permission. ")
_BSD_WARRANTY = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT '
    "NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL "
    "THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES "
    "(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
    "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE "
    "OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")

#: Notices and full texts by licence identifier, in the wording that their owners recommend or that is common. The full
#: Apache, MPL and GPL texts are found by the notices that they recommend at their end.
TEMPLATES: dict[str, list[str]] = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
        "See the License for the specific language governing permissions and limitations under the License.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice "
        "shall be included in all copies or substantial portions of the Software. "
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
        "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
        "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
        "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies. " + _AS_IS,
    ],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. " + _AS_IS,
    ],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Licensed under the BSD 3-Clause License.",
        _BSD + _BSD_NAMES + _BSD_WARRANTY,
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", _BSD + _BSD_WARRANTY],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any "
        "damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of "
        "this software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in "
        "a product, an acknowledgment in the product documentation would be appreciated but is not required. 2. Altered source versions "
        "must be plainly marked as such, and must not be misrepresented as being the original software. 3. This notice may not be "
        "removed or altered from any source distribution.",
    ],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
        'documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the '
        "Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do "
        "so, all subject to the following: The copyright notices in the Software and this entire statement, including the above license "
        "grant, this restriction and the following disclaimer, must be included in all copies of the Software, in whole or in part, and "
        "all derivative works of the Software, unless such copies or derivative works are solely in the form of machine-executable "
        'object code generated by a source language processor. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS '
        "OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE, TITLE AND "
        "NON-INFRINGEMENT. IN NO EVENT SHALL THE COPYRIGHT HOLDERS OR ANYONE DISTRIBUTING THE SOFTWARE BE LIABLE FOR ANY DAMAGES OR OTHER "
        "LIABILITY, WHETHER IN CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
        "DEALINGS IN THE SOFTWARE.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "CC0-1.0": ["Released under CC0 1.0.", "This work has been dedicated to the public domain under CC0 1.0 Universal."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}

#: ASCII letters in lower case, digits and all bytes of other characters as they are, the rest as spaces.
_PLAIN = bytes(b if b > 127 or chr(b).isdigit() else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


class Notice(NamedTuple):
    """A passage of a text that resembles a licence template."""

    licence: str
    similarity: float
    first_word: int
    n_words: int


class Template(NamedTuple):
    """The bigrams of one notice."""

    licence: str
    bigrams: Counter
    size: int


def plain_words(text: str) -> list[bytes]:
    """Lower-case words of ``text`` without marks."""
    return text.encode().translate(_PLAIN).split()


@cache
def _templates() -> tuple[list[Template], dict[tuple[bytes, bytes], list[int]]]:
    """All templates, and for each bigram the templates that hold it."""
    templates, holders = [], {}
    for licence, texts in TEMPLATES.items():
        for text in texts:
            words = plain_words(text)
            bigrams = Counter(zip(words, words[1:]))
            for bigram in bigrams:
                holders.setdefault(bigram, []).append(len(templates))
            templates.append(Template(licence, bigrams, len(words) - 1))
    return templates, holders


def find_notices(text: str | None, min_dice: float = MIN_DICE) -> list[Notice]:
    """Return the licence notices in ``text`` in order, for each place the template that explains most of it."""
    words = plain_words(text or "")
    templates, holders = _templates()
    places: dict[int, list[int]] = {}
    pairs = list(zip(words, words[1:]))
    known = holders.keys() & set(pairs)
    if not known:
        return []
    for at, pair in enumerate(pairs):
        if pair in known:
            for template in holders[pair]:
                places.setdefault(template, []).append(at)
    found = []
    for index, starts in places.items():
        template = templates[index]
        least, most = template.size * min_dice / (2 - min_dice), template.size * (2 - min_dice) / min_dice
        if len(starts) < least:
            continue
        found += _passages(template, pairs, starts, least, most, min_dice)
    # A whole licence with a few foreign words goes before a short notice that it begins with.
    found.sort(key=lambda x: (-x.similarity * x.n_words, x.first_word, x.licence))
    kept: list[Notice] = []
    for notice in found:
        if all(notice.first_word >= k.first_word + k.n_words or k.first_word >= notice.first_word + notice.n_words for k in kept):
            kept.append(notice)
    return sorted(kept, key=lambda x: x.first_word)


def _passages(template: Template, pairs: list[tuple[bytes, bytes]], starts: list[int], least: float, most: float,
              min_dice: float) -> list[Notice]:
    """Return passages like ``template``, from the first on, none overlapping another.

    ``starts`` are the places of the template's bigrams in the text. A passage begins and ends at one of them.
    """
    found, i, needed = [], 0, ceil(least)
    while i + needed <= len(starts):
        if starts[i + needed - 1] - starts[i] >= most:  # too few bigrams of the template ahead
            i += 1
            continue
        dice, end = _best_end(template, pairs, starts[i:bisect_left(starts, starts[i] + most, i)])
        if dice < min_dice:
            i += 1
            continue
        # Words before the notice may have been taken in: look for the best start from its end, then for the best end from there.
        _, start = _best_end(template, pairs, starts[bisect_left(starts, end):i - 1 if i else None:-1])
        dice, end = _best_end(template, pairs, starts[bisect_left(starts, start):bisect_left(starts, start + most)])
        found.append(Notice(template.licence, dice, start, end - start + 2))
        i = bisect_right(starts, end)
    return found


def _best_end(template: Template, pairs: list[tuple[bytes, bytes]], places: list[int]) -> tuple[float, int]:
    """Return the highest Dice coefficient of a passage from the first of ``places`` to another, and that other place."""
    left, shared, best = dict(template.bigrams), 0, (0.0, places[0])
    for place in places:
        if left[pairs[place]]:
            left[pairs[place]] -= 1
            shared += 1
            dice = 2 * shared / (abs(place - places[0]) + 1 + template.size)
            if dice > best[0]:
                best = dice, place
    return best


def scan_licences(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_dice: float = MIN_DICE) -> DataFrame:
    """Return ``(id, licence, similarity, first_word, n_words)``, a row for each licence notice found in ``texts``.

    ``first_word`` counts from 0 in the words without marks. Texts without a
    notice, null and empty ones included, have no row; a repeated row has its
    notices again. Other columns are ignored; an empty table gives an empty result.
    """
    bound_batches(texts.sparkSession)

    @F.pandas_udf("array<struct<licence string, similarity double, first_word long, n_words long>>")
    def notices(text: pd.Series) -> pd.Series:
        return pd.Series([[x._asdict() for x in find_notices(t, min_dice)] for t in text], dtype=object)

    found = texts.select(F.col(id_col).alias("id"), notices(F.col(text_col)).alias("notices"))
    return found.select("id", F.explode("notices").alias("notice")).select("id", "notice.*")
