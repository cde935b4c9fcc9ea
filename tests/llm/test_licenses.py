"""License phrases and notices at their places."""

from __future__ import annotations

import random
import re

from parcelrisk.llm.licenses import PHRASES, compile_template, scan_licenses

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
BSD_START = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS “AS IS”
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def test_regions_may_be_missing_or_replaced_and_nothing_else():
    found = compile_template("licensed under [the terms of] the x license version {1,2} of {0,1} law").search
    assert found(b"licensed under the x license, version 2 of law")
    assert found(b"(licensed under the terms of the x license version 2 0 of our law)")
    assert not found(b"licensed under terms of the x license version 2 of law")
    assert not found(b"licensed under the x license version of law")
    assert not found(b"unlicensed under the x license version 2 of law")
    assert not found(b"licensed under the x license version 2 of lawyers")


def test_places_count_words_of_the_whole_text(spark):
    texts = {
        1: "Released under the MIT License.\nGNU General-Public LICENSE; gnu general public licenses",
        2: "",
        3: None,
        4: "w " * 40_000 + "CC BY",
        5: "écc by ccc by cc  by é",
        6: "mit license mit license",
    }
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, n_words int")
    found = {r.doc_id: tuple(r)[1:] for r in scan_licenses(docs).collect()}
    assert found[1] == (13, [3, 5], ["mit", "gpl"], [0], ["mit-notice"])
    assert found[2] == found[3] == (0, [], [], [], [])
    assert found[4] == (40_002, [40_000], ["cc-by"], [], [])
    assert found[5] == (7, [4], ["cc-by"], [], [])
    assert found[6][1:3] == ([0, 2], ["mit", "mit"])
    assert scan_licenses(docs.limit(0)).count() == 0


def test_whole_licenses_match_and_altered_terms_do_not(spark):
    texts = [
        MIT,
        "x y " + MIT.replace("\n", "\n# ").replace("AUTHORS OR COPYRIGHT HOLDERS", "EXAMPLE CONSORTIUM"),
        MIT.replace("without restriction", "without commercial restriction"),
        MIT.replace("sublicense, and/or sell", "and/or sublicense"),
        MIT[: len(MIT) // 2],
        BSD_START + BSD_END,
        BSD_START + BSD_NAMES + BSD_END,
        BSD_START + "3. The software shall be used for good.\n" + BSD_END,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.template_words, r.template_labels) for r in scan_licenses(docs).collect()}
    nothing = ([], [])
    assert [found[i] for i in range(8)] == [
        ([0], ["mit-license"]), ([2], ["mit-license"]), nothing, nothing, nothing, ([0], ["bsd-2-clause"]), ([0], ["bsd-3-clause"]), nothing,
    ]


def test_phrases_equal_a_comparison_at_every_word(spark):
    choice = random.Random(5)
    parts = ["gnu", "General", "public", "license", "Apache", "cc", "BY", "mit", "é", "licenses", "cc-by"]
    texts = ["".join(choice.choice(parts) + choice.choice([" ", "\n", ", ", "-", "\x7f"]) for _ in range(2_000)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in scan_licenses(docs).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[row.doc_id].lower())
        places = [(i, label) for i in range(len(words)) for phrase, label in PHRASES.items() if words[i : i + len(phrase.split())] == phrase.split()]
        assert (row.n_words, list(zip(row.phrase_words, row.phrase_labels))) == (len(words), places)
