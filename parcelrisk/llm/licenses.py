"""License scans: template texts with optional and replaceable regions, compiled to automata.

A template is the wording of a notice or of a whole license. ``[...]`` marks words that may be
missing, ``{m,n}`` a place where any m to n words may stand, and ``a|b`` two spellings of a word.
All other words must follow one another as written, so a license with altered terms does not
match; case, punctuation and line breaks between words do not count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
BSD_CONDITIONS = """
    redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
    [1] [a] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
    [2] [b] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer
    in the documentation and or other materials provided with the distribution"""
BSD_DISCLAIMER = """
    this software is provided by {1,12} as|“as is|is” and any express or implied warranties including but not limited to
    the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {1,12} be liable for any
    direct indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute goods or services
    loss of use data or profits or business interruption however caused and on any theory of liability whether in contract strict liability or tort
    including negligence or otherwise arising in any way out of the use of this software even if advised of the possibility of such damage"""
TEMPLATES = {
    "apache-2.0": "licensed under the apache license version 2 0 [the license]",
    "gpl-notice": "licensed under the [terms of the] gnu general public license [as published by the free software foundation] [either] version {1,1} [or any later version]",
    "cc-by-nc": "licensed under [a] [the] cc by nc {1,2}",
    "mit-notice": "released under the [terms of the] mit license",
    "mit-license": """
        permission is hereby granted free of charge to any person obtaining a copy of {1,6} and associated documentation files [the software]
        to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute
        sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions
        the above copyright notice and this permission notice [including the next paragraph] shall be included in all copies or substantial portions of the software
        the software is provided as|“as is|is” without warranty of any kind express or implied including but not limited to the warranties of merchantability
        fitness for a particular purpose and noninfringement|non-infringement in no event shall {1,12} be liable for any claim damages or other liability
        whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software""",
    "bsd-2-clause": f"{BSD_CONDITIONS} {BSD_DISCLAIMER}",
    "bsd-3-clause": f"""{BSD_CONDITIONS}
        [3] [c] neither the name of {{1,15}} nor the names of {{1,6}} may be used to endorse or promote products derived from this software
        without specific prior written permission {BSD_DISCLAIMER}""",
}
BETWEEN = rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
WORD = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
IS_WORD = np.array([re.match(WORD, bytes([b])) is not None for b in range(256)])


def compile_template(template: str) -> re.Pattern[bytes]:
    """An automaton that finds the template in UTF-8 text whose A-Z are in lower case; its first word has one spelling."""
    first, *rest = re.findall(r"\[[^]]*\]|\{\d+,\d+\}|[^\s\[\]{}]+", template)
    word = re.escape(first.encode())
    # The check of what stands before comes after the first word, so that a search can jump to that word.
    pattern = word + rb"(?<!" + WORD + word + rb")"
    for region in rest:
        if region[0] == "{":
            pattern += rb"(?:" + BETWEEN + rb"+" + WORD + rb"++)" + region.encode()
        else:
            spellings = [b"|".join(re.escape(s.encode()) for s in w.split("|")) for w in region.strip("[]").split()]
            wording = b"".join(BETWEEN + rb"+(?:" + s + rb")" for s in spellings)
            pattern += rb"(?:" + wording + rb"(?!" + WORD + rb"))?" if region[0] == "[" else wording
    return re.compile(pattern + rb"(?!" + WORD + rb")")


def scan_licenses(documents: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """Find license phrases and notices in every whole text.

    Returns ``doc_id``, ``n_words``, ``phrase_words`` and ``phrase_labels`` (the first word of each
    place of a phrase, from 0, and its label), ``template_words`` and ``template_labels`` likewise.
    A null or empty text has no words and no places. Every row gives one row; other columns are ignored.
    """
    searches = [[(compile_template(p), label) for p, label in phrases.items()], [(compile_template(t), label) for label, t in templates.items()]]

    def scan(text: str | None) -> tuple:
        data = (text or "").encode().lower()
        inside = IS_WORD[np.frombuffer(data, dtype=np.uint8)]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        words = np.flatnonzero(starts)
        row = [len(words)]
        for patterns in searches:
            places = sorted((int(np.searchsorted(words, m.start())), label) for p, label in patterns for m in p.finditer(data))
            row += [[word for word, _ in places], [label for _, label in places]]
        return tuple(row)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longs, strings = pa.list_(pa.int64()), pa.list_(pa.string())
        for batch in rows:
            found = [scan(t.as_py()) for t in batch.column("text")]
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.int64(), longs, strings, longs, strings))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "phrase_words", "phrase_labels", "template_words", "template_labels"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {kind}, n_words long, phrase_words array<long>, phrase_labels array<string>, template_words array<long>, template_labels array<string>"
    return documents.select("doc_id", "text").mapInArrow(batches, result)
