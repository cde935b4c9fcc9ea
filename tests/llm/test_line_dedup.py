"""Deleted lines against a search for the same run, of any length, at every earlier place."""

from __future__ import annotations

from parcelrisk.llm.line_dedup import drop_repeated_lines

# Made-up lines; with a minimum of 10 characters "short" is no stretch alone.
DOCS = [
    (1, "first line of text\nshort\nanother"),
    (2, "intro\nfirst line of text\nshort\nother"),
    (3, "short\nother\nshort"),
    (4, "\n\nfirst line of text  \n\nshort\nanother\n"),
    (5, "same same same\nsame same same\nsame same same"),
    (6, ""),
    (7, None),
    (8, "x" * 50_000 + "\nnew"),
    (9, "x" * 50_000),
    (2, "intro\nfirst line of text\nshort\nother"),
    (10, "a long paragraph\nend\n\nof it\n"),
    (11, "a long paragraph\nend\n\nof it\n"),
    (12, "new\na long paragraph\nend\nof\nit"),
]


def _expected(min_chars):
    seen, kept = set(), {}
    for doc, text in sorted(set(DOCS)):
        if text is None:
            kept[doc] = None
            continue
        lines, gone = text.split("\n"), set()
        filled = [(k, line.rstrip()) for k, line in enumerate(lines) if line.strip()]
        for i in range(len(filled)):
            runs = [filled[i:j] for j in range(i + 1, len(filled) + 1)]
            for run in runs:
                wording = tuple(line for _, line in run)
                if sum(map(len, wording)) >= min_chars:
                    gone.update(range(run[0][0], run[-1][0] + 1) if wording in seen else [])
                    seen.add(wording)
        kept[doc] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    return kept


def test_later_runs_go_whole(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in DOCS], "doc_id long, text string, pos int")
    rows = drop_repeated_lines(docs, min_chars=10).collect()
    expected = _expected(10)
    assert expected[5] == "same same same" and expected[9] == ""
    assert not expected[11].strip() and expected[12] == "new\nof\nit"
    assert sorted((r.doc_id, r.text or "") for r in rows) == sorted((i, expected[i] or "") for i, _ in DOCS)
    assert [r.text for r in rows if r.doc_id == 7] == [None]


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
