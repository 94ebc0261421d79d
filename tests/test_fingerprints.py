"""Text fingerprints agree with assembling texts, on lines built for the test."""

from __future__ import annotations

from traitlens.sources import transcripts as tr

# Made-up lines: A and B hold the same text with different line numbering,
# C holds the same lines in another order, D and E are blank files, F differs by one character.
LINES = [
    ("A", 1, "hello there"), ("A", 2, "second line"), ("A", 3, ""),
    ("B", 10, "hello there"), ("B", 5000, "second line"), ("B", 9000, ""),
    ("C", 1, "second line"), ("C", 2, "hello there"), ("C", 3, ""),
    ("D", 1, ""),
    ("E", 7, ""),
    ("F", 1, "hello there"), ("F", 2, "second linE"), ("F", 3, ""),
]


def test_fingerprints_group_exactly_like_texts(spark):
    lines = spark.createDataFrame(LINES, "vlog_id string, line_no int, line string")
    prints = {
        r["vlog_id"]: (r["n_lines"], r["n_chars"], r["fp1"], r["fp2"])
        for r in tr.text_fingerprints(lines, ["vlog_id"]).collect()
    }
    texts = {r["vlog_id"]: r["text"] for r in tr.assemble_texts(lines, ["vlog_id"]).collect()}
    for a in texts:
        for b in texts:
            assert (prints[a] == prints[b]) == (texts[a] == texts[b]), (a, b)
        assert prints[a][1] == len(texts[a])


def test_running_offset_small_chunks(spark):
    rows = [("k", n, 1) for n in range(0, 50, 3)] + [("j", 5, 2)]
    df = spark.createDataFrame(rows, "key string, ord int, w int")
    got = sorted((r["key"], r["ord"], r["offset"]) for r in tr.running_offset(df, ["key"], "ord", "w", chunk=4).collect())
    expected = sorted([("k", n, i) for i, n in enumerate(range(0, 50, 3))] + [("j", 5, 0)])
    assert got == expected
