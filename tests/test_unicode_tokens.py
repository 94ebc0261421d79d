"""Unicode word-boundary tokenisation on lines built for the test, including odd ones."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from traitlens.functions import text
from traitlens.functions.text import unicode_word_tokens
from traitlens.sources import transcripts as tr

# Lines made up for the test.
LINES = [
    ("V1", 1, "I'm here. It's 3.5 e-mail"),
    ("V1", 2, "Don’t stop, café 1,000 people!"),
    ("V1", 4, "hello😀world #vlog @channel kind_of"),
    ("V2", 7, "U.S.A. test's 'quoted'"),
    ("V2", 8, ""),
    ("V2", 9, "    ... "),
    ("V3", 1, "ÉCOLE Straße"),
    ("V4", 1, "__ _x_ a1.5b 3,a 1'000 a:b a..b"),
    ("V4", 2, "cafe\u0301s \u0301e\u200d\u0301.\u0301e ˅ x˅y ½"),
    ("V5", 1, "テレビ_1 漢字かな กข ש״ס ג' \u200ba\u200bb"),
]

EXPECTED = {
    "V1": ["i'm", "here", "it's", "3.5", "e", "mail", "don’t", "stop", "café", "1,000", "people",
           "hello", "world", "vlog", "channel", "kind_of"],
    "V2": ["u.s.a", "test's", "quoted"],
    "V3": ["école", "straße"],
    "V4": ["_x_", "a1.5b", "3", "a", "1'000", "a:b", "a", "b",
           "cafe\u0301s", "e\u200d\u0301.\u0301e", "x˅y", "½"],
    "V5": ["テレビ_1", "漢", "字", "か", "な", "ก", "ข", "ש״ס", "ג'", "a", "b"],
}


def test_unicode_word_tokens_with_positions(spark):
    lines = spark.createDataFrame(LINES, "vlog_id string, line_no int, line string")
    rows = tr.positioned_tokens(lines, chunk_lines=2, tokenizer=unicode_word_tokens).collect()
    got: dict[str, list[tuple[int, str]]] = {}
    for r in rows:
        got.setdefault(r["vlog_id"], []).append((r["pos"], r["word"]))
    for vlog, words in EXPECTED.items():
        assert sorted(got[vlog]) == list(enumerate(words, start=1))


def test_very_long_words(spark):
    texts = [("a1" * 200_000,), ("a.b1_" * 100_000,), ("a," * 100_000,), (None,)]
    table = spark.createDataFrame(texts, "text string")
    sizes = [r.n for r in table.select(F.size(unicode_word_tokens(F.col("text"))).alias("n")).collect()]
    assert sizes[:3] == [1, 1, 100_000] and sizes[3] in (None, -1)


def test_common_lines_take_the_fast_pattern_and_keep_their_words(spark):
    # Made-up mixes of letters, digits and signs.
    choose = random.Random(5)
    signs = "aAéßÿöz1234__..''‘’::,,;;“ –…Ç"
    texts = [("".join(choose.choice(signs) for _ in range(choose.randint(0, 25))),) for _ in range(3000)]
    lines = spark.createDataFrame(texts, "line string")
    every = F.regexp_extract_all(F.lower("line"), F.lit(text.UNICODE_WORD_PATTERN), 0)
    assert lines.filter(F.lower("line").rlike(text.COMMON_TEXT)).count() == 3000
    assert lines.filter(unicode_word_tokens(F.col("line")) != every).count() == 0


def test_positions_need_no_extra_tokenising(spark):
    lines = spark.createDataFrame(LINES, "vlog_id string, line_no int, line string")
    plan = tr.positioned_tokens(lines)._jdf.queryExecution().optimizedPlan().toString()
    # Once for the words and once for the sums of the lines before.
    assert plan.count("regexp_extract_all(") == 2
