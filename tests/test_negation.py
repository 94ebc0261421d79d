"""Negated words against SQL over whole texts, and on lines that the test builds."""

from __future__ import annotations

from datetime import datetime

import pytest

from traitlens.operators.negation import polarity_in_context
from traitlens.sources.tables import SCHEMAS
from traitlens.sources.transcripts import chunked_current_lines, current_deliveries


@pytest.mark.parametrize("chunk", [1, 2, 3, 4096])
def test_negators_reach_across_lines_and_chunks(spark, chunk):
    # Made-up lines; what each vlog tests stands beside it.
    texts = {
        "A": ["not", "", "a", "good day"],  # across a blank line
        "B": ["not. good"],  # the sentence ended
        "C": ["I don’t", "never", "", "", "say good"],  # turned twice
        "D": ["not a very really good"],  # too far away
        "E": ["isn't", "...", "good", "no bad!", "no", "fine"],  # 'fine' has both polarities
        "F": ["no", "?", "x", "bad", "not bad cannot bad"],  # a stop word negates, too
    }
    lines = [
        (f"t/{vlog}.txt", at, line, datetime(2024, 1, 1))
        for vlog, rows in texts.items()
        for at, line in enumerate(rows)
    ]
    table = spark.createDataFrame(lines, SCHEMAS["transcript_lines"])
    polarity = [("good", "positive"), ("bad", "negative"), ("fine", "positive"), ("fine", "negative"), ("no", "negative")]
    stop = spark.createDataFrame([("no", "x"), ("no", "y"), ("not", "x")], SCHEMAS["stop_words"])
    found = polarity_in_context(
        chunked_current_lines(table, current_deliveries(table), chunk),
        stop,
        spark.createDataFrame(polarity, SCHEMAS["polarity_lexicon"]),
    )
    assert {r.vlog_id: (r.num_pos, r.num_neg, r.n_negated) for r in found.collect()} == {
        "A": (0, 1, 1),
        "B": (1, 0, 0),
        "C": (1, 0, 0),
        "D": (1, 0, 0),
        "E": (3, 1, 2),
        "F": (1, 2, 1),
    }
