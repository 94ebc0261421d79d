"""Five hand-made transcripts with exactly known word-usage and sentiment features.

All text, vlog ids and lexicon entries below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from traitlens.operators import models
from traitlens.operators.moments import masked_moments
from traitlens.plans import entity_jobs
from traitlens.functions.distributions import f_upper_tail

T0 = dt.datetime(2026, 1, 1, 10, 0, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2026, 1, 2, 10, 0, tzinfo=dt.timezone.utc)

LINES = [
    ("transcripts/V1.txt", 1, "I love you and I love cake", T1),
    ("transcripts/V1.txt", 1, "I love you and I love cake", T1),  # repeated row
    ("transcripts/old/V1.txt", 1, "hate hate hate", T0),  # older delivery, ignored
    ("transcripts/V1.txt~", 1, "backup text love", T1),  # editor backup, not a transcript
    ("transcripts/V2.txt", 3, "You hate the rain\r", T0),  # CR line end, numbering starts at 3
    ("transcripts/V2.txt", 5, "you know", T0),
    ("transcripts/V3.txt", 1, "Table chair", T0),
    ("transcripts/V4.txt", 1, "the sleek storm and hate and love", T0),
    ("transcripts/V5.txt", 1, "the storm", T0),
    ("transcripts/V9.txt", 1, "love love", T0),  # vlog missing from the entity list
]
VLOGS = ["V1", "V2", "V3", "V4", "V5", "V6"]  # V6 has no transcript
STOP = [("i", "SMART"), ("i", "snowball"), ("you", "SMART"), ("you", "onix"), ("and", "SMART"),
        ("the", "SMART"), ("the", "snowball"), ("the", "onix")]
EMOTION = [("love", "joy"), ("love", "positive"), ("hate", "anger"), ("hate", "disgust"),
           ("hate", "negative"), ("storm", "fear")]
POLARITY = [("love", "positive"), ("sleek", "positive"), ("hate", "negative")]


@pytest.fixture(scope="module")
def fixture_dir() -> str:
    d = tempfile.mkdtemp(prefix="traitlens-golden-")
    ts = pa.timestamp("us", tz="UTC")

    def write(name, cols, types):
        arrays = [pa.array(list(c), type=t) for c, t in zip(cols, types)]
        pq.write_table(pa.Table.from_arrays(arrays, names=[n for n, _ in types_names[name]]), f"{d}/{name}.parquet")

    types_names = {
        "transcript_lines": [("file_path", pa.string()), ("line_no", pa.int32()), ("line", pa.string()), ("received_at", ts)],
        "vlog_gender": [("vlog_id", pa.string()), ("gender", pa.string())],
        "impression_scores": [("vlog_id", pa.string())] + [(t, pa.float64()) for t in ["Extr", "Agr", "Cons", "Emot", "Open"]],
        "av_features": [("vlog_id", pa.string())] + [(m, pa.float64()) for m in [
            "time_speaking", "voice_rate", "pitch_mean", "pitch_sd", "energy_mean", "turn_count", "gaze_share", "motion_level"]],
        "stop_words": [("word", pa.string()), ("lexicon", pa.string())],
        "emotion_lexicon": [("word", pa.string()), ("sentiment", pa.string())],
        "polarity_lexicon": [("word", pa.string()), ("sentiment", pa.string())],
        "score_lexicon": [("word", pa.string()), ("value", pa.int32())],
    }

    def table(name, rows):
        names = types_names[name]
        cols = list(zip(*rows)) if rows else [[] for _ in names]
        write(name, cols, [t for _, t in names])

    table("transcript_lines", LINES)
    table("vlog_gender", [(v, "Male" if i % 2 else "Female") for i, v in enumerate(VLOGS)])
    table("impression_scores", [(v, 4.0, 4.0, 4.0, 4.0, 4.0) for v in VLOGS[:3]])
    table("av_features", [(v, 100.0, 2.0, 150.0, 20.0, 0.05, 10.0, 0.5, 0.3) for v in VLOGS])
    table("stop_words", STOP)
    table("emotion_lexicon", EMOTION)
    table("polarity_lexicon", POLARITY)
    table("score_lexicon", [("love", 3), ("hate", -3)])
    return d


def _rows(df, key="vlog_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_feature_table_keeps_nulls(spark, fixture_dir):
    got = _rows(entity_jobs.feature_table(spark, fixture_dir))
    assert set(got) == set(VLOGS)
    assert got["V6"]["prop_i"] is None and got["V6"]["anger"] is None
    assert got["V3"]["anger"] is None and got["V3"]["prop_sw"] is None and got["V3"]["sum_i"] == 0
    assert got["V1"]["gender"] == 1 and got["V2"]["gender"] == 0


def test_textbook_regression(spark):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5])], "x double, y double")
    mom = masked_moments(df, ["x", "y"], {"all": "true"})["all"]
    fit = models.fit_ols(mom, "y", ["x"])
    rows = {r[1]: r for r in fit.coefficient_rows()}
    assert math.isclose(rows["(Intercept)"][2], 2.2, rel_tol=1e-12)
    assert math.isclose(rows["(Intercept)"][3], 0.938083, abs_tol=5e-7)  # value given to six decimals
    assert math.isclose(rows["x"][2], 0.6, rel_tol=1e-12)
    assert math.isclose(rows["x"][3], 0.282843, abs_tol=5e-7)  # value given to six decimals
    s = fit.summary()
    assert math.isclose(s["r2"], 0.6, rel_tol=1e-12)
    assert math.isclose(s["adj_r2"], 0.466667, abs_tol=5e-7)  # value given to six decimals
    assert math.isclose(s["sigma"], 0.894427, abs_tol=5e-7)  # value given to six decimals
    assert math.isclose(s["f_stat"], 4.5, rel_tol=1e-12)
    assert math.isclose(s["f_p_value"], f_upper_tail(4.5, 1, 3))
    assert math.isclose(mom.correlation("x", "y"), 0.774597, abs_tol=5e-7)  # value given to six decimals
    assert math.isclose(fit.intercept + fit.coefficients["x"] * 6, 5.8, rel_tol=1e-12)
