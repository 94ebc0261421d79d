"""Frequent phrases against a full count of all phrases."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from conftest import duck, to_pandas

from traitlens.operators import phrases as phrase_search
from traitlens.operators.phrases import frequent_phrases
from traitlens.plans import model_jobs, reference_sql
from traitlens.session import stored
from traitlens.sources.tables import TRAITS


def all_phrases(texts: dict[str, list[str]], stop: set[str], least: int) -> dict[str, int]:
    """Every phrase with at least ``least`` places, without those that the job leaves out."""
    levels, size = [], 2
    while True:
        counts = Counter(
            tuple(text[at : at + size]) for text in texts.values() for at in range(len(text) - size + 1)
        )
        levels.append({phrase: n for phrase, n in counts.items() if n >= least})
        if not levels[-1]:
            break
        size += 1
    within = {(p, n) for level in levels[1:] for q, n in level.items() for p in (q[:-1], q[1:])}
    return {
        " ".join(p): n for level in levels for p, n in level.items() if (p, n) not in within and set(p) - stop
    }


def test_phrases_equal_a_full_count(spark):
    choose = random.Random(8)
    words = "a b c d stop the".split()
    texts = {f"V{k}": [choose.choice(words) for _ in range(choose.randint(0, 200))] for k in range(30)}
    texts |= {f"W{k}": "x y z x y z once more".split() for k in range(5)} | {"R": ["r"] * 40}
    rows = [(vlog, pos, word) for vlog, text in texts.items() for pos, word in enumerate(text, 1)]
    tokens = spark.createDataFrame(rows, "vlog_id string, pos long, word string")
    stop = spark.createDataFrame([("stop", "a"), ("the", "a"), ("the", "b")], "word string, lexicon string")
    for least in (5, 60, 10_000):
        phrases, uses = frequent_phrases(tokens, stop, least)
        found = {row.phrase: row.uses for row in phrases.collect()}
        assert found == all_phrases(texts, {"stop", "the"}, least)
        totals = Counter()
        for row in uses.collect():
            totals[row.phrase] += row.n
        assert totals == found


def test_places_of_long_phrases_are_not_stored(spark, monkeypatch):
    rows_stored = []

    def counting(df, name):
        table = stored(df, name)
        rows_stored.append(table.count())
        return table

    monkeypatch.setattr(phrase_search, "stored", counting)
    # Small pieces, so that the passage runs over several of them.
    monkeypatch.setattr(phrase_search, "PIECE", 32, raising=False)
    passage = [f"w{k}" for k in range(40)]
    texts = {f"V{k}": [f"own{k}"] * (k % 7) + passage + ["end", f"other{k}"] for k in range(300)}
    rows = [(vlog, pos, word) for vlog, text in texts.items() for pos, word in enumerate(text, 1)]
    tokens = spark.createDataFrame(rows, "vlog_id string, pos long, word string")
    stop = spark.createDataFrame([("w1", "a")], "word string, lexicon string")
    phrases, uses = frequent_phrases(tokens, stop, 300)
    assert [tuple(row) for row in phrases.collect()] == [(" ".join([*passage, "end"]), 300)]
    assert {(row.vlog_id, row.n) for row in uses.collect()} == {(vlog, 1) for vlog in texts}
    assert sum(rows_stored) < len(rows)


def test_telling_phrases_match_numpy(spark, sf001, monkeypatch):
    # Fewer uses than in production, so that this small corpus has phrases of several lengths.
    monkeypatch.setattr(model_jobs, "FREQUENT_USES", 60)
    con = duck(sf001)
    tokens = con.execute(f"SELECT * FROM ({reference_sql.TOKENIZE_TRANSCRIPTS_SQL}) ORDER BY vlog_id, pos").df()
    texts = {vlog: rows.tolist() for vlog, rows in tokens.groupby("vlog_id").word}
    stop = {row[0] for row in con.execute("SELECT word FROM stop_words").fetchall()}
    expected = all_phrases(texts, stop, 60)
    scores = con.execute(f"SELECT DISTINCT vlog_id, {', '.join(TRAITS)} FROM impression_scores").df()
    scores = scores.set_index("vlog_id").reindex(texts)
    got = to_pandas(model_jobs.telling_phrases(spark, sf001))
    assert {(r.phrase, r.target): r.uses for r in got.itertuples()} == {
        (phrase, trait): n for phrase, n in expected.items() for trait in TRAITS
    }
    for row in got.sample(40, random_state=1).itertuples():
        phrase, y = row.phrase.split(), scores[row.target].to_numpy()
        share = np.array(
            [
                sum(text[at : at + len(phrase)] == phrase for at in range(len(text))) / len(text)
                for text in texts.values()
            ]
        )
        known = ~np.isnan(y)
        assert row.n == known.sum()
        assert row.r == pytest.approx(np.corrcoef(share[known], y[known])[0, 1], abs=1e-9)
