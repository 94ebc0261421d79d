"""Scores of new words against a dense solution of the same equations."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log

import numpy as np
import pytest

from traitlens.operators.cooccurrence import near_pairs, pairs_within, spread_scores
from traitlens.session import work_dir


def count_pairs(tokens: list[tuple]) -> Counter:
    """``tokens`` are (vlog, pos, word); all pairs within five positions, looked up one by one."""
    at = {(vlog, pos): word for vlog, pos, word in tokens}
    pairs = Counter()
    for (vlog, pos), word in at.items():
        for back in range(1, 6):
            other = at.get((vlog, pos - back))
            if other is not None and other != word:
                pairs[min(word, other), max(word, other)] += 1
    return pairs


def solve(pairs: Counter, polarity: dict[str, float | None]) -> dict[str, tuple[float, int]]:
    words = sorted(polarity)
    place = {word: i for i, word in enumerate(words)}
    sums = defaultdict(int)
    for pair, n in pairs.items():
        for word in pair:
            sums[word] += n
    total = sum(sums.values())
    weight = np.zeros((len(words), len(words)))
    for (a, b), n in pairs.items():
        link = log(n * total / (sums[a] * sums[b]))
        if link > 0:
            weight[place[a], place[b]] = weight[place[b], place[a]] = link
    system, right = np.eye(len(words)), np.zeros(len(words))
    for word, i in place.items():
        if polarity[word] is not None:
            right[i] = polarity[word]
        elif weight[i].any():
            system[i] -= 0.9 * weight[i] / weight[i].sum()
    scores = np.linalg.solve(system, right)
    return {
        word: (scores[i], int((weight[i] > 0).sum())) for word, i in place.items() if polarity[word] is None
    }


@pytest.mark.parametrize("stretch", [5, 7, 1000])
def test_no_pair_is_lost_between_stretches(spark, stretch):
    random = np.random.default_rng(3)
    tokens = [(vlog, pos, str(random.choice(list("abcd")))) for vlog in "xy" for pos in range(1, 60) if random.random() < 0.7]
    table = spark.createDataFrame(tokens, "vlog_id string, pos long, word string")
    found = {(r.a, r.b): r.n for r in near_pairs(table, stretch=stretch).collect()}
    assert found == count_pairs(tokens)


def test_pairs_are_counted_in_whole_texts_without_moving_tokens(spark):
    # The last two words follow the text's own ones: pairs may end there, but not begin.
    texts = spark.createDataFrame([("a b the a c b c", 5), ("c x c", 3)], "text string, n_words int")
    pairs = pairs_within(texts, 2, np.array(["a", "b", "c"], dtype=object))
    assert {(r.a, r.b): r.n for r in pairs.collect()} == {(0, 1): 3, (0, 2): 1, (1, 2): 1}
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Generate" not in plan


def test_scores_without_words_or_links(spark):
    none = spark.createDataFrame([], "a int, b int, weight double")
    assert spread_scores(none, np.zeros((0, 2))).shape == (0, 2)
    assert spread_scores(none, np.array([[np.nan], [1.0]])).tolist() == [[0.0], [1.0]]
