"""Per-vlog usage totals: every word-usage and sentiment count in one aggregate.

The stop list, marker words and both sentiment lexicons are folded into one
small table with a row per known word and a weight per count: whether it is a
stop word or a marker, and how many lexicon *hits* one token of it makes in
each emotion category and polarity. With ``e`` emotion rows and ``p`` polarity
rows, pairing every emotion row with every polarity row (the merged lexicon)
gives ``max(1, e) * max(1, p)`` hits per token, of which ``count_c * max(1, p)``
carry emotion ``c`` and ``count_pos * max(1, e)`` are positive. Stop words make
no hits.

Joining tokens to that table (stored once, so that Spark joins by its real size) and summing the
weights per vlog gives all counts at once. The aggregate's map-side partial
step collapses each task's tokens to one row per vlog before the shuffle, so a
vlog holding a large share of all tokens costs one small row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from traitlens.session import stored
from traitlens.sources.lexicons import EMOTIONS

# Per-vlog totals produced by usage_totals, besides vlog_id.
TOTAL_COLUMNS = [
    "n_tokens",
    "n_stop",
    "sum_i",
    "sum_you",
    "n_content",
    "n_hits",
    "num_pos",
    "num_neg",
    *[f"hits_{e}" for e in EMOTIONS],
]


def word_weights(
    stop_words: DataFrame,
    emotion: DataFrame,
    polarity: DataFrame,
    markers: tuple[str, str] = ("i", "you"),
) -> DataFrame:
    """One row per word known to any list: stop flag, marker flags and hit weights."""
    first, second = markers
    emo_counts = ",\n    ".join(
        f"count_if(sentiment = '{e}') AS c_{e}" for e in EMOTIONS
    )
    emo_hits = ",\n  ".join(
        f"CASE WHEN s.word IS NULL THEN coalesce(e.c_{e}, 0) * greatest(coalesce(p.n_pol, 0), 1) ELSE 0 END AS w_{e}"
        for e in EMOTIONS
    )
    sql = f"""
WITH s AS (SELECT DISTINCT word FROM {{stop}}),
e AS (
  SELECT word, count(*) AS n_emo,
    {emo_counts}
  FROM {{emotion}} GROUP BY word
),
p AS (
  SELECT word, count(*) AS n_pol, count_if(sentiment = 'positive') AS n_pos,
         count_if(sentiment = 'negative') AS n_neg
  FROM {{polarity}} GROUP BY word
),
words AS (
  SELECT word FROM s UNION SELECT word FROM e UNION SELECT word FROM p
  UNION SELECT '{first}' UNION SELECT '{second}'
)
SELECT w.word,
  CASE WHEN s.word IS NOT NULL THEN 1 ELSE 0 END AS w_stop,
  CASE WHEN w.word = '{first}' THEN 1 ELSE 0 END AS w_first,
  CASE WHEN w.word = '{second}' THEN 1 ELSE 0 END AS w_second,
  CASE WHEN s.word IS NULL THEN 1 ELSE 0 END AS w_content,
  CASE WHEN s.word IS NULL AND (e.word IS NOT NULL OR p.word IS NOT NULL)
       THEN greatest(coalesce(e.n_emo, 0), 1) * greatest(coalesce(p.n_pol, 0), 1) ELSE 0 END AS w_hits,
  CASE WHEN s.word IS NULL THEN coalesce(p.n_pos, 0) * greatest(coalesce(e.n_emo, 0), 1) ELSE 0 END AS w_pos,
  CASE WHEN s.word IS NULL THEN coalesce(p.n_neg, 0) * greatest(coalesce(e.n_emo, 0), 1) ELSE 0 END AS w_neg,
  {emo_hits}
FROM words w LEFT JOIN s ON w.word = s.word LEFT JOIN e ON w.word = e.word LEFT JOIN p ON w.word = p.word
"""
    spark = stop_words.sparkSession
    return spark.sql(sql, stop=stop_words, emotion=emotion, polarity=polarity)


def usage_totals(tokens: DataFrame, weights: DataFrame) -> DataFrame:
    """``vlog_id`` plus :data:`TOTAL_COLUMNS` per vlog with at least one token.

    ``tokens`` is one row per token (``vlog_id, word``) or per vlog and word
    with a count ``n``. Words absent from ``weights`` count only as tokens and
    content words.
    """
    n = "n" if "n" in tokens.columns else "1"
    w = stored(weights, "word-weights")
    emo = ",\n  ".join(
        f"CAST(sum({n} * coalesce(w.w_{e}, 0)) AS BIGINT) AS hits_{e}" for e in EMOTIONS
    )
    sql = f"""
SELECT t.vlog_id,
  CAST(sum({n}) AS BIGINT) AS n_tokens,
  CAST(sum({n} * coalesce(w.w_stop, 0)) AS BIGINT) AS n_stop,
  CAST(sum({n} * coalesce(w.w_first, 0)) AS BIGINT) AS sum_i,
  CAST(sum({n} * coalesce(w.w_second, 0)) AS BIGINT) AS sum_you,
  CAST(sum({n} * coalesce(w.w_content, 1)) AS BIGINT) AS n_content,
  CAST(sum({n} * coalesce(w.w_hits, 0)) AS BIGINT) AS n_hits,
  CAST(sum({n} * coalesce(w.w_pos, 0)) AS BIGINT) AS num_pos,
  CAST(sum({n} * coalesce(w.w_neg, 0)) AS BIGINT) AS num_neg,
  {emo}
FROM {{tokens}} t LEFT JOIN {{w}} w ON t.word = w.word
GROUP BY t.vlog_id"""
    return tokens.sparkSession.sql(sql, tokens=tokens, w=w)


_LEXICAL_SELECT = """
  vlog_id, n_tokens, sum_i, try_divide(CAST(sum_i AS DOUBLE), n_tokens) AS prop_i,
  sum_you, try_divide(CAST(sum_you AS DOUBLE), n_tokens) AS prop_you,
  coalesce(try_divide(CAST(sum_i AS DOUBLE), sum_i + sum_you), 0D) AS prop_you_i,
  try_divide(CAST(nullif(n_stop, 0) AS DOUBLE), n_tokens) AS prop_sw"""

_POLAR = "num_pos + num_neg"


def _emotion_select() -> str:
    return ", ".join(f"try_divide(CAST(hits_{e} AS DOUBLE), n_hits) AS {e}" for e in EMOTIONS)


def _select(totals: DataFrame, select: str, where: str = "") -> DataFrame:
    return totals.sparkSession.sql(f"SELECT {select} FROM {{totals}} {where}", totals=totals)


def lexical_features(totals: DataFrame) -> DataFrame:
    """``vlog_id, n_tokens, sum_i, prop_i, sum_you, prop_you, prop_you_i, prop_sw``."""
    return _select(totals, _LEXICAL_SELECT)


def marker_word_usage(totals: DataFrame) -> DataFrame:
    """``vlog_id, sum_i, prop_i, sum_you, prop_you``; absent markers give 0."""
    return _select(
        totals,
        "vlog_id, sum_i, try_divide(CAST(sum_i AS DOUBLE), n_tokens) AS prop_i, "
        "sum_you, try_divide(CAST(sum_you AS DOUBLE), n_tokens) AS prop_you",
    )


def marker_word_ratio(totals: DataFrame) -> DataFrame:
    """``vlog_id, prop_you_i`` = i / (i + you), 0 when neither occurs."""
    return _select(
        totals,
        "vlog_id, coalesce(try_divide(CAST(sum_i AS DOUBLE), sum_i + sum_you), 0D) AS prop_you_i",
    )


def stop_word_share(totals: DataFrame) -> DataFrame:
    """``vlog_id, prop_sw``: stop-word tokens over all tokens, null when there are none."""
    return _select(
        totals, "vlog_id, try_divide(CAST(nullif(n_stop, 0) AS DOUBLE), n_tokens) AS prop_sw"
    )


def polarity_shares(totals: DataFrame) -> DataFrame:
    """``vlog_id, prop_positive, prop_negative`` for vlogs with a polar hit."""
    return _select(
        totals,
        f"vlog_id, try_divide(CAST(num_pos AS DOUBLE), {_POLAR}) AS prop_positive, "
        f"try_divide(CAST(num_neg AS DOUBLE), {_POLAR}) AS prop_negative",
        f"WHERE {_POLAR} > 0",
    )


def polarity_counts(totals: DataFrame) -> DataFrame:
    """``vlog_id, num_pos, num_neg, nPos_to_nPsNg, prop_positive, prop_negative`` (polar vlogs)."""
    return _select(
        totals,
        f"vlog_id, num_pos, num_neg, "
        f"try_divide(CAST(num_pos AS DOUBLE), {_POLAR}) AS nPos_to_nPsNg, "
        f"try_divide(CAST(num_pos AS DOUBLE), {_POLAR}) AS prop_positive, "
        f"try_divide(CAST(num_neg AS DOUBLE), {_POLAR}) AS prop_negative",
        f"WHERE {_POLAR} > 0",
    )


def emotion_shares(totals: DataFrame) -> DataFrame:
    """``vlog_id`` and each emotion's share of all hits (polarity-only hits included), hit vlogs only."""
    return _select(totals, f"vlog_id, {_emotion_select()}", "WHERE n_hits > 0")


def sentiment_features(totals: DataFrame) -> DataFrame:
    """Emotion shares and polarity columns per vlog with a hit; polarity null without a polar hit."""
    return _select(
        totals,
        f"vlog_id, {_emotion_select()}, "
        f"CASE WHEN {_POLAR} > 0 THEN num_pos END AS num_pos, "
        f"CASE WHEN {_POLAR} > 0 THEN num_neg END AS num_neg, "
        f"try_divide(CAST(num_pos AS DOUBLE), {_POLAR}) AS nPos_to_nPsNg, "
        f"try_divide(CAST(num_pos AS DOUBLE), {_POLAR}) AS prop_positive, "
        f"try_divide(CAST(num_neg AS DOUBLE), {_POLAR}) AS prop_negative",
        "WHERE n_hits > 0",
    )


def feature_columns(totals: DataFrame) -> DataFrame:
    """Word-usage and sentiment feature columns in one projection of the totals.

    One row per vlog with tokens; sentiment columns are null when the vlog has
    no hit (emotions) or no polar hit (polarity). Producing both sets in one
    projection keeps a single aggregate in the plan.
    """
    return _select(
        totals,
        f"""vlog_id, sum_i, try_divide(CAST(sum_i AS DOUBLE), n_tokens) AS prop_i,
  sum_you, try_divide(CAST(sum_you AS DOUBLE), n_tokens) AS prop_you,
  coalesce(try_divide(CAST(sum_i AS DOUBLE), sum_i + sum_you), 0D) AS prop_you_i,
  try_divide(CAST(nullif(n_stop, 0) AS DOUBLE), n_tokens) AS prop_sw,
  {_emotion_select()},
  CASE WHEN {_POLAR} > 0 THEN num_pos END AS num_pos,
  CASE WHEN {_POLAR} > 0 THEN num_neg END AS num_neg,
  try_divide(CAST(num_pos AS DOUBLE), {_POLAR}) AS nPos_to_nPsNg,
  try_divide(CAST(num_pos AS DOUBLE), {_POLAR}) AS prop_positive,
  try_divide(CAST(num_neg AS DOUBLE), {_POLAR}) AS prop_negative""",
    )
