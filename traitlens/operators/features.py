"""The modelling table: one row per listed vlog with every feature and trait."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.sources.lexicons import EMOTIONS
from traitlens.sources.tables import MEASUREMENTS, TRAITS

LEXICAL_COLUMNS = ["sum_i", "prop_i", "sum_you", "prop_you", "prop_you_i", "prop_sw"]
POLARITY_COLUMNS = ["num_pos", "num_neg", "nPos_to_nPsNg", "prop_positive", "prop_negative"]

# The 30 model features in their fixed "feature order".
FEATURES = ["gender", *MEASUREMENTS, *LEXICAL_COLUMNS, *EMOTIONS, *POLARITY_COLUMNS]


def feature_table(entities: DataFrame, text_features: DataFrame) -> DataFrame:
    """``vlog_id, gender, <traits>, <measurements>, <lexical>, <emotions>, <polarity>``.

    ``text_features`` holds the lexical and sentiment columns of vlogs with
    tokens. A left join on ``vlog_id`` from the entity table keeps nulls for
    vlogs without a transcript; no null is filled here, so the stored table
    says which vlogs had no text or no lexicon hit.
    """
    cols = [*LEXICAL_COLUMNS, *EMOTIONS, *POLARITY_COLUMNS]
    return entities.join(text_features.select("vlog_id", *cols), "vlog_id", "left").select(
        "vlog_id", "gender", *TRAITS, *FEATURES[1:]
    )


def filled_features(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Feature columns with null (and NaN) replaced by 0, as the models use them."""
    columns = columns or FEATURES
    keep = [f"`{c}`" for c in features.columns if c not in columns]
    filled = [f"coalesce(nanvl(CAST(`{c}` AS DOUBLE), 0D), 0D) AS `{c}`" for c in columns]
    return features.sparkSession.sql(
        f"SELECT {', '.join(keep + filled)} FROM {{features}}", features=features
    )


def training_rows(features: DataFrame, label: str = "Extr") -> DataFrame:
    """Filled feature rows of vlogs whose ``label`` is present."""
    return filled_features(features.filter(F.col(label).isNotNull()))


def feature_profile(features: DataFrame) -> DataFrame:
    """``column, n, n_null, mean, stddev, min, max`` for every column except ``vlog_id``.

    One aggregate pass computes all statistics; ``stack`` turns the wide result
    into one row per column.
    """
    cols = [c for c in features.columns if c != "vlog_id"]
    aggs = []
    stacked = []
    for k, c in enumerate(cols):
        x = f"CAST(`{c}` AS DOUBLE)"
        aggs.append(
            f"count({x}) AS n{k}, count_if({x} IS NULL) AS z{k}, avg({x}) AS m{k}, "
            f"stddev_samp({x}) AS s{k}, min({x}) AS lo{k}, max({x}) AS hi{k}"
        )
        stacked.append(
            f"'{c}', CAST(n{k} AS BIGINT), CAST(z{k} AS BIGINT), m{k}, "
            f"CASE WHEN n{k} >= 2 THEN s{k} END, lo{k}, hi{k}"
        )
    sql = (
        f"SELECT stack({len(cols)}, {', '.join(stacked)}) "
        "AS (column, n, n_null, mean, stddev, min, max) "
        f"FROM (SELECT {', '.join(aggs)} FROM {{features}})"
    )
    return features.sparkSession.sql(sql, features=features)


def group_means(
    df: DataFrame, group: str, columns: list[str], name_col: str = "feature"
) -> DataFrame:
    """``<group>, <name_col>, n, mean`` for every column, groups with a non-null value only."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    sql = f"""
SELECT `{group}`, {name_col}, count(v) AS n, avg(v) AS mean
FROM (SELECT `{group}`, stack({len(columns)}, {pairs}) AS ({name_col}, v) FROM {{df}})
GROUP BY `{group}`, {name_col} HAVING count(v) > 0"""
    return df.sparkSession.sql(sql, df=df)
