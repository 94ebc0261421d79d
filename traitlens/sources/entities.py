"""The entity table: every listed vlog with recoded gender, scores and measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.sources.tables import MEASUREMENTS, TRAITS

# Raw gender value recoded to 0; any other non-null value becomes 1.
GENDER_ZERO_VALUE = "Male"


def listed_vlogs(vlog_gender: DataFrame) -> DataFrame:
    """Distinct vlog ids of the entity list (rows equal in ``vlog_id`` are copies)."""
    return vlog_gender.select("vlog_id").distinct()


def vlog_entities(
    vlog_gender: DataFrame, impression_scores: DataFrame, av_features: DataFrame
) -> DataFrame:
    """One row per listed vlog: ``vlog_id, gender, <traits>, <measurements>``.

    Scores and measurements are attached by left joins on ``vlog_id``; rows of
    vlogs that are not listed drop out, missing rows give nulls, NaN
    measurements become null. Rows equal in ``vlog_id`` are whole copies, so any
    of them stands for its vlog. Grouping by ``vlog_id`` also tells Spark that a
    join adds no rows: it leaves out tables of which no column is used.
    """

    def any_of(columns: list[str]) -> str:
        return ", ".join(f"any_value(`{c}`) AS `{c}`" for c in columns)

    traits = ", ".join(f"s.`{t}`" for t in TRAITS)
    measures = ", ".join(
        f"CASE WHEN isnan(a.`{m}`) THEN NULL ELSE a.`{m}` END AS `{m}`" for m in MEASUREMENTS
    )
    # Numbers are aggregated by hashing; strings would have to be sorted.
    recoded = (
        f"CAST(CASE WHEN gender IS NULL THEN NULL WHEN gender = '{GENDER_ZERO_VALUE}' "
        "THEN 0 ELSE 1 END AS INT)"
    )
    sql = f"""
SELECT g.vlog_id, g.gender,
  {traits}, {measures}
FROM (SELECT vlog_id, any_value({recoded}) AS gender FROM {{g}} GROUP BY vlog_id) g
LEFT JOIN (SELECT vlog_id, {any_of(TRAITS)} FROM {{s}} GROUP BY vlog_id) s ON g.vlog_id = s.vlog_id
LEFT JOIN (SELECT vlog_id, {any_of(MEASUREMENTS)} FROM {{a}} GROUP BY vlog_id) a
  ON g.vlog_id = a.vlog_id"""
    spark = vlog_gender.sparkSession
    return spark.sql(sql, g=vlog_gender, s=impression_scores, a=av_features)


def split_by_label(entities: DataFrame, label: str = "Extr") -> DataFrame:
    """``vlog_id, role``: 'train' when ``label`` is present, else 'score'. Not random."""
    role = F.when(F.col(label).isNotNull(), "train").otherwise("score")
    return entities.select("vlog_id", role.alias("role"))
