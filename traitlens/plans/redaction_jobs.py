"""Check that redacted texts hold no personal data any more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitlens.operators.known_values import count_unlisted, find_values, written_together
from traitlens.session import stored, work_dir
from traitlens.sources.tables import Tables


def write_redaction_audit(tables: Tables, out: str) -> tuple[DataFrame, DataFrame]:
    """Write what is left to ``<out>/left`` and a summary per kind to ``<out>/summary``.

    ``left`` has ``vlog_id, kind, found, n, own``; ``own`` says that the value is listed for
    the text's own vlog. ``summary`` has ``kind, n_values, n_texts, n_left``, zeros included.
    Every listed value is sought in every text.
    """
    spark, texts = tables.spark, tables.redacted_texts
    details = tables.personal_details.select(
        "vlog_id", "kind", written_together(F.col("value")).alias("found")
    )
    listed = stored(details.filter("found <> ''").distinct(), "listed-details")
    values = listed.select("kind", "found").distinct()
    known = (
        find_values(texts, values.select("found").distinct())
        .join(values, "found")
        .join(listed.withColumn("own", F.lit(True)), ["vlog_id", "kind", "found"], "left")
        .select("vlog_id", "kind", "found", "n", F.coalesce("own", F.lit(False)).alias("own"))
    )
    unlisted = count_unlisted(texts).selectExpr("vlog_id", "kind", "'' AS found", "n", "false AS own")
    # Repeated rows are whole copies, so each adds the same count; no text is shuffled to find them.
    copies = texts.groupBy("vlog_id").agg(F.count(F.lit(1)).alias("copies"))
    left = (
        known.unionByName(unlisted)
        .groupBy("vlog_id", "kind", "found", "own")
        .agg(F.sum("n").alias("n"))
        .join(copies, "vlog_id")
        .selectExpr("vlog_id", "kind", "found", "n div copies AS n", "own")
    )
    left.write.mode("overwrite").parquet(f"{out}/left")
    left = spark.read.parquet(f"{out}/left")

    kinds = tables.personal_details.select("kind").union(
        spark.createDataFrame([("any_email",), ("any_phone",)], "kind string")
    )
    summary = (
        kinds.distinct()
        .join(values.groupBy("kind").agg(F.count("found").alias("n_values")), "kind", "left")
        .join(left.groupBy("kind").agg(F.sum("n").alias("n_left")), "kind", "left")
        .withColumn("n_texts", F.lit(texts.select("vlog_id").distinct().count()))
        .select("kind", "n_values", "n_texts", "n_left")
        .fillna(0)
    )
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    return left, spark.read.parquet(f"{out}/summary")


def redacted_corpus_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """``vlog_id, kind, found, n, own``: personal data left in redacted texts."""
    return write_redaction_audit(Tables(spark, source_dir), work_dir(spark, "redaction-audit"))[0]
