"""Estimates of the audiovisual measurements that vlogs lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitlens.operators.missing import estimate_missing
from traitlens.plans.corpus import entities
from traitlens.session import stored, work_dir
from traitlens.sources.tables import MEASUREMENTS, Tables

# One known value in so many is hidden to measure the error.
HIDDEN = 10


def hidden_value_errors(listed: DataFrame) -> DataFrame:
    """``measurement, n_hidden, rmse_estimated, rmse_zero`` over known values that were hidden.

    A hash of vlog and measurement chooses what is hidden. The estimates come from what is
    left. ``rmse_zero`` is the error of putting 0 instead, as the trait models do.
    """
    kept = [
        F.when(F.crc32(F.concat_ws(":", F.lit(m), "vlog_id")) % HIDDEN != 0, F.col(m)).alias(m)
        for m in MEASUREMENTS
    ]
    partly = stored(listed.select("vlog_id", "gender", *kept), "partly-hidden")
    estimates = estimate_missing(partly, "vlog_id", MEASUREMENTS, ["gender"]).filter("estimated")
    known = listed.unpivot("vlog_id", MEASUREMENTS, "measurement", "known").filter("known is not null")

    def error(estimate: str) -> str:
        return f"sqrt(avg(power(known - {estimate}, 2)))"

    return (
        estimates.join(known, ["vlog_id", "measurement"])
        .groupBy("measurement")
        .agg(
            F.count("known").alias("n_hidden"),
            F.expr(error("value")).alias("rmse_estimated"),
            F.expr(error("0")).alias("rmse_zero"),
        )
    )


def write_measurement_estimates(tables: Tables, out: str) -> tuple[DataFrame, DataFrame]:
    """Write all measurements to ``<out>/measurements`` and their errors to ``<out>/errors``."""
    listed = stored(entities(tables).select("vlog_id", "gender", *MEASUREMENTS), "measured")
    estimates = estimate_missing(listed, "vlog_id", MEASUREMENTS, ["gender"])
    estimates.write.mode("overwrite").parquet(f"{out}/measurements")
    hidden_value_errors(listed).write.mode("overwrite").parquet(f"{out}/errors")
    read = tables.spark.read
    return read.parquet(f"{out}/measurements"), read.parquet(f"{out}/errors")


def estimate_missing_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listed vlog's measurements, missing ones estimated from its gender and the others."""
    out = work_dir(spark, "measurement-estimates")
    return write_measurement_estimates(Tables(spark, source_dir), out)[0]
