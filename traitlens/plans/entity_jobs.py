"""Jobs over the entity list and the assembled feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitlens.operators import features as feat
from traitlens.operators import usage
from traitlens.plans.corpus import TextSource, entities, lexical_features
from traitlens.session import work_dir
from traitlens.sources import entities as ent
from traitlens.sources import transcripts as tr
from traitlens.sources.lexicons import EMOTIONS
from traitlens.sources.tables import MEASUREMENTS, TRAITS, Tables


def load_vlog_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entity table, written keyed by ``vlog_id`` and read back."""
    out = work_dir(spark, "entities")
    entities(Tables(spark, source_dir)).sortWithinPartitions("vlog_id").write.mode(
        "overwrite"
    ).parquet(out)
    return spark.read.parquet(out)


def split_by_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """``vlog_id, role``: 'train' when the extraversion score is present, else 'score'."""
    t = Tables(spark, source_dir)
    return ent.split_by_label(
        ent.vlog_entities(t.vlog_gender, t.impression_scores, t.av_features)
    )


def build_feature_table(tables: Tables, current: DataFrame | None = None) -> DataFrame:
    """The feature table as a lazy DataFrame (one token aggregate feeds every text feature).

    ``current`` optionally passes the pinned current-delivery table of all vlogs.
    """
    src = TextSource.listed(tables, current)
    return feat.feature_table(entities(tables), usage.feature_columns(src.totals()))


def write_feature_table(tables: Tables, path: str, current: DataFrame | None = None) -> DataFrame:
    """Write the feature table (overwriting) sorted by ``vlog_id`` and return it read back."""
    table = build_feature_table(tables, current)
    table.sortWithinPartitions("vlog_id").write.mode("overwrite").parquet(path)
    return tables.spark.read.parquet(path)


def feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """One modelling row per listed vlog, nulls kept; written for reuse by the model jobs."""
    return write_feature_table(Tables(spark, source_dir), work_dir(spark, "features"))


def feature_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, nulls, mean, spread and range of every feature-table column."""
    return feat.feature_profile(build_feature_table(Tables(spark, source_dir)))


def trait_summary_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """``gender, trait, n, mean, stddev`` over the entity table."""
    e = entities(Tables(spark, source_dir))
    long = e.select(
        "gender",
        F.explode(
            F.array(*[F.struct(F.lit(t).alias("trait"), F.col(t).alias("v")) for t in TRAITS])
        ).alias("s"),
    ).select("gender", "s.trait", "s.v")
    return (
        long.groupBy("gender", "trait")
        .agg(F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("sd"))
        .filter(F.col("n") > 0)
        .select(
            "gender",
            "trait",
            "n",
            "mean",
            F.when(F.col("n") >= 2, F.col("sd")).alias("stddev"),
        )
    )


def pronoun_usage_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean pronoun use and stop-word share per recoded gender, over vlogs with tokens."""
    t = Tables(spark, source_dir)
    src = TextSource.listed(t)
    rows = entities(t).select("vlog_id", "gender").join(lexical_features(src), "vlog_id")
    return rows.groupBy("gender").agg(
        F.count(F.lit(1)).alias("n_vlogs"),
        F.avg("prop_i").alias("mean_prop_i"),
        F.avg("prop_you").alias("mean_prop_you"),
        F.avg("prop_you_i").alias("mean_prop_you_i"),
        F.avg("prop_sw").alias("mean_prop_sw"),
    )


def sentiment_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean emotion and polarity shares per recoded gender, nulls not filled."""
    t = Tables(spark, source_dir)
    src = TextSource.listed(t)
    rows = entities(t).select("vlog_id", "gender").join(
        usage.sentiment_features(src.totals()), "vlog_id", "left"
    )
    return feat.group_means(rows, "gender", [*EMOTIONS, "prop_positive", "prop_negative"])


def speech_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words per minute of speech per vlog with tokens."""
    t = Tables(spark, source_dir)
    lex = lexical_features(TextSource.listed(t)).select("vlog_id", "n_tokens")
    av = t.av_features.select(
        "vlog_id", F.when(~F.isnan("time_speaking"), F.col("time_speaking")).alias("time_speaking")
    ).distinct()
    rate = F.when(
        F.col("time_speaking") > 0, F.col("n_tokens") / (F.col("time_speaking") / 60.0)
    )
    return lex.join(av, "vlog_id", "left").select(
        "vlog_id", "n_tokens", "time_speaking", rate.alias("words_per_minute")
    )


def transcript_length_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vlogs and tokens per 100-token bucket of transcript length."""
    lex = lexical_features(TextSource.listed(Tables(spark, source_dir)))
    bucket = (F.floor(F.col("n_tokens") / 100) * 100).cast("long")
    return lex.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_vlogs"), F.sum("n_tokens").cast("long").alias("n_tokens")
    )


def _count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("n"))


def _repeated_rows(df: DataFrame) -> DataFrame:
    """Rows minus distinct rows, as one aggregate over the distinct rows' copy counts."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
    return copies.agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("long").alias("n"))


def entity_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """One count per named data check across the vlog tables, zero counts included.

    Every check is a one-row aggregate; the union runs as a single Spark job.
    """
    t = Tables(spark, source_dir)
    g, s, a = t.vlog_gender, t.impression_scores, t.av_features
    listed_g = g.distinct()
    listed = ent.listed_vlogs(g)
    s_distinct = s.distinct()
    a_distinct = a.distinct()
    corpus_ids = (
        tr.transcript_rows(t.transcript_lines.select("file_path")).select("vlog_id").distinct()
    )
    deliveries = t.transcript_lines.groupBy(*tr.DELIVERY).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("line_no").alias("n_lines")
    )
    any_null = F.lit(False)
    out_of_range = F.lit(False)
    for trait in TRAITS:
        any_null = any_null | F.col(trait).isNull()
        out_of_range = out_of_range | F.coalesce((F.col(trait) < 1) | (F.col(trait) > 7), F.lit(False))
    any_nan = F.lit(False)
    for m in MEASUREMENTS:
        any_nan = any_nan | F.coalesce(F.isnan(m), F.lit(False))
    checks = {
        "gender_repeated_rows": _repeated_rows(g),
        "scores_repeated_rows": _repeated_rows(s),
        "av_repeated_rows": _repeated_rows(a),
        "gender_null": _count_rows(listed_g.filter(F.col("gender").isNull())),
        "gender_not_male_female": _count_rows(
            listed_g.filter(F.col("gender").isNotNull() & ~F.col("gender").isin("Male", "Female"))
        ),
        "scores_unlisted": _count_rows(
            s.select("vlog_id").distinct().join(listed, "vlog_id", "left_anti")
        ),
        "scores_null_value": _count_rows(s_distinct.filter(any_null)),
        "scores_out_of_range": _count_rows(s_distinct.filter(out_of_range)),
        "av_nan": _count_rows(a_distinct.filter(any_nan)),
        "transcripts_unlisted": _count_rows(corpus_ids.join(listed, "vlog_id", "left_anti")),
        "listed_without_transcript": _count_rows(listed.join(corpus_ids, "vlog_id", "left_anti")),
        "repeated_deliveries": _count_rows(deliveries.filter(F.col("n_rows") > F.col("n_lines"))),
    }
    parts = [df.select(F.lit(name).alias("check"), "n") for name, df in checks.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
