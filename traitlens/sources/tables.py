"""Declared schemas of the project's tables and the readers that use them.

Tables are read with an explicit schema (never inferred), so a changed file
layout fails loudly at read time instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The five personality-impression traits, in the order the models report them.
TRAITS = ["Extr", "Agr", "Cons", "Emot", "Open"]

# Audiovisual measurements, in table order.
MEASUREMENTS = [
    "time_speaking",
    "voice_rate",
    "pitch_mean",
    "pitch_sd",
    "energy_mean",
    "turn_count",
    "gaze_share",
    "motion_level",
]

SCHEMAS: dict[str, T.StructType] = {
    "transcript_lines": T.StructType(
        [
            T.StructField("file_path", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("line", T.StringType()),
            T.StructField("received_at", T.TimestampType()),
        ]
    ),
    "load_batches": T.StructType(
        [
            T.StructField("file_path", T.StringType()),
            T.StructField("received_at", T.TimestampType()),
            T.StructField("first_line", T.IntegerType()),
            T.StructField("last_line", T.IntegerType()),
            T.StructField("batch", T.LongType()),
        ]
    ),
    "vlog_gender": T.StructType(
        [T.StructField("vlog_id", T.StringType()), T.StructField("gender", T.StringType())]
    ),
    "impression_scores": T.StructType(
        [T.StructField("vlog_id", T.StringType())]
        + [T.StructField(t, T.DoubleType()) for t in TRAITS]
    ),
    "av_features": T.StructType(
        [T.StructField("vlog_id", T.StringType())]
        + [T.StructField(m, T.DoubleType()) for m in MEASUREMENTS]
    ),
    "personal_details": T.StructType(
        [
            T.StructField("vlog_id", T.StringType()),
            T.StructField("kind", T.StringType()),
            T.StructField("value", T.StringType()),
        ]
    ),
    "redacted_texts": T.StructType(
        [T.StructField("vlog_id", T.StringType()), T.StructField("text", T.StringType())]
    ),
    "stop_words": T.StructType(
        [T.StructField("word", T.StringType()), T.StructField("lexicon", T.StringType())]
    ),
    "emotion_lexicon": T.StructType(
        [T.StructField("word", T.StringType()), T.StructField("sentiment", T.StringType())]
    ),
    "polarity_lexicon": T.StructType(
        [T.StructField("word", T.StringType()), T.StructField("sentiment", T.StringType())]
    ),
    "score_lexicon": T.StructType(
        [T.StructField("word", T.StringType()), T.StructField("value", T.IntegerType())]
    ),
}


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one project table from ``source_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


class Tables:
    """Lazy accessor for the tables of one source folder.

    ``Tables(spark, "/data/vlogs").transcript_lines`` reads that table with its
    declared schema. Nothing is read until an attribute is used; each table's
    DataFrame is created once per accessor.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._read: dict[str, DataFrame] = {}

    def replaced(self, **tables: DataFrame) -> "Tables":
        """The same tables, but with ``tables`` in place of the stored ones of their names."""
        other = Tables(self.spark, self.source_dir)
        other._read = self._read | tables
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            if name not in self._read:
                self._read[name] = read_table(self.spark, self.source_dir, name)
            return self._read[name]
        raise AttributeError(name)
