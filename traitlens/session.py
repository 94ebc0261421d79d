"""Session defaults and the shared work folder used for written tables.

Jobs that write intermediate tables (corpus, feature table, coefficients) or
cut lineage put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage on a cluster; only a
local-mode session without the setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings applied by build_session unless the caller overrides them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "traitlens",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a SparkSession with adaptive execution and UTC time.

    ``master`` is only needed outside spark-submit (for example ``local[8]``).
    ``shuffle_partitions`` should be sized so one shuffle partition holds about
    128-256 MB of the largest shuffle at the target data size.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a private one only in local mode.

    On a cluster the folder must come from ``spark.checkpoint.dir`` (shared
    storage); a machine-local temporary folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(HDFS, S3, ABFS, ...) before running traitlens jobs on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="traitlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's written tables, under the checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/traitlens/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under a fresh work folder and return it read back.

    Used for small intermediate tables that several steps read: the write cuts
    the lineage (a lost executor never recomputes the inputs), and unlike a
    cached DataFrame it leaves nothing behind in executor memory.
    """
    path = work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
