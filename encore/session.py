"""Session settings the jobs rely on.

All calendar logic in this library is defined in UTC, so every job pins the
session time zone to UTC before it builds a plan.  Jobs that cut lineage or
write intermediate tables do so under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``); only a local session without that setting gets a
fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for every job in the library.  Adaptive execution
# re-plans joins at run time (broadcast only when a shuffle stage proved
# small), splits skewed join partitions and coalesces small shuffle output.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(master: str | None = "local[*]", app_name: str = "encore",
                  shuffle_partitions: int | None = 8, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the library's recommended settings.

    ``master=None`` leaves the master to ``spark-submit``; ``shuffle_partitions=None``
    keeps the cluster's setting.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = (builder.master(master).config("spark.ui.enabled", "false")
                   .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; calendar parts and text times depend on it."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` when the cluster names one.  A local session
    without the setting (tests, a laptop) gets a fresh folder of its own.  A
    cluster session without it is an error: a machine-local folder would not be
    visible to executors and would not survive their loss.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="encore-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str = "batch"):
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    This cuts lineage like ``checkpoint()`` but stores columnar, compressed
    files instead of serialized rows, and the copy survives the loss of any
    executor.  Returns ``(frame, folder)``; pass the folder to :func:`discard`
    once the copy is no longer needed.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.parquet(folder), folder


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a folder made by :func:`materialize` in this run (never a caller's path)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
