"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "answerlens") -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs expect.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones; streaming state lives in RocksDB so that de-duplication state can
    outgrow memory; the UI stays off because batch jobs have no use for it.
    """
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    SparkContext).  Jobs that cut lineage or keep stream progress need it on
    a file system that every executor can reach, so it is an error when it
    is not set.  Only a local session, whose executor shares the driver's disk,
    gets a temporary folder instead.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir() or conf
    if re.match(r"local($|\[)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="answerlens-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder "
        "(for example on HDFS or an object store) before running the jobs")


def has_checkpoint_dir(spark: SparkSession) -> bool:
    return bool(spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None))


def reuse(df: DataFrame) -> DataFrame:
    """Keep an intermediate result that several later passes read.

    With a shared checkpoint folder (a cluster) the rows are written there
    by a reliable checkpoint, which cuts the lineage and survives lost
    executors; the files are removed with the DataFrame when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.  Without
    one, they are persisted to executor memory and disk.
    """
    if has_checkpoint_dir(df.sparkSession):
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the checkpoint root (not created)."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"
