"""Session settings and the shared working folder.

All jobs compute calendar fields in UTC, so ``use_utc`` pins the session
time zone.  Jobs that persist intermediate or output files (CSV reports,
saved models, stream checkpoints) put them below the folder the cluster
names in ``spark.checkpoint.dir``, which must be shared storage on a real
cluster; a fresh local folder is chosen only when that setting is unset.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "sluice", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  rocksdb_state: bool = True) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    Streaming state goes to the RocksDB state store by default, which keeps
    large state (the live leaderboard's running counts) on local disk and
    checkpoints it incrementally instead of holding it all in memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.showConsoleProgress", "false")
               # checkpoint files of data no longer referenced are removed by Spark
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Compute calendar fields and parse zone-less times in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for files the jobs write.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set, a local session gets a new local folder, registered as the
    checkpoint folder; on a cluster that is an error, because executors on
    other machines could not see a local folder.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="sluice-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/sluice/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table that several steps use below the shared folder, and read it back."""
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a folder on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none if it does not exist."""
    if not is_directory(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    entries = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return [entry.getPath().getName() for entry in entries]
