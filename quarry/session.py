"""Session helpers: a tuned local session, the UTC pin, and shared scratch folders.

Jobs that write intermediate or output tables, checkpoint iterative plans, or keep streaming
checkpoints need a folder every executor can see. On a cluster that folder is the one named by
``spark.checkpoint.dir`` (set by whoever runs the cluster); quarry reads it from the session and
creates per-job sub-folders under it. Only a ``local[...]`` session without that setting gets a
fresh folder under the machine's temporary directory, because there the machine is the cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_WORK_ROOT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "quarry", master: str | None = None,
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    AQE stays on so shuffle widths coalesce and skewed join partitions are split at run time;
    the UI is off because batch jobs never need a web server.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.forceDeleteTempCheckpointLocation": "true",
        # Remove the reliable checkpoint files of iterative jobs once their state is unused.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Every job reads and reports calendar days and hours in UTC; Spark derives them from the
    session time zone, so the jobs set it rather than depend on the machine's zone.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _work_root(spark: SparkSession) -> str:
    root = spark.conf.get(_WORK_ROOT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; quarry writes "
            "checkpoints and job tables there")
    root = tempfile.mkdtemp(prefix="quarry-")
    spark.conf.set(_WORK_ROOT_KEY, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext`` checkpoints land in the shared work folder and return it."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = _work_root(spark)
    spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return spark.sparkContext.getCheckpointDir()


def _file_system(spark: SparkSession, path: str):
    """The file system that Spark uses for ``path``, and the path as it knows it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder in whatever storage it names, not just on this machine."""
    fs, where = _file_system(spark, path)
    return fs.exists(where) and fs.getFileStatus(where).isDirectory()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path (not yet created) under the shared work folder."""
    root = _work_root(spark)
    fs, folder = _file_system(spark, root)
    fs.mkdirs(folder)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and return the written table.

    Used when a plan is read by several branches of a job: the branches then scan the staged
    files instead of recomputing (and re-shuffling) the plan, and the written table also cuts
    the lineage, so a lost executor does not recompute it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
