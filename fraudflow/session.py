"""Session settings the jobs rely on, and the shared work folder.

Jobs never create their own session; the caller supplies one.  The helpers
here read the settings a job needs from that session.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a session running these jobs should carry.  Adaptive execution
# re-plans shuffles at run time: it coalesces small partitions and splits
# partitions of hot keys in joins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
}


def build_local_session(app_name: str = "fraudflow", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the recommended settings and no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Long sessions run many wide plans; keep only recent run history.
        .config("spark.sql.ui.retainedExecutions", "50")
        .config("spark.ui.retainedJobs", "200")
        .config("spark.ui.retainedStages", "200")
        .config("spark.ui.retainedTasks", "20000")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Returns the shared checkpoint folder, activating it for ``checkpoint()``.

    On a cluster the folder must be configured (``spark.checkpoint.dir``)
    and shared by all executors.  Only a local session without one gets a
    fresh folder of its own.
    """
    sc = spark.sparkContext
    folder = checkpoint_dir(spark)
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="fraudflow-checkpoint-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for tables a job materialises itself.

    Where the cluster names the folder in ``spark.checkpoint.dir``, paths are
    the same for every application, so a later one finds and replaces the
    tables and models of an earlier one.
    """
    named = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    base = (named or ensure_checkpoint_dir(spark)).rstrip("/")
    return "/".join([base, "fraudflow", *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder, for one run's outputs."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Queries started within run under these session settings."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# Most bytes of a table's files that one task reads, and that size for jobs that sort what they read.
SCAN_BYTES = "spark.sql.files.maxPartitionBytes"
SORTED_SCAN_BYTES = 16 << 20


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Queries run within read tables in pieces whose rows a task can sort in memory.

    Columns packed in files unfold to twenty times their size as rows.  Where
    rows are sorted before they are shuffled, as for one row per key, a piece
    of the usual size fills a task's memory and spills to disk.
    """
    usual = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(SCAN_BYTES))
    with settings(spark, {SCAN_BYTES: str(min(usual, SORTED_SCAN_BYTES))}):
        yield


# Whether Spark removes a query's shuffle files as soon as the query has ended.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries run within leave no shuffle files behind.

    Otherwise these stay until the driver happens to collect garbage, and a job
    that works in rounds holds those of all its rounds on disk.
    """
    with settings(spark, {REMOVE_SHUFFLES: "true"}):
        yield


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """``df`` written to a new folder and read back, for jobs that work in rounds.

    Like a checkpoint this keeps the plan one round long.  But a checkpoint also
    keeps the size that was estimated for its plan, and each join multiplies
    the estimates of its sides: carried from round to round, that number doubles
    its digits every time until planning takes longer than the work.  A table
    that is read back has the size of its files.
    """
    path = path or fresh_work_path(df.sparkSession, "round")
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Removes a table that the same run wrote to a :func:`fresh_work_path` and no longer needs."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
