"""Landing-folder streams: feed files discovered as they land.

Discovery uses Spark's file stream source in ``binaryFile`` format with only
the ``path`` column selected, so file contents are never read by the
stream itself: the source's checkpoint records which files were taken by
which batch, a file name is taken once, and each batch hands its file
paths to a batch job.  A file that lands alone is a batch of its own; files
that wait together share one, bounded by their size, and every line keeps
its file's place in the order of landing (:func:`arrival`), by which later
steps treat the files one after another.  A batch's output appears as a
whole, in a folder named by the batch id, and only once, so a restart after
a failure never duplicates or loses a batch.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudflow import schema
from fraudflow.plans import layers
from fraudflow.session import discard, settings
from fraudflow.sources import feed

# Schema of the binaryFile source; only ``path`` is ever selected.
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# A file is taken by name once, however old it is: by default the file source
# skips files a week older than the newest and then forgets their names.
FILE_AGE = "36500d"

# Column naming the batch that wrote a folder of a per-batch table.
BATCH = "batch_id"

# Column that puts streamed rows in the order in which their files landed.
ARRIVAL = "arrival"

# Waiting files are taken together up to this size.
BATCH_BYTES = 1 << 30

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Parts of a stream's state for each core of the cluster, and the least parts it has.
STATE_PARTS_PER_CORE = 2
LEAST_STATE_PARTS = 16


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state on disk beyond what fits in memory.

    A query takes its state store from the session's settings as it starts.
    Every batch opens and saves each part of the state, however few rows it
    has for it, so there are only as many parts as keep all cores busy.  A
    query that starts again from its checkpoint keeps the number it had.
    """
    parts = max(LEAST_STATE_PARTS, STATE_PARTS_PER_CORE * spark.sparkContext.defaultParallelism)
    parts = min(parts, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    store = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
        # A batch saves its changes; the whole state is saved now and then in the background.
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Counting the keys would look up each one again as it is saved.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    with settings(spark, {**store, SHUFFLE_PARTITIONS: str(parts)}):
        yield


def landed_files(spark: SparkSession, landing: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Streaming frame of newly landed file paths, oldest modification first."""
    return (
        spark.readStream.format("binaryFile")
        .schema(FILE_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("latestFirst", "false")
        .option("maxFileAge", FILE_AGE)
        .option("fileNameOnly", "true")
        .load(landing)
        .select("path")
    )


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Writes a batch's folder below ``root``, where it appears as a whole.

    A batch that is replayed after it was written keeps its first folder, so
    streams that read the table never see its rows twice.
    """
    spark = df.sparkSession
    staging = f"{root.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    df.write.parquet(staging)
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target = Path(batch_path(root, batch_id))
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target):
        discard(spark, staging)
    elif not fs.rename(Path(staging), target):
        raise RuntimeError(f"could not publish batch {batch_id} of {root}")


def trigger_kwargs(available_now: bool, interval: str) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": interval}


def run_per_file(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    handle: Callable[[SparkSession, list[str], int], None],
    available_now: bool = True,
    interval: str = "1 minute",
    bytes_per_batch: int = BATCH_BYTES,
) -> StreamingQuery:
    """Runs ``handle(spark, paths, batch_id)`` for each batch of landed files."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        paths = [r.path for r in batch.collect()]
        if paths:
            handle(batch.sparkSession, sorted(paths), batch_id)

    return (
        landed_files(spark, landing, bytes_per_batch)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_kwargs(available_now, interval))
        .start()
    )


def arrival(batch_id: int) -> Column:
    """A line's place by its batch, then its file's modification time and name, as sortable text."""
    modified = F.lpad(F.unix_micros("modified").cast("string"), 20, "0")
    return F.concat_ws("/", F.lit(f"{batch_id:012d}"), modified, F.substring_index("source_file", "/", -1))


def ingest_files(spark: SparkSession, paths: list[str], bronze_root: str, batch_id: int) -> None:
    """Lands the lines of ``paths`` as bronze batch ``batch_id``."""
    lines = feed.read_feed_files(spark, paths).withColumn(ARRIVAL, arrival(batch_id))
    write_batch(layers.with_lineage(lines, "source_file", dt.datetime.now(dt.timezone.utc), [ARRIVAL]), bronze_root, batch_id)


def start_bronze_stream(
    spark: SparkSession,
    landing: str,
    bronze_root: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Ingests feed files into bronze as they land, one folder per batch."""
    layers.refuse_overlap(bronze_root, landing)

    def handle(session: SparkSession, paths: list[str], batch_id: int) -> None:
        ingest_files(session, paths, bronze_root, batch_id)

    return run_per_file(spark, landing, checkpoint, handle, available_now, interval)


def bronze_schema() -> str:
    """DDL of the bronze batch table, order of arrival and batch id included."""
    fields = schema.RAW_FIELDS + schema.LINEAGE_FIELDS
    return ", ".join(f"{n} {t.simpleString()}" for n, t in fields) + f", {ARRIVAL} string, {BATCH} int"


def read_bronze(spark: SparkSession, bronze_root: str) -> DataFrame:
    """The streamed bronze table: every batch's rows, in bronze column order."""
    return spark.read.schema(bronze_schema()).parquet(bronze_root).select(*schema.BRONZE_COLUMNS)
