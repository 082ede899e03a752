"""Readers for delivered feed lines.

Feed lines arrive in two layouts: the standard layout, already typed, and a
legacy layout in which every cell is text in another column order.  Both
are brought to the eighteen raw fields in standard order here:

* :func:`type_text_lines` types legacy text cells and names the cells that
  failed to parse;
* :func:`landed_lines` unions the typed standard lines and the typed legacy
  lines of landed feed tables;
* :func:`read_feed_csv` reads a folder of headered CSV feed files, binding
  values to columns by header name, never by position.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudflow import schema
from fraudflow.functions import parsing


class MissingColumnError(ValueError):
    """A feed file lacks one of the raw columns."""


def type_text_lines(text: DataFrame, keep: list[str] | None = None, trim_ids: bool = True) -> DataFrame:
    """Types text feed lines into the raw schema, one output row per input row.

    ``text`` holds the raw fields as strings in any column order.  The
    result has the raw fields in standard order and typed, the ``keep``
    columns as they are, and ``bad_cells``: the fields, in ``text``'s column
    order, whose cell was not null but did not parse.  Padding around ids is
    removed unless ``trim_ids`` is false.
    """
    keep = list(keep if keep is not None else [c for c in text.columns if c == schema.FEED_FILE])
    require_raw_columns(text.columns)
    text_order = [c for c in text.columns if c in schema.RAW_TYPES]
    # Trim once, keeping the raw cell alongside to tell a bad cell from an empty one.
    trimmed = text.select(
        *[F.col(c) for c in keep],
        *[
            (parsing.strip_space(F.col(n)) if parsing.needs_trim(n) and (trim_ids or n != "transaction_id") else F.col(n)).alias(n)
            for n in schema.RAW_COLUMNS
        ],
        *[F.col(n).isNotNull().alias(f"_given_{n}") for n in text_order],
    )
    typed = {name: parsing.parse_cell(name, F.col(name)) for name in schema.RAW_COLUMNS}
    failures = [
        F.when(F.col(f"_given_{name}") & typed[name].isNull(), F.lit(name)) for name in text_order
    ]
    bad_cells = F.filter(F.array(*failures), lambda x: x.isNotNull()) if failures else F.array()
    return trimmed.select(
        *[typed[name].cast(schema.RAW_TYPES[name]).alias(name) for name in schema.RAW_COLUMNS],
        *[F.col(c) for c in keep],
        bad_cells.cast(T.ArrayType(T.StringType())).alias("bad_cells"),
    )


def standard_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Standard-layout lines with the raw fields in order and their declared types."""
    keep = list(keep if keep is not None else [c for c in lines.columns if c == schema.FEED_FILE])
    require_raw_columns(lines.columns)
    return lines.select(
        *[F.col(n).cast(t).alias(n) for n, t in schema.RAW_FIELDS],
        *[F.col(c) for c in keep],
    )


def landed_lines(standard: DataFrame, legacy_text: DataFrame) -> DataFrame:
    """Every delivered line of both layouts as typed raw fields plus ``feed_file``.

    Repeated lines are kept.  This is the input every silver-level job
    refines; it needs no shuffle, only a union of two scans.
    """
    typed_legacy = type_text_lines(legacy_text, keep=[schema.FEED_FILE]).drop("bad_cells")
    return standard_lines(standard, keep=[schema.FEED_FILE]).unionByName(typed_legacy)


def require_raw_columns(columns: list[str]) -> None:
    """Raises :class:`MissingColumnError` naming the first raw column absent."""
    present = set(columns)
    missing = [c for c in schema.RAW_COLUMNS if c not in present]
    if missing:
        raise MissingColumnError(f"feed is missing raw column(s): {', '.join(missing)}")


# CSV options under which every cell reads back exactly as written: no
# trimming, quotes escaped by doubling, and only an empty cell is null.
CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
    "enforceSchema": "true",
}


# Files whose first lines are read at the same time.
HEADERS_AT_ONCE = 16


def list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files directly under ``folder``, skipping hidden and marker files."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        raise FileNotFoundError(folder)
    files = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            files.append(status.getPath().toString())
    return sorted(files)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the first line of one CSV file."""
    return read_headers(spark, [path])[path]


def read_headers(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """Column names from the first line of each CSV file, by path.

    Opens the files through the cluster's file system, several at a time, and
    reads only their first lines, so probing many files never scans their data.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    # Looked up once: each name of a Java package is a call of its own.
    Path, Reader, Buffered = jvm.org.apache.hadoop.fs.Path, jvm.java.io.InputStreamReader, jvm.java.io.BufferedReader

    def header(path: str) -> list[str]:
        place = Path(path)
        stream = place.getFileSystem(conf).open(place)
        try:
            line = Buffered(Reader(stream, "UTF-8")).readLine()
        finally:
            stream.close()
        return [] if line is None else next(csv.reader([line.lstrip("\ufeff")]))

    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        return dict(zip(paths, pool.map(header, paths)))


def read_feed_csv(
    spark: SparkSession,
    folder: str,
    headers: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Reads a folder of headered CSV feed files into typed raw fields.

    See :func:`read_feed_files`; every data file directly under ``folder``
    is read.
    """
    paths = list_csv_files(spark, folder)
    if not paths:
        raise FileNotFoundError(f"no feed files under {folder}")
    return read_feed_files(spark, paths, headers)


def read_feed_files(
    spark: SparkSession,
    paths: list[str],
    headers: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Reads headered CSV feed files into typed raw fields, ``source_file`` and ``modified``.

    Files may order their columns differently: files are grouped by header
    and each group is read with a schema taken from its own header, so
    values bind to columns by name, never by position.  All cells are read
    as text and typed by the text typing rules, so a bad cell becomes null
    instead of changing a column's type.  ``source_file`` is the URI of each
    line's file, ``modified`` the file's modification time.

    ``headers`` may supply known headers by path (for example from landing
    notices); other files are probed.  A file lacking a raw column raises
    :class:`MissingColumnError` before any data is read.
    """
    headers = {path: header for path, header in (headers or {}).items() if header}
    headers |= read_headers(spark, [path for path in paths if path not in headers])
    groups: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        header = headers[path]
        missing = [c for c in schema.RAW_COLUMNS if c not in header]
        if missing:
            raise MissingColumnError(
                f"feed file {path} is missing raw column(s): {', '.join(missing)}"
            )
        groups.setdefault(tuple(header), []).append(path)
    parts = []
    for header, group in sorted(groups.items()):
        text_schema = T.StructType([T.StructField(c, T.StringType(), True) for c in header])
        part = (
            spark.read.options(**CSV_READ_OPTIONS)
            .schema(text_schema)
            .csv(group)
            .select(
                *schema.RAW_COLUMNS,
                F.col("_metadata.file_path").alias("source_file"),
                F.col("_metadata.file_modification_time").alias("modified"),
            )
        )
        # Files in the standard column order hold ids as they are; older ones pad them.
        standard = [c for c in header if c in schema.RAW_TYPES] == schema.RAW_COLUMNS
        parts.append(type_text_lines(part, keep=["source_file", "modified"], trim_ids=not standard).drop("bad_cells"))
    return reduce(DataFrame.unionByName, parts)
