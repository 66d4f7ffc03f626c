"""Readers for the service's output folders: single-event files, JSON Lines logs and audio clips.

Every reader accepts either the folder itself or its packed form, a table with one row per file or
line whose path ends in ``.parquet``, and returns the same columns for both. Listing millions of
small files costs more than reading them, so pack large folders once and read the packed table.
"""

import io
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    replace,
    split,
    substring_index,
    url_decode,
)
from pyspark.sql.types import StructType

from speechlog import schemas
from speechlog.functions.audio import mime_type
from speechlog.functions.text import is_blank
from speechlog.plans.ordered import running_sum
from speechlog.sources import filesystem
from speechlog.sources.datasets import (
    WATCH_DEFAULTS,
    empty_dataframe,
    read_table,
    warn_of_hidden_files,
    watch_table,
)

PACKED_SUFFIX = ".parquet"

_LINES_PER_BATCH = 10_000

_FileReader = Callable[
    [arrow_fs.FileSystem, arrow_fs.FileInfo], Iterator[pa.RecordBatch]
]


def is_packed(path: str) -> bool:
    """Return whether the path refers to a packed Parquet table rather than a raw folder."""
    return path.rstrip("/").endswith(PACKED_SUFFIX)


def read_event_folder(
    spark: SparkSession, path: str, keep_empty: bool = False
) -> DataFrame:
    """Read one row per file, with ``file_name``, ``modified_at`` and ``content`` columns.

    A missing folder yields no rows. Hidden files are included, and ``keep_empty`` also includes
    zero-byte files.
    """
    if not filesystem.exists(spark, path):
        return empty_dataframe(spark, schemas.EVENT_FILE)
    if is_packed(path):
        return read_table(spark, path, schemas.EVENT_FILE)
    files = _read_whole_files(spark, path, keep_empty).toDF(*schemas.EVENT_FILE.names)
    return files.withColumn("content", col("content").cast("string"))


def watch_event_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream the non-blank lines of incoming files. Each file must be added atomically.

    The columns are ``source_file``, ``arrived_at``, ``split`` and ``line``. Large files are read in
    parallel: ``split`` orders a file's splits, and rows within a split are in line order.

    Files are included regardless of age. Spark cannot stream files whose names begin with ``_`` or
    ``.``, so this function and `StreamJob.wait` warn about them; the batch jobs do read them.
    """
    if is_packed(path):
        return explode_event_lines(
            watch_table(spark, path, schemas.EVENT_FILE, **options)
        )
    warn_of_hidden_files(spark, path)
    reader = spark.readStream.options(**WATCH_DEFAULTS | options)
    lines = reader.text(path, recursiveFileLookup=True).select(
        _file_name().alias("source_file"),
        col("_metadata.file_modification_time").alias("arrived_at"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line"),
    )
    return lines.filter(~is_blank(col("line")))


def explode_event_lines(files: DataFrame) -> DataFrame:
    """Explode packed event files into lines, with the same columns as `watch_event_lines`."""
    lines = files.select(
        col("file_name").alias("source_file"),
        col("modified_at").alias("arrived_at"),
        lit(0).alias("split"),
        explode(split("content", r"[\r\n]")).alias("line"),
    )
    return lines.filter(~is_blank(col("line")))


def read_log_lines(
    spark: SparkSession, path: str, keep_empty: bool = False
) -> DataFrame:
    """Read a log or a folder of logs as rows of ``log_name``, ``line_no`` and ``line``.

    Large logs are read and numbered in parallel splits. A missing or zero-byte log yields no rows
    unless ``keep_empty`` is set, which emits one blank line so that the log still appears in
    reports. Hidden files are included.
    """
    if not filesystem.exists(spark, path):
        placeholder_rows = [(PurePosixPath(path).name, 1, "")] if keep_empty else []
        return spark.createDataFrame(placeholder_rows, schemas.LOG_LINE)
    if is_packed(path):
        return read_table(spark, path, schemas.LOG_LINE)
    lines = spark.read.text(path).select(
        _file_name().alias("log_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line"),
    )
    numbered_lines = running_sum(
        lines,
        "line_no",
        lit(1),
        keys=["log_name"],
        block=col("split"),
        order=["read_order"],
    ).select(*schemas.LOG_LINE.names)
    if hidden_names := filesystem.list_hidden_names(spark, path):
        numbered_lines = numbered_lines.union(
            _read_named_logs(_create_names_df(spark, hidden_names), path, keep_empty)
        )
    if not keep_empty:
        return numbered_lines
    empty_files = _list_empty_files(spark.read.format("binaryFile").load(path))
    return numbered_lines.union(empty_files.select("name", lit(1), lit("")))


def read_audio(spark: SparkSession, path: str) -> DataFrame:
    """Read each file's ``name``, ``mime``, ``modified_at`` and ``content``, even if empty or hidden."""
    if not filesystem.exists(spark, path):
        files = empty_dataframe(spark, schemas.AUDIO_FILE)
    elif is_packed(path):
        files = read_table(spark, path, schemas.AUDIO_FILE)
    else:
        files = _read_whole_files(spark, path, keep_empty=True)
    return files.withColumn("mime", mime_type(col("name"))).select(*schemas.CLIP.names)


def write_audio_files(clips: DataFrame, folder: str) -> None:
    """Write each clip to a separate file that a web server or a player can open.

    Executors write in parallel, so ``folder`` must be an absolute path or URI on shared storage.
    Task retries are idempotent: they write the same bytes under the same names.
    """

    def write_partition(rows: Iterable[Row]) -> None:
        fs, root = arrow_fs.FileSystem.from_uri(folder)
        fs.create_dir(root)
        for name, content in rows:
            if "/" in name or "\\" in name:
                raise ValueError(f"{name!r} is not a plain file name")
            with fs.open_output_stream(f"{root}/{name}", compression=None) as file:
                file.write(content)

    clips.select("name", "content").foreachPartition(write_partition)


def _file_name() -> Column:
    return _percent_decode(col("_metadata.file_name"))


def _percent_decode(name: Column) -> Column:
    """Decode a file name reported by Spark, which percent-encodes names but leaves ``+`` as is."""
    return url_decode(replace(name, lit("+"), lit("%2B")))


def _read_whole_files(spark: SparkSession, path: str, keep_empty: bool) -> DataFrame:
    """Read each file's ``name``, ``modified_at`` and binary ``content``, even if Spark skips it."""
    scan = spark.read.format("binaryFile").load(path)
    files = scan.select(_file_name(), "modificationTime", "content").toDF(
        *schemas.AUDIO_FILE.names
    )
    if keep_empty:
        files = files.union(_read_named_files(_list_empty_files(scan), path))
    if hidden_names := filesystem.list_hidden_names(spark, path):
        files = files.union(
            _read_named_files(_create_names_df(spark, hidden_names), path)
        )
    return files


def _create_names_df(spark: SparkSession, names: list[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"name": names}))


def _list_empty_files(scan: DataFrame) -> DataFrame:
    """Return the ``name`` of each file that the scan lists but skips, without opening any file."""
    name = _percent_decode(substring_index("uri", "/", -1)).alias("name")
    return (
        filesystem.list_input_files(scan)
        .select(name)
        .subtract(scan.select(_file_name()))
    )


def _read_named_files(names_df: DataFrame, path: str) -> DataFrame:
    """Read the named files at ``path``, one row per file."""

    def read_file(
        fs: arrow_fs.FileSystem, file_info: arrow_fs.FileInfo
    ) -> Iterator[pa.RecordBatch]:
        modified_at = pa.array(
            [file_info.mtime_ns // 10**6 * 1_000], pa.timestamp("us", "UTC")
        )
        with fs.open_input_file(file_info.path) as file:
            row = [[file_info.base_name], modified_at, [file.read()]]
        yield pa.record_batch(row, ["name", "modified_at", "content"])

    return _read_in_tasks(names_df, path, read_file, schemas.AUDIO_FILE)


def _read_named_logs(names_df: DataFrame, path: str, keep_empty: bool) -> DataFrame:
    """Read the named logs at ``path`` in batches of numbered lines."""
    columns = schemas.LOG_LINE.names

    def read_lines(
        fs: arrow_fs.FileSystem, file_info: arrow_fs.FileInfo
    ) -> Iterator[pa.RecordBatch]:
        with io.TextIOWrapper(
            fs.open_input_stream(file_info.path), "utf-8-sig", "replace"
        ) as file:
            lines = enumerate(
                [""] if keep_empty and not file_info.size else file, start=1
            )
            rows = (
                (file_info.base_name, line_no, line.rstrip("\n"))
                for line_no, line in lines
            )
            while batch_rows := list(islice(rows, _LINES_PER_BATCH)):
                yield pa.record_batch(list(map(list, zip(*batch_rows))), columns)

    return _read_in_tasks(names_df, path, read_lines, schemas.LOG_LINE)


def _read_in_tasks(
    names_df: DataFrame, path: str, read_fn: _FileReader, schema: StructType
) -> DataFrame:
    """Read the named files with PyArrow on the executors, for files that Spark's readers skip."""
    uri = filesystem.get_qualified_uri(names_df.sparkSession, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fs, root = arrow_fs.FileSystem.from_uri(uri)
            folder = root.rpartition("/")[0] if fs.get_file_info(root).is_file else root
            for file_info in fs.get_file_info(
                [f"{folder}/{name}" for name in batch["name"]]
            ):
                if file_info.is_file:
                    yield from read_fn(fs, file_info)

    return names_df.mapInArrow(read_partition, schema)
