"""The ``warc`` format for ``spark.read`` and ``DataFrame.write``.

``file``, ``offset``, ``payload`` and ``body`` are built-in columns. ``payload`` holds the raw bytes
as sent; ``body`` is the dechunked, decompressed payload, or null when `decode_body` returns None.

Every other column maps to a header, either through `HEADERS` or by replacing underscores in the
column name with dashes. Columns prefixed with ``http_``, such as ``http_status`` and
``http_content_type``, are read from the head of the captured HTTP message. Missing headers are
null, as are integer values that are malformed or out of range for the column type.

Tasks open files through PyArrow, so a path can be local or any URI that PyArrow supports.
"""

import io
import operator
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from speechlog.llm.warc.bodies import decode_body
from speechlog.llm.warc.records import (
    CorruptArchiveError,
    Record,
    format_record,
    gzip_member,
    scan_records,
)

# Maps column names to standard WARC headers.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
}

SCHEMA = (
    "record_type string, record_id string, date string, target_uri string, payload_digest string, "
    "refers_to string, profile string, content_type string, content_length long, "
    "http_status int, http_content_type string, file string, offset long, payload binary"
)

MAX_BODY_BYTES = 128 << 20

_ARCHIVE_EXTENSIONS = (".warc", ".warc.gz")
_IN_PROGRESS_SUFFIX = ".open"
_BATCH_ROWS = 2_048
_BATCH_BYTES = 8 << 20
_BUFFER_BYTES = 1 << 18
_MIN_SPLIT_BYTES = 1 << 20
_HTTP_COLUMN_PREFIX = "http_"
_CONTENT_COLUMNS = ("payload", "body")
_INTEGER_PATTERN = re.compile(r"-?[0-9]{1,20}")

_COMPARISONS: dict[type, Callable[[object, object], bool]] = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, options: value in options
    or (None if None in options else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = SCHEMA,
    where: Column | str = "true",
    **options: object,
) -> DataFrame:
    """Read the records matching ``where`` from one archive or all archives under a directory.

    WARC header filters are evaluated before the record block is read, and HTTP header filters
    before the payload. Payloads are only read if ``schema`` includes ``payload`` or ``body``, and a
    body that decompresses to more than ``max_body_bytes`` is null. Each task reads about
    ``partition_bytes``: small files are combined and large compressed files are split into byte
    ranges. A corrupt archive fails the read; a directory with no archives returns no rows.
    """
    register(spark)
    options = {"partitions": spark.sparkContext.defaultParallelism} | options
    records = (
        spark.read.format(WarcSource.name())
        .schema(schema)
        .options(**options)
        .load(path)
    )
    # Spark 4.1 applies the filters last pushed into a loaded Python source to every use of it.
    # The generator blocks further pushdown, so the result is safe to reuse and filter.
    return records.filter(where).select(inline(array(struct("*"))))


def write_warc(records: DataFrame, path: str, **options: object) -> None:
    """Append one record per row to a directory, with ``block`` as content and other columns as headers.

    Tasks roll over to a new file after ``file_bytes``, and a gzip ``level`` of 0 disables compression.
    Files get their final names only after all tasks succeed, so retries do not create duplicates.
    """
    register(records.sparkSession)
    records.write.format(WarcSource.name()).options(**options).mode("append").save(path)


def register(spark: SparkSession) -> None:
    """Register the data source with a session and enable filter pushdown.

    When using ``spark.read.format("warc")`` instead of `read_warc`, reload for each set of filters.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    # Spark resolves formats through the thread's active session, which a new thread may not have.
    jvm_session_class = getattr(spark._jvm, "org.apache.spark.sql.classic.SparkSession")
    jvm_session_class.setActiveSession(spark._jsparkSession)


class WarcSource(api.DataSource):
    """Spark data source for WARC archives. See `read_warc` and `write_warc`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partition_bytes", 128 << 20))
        partitions = int(self.options.get("partitions", 1))
        max_body_bytes = int(self.options.get("max_body_bytes", MAX_BODY_BYTES))
        return WarcReader(
            self.options["path"], schema, partition_bytes, partitions, max_body_bytes
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only added to; write to a new folder instead"
            )
        file_bytes = int(self.options.get("file_bytes", 128 << 20))
        return WarcWriter(
            self.options["path"], file_bytes, int(self.options.get("level", 4))
        )


@dataclass
class _WarcPartition(api.InputPartition):
    """The file splits assigned to one task, as (path, byte range) pairs."""

    parts: list[tuple[str, range]]


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    """The paths of the archives written by one task."""

    paths: list[str]


class WarcReader(api.DataSourceReader):
    """Reads headers first and skips the blocks of records rejected by pushed-down filters."""

    def __init__(
        self,
        path: str,
        schema: StructType,
        partition_bytes: int,
        partitions: int,
        max_body_bytes: int = MAX_BODY_BYTES,
    ) -> None:
        self._path = path
        self._partition_bytes = partition_bytes
        self._partitions = partitions
        self._max_body_bytes = max_body_bytes
        self._schema = to_arrow_schema(schema)
        self._bits = {
            f.name: f.type.bit_width
            for f in self._schema
            if pa.types.is_integer(f.type)
        }
        self._contents = [name for name in _CONTENT_COLUMNS if name in schema.names]
        self._headers, self._http_headers = {}, {}
        for name in schema.names:
            headers = (
                self._http_headers
                if name.startswith(_HTTP_COLUMN_PREFIX)
                else self._headers
            )
            headers[name] = _get_header_name(
                name.removeprefix(_HTTP_COLUMN_PREFIX)
            ).lower()
        self._filters: list[api.Filter] = []
        self._http_filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self._filters = [f for f in filters if _get_pushdown_column(f) in self._headers]
        self._http_filters = [
            f for f in filters if _get_pushdown_column(f) in self._http_headers
        ]
        return [f for f in filters if f not in self._filters + self._http_filters]

    def partitions(self) -> list[_WarcPartition]:
        """Pack file splits, largest first, into roughly the target number of partitions or more."""
        filesystem, root = _resolve_filesystem(self._path)
        files = [filesystem.get_file_info(root)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                file
                for file in entries
                if file.is_file and file.path.endswith(_ARCHIVE_EXTENSIONS)
            ]
        target_bytes = min(
            self._partition_bytes, sum(file.size for file in files) / self._partitions
        )
        splits = [
            (file.path, byte_range)
            for file in files
            for byte_range in _split_file(file, target_bytes)
        ]
        partitions = [_WarcPartition([])]
        current_bytes = 0
        for path, byte_range in sorted(
            splits, key=lambda split: (-len(split[1]), split[0])
        ):
            if current_bytes and current_bytes + len(byte_range) > target_bytes:
                partitions.append(_WarcPartition([]))
                current_bytes = 0
            partitions[-1].parts.append((path, byte_range))
            current_bytes += len(byte_range)
        return partitions

    def read(self, partition: _WarcPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for path, byte_range in partition.parts:
            for row in self._rows(path, byte_range):
                rows.append(row)
                batch_bytes += sum(
                    len(row.get(name) or b"") for name in _CONTENT_COLUMNS
                )
                if len(rows) >= _BATCH_ROWS or batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self._schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, path: str, byte_range: range) -> Iterator[dict]:
        filesystem, _ = _resolve_filesystem(self._path)
        with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as file:
            try:
                for record in scan_records(file, byte_range.start, byte_range.stop):
                    if row := self._wanted(record, path):
                        yield row
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{path}: {error}") from error

    def _wanted(self, record: Record, path: str) -> dict | None:
        """Convert a record to a row, or stop reading and return None as soon as a filter rejects it."""
        row = self._values(record.headers, self._headers) | {
            "file": path,
            "offset": record.offset,
        }
        if not all(_evaluate_filter(condition, row) for condition in self._filters):
            return None
        if self._http_headers:
            row |= self._values(record.http_headers(), self._http_headers)
        if not all(
            _evaluate_filter(condition, row) for condition in self._http_filters
        ):
            return None
        if self._contents:
            row["payload"] = record.payload()
        if "body" in self._contents:
            row["body"] = decode_body(
                row["payload"], record.http_headers(), self._max_body_bytes
            )
        return row

    def _values(
        self, headers: dict[str, str], column_to_header: dict[str, str]
    ) -> dict:
        row = {name: headers.get(header) for name, header in column_to_header.items()}
        for name in self._bits.keys() & row:
            row[name] = _parse_integer(row[name], self._bits[name])
        return row


class WarcWriter(api.DataSourceArrowWriter):
    """Writes uniquely named temporary files in each task and renames them on job commit."""

    def __init__(self, path: str, file_bytes: int, level: int) -> None:
        self._path = path
        self._file_bytes = file_bytes
        self._level = level

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, root = _resolve_filesystem(self._path)
        filesystem.create_dir(root)
        records = (
            self._encoded(row) for batch in iterator for row in _iter_rows(batch)
        )
        written_paths = []
        for first_record in records:
            path = f"{root}/part-{uuid.uuid4().hex}{_ARCHIVE_EXTENSIONS[self._level > 0]}{_IN_PROGRESS_SUFFIX}"
            written_paths.append(path)
            with closing(
                filesystem.open_output_stream(path, None, _BUFFER_BYTES)
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(written_paths)

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, root = _resolve_filesystem(self._path)
        filesystem.create_dir(root)
        for path in _get_written_paths(messages):
            filesystem.move(path, path.removesuffix(_IN_PROGRESS_SUFFIX))

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, _ = _resolve_filesystem(self._path)
        for path in _get_written_paths(messages):
            filesystem.delete_file(path)

    def _encoded(self, row: dict) -> bytes:
        block = row.pop("block") or b""
        record = format_record(
            {_get_header_name(name): value for name, value in row.items()}, block
        )
        return gzip_member(record, self._level) if self._level else record


def _split_file(file: fs.FileInfo, target_bytes: float) -> list[range]:
    """Split a file into equal ranges of about ``target_bytes``. Only gzip members provide split points."""
    num_splits = (
        round(file.size / max(target_bytes, _MIN_SPLIT_BYTES))
        if file.extension == "gz"
        else 1
    )
    boundaries = [
        0,
        *(file.size * i // num_splits for i in range(1, num_splits)),
        file.size,
    ]
    return [range(start, stop) for start, stop in pairwise(boundaries)]


def _parse_integer(text: str | None, bits: int) -> int | None:
    if not _INTEGER_PATTERN.fullmatch(text or ""):
        return None
    return int(text) if -(1 << bits - 1) <= int(text) < 1 << bits - 1 else None


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, len(batch), _BATCH_ROWS):
        yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _get_written_paths(messages: list[_WarcCommitMessage | None]) -> list[str]:
    return [
        path for message in messages if message is not None for path in message.paths
    ]


def _get_header_name(column: str) -> str:
    return HEADERS.get(column) or column.replace("_", "-").title()


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return (
        fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)
    )


def _get_pushdown_column(condition: api.Filter) -> str | None:
    """Return the filter's column, or None if the filter cannot be evaluated from headers alone."""
    if isinstance(condition, api.Not):
        return _get_pushdown_column(condition.child)
    supported = isinstance(
        condition, (*_COMPARISONS, api.IsNull, api.IsNotNull, api.EqualNullSafe)
    )
    pushable = (
        supported
        and len(condition.attribute) == 1
        and condition.attribute[0] not in _CONTENT_COLUMNS
    )
    return condition.attribute[0] if pushable else None


def _evaluate_filter(condition: api.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where a comparison with null returns None."""
    if isinstance(condition, api.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, api.IsNull | api.IsNotNull):
        return (value is None) == isinstance(condition, api.IsNull)
    if isinstance(condition, api.EqualNullSafe):
        return value == condition.value
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )
