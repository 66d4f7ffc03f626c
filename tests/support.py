"""Test helpers for building inputs, injecting job failures, and comparing results."""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from speechlog import schemas
from speechlog.engines import SynthesizerFactory
from speechlog.sources.datasets import get_table_path
from speechlog.sources.tables import CommitDirectory

# Midnight UTC on a Monday.
START = datetime(2026, 3, 2, tzinfo=UTC)
START_SECOND = START.timestamp()


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp the given number of seconds after `START`."""
    return START + timedelta(seconds=seconds)


def create_df(
    spark: SparkSession, schema: StructType, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from partial records, leaving omitted fields null."""
    return spark.createDataFrame(_to_arrow_table(schema, records), schema)


def write_table(path: Path, schema: StructType, records: Iterable[Mapping]) -> str:
    """Write partial records to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, records), path)
    return str(path)


def write_data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to a data directory, leaving unspecified tables empty."""
    for name, schema in schemas.TABLES.items():
        write_table(
            Path(get_table_path(str(folder), name)), schema, tables.get(name, [])
        )
    return str(folder)


def write_files(folder: Path, contents: Mapping[str, str]) -> str:
    """Write text files to a directory, preserving their line endings."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def recording_engine(
    folder: Path,
) -> tuple[SynthesizerFactory, Callable[[], list[dict]]]:
    """Return a factory for a fake engine and a function that reads its recorded calls.

    The engine records each utterance in a file. It raises if the text starts with ``raise``
    and returns None if it starts with ``silent``.
    """

    def synthesize(utterance: Mapping) -> bytes | None:
        (folder / f"heard-{uuid.uuid4().hex}").write_text(json.dumps(utterance))
        if utterance["text"].startswith("raise"):
            raise RuntimeError("refused")
        return None if utterance["text"].startswith("silent") else b"sound" * 50

    def get_calls() -> list[dict]:
        utterances = (json.loads(path.read_text()) for path in folder.glob("heard-*"))
        return sorted(utterances, key=lambda utterance: utterance["text"])

    return lambda: synthesize, get_calls


def fail_at_commit(
    table: str, commit: int, written: bool = False
) -> AbstractContextManager:
    """Raise InterruptedError just before the given table commit, or just after if ``written``."""
    original_add = CommitDirectory.add

    def add_or_fail(
        commits: CommitDirectory, write: Callable, number: int | None = None
    ) -> None:
        number = commits.next_number() if number is None else number
        should_fail = commits.path.endswith(table) and number == commit
        if written or not should_fail:
            original_add(commits, write, number)
        if should_fail:
            raise InterruptedError(commits.folder(number))

    return mock.patch.object(CommitDirectory, "add", add_or_fail)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def read_records(data_dir: str, table: str) -> list[dict]:
    """Read a table's rows as dicts for brute-force checks."""
    return pq.read_table(get_table_path(data_dir, table)).to_pylist()


def run_sql(
    data_dir: str, sql: str, tables: Iterable[str] = schemas.TABLES
) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB against a data directory and return the column names and sorted rows."""
    with duckdb.connect() as conn:
        for name in tables:
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{get_table_path(data_dir, name)}'"
            )
        result = conn.sql(sql)
        return list(result.columns), _sort_rows(result.fetchall())


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows are equal within floating-point tolerance."""
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(map(_values_match, left, right)), (
            left,
            right,
        )
    assert len(actual) == len(expected)


def _to_arrow_table(schema: StructType, records: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-14, abs_tol=1e-14)
    return found == wanted


def _sort_rows(found: Iterable[Sequence]) -> list[tuple]:
    def normalize(value: object) -> object:
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    def sort_key(row: tuple) -> list:
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    return sorted((tuple(map(normalize, row)) for row in found), key=sort_key)
