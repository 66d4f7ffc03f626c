"""Output tables with atomic, idempotent writes, safe against interrupted or rerun jobs.

Each write goes to a hidden staging folder and is committed by a single rename to a numbered folder.
Readers therefore see all of a write or none of it. Writing an existing commit ID is a no-op, which
makes it safe to replay a micro-batch or load. A table supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by
from pyspark.sql.types import StructField, StructType

from speechlog import schemas
from speechlog.plans.broadcasting import broadcast_if_small
from speechlog.sources import filesystem
from speechlog.sources.datasets import SNAPSHOT, empty_dataframe
from speechlog.sources.workspace import materialize

COMMIT = "commit"

# Old snapshots are retained for this many further writes, as readers may still be using them.
KEPT_SNAPSHOTS = 10

# Up to this many keys are pushed down as an IN filter, so that a scan can skip files without them.
_MAX_FILTER_KEYS = 500

# Number of commits whose keys are compacted together. Must be a power of two.
_COMMITS_PER_RUN = 16


def bloom_filter_options(column: str) -> dict[str, str]:
    """Return the Parquet write options that enable a Bloom filter on ``column``."""
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.fpp#{column}": "0.000001",
        "parquet.bloom.filter.adaptive.enabled": "true",
        f"parquet.bloom.filter.candidates.number#{column}": "8",
    }


class CommitDirectory:
    """A folder of atomically committed ``<label>=<commit_id>`` subfolders."""

    def __init__(self, spark: SparkSession, path: str, label: str = COMMIT) -> None:
        self.spark = spark
        self.path = path
        self.label = label
        self._owned: dict[int, filesystem.OwnedFolder] = {}

    def __contains__(self, commit_id: int) -> bool:
        return filesystem.exists(self.spark, self.folder(commit_id))

    def __iter__(self) -> Iterator[int]:
        return filesystem.list_partition_numbers(self.spark, self.path, self.label)

    def __bool__(self) -> bool:
        return any(True for _ in self)

    def folder(self, commit_id: int) -> str:
        """Return the path of a commit's folder."""
        return f"{self.path}/{self.label}={commit_id}"

    def latest(self) -> int | None:
        """Return the latest commit ID, or None if there are no commits."""
        return max(self, default=None)

    def next_number(self) -> int:
        """Return the next commit ID."""
        return max(self, default=-1) + 1

    def add(
        self, write_fn: Callable[[str], None], commit_id: int | None = None
    ) -> None:
        """Call ``write_fn`` on a staging folder and commit it, unless ``commit_id`` exists."""
        commit_id = self.next_number() if commit_id is None else commit_id
        if commit_id not in self:
            staging_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
            write_fn(staging_path)
            self.adopt(staging_path, commit_id)

    def adopt(self, staging_path: str, commit_id: int) -> None:
        """Commit a fully written folder on the same file system by renaming rather than copying."""
        folder = filesystem.OwnedFolder.published(
            self.spark, staging_path, self.folder(commit_id)
        )
        self._owned[commit_id] = folder

    def release(self, keep: int) -> None:
        """Delete the commits created by this instance, except for the latest ``keep``."""
        self.discard(sorted(self._owned, reverse=True)[keep:])

    def discard(self, commit_ids: Iterable[int]) -> None:
        """Delete the given commits, skipping any that this instance did not create."""
        for commit_id in self._owned.keys() & commit_ids:
            self._owned.pop(commit_id).remove()


class _CommittedTable:
    """Base class for tables stored as commits. ``schema`` defaults to that of the written data."""

    _LABEL = COMMIT

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        **write_options: str,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.commits = CommitDirectory(spark, path, self._LABEL)
        self._file_format = file_format
        self._partition_by = list(partition_by)
        self._write_options = write_options

    def read_commits(self, commit_ids: Sequence[int]) -> DataFrame:
        """Read the given commits, with each row's commit ID in the ``commit`` column."""
        return self._load([self.commits.folder(commit_id) for commit_id in commit_ids])

    def _load(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.format(self._file_format).option("basePath", self.path)
        if self.schema is not None:
            schema = StructType([*self.schema, StructField(self._LABEL, schemas.LONG)])
            df = (
                reader.schema(schema).load(folders)
                if folders
                else empty_dataframe(self.spark, schema)
            )
        elif folders:
            df = reader.load(folders)
        else:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return df.withColumnRenamed(self._LABEL, COMMIT)

    def _write(self, df: DataFrame, commit_id: int | None) -> None:
        self.schema = self.schema or df.schema
        writer = df.write.format(self._file_format).partitionBy(*self._partition_by)
        self.commits.add(writer.options(**self._write_options).save, commit_id)


class AppendTable(_CommittedTable):
    """An append-only table. Any Spark batch or streaming reader can read its folder directly."""

    def append(self, df: DataFrame, commit_id: int | None = None) -> None:
        """Append ``df`` as ``commit_id``, by default the next ID. New IDs must be increasing."""
        self._write(df, commit_id)

    def unseen(
        self,
        df: DataFrame,
        keys: Sequence[str],
        materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    ) -> DataFrame:
        """Return the rows of ``df`` whose keys are not yet in the table.

        The incoming keys are broadcast if small enough, so a small increment does not shuffle the
        table's keys, and a very small one reads only the row groups that may contain them.
        Matched keys are written with ``materialize_fn``, which lets Spark broadcast them if they
        are few and split skewed partitions otherwise. Only the table's writer may call this method,
        because it also updates the `_KeyIndex`.
        """
        if not (commit_ids := sorted(self.commits)):
            return df
        self.schema = (
            self.schema or self.read_commits(commit_ids[-1:]).drop(COMMIT).schema
        )
        existing_keys = self._indexes.setdefault(
            tuple(keys), _KeyIndex(self, keys)
        ).read(commit_ids)
        if (
            len(filter_keys := df.select(keys[0]).distinct().take(_MAX_FILTER_KEYS + 1))
            <= _MAX_FILTER_KEYS
        ):
            existing_keys = existing_keys.filter(
                col(keys[0]).isin([value for (value,) in filter_keys])
            )
        incoming_keys = broadcast_if_small(df.select(*keys).distinct())
        matched_keys = materialize_fn(
            existing_keys.join(incoming_keys, list(keys), "left_semi")
        )
        return df.join(matched_keys, list(keys), "left_anti").select(*df.columns)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._load([self.path] if self.commits else []).drop(COMMIT)

    @cached_property
    def _indexes(self) -> dict[tuple[str, ...], "_KeyIndex"]:
        return {}


class _KeyIndex:
    """A table's keys compacted into a few sorted runs, so that a lookup need not scan every commit.

    The commits themselves are not compacted, because a streaming reader would treat rewritten rows
    as new. Run ``n`` ends before commit ``n`` and spans as many commits as the value of the lowest
    set bit of ``n``. Runs thus merge like the digits of a binary counter: a lookup reads O(log n)
    runs, and a key is rewritten O(log n) times. They are stored in a folder that Spark's readers
    ignore.
    """

    def __init__(self, table: AppendTable, keys: Sequence[str]) -> None:
        folder = f"{table.path}/_keys-{'-'.join(keys)}"
        schema = StructType([table.schema[key] for key in keys])
        self._runs = AppendTable(
            table.spark, folder, schema, **bloom_filter_options(keys[0])
        )
        self._table = table
        self._keys = keys

    def read(self, commit_ids: list[int]) -> DataFrame:
        """Read the keys in all of the table's ``commit_ids``, compacting first if enough are new."""
        compacted_end, end = self._runs.commits.latest() or 0, commit_ids[-1] + 1
        if compacted_end > end:
            raise RuntimeError(
                f"the newest commits are gone; remove {self._runs.path} as well"
            )
        for run_id in _get_runs_before(end - end % _COMMITS_PER_RUN):
            if run_id > compacted_end:
                start = run_id & (run_id - 1)
                runs_to_merge = [
                    prior_run
                    for prior_run in _get_runs_before(compacted_end)
                    if prior_run > start
                ]
                keys_df = self._keys_in(
                    runs_to_merge,
                    [n for n in commit_ids if compacted_end <= n < run_id],
                )
                self._runs.append(keys_df.orderBy(*self._keys), run_id)
                self._runs.commits.discard(runs_to_merge)
                compacted_end = run_id
        return self._keys_in(
            _get_runs_before(compacted_end),
            [n for n in commit_ids if n >= compacted_end],
        )

    def _keys_in(self, run_ids: list[int], commit_ids: list[int]) -> DataFrame:
        uncompacted_keys = self._table.read_commits(commit_ids).select(*self._keys)
        return uncompacted_keys.union(self._runs.read_commits(run_ids).drop(COMMIT))


def _get_runs_before(commit: int) -> list[int]:
    """Return the IDs of the runs that cover all commits before ``commit``, oldest first."""
    return [*_get_runs_before(commit & (commit - 1)), commit] if commit else []


class SnapshotTable(_CommittedTable):
    """A table replaced in full by each write. Readers see the previous snapshot until it commits."""

    _LABEL = SNAPSHOT

    def replace(self, df: DataFrame, commit_id: int | None = None) -> None:
        """Replace the table's contents with ``df``, as ``commit_id`` or by default the next ID."""
        self._write(df, commit_id)
        self.commits.release(keep=KEPT_SNAPSHOTS)

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self.read_commits(sorted(self.commits)[-1:]).drop(COMMIT)


class KeyedTable:
    """A merge-on-read table with one row per key, where upsert cost scales with the rows changed.

    An upsert appends a delta and a read takes the latest row per key. After ``fold_after`` upserts
    the table is compacted into a base snapshot, so a read never merges more than that many deltas.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        fold_after: int = 64,
    ) -> None:
        self.keys = list(keys)
        self._values = [name for name in schema.names if name not in keys]
        self._columns = schema.names
        self._fold_after = fold_after
        self._base = SnapshotTable(spark, f"{path}/base", schema)
        self._changes = AppendTable(spark, f"{path}/changes", schema)
        self.commits = self._changes.commits

    def upsert(self, df: DataFrame, commit_id: int) -> None:
        """Insert or replace one row per key, as ``commit_id``. Commit IDs must be increasing."""
        self._changes.append(df.select(*self._columns), commit_id)
        _, delta_commits = self._pieces()
        if len(delta_commits) >= self._fold_after:
            self._base.replace(
                self.read().sortWithinPartitions(*self.keys), delta_commits[-1]
            )
            self.commits.release(keep=self._fold_after)

    def changes(self, commit_id: int) -> DataFrame:
        """Read the rows written by a recent upsert."""
        return self._changes.read_commits([commit_id]).drop(COMMIT)

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        base_commits, delta_commits = self._pieces()
        versions = self._base.read_commits(base_commits).unionByName(
            self._changes.read_commits(delta_commits)
        )
        latest_values = [max_by(name, COMMIT).alias(name) for name in self._values]
        return versions.groupBy(*self.keys).agg(*latest_values).select(*self._columns)

    def _pieces(self) -> tuple[list[int], list[int]]:
        base_commits = sorted(self._base.commits)[-1:]
        return base_commits, [
            n for n in sorted(self.commits) if not base_commits or n > base_commits[0]
        ]


def publish(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Replace the `SnapshotTable` at ``path`` with ``df`` and read the new snapshot back."""
    table = SnapshotTable(df.sparkSession, path, df.schema, file_format, partition_by)
    table.replace(df)
    return table.read()
