"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from speechlog.session import is_local
from speechlog.sources.filesystem import OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="speechlog-"))
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing a table to the shared folder.

    Unlike a checkpoint, a table gives the optimiser accurate size statistics. A checkpoint inherits
    its plan's size estimate, which grows in iterative joins until planning itself takes minutes.
    """
    return _write_and_read_back(rows, new_temp_path(rows.sparkSession, "table"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class IntermediateTables:
    """A context manager that tracks a computation's intermediate tables and deletes them on exit.

    Any result needed after the ``with`` block must be passed to `materialize` inside it.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, OwnedFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def write(self, rows: DataFrame) -> DataFrame:
        """Write a table as `materialize` does, but keep it only until it is released."""
        spark = rows.sparkSession
        folder = OwnedFolder.created(spark, new_temp_path(spark, "table"))
        self._folders[rows] = folder
        table = _write_and_read_back(rows, folder.path)
        self._folders[table] = self._folders.pop(rows)
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by `write`. They must not be read afterwards."""
        for table in tables:
            self._folders.pop(table).remove()


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
