"""Readers for a data folder, which holds one ``<name>.parquet`` per entry in `schemas.TABLES`."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from speechlog import schemas
from speechlog.sources import filesystem

SNAPSHOT = "snapshot"

# By default, Spark skips files over a week older than the newest one, such as restored files.
WATCH_DEFAULTS = {"maxFileAge": "365000d"}


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema.

    If the folder is partitioned by snapshot, only the latest snapshot is read. This allows one
    job's output path to be used as the next job's input.
    """
    latest_snapshot = max(
        filesystem.list_partition_numbers(spark, path, SNAPSHOT), default=None
    )
    read_path = (
        path if latest_snapshot is None else f"{path}/{SNAPSHOT}={latest_snapshot}"
    )
    return spark.read.schema(schema).parquet(read_path).select(*schema.names)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a table from ``data_dir`` using its declared schema."""
    return read_table(spark, get_table_path(data_dir, table), schemas.TABLES[table])


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins against it are optimized away."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


def watch_table(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream rows from Parquet files as they arrive under ``path``.

    ``options`` are passed to Spark's file source, e.g. ``maxBytesPerTrigger`` to rate-limit a
    backlog. Files of any age are read unless ``maxFileAge`` is set.
    """
    reader = spark.readStream.schema(schema).options(**WATCH_DEFAULTS | options)
    return reader.parquet(path, recursiveFileLookup=True)


def warn_of_hidden_files(spark: SparkSession, path: str) -> None:
    """Warn if a streaming source folder contains hidden files, which Spark ignores."""
    if hidden := filesystem.list_hidden_names(spark, path):
        example = f"{path}/{min(hidden)}"
        warnings.warn(
            f"{len(hidden)} hidden files will not be streamed, such as {example}"
        )
