"""Packing of the service's folders into Parquet tables to avoid file listing in downstream jobs."""

from typing import Literal

from pyspark.sql import SparkSession

from speechlog.sources import folders


def pack_folder(
    spark: SparkSession,
    kind: Literal["events", "logs", "audio"],
    folder: str,
    output: str,
) -> None:
    """Write a folder as a new Parquet table that any job can read in place of the folder."""
    if not folders.is_packed(output):
        raise ValueError(
            f"the name of a packed folder must end in {folders.PACKED_SUFFIX}"
        )
    readers = {
        "events": lambda: folders.read_event_folder(spark, folder, keep_empty=True),
        "logs": lambda: folders.read_log_lines(spark, folder, keep_empty=True),
        "audio": lambda: folders.read_audio(spark, folder),
    }
    readers[kind]().hint("rebalance").write.parquet(output)
