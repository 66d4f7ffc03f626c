"""Streaming deduplication that scales to heavily duplicated rows."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(
    df: DataFrame, key: str, watermark: tuple[str, str]
) -> DataFrame:
    """Deduplicate a stream in which rows with the same ``key`` are exact duplicates.

    ``watermark`` is an (event-time column, delay) pair that controls when a key's state is evicted.
    Duplicates have the same event time, so none can be emitted after eviction.

    Spark's streaming deduplication has no map-side step and would send all duplicates of a key to
    one task, so each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    batch_deduped_df = df.mapInArrow(deduplicate_batches, df.schema)
    time_col, delay = watermark
    return batch_deduped_df.withWatermark(time_col, delay).dropDuplicates(
        [key, time_col]
    )
