"""Token ids stored as ORC files in ascending ``doc_id`` order.

Each row is one document: ``doc_id``, ``n_tokens`` and ``ids``, which ORC stores as run-length
encoded integer streams. Files are split into stripes that tasks can read in parallel. Each stripe
has a row index and Bloom filters on ``doc_id``, so a lookup decodes only the row groups that may
contain a requested document. Counting tokens does not decode any ids.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    spark_partition_id,
    xxhash64,
)

from speechlog.llm.tokenizing import ENCODED_SCHEMA, encode_documents
from speechlog.plans.ordered import running_sum
from speechlog.sources.workspace import materialize


@dataclass(frozen=True)
class StorageLayout:
    """ORC file settings: stripe size, row index stride, Bloom filter error rate and compression."""

    stripe_bytes: int = 16 << 20
    rows_per_group: int = 1_000
    bloom_error_rate: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str | int | float]:
        """Return these settings as Spark ORC writer options."""
        return {
            "compression": self.compression,
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_group,
            "orc.create.index": "true",
            "orc.row.index.stride": self.rows_per_group,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_error_rate,
            # This file version uses RLE v2, the more compact integer run-length encoding.
            "orc.write.format": "0.12",
        }


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    by_word: bool = False,
    layout: StorageLayout = StorageLayout(),
) -> None:
    """Tokenize full texts with `encode_documents` and write them to ``path``, which must not exist.

    Files are range-partitioned by ``doc_id``, in part number order. A null text is stored as just
    ``eos_id``. Null ids sort first. Rows with duplicate ids are all stored, ordered by text length
    and then by hash, and may span several files. Other columns are ignored, and empty input
    produces an empty store.
    """
    keyed_df = documents.select(
        "doc_id",
        "text",
        octet_length("text").alias("bytes"),
        xxhash64("text").alias("lot"),
        # Salt to spread duplicate rows across partitions. It is stable across task retries.
        spark_partition_id().alias("origin"),
    )
    sort_cols = "doc_id", "bytes", "lot"
    sorted_df = keyed_df.repartitionByRange(*sort_cols, "origin").sortWithinPartitions(
        *sort_cols
    )
    encoded_df = encode_documents(sorted_df, tokenizer_path, eos_id, by_word)
    encoded_df.write.options(**layout.options()).orc(path)


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read all documents, or only those in ``doc_ids``. Filters on ``doc_id`` use the indexes."""
    store_df = spark.read.schema(ENCODED_SCHEMA).orc(path)
    return (
        store_df
        if doc_ids is None
        else store_df.filter(col("doc_id").isin(list(doc_ids)))
    )


def build_token_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a token store and return each document's ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` is the number of tokens stored before the document. The checksum is computed over its
    token ids as little-endian unsigned 32-bit integers.
    """
    positioned_df = read_token_store(spark, path).select(
        "doc_id",
        regexp_extract("_metadata.file_name", r"^part-(\d+)", 1)
        .cast("long")
        .alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
        "ids",
    )
    schema = (
        "doc_id long, file long, split long, row long, n_tokens long, ids_crc32 long"
    )
    offsets_df = running_sum(
        materialize(positioned_df.mapInArrow(_compute_checksums, schema)),
        "end",
        col("n_tokens"),
        keys=[],
        block=col("file"),
        order=["doc_id", "split", "row"],
    )
    start = col("end") - col("n_tokens")
    return offsets_df.select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def _compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        id_lists = batch["ids"]
        ids = id_lists.values.to_numpy().astype("<i4", copy=False)
        checksums = [
            zlib.crc32(ids[start:stop])
            for start, stop in pairwise(id_lists.offsets.to_pylist())
        ]
        yield (
            batch.drop_columns("ids")
            .append_column("n_tokens", id_lists.value_lengths().cast("int64"))
            .append_column("ids_crc32", pa.array(checksums, pa.int64()))
        )
