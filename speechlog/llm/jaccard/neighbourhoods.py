"""Filter and group candidate shingle sets before pivot-based partitioning.

Unrelated documents are all at distance 1 from each other and from every pivot, so pivots alone
would never split them into separate cells. Two overlap filters run first, neither of which can
drop a true link. The first prunes sets that share too few shingles to link to any other set. The
second groups the rest into overlapping neighbourhoods, which are then partitioned by pivot.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    posexplode,
    sort_array,
    sqrt,
    xxhash64,
)

from speechlog.functions.numeric import floor_div
from speechlog.llm.jaccard.shingles import JoinSettings
from speechlog.llm.words import mix_hash_bits
from speechlog.session import shuffle_partitions
from speechlog.sources.workspace import IntermediateTables

_OVERLAP_PER_WITNESS = 8
_SHINGLES_PER_BUCKET = 10_000_000
_POSTINGS_PER_CHUNK = 250_000
_MULTIPLE_OWNERS = -1

_POSTINGS_SCHEMA = "bucket int, shingles array<long>, owners array<long>"


def sketch_size(size: int, settings: JoinSettings) -> int:
    """Return how many of a set's lowest hashes `filter_candidate_classes` needs.

    A set of size ``n`` shares at least ``o = least_overlap(n)`` shingles with any linked set, so
    the ``k`` lowest shared hashes are among its ``n - o + k`` lowest. Here ``k = ceil(o / 8)``.
    """
    overlap = settings.least_overlap(size)
    return size - overlap + math.ceil(overlap / _OVERLAP_PER_WITNESS)


def filter_candidate_classes(
    sketches: DataFrame, classes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Keep the ``classes`` (``fingerprint``, ``size``, ``copies``) that may link to another set.

    A set can only link if enough ``shingles`` in its sketch also appear in other sets' sketches.
    ``sketches`` must be a materialized table so that task retries partition it deterministically.
    """
    total_shingles = classes.agg(F.sum(col("size") * col("copies"))).first()[0] or 0
    num_buckets = max(
        shuffle_partitions(sketches.sparkSession),
        total_shingles // _SHINGLES_PER_BUCKET,
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _pieces(batch):
                yield _pack_postings(
                    *_salt_postings(*_build_postings(chunk)), num_buckets
                )

    owner = xxhash64("fingerprint")
    shared_counts = (
        sketches.filter(col("size") > 0)
        .select(owner.alias("owner"), "shingles")
        .mapInArrow(emit_postings, _POSTINGS_SCHEMA)
        .repartitionById(num_buckets, "bucket")
        .mapInArrow(_count_shared_postings, "owner long, shared long")
        .groupBy("owner")
        .agg(F.sum("shared").alias("shared"))
    )
    min_match_size = _min_overlap(col("size"), settings)
    has_min_overlap = col("shared") * _OVERLAP_PER_WITNESS >= _min_overlap(
        min_match_size, settings
    )
    return classes.join(
        shared_counts, (owner == col("owner")) & has_min_overlap, "left_semi"
    )


def assign_initial_regions(
    sets: DataFrame, settings: JoinSettings, tables: IntermediateTables
) -> DataFrame:
    """Assign each ``node`` to one or a few initial regions so that linked sets share at least one.

    Each shared shingle maps to a ``host`` region, keyed by the smallest node that contains it.
    With shingles sorted by ascending frequency, nearly all the overlap of two linked sets follows
    their first shared shingle, so a set is only assigned to the hosts of its rarest shingles
    (prefix filtering). Boilerplate sorts last and creates no assignments, and a near-duplicate
    cluster has few hosts regardless of its size.

    For each assignment, ``marks`` lists the earlier regions that also contain the set.
    ``centrality`` is highest for the set that is the most likely source of its near duplicates.
    """
    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    shared_shingles = tables.write(
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("node").alias("host"))
        .filter(col("holders") > 1)
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), desc("host"))
    earlier_regions = F.slice("hosts", 1, col("earlier")).alias("marks")
    total_frequency = F.sum(col("count") * col("holders")).over(
        Window.partitionBy("node")
    )
    return (
        postings.join(shared_shingles, "shingle")
        .groupBy("node", "size", "holders", "host")
        .count()
        .withColumn("from_here", F.sum("count").over(frequency_window))
        .withColumn("centrality", total_frequency / sqrt("size"))
        .filter(col("from_here") >= _min_overlap(col("size"), settings))
        .groupBy("node", "centrality")
        .agg(sort_array(collect_set("host")).alias("hosts"))
        .select("*", posexplode("hosts").alias("earlier", "region"))
        .select("region", "node", "centrality", earlier_regions)
    )


def _min_overlap(size: Column, settings: JoinSettings) -> Column:
    return -floor_div(-size * settings.percent, 100)


def _pieces(sketches: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    end_offsets = np.cumsum(sketches["shingles"].value_lengths().to_numpy())
    boundaries = np.flatnonzero(np.diff(end_offsets // _POSTINGS_PER_CHUNK)) + 1
    return (
        sketches[start:stop]
        for start, stop in pairwise([0, *boundaries, len(sketches)])
    )


def _build_postings(sketches: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the distinct sketches into parallel arrays of shingle hashes and owner ids."""
    owners, first_indices = np.unique(sketches["owner"].to_numpy(), return_index=True)
    hash_lists = sketches["shingles"].take(first_indices)
    return np.array(hash_lists.flatten()), np.repeat(
        owners, hash_lists.value_lengths().to_numpy()
    )


def _salt_postings(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Salt frequent shingles to avoid bucket skew.

    Postings that already match within the chunk get the same salt. One unsalted sentinel posting
    is added per salted shingle so that owners in other chunks still count it as shared.
    """
    is_duplicate = pd.Series(shingles).duplicated(keep=False).to_numpy()
    shared_shingles = pd.unique(shingles[is_duplicate])
    salt = np.bitwise_xor.reduce(shingles) ^ owners[0]
    shingles[is_duplicate] = mix_hash_bits(
        (shingles[is_duplicate] ^ salt).view(np.uint64)
    ).view(np.int64)
    return np.append(shingles, shared_shingles), np.append(
        owners, np.full(len(shared_shingles), _MULTIPLE_OWNERS)
    )


def _pack_postings(
    shingles: np.ndarray, owners: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Pack postings into one row per bucket, which is much cheaper to shuffle than separate rows."""
    bucket_ids = (shingles % num_buckets).astype(np.int32)
    order = np.argsort(bucket_ids, kind="stable")
    unique_buckets, starts = np.unique(bucket_ids[order], return_index=True)
    offsets = np.append(starts, len(order)).astype(np.int32)
    lists = [
        pa.ListArray.from_arrays(offsets, values[order])
        for values in (shingles, owners)
    ]
    return pa.record_batch([unique_buckets, *lists], ["bucket", "shingles", "owners"])


def _count_shared_postings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the shingles each owner shares with other owners within one bucket."""
    if not (bucket_batches := list(batches)):
        return
    shingles, owners = (
        np.concatenate([batch[name].flatten().to_numpy() for batch in bucket_batches])
        for name in ("shingles", "owners")
    )
    postings = pd.DataFrame({"shingle": shingles, "owner": owners}, copy=False)
    postings = postings[postings.duplicated("shingle", keep=False)].drop_duplicates()
    counts = postings["owner"][
        postings.duplicated("shingle", keep=False)
    ].value_counts()
    yield pa.record_batch(
        [counts.index.to_numpy(), counts.to_numpy()], ["owner", "shared"]
    )
