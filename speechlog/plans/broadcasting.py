"""Size-checked broadcast joins, with fallbacks for inputs over the broadcast limit.

Adaptive query execution makes the same choice, but only after shuffling the large side too.
Measuring first avoids that shuffle. The measured side is computed twice, so it should be cheap.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length

from speechlog.plans.salting import salted_join

BROADCAST_LIMIT_BYTES = 32 * 1_048_576

_BYTES_PER_FIELD = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df``, sized as strings plus per-field overhead, fits the broadcast limit."""
    row_bytes = sum(
        coalesce(octet_length(col(name).cast("string")), lit(0)) + _BYTES_PER_FIELD
        for name in df.columns
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the limit; otherwise a join shuffles it as usual."""
    return broadcast(df) if fits_broadcast(df) else df


def semi_join_by_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a large DataFrame to the rows whose non-null ``key`` appears in ``keys_df``.

    Avoids shuffling the full rows if either the included or the excluded keys can be broadcast.
    """
    included_keys = keys_df.select(key)
    if fits_broadcast(included_keys):
        return df.join(broadcast(included_keys), key, "left_semi")
    excluded_keys = df.select(key).join(included_keys, key, "left_anti")
    return df.join(broadcast_if_small(excluded_keys), key, "left_anti")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join skewed rows to a unique-key lookup, broadcasting it if it fits and salting otherwise."""
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, spread_by, how)
