"""Salted joins that distribute a skewed key across many tasks.

The salt is derived from a column that varies within a key. The other side is replicated only for
the salts that occur for each key, so rare keys add no overhead. The salt is a hash rather than a
random number, so retried tasks partition their rows deterministically.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64

from speechlog.functions.numeric import non_null_join_key
from speechlog.session import shuffle_partitions

_SALT = "_salt"
_SALTS_PER_PARTITION = 4


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table that has at most one row per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    salted_df = _add_salt(df, spread_by)
    replicated_lookup = (
        salted_df.select(*keys, _SALT).distinct().join(lookup, list(keys))
    )
    return salted_df.join(replicated_lookup, [*keys, _SALT], how).drop(_SALT)


def with_group_summary(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    summary: Sequence[Column],
    having: Column,
) -> DataFrame:
    """Add each group's ``summary`` aggregates to its rows, keeping groups that satisfy ``having``.

    This is a skew-resistant alternative to a window over the whole group followed by a filter.
    """
    salted_df = _add_salt(df, spread_by)
    summary_df = (
        salted_df.groupBy(*keys)
        .agg(*summary, collect_set(_SALT).alias(_SALT))
        .filter(having)
        .withColumn(_SALT, explode(_SALT))
    )
    return salted_df.join(summary_df, [*keys, _SALT]).drop(_SALT)


def _add_salt(df: DataFrame, spread_by: str) -> DataFrame:
    num_salts = lit(_SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession))
    return df.withColumn(_SALT, non_null_join_key(pmod(xxhash64(spread_by), num_salts)))
