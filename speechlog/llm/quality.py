"""Document quality rules, with results stored in a ledger of failure bitmasks.

Texts are read once. The ledger stores each document's metrics and sets one bit per failed rule.
A policy is a mask over those bits, so changing the policy or running a rule ablation needs only
bitwise operations on the ledger and never rescans the texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from speechlog.llm.words import (
    TokenizedTexts,
    apply_text_udf,
    mix_hash_bits,
    limit_arrow_batch_size,
    tokenize_texts,
    struct_array,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letter_words",
    "n_capital_words",
)

# Failure condition per rule. A rule's position is its bit in stored ledgers, so only append rules.
# Thresholds for symbols, word length, letters and size follow Rae et al. (2021), appendix A.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 10 * n_words",
    "few_letters": "100 * n_letter_words < 80 * n_words",
    "mostly_capitals": "100 * n_capital_words > 50 * n_words",
    "mostly_repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "some_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "too_many_words": "n_words > 100000",
}

_RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}
_SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass. Released versions are immutable."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - set(RULES):
            raise ValueError(f"unknown quality rules: {sorted(unknown)}")

    def failures(self) -> Column:
        """Return a ledger row's failure bits, masked to the rules in this policy."""
        return col("failure_bits").bitwiseAND(
            sum(_RULE_BITS[name] for name in set(self.rules))
        )


BASE_POLICY = Policy(1, ("too_few_words", "repeated_phrases"))
STANDARD_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "short_words",
        "long_words",
        "few_letters",
        "mostly_capitals",
        "mostly_repeated_lines",
    ),
)
STRICT_POLICY = Policy(
    3, (*STANDARD_POLICY.rules, "some_repeated_lines", "too_many_words")
)


def build_ledger(documents: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the ``carry`` columns, `METRIC_COLUMNS` and ``failure_bits`` for each full ``text``.

    - ``word_chars``: code points in words. ``n_symbols``: characters among ``#*$%&|<>``.
    - ``n_lines``: non-blank lines. ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once.
    - ``n_letter_words``, ``n_capital_words``: words containing a letter; all-uppercase words.

    Rows are evaluated independently without a shuffle, so duplicate rows and null ids each get an
    entry and empty input gives empty output. A null text is treated as empty: its metrics are zero
    and it fails ``too_few_words``. Columns not in ``carry`` are dropped, regardless of name.
    """
    schema = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    metrics = documents.select(
        *carry, apply_text_udf(_compute_metrics, schema, "text").alias("_measured")
    )
    return metrics.select(*carry, "_measured.*").withColumn(
        "failure_bits", _failure_bits()
    )


def write_ledger(documents: DataFrame, path: str) -> DataFrame:
    """Write the ledger as Parquet and read it back. ``path`` must not exist.

    The ``evaluated_bits`` column records which rules existed at write time.
    """
    evaluated_bits = lit(sum(_RULE_BITS[name] for name in RULES)).cast("long")
    ledger = build_ledger(documents).withColumn("evaluated_bits", evaluated_bits)
    with limit_arrow_batch_size(documents.sparkSession):
        ledger.write.parquet(path)
    return documents.sparkSession.read.schema(ledger.schema).parquet(path)


def read_ledger(spark: SparkSession, *paths: str) -> DataFrame:
    """Read stored ledgers into one DataFrame, including those written with older rule sets.

    Stored results are preserved. Rules added since an entry was written are backfilled from its
    metrics, so a newer policy does not treat them as passed.
    """
    backfilled_bits = _failure_bits().bitwiseAND(bitwise_not("evaluated_bits"))
    merged_bits = col("failure_bits").bitwiseOR(backfilled_bits)
    return (
        spark.read.parquet(*paths)
        .withColumn("failure_bits", merged_bits)
        .drop("evaluated_bits")
    )


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add a ``kept`` flag and the ``policy_version`` used to compute it."""
    policy_columns = {
        "kept": policy.failures() == 0,
        "policy_version": lit(policy.version),
    }
    return ledger.withColumns(policy_columns)


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Compute the marginal effect of each ``rule`` on a policy; an empty ledger gives no rows.

    ``n_failing`` counts the documents that fail the rule. Of those, ``n_decided`` documents with
    ``words_decided`` words fail no other rule in the policy: they would be kept if a rule that is
    ``in_policy`` were removed, or dropped if a rule that is not were added.
    """
    counts_by_bitmask = ledger.groupBy("failure_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = [
        struct(
            lit(name).alias("rule"),
            lit(name in policy.rules).alias("in_policy"),
            lit(bit).cast("long").alias("bit"),
        )
        for name, bit in _RULE_BITS.items()
    ]
    fails_rule = col("failure_bits").bitwiseAND(col("bit")) != 0
    is_only_failure = fails_rule & (
        policy.failures().bitwiseAND(bitwise_not("bit")) == 0
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return (
        counts_by_bitmask.select("*", inline(array(*rules)))
        .groupBy("rule", "in_policy")
        .agg(
            sum_if("documents", fails_rule).alias("n_failing"),
            sum_if("documents", is_only_failure).alias("n_decided"),
            sum_if("words", is_only_failure).alias("words_decided"),
        )
    )


def _failure_bits() -> Column:
    bits = (
        when(expr(condition), _RULE_BITS[name]).otherwise(0)
        for name, condition in RULES.items()
    )
    return sum(bits).cast("long")


def _compute_metrics(texts: pa.Array) -> pa.StructArray:
    words = tokenize_texts(texts)
    vocabulary = words.vocabulary
    n_lines, n_dup_lines = _count_lines(texts)
    metrics = {
        "n_words": words.counts(),
        "word_chars": words.totals(pc.utf8_length(vocabulary)),
        "n_symbols": words.totals(
            pc.count_substring_regex(vocabulary, f"[{_SYMBOLS}]")
        ),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_words(words, width=3),
        "n_lines": n_lines,
        "n_letter_words": words.totals(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_capital_words": words.totals(pc.utf8_is_upper(vocabulary)),
    }
    return struct_array(
        **{name: metrics[name].astype(np.int64) for name in METRIC_COLUMNS}
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    counts = np.zeros((2, len(texts)), np.int64)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        lines = list(filter(bytes.strip, text.split(b"\n")))
        counts[:, row] = len(lines), len(lines) - len(set(lines))
    return counts[0], counts[1]


def _count_repeated_words(words: TokenizedTexts, width: int) -> np.ndarray:
    starts = np.flatnonzero(words.remaining() >= width)
    ngram_keys = words.window_hashes(width)[starts] + mix_hash_bits(
        words.rows[starts].astype(np.uint64)
    )
    duplicate_starts = starts[pd.Series(ngram_keys).duplicated(keep=False).to_numpy()]
    is_covered = np.zeros(len(words.rows), bool)
    for offset in range(width):
        is_covered[duplicate_starts + offset] = True
    return np.bincount(words.rows[is_covered], minlength=words.n_texts)
