"""Size-limited sampling of labelled texts for classifier training."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from speechlog.llm.words import sanitize_text
from speechlog.plans.broadcasting import lookup_join
from speechlog.plans.ordered import first_per_group
from speechlog.sources.workspace import IntermediateTables

# Maximum fraction of the sample's byte limit that a single text may use.
_MAX_SHARE = 1 / 16


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the number of distinct texts and total bytes in a training sample."""

    max_rows: int
    max_bytes: int
    seed: int = 0


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
    tables: IntermediateTables,
) -> DataFrame:
    """Sample full, distinct texts within ``limits`` as ``label``, ``text`` and sort key ``lot``.

    ``labels`` has ``doc_id`` and ``label``. The sample is balanced across labels as far as the data
    allows, so rare labels stay represented. Null labels and empty texts are skipped. Selection
    uses only hashes and sizes, so only the selected texts are shuffled.
    """
    text_hash = xxhash64(lit(limits.seed), "text").alias("lot")
    candidates = tables.write(
        documents.select("doc_id", text_hash, octet_length("text").alias("bytes"))
        .filter(col("bytes").between(1, limits.max_bytes * _MAX_SHARE))
        .join(labels.select("doc_id", "label").dropna().distinct(), "doc_id")
        .groupBy("label", "lot", "bytes")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    rank_in_label = (col("lot") / 2.0**64 + 0.5) * col("count")
    sort_keys = [rank_in_label, "lot", "label"]
    selected = (
        lookup_join(candidates, candidates.groupBy("label").count(), ["label"], "lot")
        .orderBy(*sort_keys)
        .limit(limits.max_rows)
        .withColumn("bytes", F.sum("bytes").over(Window.orderBy(*sort_keys)))
        .filter(col("bytes") <= limits.max_bytes)
        .select("doc_id", "lot", "label")
    )
    texts = documents.select("doc_id", text_hash, "text").join(
        broadcast(selected), ["doc_id", "lot"]
    )
    deduplicated = first_per_group(texts, ["label", "lot"], ["doc_id"])
    return tables.write(
        deduplicated.select("label", sanitize_text("text").alias("text"), "lot")
    )
