"""Corpus table schemas, loading helpers and preprocessing configuration."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from speechlog.llm.mixing import MixConfig
from speechlog.sources.datasets import get_table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

# Upweight curated sources and lower-resource languages.
RECIPE = MixConfig(
    domains={f"src{n}": "reference" if n < 5 else "news" for n in range(1, 10)},
    default_domain="web",
    domain_weights={"web": 0.45, "news": 0.25, "reference": 0.3},
    language_weights={"en": 9, "de": 4, "fr": 4, "es": 3},
    source_weights={"src0": 3},
    share=0.8,
    max_epochs=2,
    seed=1,
)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the corpus directory using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        get_table_path(data_dir, table)
    )


def assign_fold(num_folds: int) -> Column:
    """Assign a fold by hashing ``doc_id``. Deterministic across runs and engines."""
    return crc32(col("doc_id").cast("string")) % num_folds
