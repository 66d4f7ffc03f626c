"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory. Each result is materialized to shared storage before the next
stage starts, so losing an executor recomputes at most part of one stage.

    spark-submit corpus_pipeline.py CORPUS_FOLDER TOKEN_STORE
"""

import argparse
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from speechlog.llm import corpus, mixing, quality
from speechlog.llm.corpus import DOCUMENT_COLUMNS
from speechlog.llm.decontamination import decontaminate
from speechlog.llm.jaccard.join import drop_near_duplicates
from speechlog.llm.token_store import build_token_manifest, write_token_store
from speechlog.llm.tokenizing import resolve_tokenizer_path
from speechlog.session import build_session
from speechlog.sources.workspace import IntermediateTables, materialize, new_temp_path

# Cap at one epoch so that upsampling does not reintroduce duplicates after deduplication.
RECIPE = replace(corpus.RECIPE, max_epochs=1)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the default quality policy. Drops null and empty texts, but does not deduplicate."""
    ledger = quality.build_ledger(docs, carry=DOCUMENT_COLUMNS)
    return quality.apply_policy(ledger).filter("kept").select(*DOCUMENT_COLUMNS)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate group. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a benchmark item. Keeps all others, including nulls and duplicates."""
    return decontaminate(
        docs.select(*DOCUMENT_COLUMNS), corpus.load(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by the recipe's weights. A null language or source forms its own group."""
    plan = mixing.plan_mix(mixing.count_tokens(docs), RECIPE)
    return mixing.sample_mix(docs, plan, RECIPE, carry=DOCUMENT_COLUMNS).select(
        *DOCUMENT_COLUMNS
    )


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Write token ids to ``store`` (default: ``tokens-*`` in shared storage); return the manifest.

    A null or empty text is stored as a single EOS token.
    """
    store = store or new_temp_path(spark, "tokens")
    write_token_store(
        docs,
        store,
        resolve_tokenizer_path(corpus.VOCABULARY_FILE),
        corpus.EOS_TOKEN_ID,
        by_word=True,
    )
    return build_token_manifest(spark, store)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, store: str | None = None) -> DataFrame:
    """Run `STAGES` on the documents in ``sf_dir`` and return the token store's manifest.

    Every stage ignores columns outside the document schema and returns no rows for empty input.
    """
    *filter_stages, (_, last_stage) = STAGES
    docs = corpus.load(spark, sf_dir, "documents")
    with IntermediateTables() as tables:
        previous_outputs = []
        for _, stage in filter_stages:
            docs = tables.write(stage(spark, docs, sf_dir))
            tables.release(*previous_outputs)
            previous_outputs = [docs]
        return materialize(last_stage(spark, docs, sf_dir, store))


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("store", help="a new folder for the token ids")
    args = parser.parse_args()
    manifest = run(build_session(), args.corpus, args.store)
    manifest.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
