"""Queries that run each operator on a full corpus directory, taking ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from speechlog.llm import corpus, language_id, mixing, quality, toxicity
from speechlog.llm.chat import render_per_role
from speechlog.llm.corpus import load
from speechlog.llm.decontamination import find_contamination
from speechlog.llm.extraction import main_text
from speechlog.llm.jaccard.join import jaccard_join
from speechlog.llm.token_store import build_token_manifest, write_token_store
from speechlog.llm.tokenizing import resolve_tokenizer_path
from speechlog.llm.warc.pages import archive_pages, read_archived_pages
from speechlog.sources.workspace import new_temp_path


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds from training."""
    documents = load(spark, data_dir, "documents")
    held_out = corpus.assign_fold(5) == 0
    model = toxicity.fit_toxicity(
        documents, load(spark, data_dir, "labels").filter(~held_out)
    )
    predictions = toxicity.score_toxicity(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mix, with one row per document and epoch in which it is used."""
    token_counts = mixing.count_tokens(load(spark, data_dir, "documents"))
    plan = mixing.plan_mix(token_counts, corpus.RECIPE)
    return mixing.sample_mix(
        token_counts, plan, corpus.RECIPE, carry=token_counts.columns
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    classifier = main_text.fit_block_classifier(main_text.load_labelled_pages(spark))
    return main_text.extract_main_text(load(spark, data_dir, "pages"), classifier)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with the spans to train on."""
    return render_per_role(load(spark, data_dir, "conversations"))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failure bits and whether it passes the standard policy."""
    ledger = quality.write_ledger(
        load(spark, data_dir, "documents"), new_temp_path(spark, "ledger")
    )
    return quality.apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (quality.BASE_POLICY.failures() != 0).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count at a 0.8 Jaccard threshold."""
    return jaccard_join(load(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    documents = load(spark, data_dir, "documents")
    benchmark = load(spark, data_dir, "benchmark")
    return find_contamination(documents, benchmark)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with deduplicated payloads, and read back every page's record."""
    archive_dir = new_temp_path(spark, "archives")
    archive_pages(load(spark, data_dir, "pages"), archive_dir)
    return read_archived_pages(spark, archive_dir)


def token_store_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to ORC as token ids, and read back each one's location and checksum."""
    store_path = new_temp_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(corpus.VOCABULARY_FILE)
    documents = load(spark, data_dir, "documents")
    write_token_store(
        documents, store_path, tokenizer_path, corpus.EOS_TOKEN_ID, by_word=True
    )
    return build_token_manifest(spark, store_path)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    documents = load(spark, data_dir, "documents")
    held_out = corpus.assign_fold(4) == 2
    model = language_id.fit_language_model(documents.filter(~held_out))
    predictions = language_id.identify_languages(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )
