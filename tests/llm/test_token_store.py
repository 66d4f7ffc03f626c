"""Tests for token id round trips through ORC, compared with tokenizing whole texts."""

import random
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from speechlog.llm import corpus, queries, tokenizing
from speechlog.llm.token_store import (
    StorageLayout,
    read_token_store,
    build_token_manifest,
    write_token_store,
)
from speechlog.llm.tokenizing import encode_documents, resolve_tokenizer_path
from speechlog.session import session_settings
from tests.llm.made_up import create_documents_df, generate_text
from tests.support import read_records, rows

BYTE_BPE_VOCABULARY = "byte_bpe_50k.json"


def encode_texts(
    texts: list[str | None], vocabulary: str = corpus.VOCABULARY_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def build_expected_manifest(sorted_docs: list[tuple]) -> list[tuple]:
    encoded_docs = encode_texts([text for _, text in sorted_docs])
    starts = accumulate(map(len, encoded_docs), initial=0)
    return [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, _), start, ids in zip(sorted_docs, starts, encoded_docs)
    ]


@pytest.mark.parametrize(
    ("vocabulary", "by_word"),
    [(corpus.VOCABULARY_FILE, True), (BYTE_BPE_VOCABULARY, False)],
)
def test_token_ids_match_whole_text_encoding(spark, monkeypatch, vocabulary, by_word):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 300)
    rng = random.Random(5)
    parts = [
        "It",
        "'s",
        "ΟΔΟΣ",
        "İ",
        "e",
        "́",
        "😀",
        "42",
        "<|endoftext|>",
        "...",
        "日本",
        "\0",
    ]
    parts += [" ", " ", " ", "\n", "\r\n", "\t", "\xa0", " ", "\x85", "\x1c"]
    texts = [None, "", " "] + [
        "".join(rng.choices(parts, k=n % 40)) for n in range(500)
    ]
    documents_df = create_documents_df(spark, enumerate(texts))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        actual = rows(
            encode_documents(
                documents_df, resolve_tokenizer_path(vocabulary), 1, by_word
            )
        )
    assert actual == [
        (n, len(ids), ids) for n, ids in enumerate(encode_texts(texts, vocabulary))
    ]


def test_word_cache_memory_is_bounded_for_texts_without_spaces(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 50_000)
    tokenizer_json = Tokenizer.from_file(
        resolve_tokenizer_path(corpus.VOCABULARY_FILE)
    ).to_str()
    encoder = tokenizing._WordEncoder(tokenizer_json)
    baseline_bytes = pa.total_allocated_bytes()
    texts = [generate_text(n, 500).replace(" ", "、") for n in range(60)]
    for text, ids in zip(texts, encode_texts(texts)):
        assert encoder.encode(pa.array([text])).to_pylist() == [ids[:-1]]
    assert pa.total_allocated_bytes() - baseline_bytes < 150_000


def test_by_word_mode_rejects_tokenizer_that_encodes_whitespace(spark):
    with pytest.raises(ValueError, match="white space"):
        encode_documents(
            create_documents_df(spark, []),
            resolve_tokenizer_path(BYTE_BPE_VOCABULARY),
            1,
            by_word=True,
        )


@pytest.mark.parametrize("count", [0, 7])
def test_round_trips_edge_case_rows_and_empty_input(spark, tmp_path, count):
    sorted_docs = [
        (None, "no id"),
        (-3, None),
        (0, ""),
        (4, "a tie"),
        (4, "b tie too"),
        (4, "b tie too"),
    ]
    sorted_docs = [*sorted_docs, (2**40, generate_text(1, 100_000))][:count]
    store_path = str(tmp_path / "store")
    tokenizer_path = resolve_tokenizer_path(corpus.VOCABULARY_FILE)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(
            create_documents_df(spark, reversed(sorted_docs)),
            store_path,
            tokenizer_path,
            1,
            by_word=True,
        )
    assert build_token_manifest(spark, store_path).orderBy(
        "start"
    ).collect() == build_expected_manifest(sorted_docs)


@pytest.mark.parametrize("text", ["concat('text ', id)", "'one and the same'"])
def test_skewed_doc_id_is_distributed_across_files(spark, tmp_path, text):
    skewed_df = spark.range(0, 2_000, 1, 8).selectExpr(
        "if(id < 9, id, NULL) doc_id", f"{text} text"
    )
    store_path = tmp_path / "store"
    tokenizer_path = resolve_tokenizer_path(corpus.VOCABULARY_FILE)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(skewed_df, str(store_path), tokenizer_path, 1, by_word=True)
    assert max(orc.ORCFile(file).nrows for file in store_path.glob("*.orc")) < 1_000

    manifest = build_token_manifest(spark, str(store_path)).orderBy("start").collect()
    assert [row.doc_id for row in manifest] == [None] * 1_991 + list(range(9))
    assert all(
        row.start + row.n_tokens == next_row.start
        for row, next_row in zip(manifest, manifest[1:])
    )


def test_stripes_are_read_in_parallel_and_pruned_by_their_indexes(spark, tmp_path):
    sorted_docs = [(2 * n, generate_text(n, 40)) for n in range(6_000)]
    store_path = tmp_path / "store"
    tokenizer_path = resolve_tokenizer_path(corpus.VOCABULARY_FILE)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        layout = StorageLayout(stripe_bytes=64 << 10)
        write_token_store(
            create_documents_df(spark, sorted_docs),
            str(store_path),
            tokenizer_path,
            1,
            True,
            layout,
        )
    [file] = map(orc.ORCFile, store_path.glob("*.orc"))
    assert (
        file.nstripes >= 3
        and file.row_index_stride == 1_000
        and file.file_version == "0.12"
    )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200k"}):
        partition_ids_df = (
            read_token_store(spark, str(store_path))
            .selectExpr("spark_partition_id()")
            .distinct()
        )
        assert partition_ids_df.count() >= 3
        assert rows(
            build_token_manifest(spark, str(store_path))
        ) == build_expected_manifest(sorted_docs)

    def count_matched_and_scanned_rows(doc_id: int) -> tuple[int, int]:
        lookup_df = read_token_store(spark, str(store_path), [doc_id])
        n_matched = len(lookup_df.collect())
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return n_matched, scan.metrics().apply("numOutputRows").value()

    assert count_matched_and_scanned_rows(5_000) == (1, 1_000)
    # This id is absent but within a row group's min/max, so only the Bloom filter can rule it out.
    assert count_matched_and_scanned_rows(5_001) == (0, 0)


def test_manifest_matches_reference_on_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    sorted_docs = sorted(
        (row["doc_id"], row["text"]) for row in read_records(data_dir, "documents")
    )
    assert rows(
        queries.token_store_manifest(spark, data_dir)
    ) == build_expected_manifest(sorted_docs)
