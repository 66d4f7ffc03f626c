"""Test output table idempotency, recovery from failed writes, and the shared workspace."""

from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, md5, raise_error

from speechlog import schemas
from speechlog.session import session_settings
from speechlog.sources import tables, workspace
from speechlog.sources.datasets import read_table
from tests.support import create_df, rows, fail_at_commit, write_table

KEY_VALUE_SCHEMA = schemas.record(key=schemas.STRING, value=schemas.LONG)


def create_key_value_df(spark, **values):
    return create_df(
        spark,
        KEY_VALUE_SCHEMA,
        [{"key": key, "value": value} for key, value in values.items()],
    )


def test_append_is_idempotent_per_commit(spark, tmp_path):
    table = tables.AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert rows(table.read()) == []
    table.append(create_key_value_df(spark, a=1), 0)
    table.append(create_key_value_df(spark, a=2), 0)
    table.append(table.unseen(create_key_value_df(spark, a=3, b=4), ["key"]))
    assert rows(table.read()) == [("a", 1), ("b", 4)]
    assert rows(read_table(spark, str(tmp_path), KEY_VALUE_SCHEMA)) == [
        ("a", 1),
        ("b", 4),
    ]


def test_small_key_lookup_avoids_full_table_scan(spark, tmp_path):
    table = tables.AppendTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, **tables.bloom_filter_options("key")
    )
    key_col = md5(col("id").cast("string")).alias("key")
    incoming_df = spark.range(-50, 1).select(key_col)
    scanned_row_counts = []

    def record_scanned_rows(existing_df):
        existing_df.collect()
        scan = existing_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        scanned_row_counts.append(scan.metrics().apply("numOutputRows").value())
        return existing_df

    for start in range(0, 20_000, 5_000):
        table.append(
            spark.range(start, start + 5_000, 1, 1).select(
                key_col, col("id").alias("value")
            )
        )
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            assert table.unseen(incoming_df, ["key"], record_scanned_rows).count() == 50
    assert scanned_row_counts == [5_000] * 4


def test_key_lookup_scans_few_directories_as_commits_accumulate(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_COMMITS_PER_RUN", 4)
    table, scanned_dir_counts = (
        tables.AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA),
        [],
    )
    incoming_df = spark.range(300).selectExpr("string(id) AS key", "id AS value")

    def record_scanned_dirs(existing_df):
        scanned_dir_counts.append(
            len({Path(file).parent for file in existing_df.inputFiles()})
        )
        return existing_df

    def commit_and_find_unseen(commit_ids: range) -> set[int]:
        for commit_id in commit_ids:
            write_table(
                tmp_path / f"commit={commit_id}/part.parquet",
                KEY_VALUE_SCHEMA,
                [{"key": str(commit_id)}],
            )
        return {
            row.value
            for row in table.unseen(incoming_df, ["key"], record_scanned_dirs).collect()
        }

    def list_compacted_runs() -> list[int]:
        return sorted(tables.CommitDirectory(spark, f"{tmp_path}/_keys-key"))

    for start, stop in pairwise([0, 3, 5, 14, 17, 134]):
        assert commit_and_find_unseen(range(start, stop)) == set(range(stop, 300))
    assert scanned_dir_counts == [3, 2, 4, 2, 4] and list_compacted_runs() == [128, 132]

    table = tables.AppendTable(spark, str(tmp_path))
    assert commit_and_find_unseen(range(290, 293)) == set(range(134, 300)) - {
        290,
        291,
        292,
    }
    assert list_compacted_runs() == [128, 132, 256, 288, 292]
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 137


@pytest.mark.parametrize("written", [False, True])
def test_interrupted_key_compaction_loses_no_keys(spark, tmp_path, written):
    for commit_id in range(50):
        write_table(
            tmp_path / f"commit={commit_id}/part.parquet",
            KEY_VALUE_SCHEMA,
            [{"key": f"k{commit_id}"}],
        )
    incoming_df = create_key_value_df(spark, k0=0, k40=0, k49=0, new=1)
    with fail_at_commit("_keys-key", 48, written), pytest.raises(InterruptedError):
        tables.AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).unseen(
            incoming_df, ["key"]
        )
    reopened_table = tables.AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert rows(reopened_table.unseen(incoming_df, ["key"])) == [("new", 1)]


def test_intermediate_tables_are_removed_on_failure(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with pytest.raises(
        Exception, match="lost"
    ), workspace.IntermediateTables() as intermediate_tables:
        assert rows(intermediate_tables.write(create_key_value_df(spark, a=1))) == [
            ("a", 1)
        ]
        intermediate_tables.write(
            spark.range(1).select(raise_error("lost").cast("string").alias("key"))
        )
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_failed_publish_preserves_existing_rows(spark, tmp_path):
    tables.publish(create_key_value_df(spark, a=1), str(tmp_path))
    failing_df = spark.range(1).select(
        raise_error("lost").cast("string").alias("key"), "id"
    )
    with pytest.raises(Exception, match="lost"):
        tables.publish(failing_df, str(tmp_path))
    assert rows(read_table(spark, str(tmp_path), KEY_VALUE_SCHEMA)) == [("a", 1)]
    tables.publish(create_key_value_df(spark, b=2), str(tmp_path))
    assert rows(read_table(spark, str(tmp_path), KEY_VALUE_SCHEMA)) == [("b", 2)]


def test_writer_expires_only_its_own_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "KEPT_SNAPSHOTS", 2)
    tables.publish(create_key_value_df(spark, earlier=0), str(tmp_path))
    table = tables.SnapshotTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for value in range(4):
        table.replace(create_key_value_df(spark, later=value))
    assert sorted(table.commits) == [0, 3, 4]
    assert rows(table.read()) == [("later", 3)]


def test_upserts_persist_after_compaction_and_reopening(spark, tmp_path):
    table = tables.KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], fold_after=3
    )
    expected = {}
    for i in range(8):
        changes = {f"k{i % 5}": i, "always": None if i % 2 else i}
        table.upsert(create_key_value_df(spark, **changes), i * 10)
        expected |= changes
        assert dict(rows(table.read())) == expected
    assert len(list(table.commits)) < 8
    assert (
        dict(
            rows(
                tables.KeyedTable(
                    spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]
                ).read()
            )
        )
        == expected
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = workspace.materialize(create_key_value_df(spark, a=1))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert rows(materialized_df) == [("a", 1)]


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
