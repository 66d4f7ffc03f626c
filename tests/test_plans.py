"""Test skew-resistant plans against brute-force results, with one hot key in half of the rows."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, spark_partition_id

from speechlog import schemas
from speechlog.plans import broadcasting, ordered
from speechlog.plans.components import connected_components
from speechlog.plans.quantiles import exact_percentiles, value_histogram
from speechlog.plans.salting import salted_join, with_group_summary
from speechlog.queries.audio import audio_sharing_groups
from speechlog.session import session_settings
from tests.awkward import write_edge_case_tables
from tests.support import create_df, read_records, rows

POINT_SCHEMA = schemas.record(
    id=schemas.LONG, key=schemas.STRING, time=schemas.LONG, value=schemas.DOUBLE
)
EDGE_SCHEMA = schemas.record(a=schemas.LONG, b=schemas.LONG)

MANY_PARTITIONS_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_RNG = random.Random(7)
POINTS = [
    {
        "id": point_id,
        "key": _RNG.choice(["hot", f"k{_RNG.randrange(40)}"]),
        "time": _RNG.randrange(-50, 50),
        "value": _RNG.choice(
            [1.0, 1.0 + _RNG.random() / 1e4, 10 ** _RNG.uniform(-5, 5)]
        ),
    }
    for point_id in range(800)
]


def get_points_with_same_key(point):
    return [other for other in POINTS if other["key"] == point["key"]]


def brute_force_components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def test_running_sum_numbers_rows_across_blocks(spark):
    block = floor(col("id") / 37)
    numbered_df = ordered.running_sum(
        create_df(spark, POINT_SCHEMA, POINTS),
        "place",
        lit(1),
        keys=["key"],
        block=block,
        order=["id"],
    )
    expected = [
        (p["id"], sum(other["id"] <= p["id"] for other in get_points_with_same_key(p)))
        for p in POINTS
    ]
    assert rows(numbered_df, "id", "place") == expected


def test_earlier_max_excludes_ties(spark):
    with session_settings(spark, MANY_PARTITIONS_SETTINGS):
        blocks_df = ordered.assign_range_blocks(
            create_df(spark, POINT_SCHEMA, POINTS), ["time"]
        )
    result_df = ordered.earlier_max(
        blocks_df, "peak", col("value"), keys=["key"], block=col("block"), order="time"
    )
    expected = [
        (
            p["id"],
            max(
                (
                    o["value"]
                    for o in get_points_with_same_key(p)
                    if o["time"] < p["time"]
                ),
                default=None,
            ),
        )
        for p in POINTS
    ]
    assert rows(result_df, "id", "peak") == expected


def test_percentiles_are_exact(spark):
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    with session_settings(spark, MANY_PARTITIONS_SETTINGS):
        histogram_df = value_histogram(
            create_df(spark, POINT_SCHEMA, POINTS), ["key"], "value"
        )
    assert histogram_df.filter("key = 'hot'").select("block").distinct().count() > 3
    expected = set()
    for point in POINTS:
        values = sorted(other["value"] for other in get_points_with_same_key(point))
        percentile_values = [
            values[math.ceil(len(values) * p / 100) - 1] for p in percentiles.values()
        ]
        expected.add((point["key"], len(values), *percentile_values))
    assert rows(
        exact_percentiles(histogram_df, ["key"], "value", percentiles)
    ) == sorted(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [0, broadcasting.BROADCAST_LIMIT_BYTES])
def test_lookup_join_matches_plain_join_with_and_without_broadcast(
    spark, monkeypatch, how, limit
):
    monkeypatch.setattr(broadcasting, "BROADCAST_LIMIT_BYTES", limit)
    points_df = create_df(spark, POINT_SCHEMA, [*POINTS, {"id": -1}])
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("k3", 2), ("unused", 3)], "key string, label long"
    )
    assert broadcasting.fits_broadcast(lookup_df) == (limit > 0)
    result_df = broadcasting.lookup_join(points_df, lookup_df, ["key"], "id", how)
    assert rows(result_df) == rows(points_df.join(lookup_df, "key", how))


def test_salting_distributes_hot_key_across_partitions(spark):
    points_df = create_df(spark, POINT_SCHEMA, POINTS).filter("key = 'hot'")
    aggregations = [F.count("*").alias("peers")]
    shuffle_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
    }
    with session_settings(spark, shuffle_join_settings):
        for joined_df in (
            salted_join(
                points_df, points_df.groupBy("key").agg(*aggregations), ["key"], "id"
            ),
            with_group_summary(
                points_df, ["key"], "id", aggregations, col("peers") > 1
            ),
        ):
            actual = joined_df.select("peers", spark_partition_id()).collect()
            assert (
                {count for count, _ in actual} == {len(actual)} == {points_df.count()}
            )
            assert (
                max(Counter(partition for _, partition in actual).values())
                < len(actual) / 3
            )


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(1_000, node) for node in range(1_001, 1_300)]
    edges += [tuple(rng.sample(range(2_000, 2_400), 2)) for _ in range(180)]
    records = [{"a": a, "b": b} for a, b in [*edges, *edges[:5], (9_999, 9_999)]]
    actual = defaultdict(set)
    for node, component in connected_components(
        create_df(spark, EDGE_SCHEMA, records)
    ).collect():
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, brute_force_components(edges).values())
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_sharing_groups_match_brute_force(spark, data_root, tmp_path, tables):
    sample_dir = str(data_root / "sf0.01")
    data_dir = (
        sample_dir if tables == "sample" else write_edge_case_tables(tmp_path, seed=2)
    )
    stored_names = {file["name"] for file in read_records(data_dir, "audio_files")}
    downloads = [
        (download["client_ip"], download["name"])
        for download in read_records(data_dir, "audio_downloads")
        if download["client_ip"] is not None and download["name"] in stored_names
    ]
    groups = brute_force_components(
        (("client", client), ("file", name)) for client, name in downloads
    )
    expected = set()
    for client, _ in downloads:
        group = groups["client", client]
        clients = [member for kind, member in group if kind == "client"]
        expected.add((client, min(clients), len(clients), len(group) - len(clients)))
    assert rows(audio_sharing_groups(spark, data_dir)) == sorted(expected)
