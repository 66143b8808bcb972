"""Tests for joins, run numbering and graph algorithms on skewed inputs dominated by one hot key."""

import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from moodline.operators.graph import connected_components, page_rank, find_roots
from moodline.operators.joins import fits_broadcast, lookup
from moodline.operators.picking import top_per_group
from moodline.operators.runs import number_runs
from moodline.reports.retweets import influence
from moodline.sources.tables import Tables
from moodline.workspace import materialize
from tests.compare import assert_same_rows, physical_plan, collect_tuples
from tests.rows import create_df


@pytest.fixture
def many_tasks(spark_without_broadcasts):
    """Yield a session with AQE coalescing disabled, so small shuffle partitions are not merged."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark_without_broadcasts.conf.set(config_key, "false")
    yield spark_without_broadcasts
    spark_without_broadcasts.conf.unset(config_key)


def largest_task_share(df):
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_hot_join_key_is_spread_across_partitions(many_tasks):
    skewed_df = many_tasks.range(0, 8_000, numPartitions=16).selectExpr(
        "if(id % 4 > 0, 0, id) AS key"
    )
    lookup_df = materialize(
        many_tasks.range(100).selectExpr("id AS key", "-id AS found")
    )

    joined_df = lookup(skewed_df, lookup_df, "key")

    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert largest_task_share(joined_df) < 0.4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark_without_broadcasts, how):
    spark = spark_without_broadcasts
    key_expr = "if(id % 3 > 0, id % 2, id) AS key"
    skewed_df = spark.range(0, 600, numPartitions=7).selectExpr(key_expr, "id")
    lookup_df = materialize(
        spark.range(2, 60).selectExpr("id div 2 AS key", "id AS found")
    )

    assert_same_rows(
        lookup(skewed_df, lookup_df, "key", how), skewed_df.join(lookup_df, "key", how)
    )


def test_large_file_is_repartitioned_only_with_too_few_row_groups(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    documents = pa.table({"doc_id": range(4_000), "text": ["word " * 1_000] * 4_000})
    write_options = {"compression": "none", "use_dictionary": False}

    for row_group_size, expect_shuffle in ((4_000, True), (100, False)):
        base_dir = tmp_path / str(row_group_size)
        base_dir.mkdir()
        pq.write_table(
            documents, base_dir / "documents.parquet", row_group_size, **write_options
        )
        plan = physical_plan(Tables(spark, str(base_dir)).read_spread("documents"))
        assert ("Exchange" in plan) == expect_shuffle


def test_broadcast_requires_materialized_table_within_size_threshold(
    spark, spark_without_broadcasts
):
    assert fits_broadcast(materialize(spark.range(10)))
    assert not fits_broadcast(spark.range(10))
    assert not fits_broadcast(materialize(spark_without_broadcasts.range(10)))


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 100, numPartitions=4).selectExpr("id % 2 AS side", "id")
    top_df = top_per_group(df, ["side"], [F.desc("id")], 2)
    assert_same_rows(top_df, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])
    assert "row_number(), 2, Partial" in physical_plan(top_df)


@pytest.mark.parametrize("mean_run", [2, 300, 10**9])
def test_runs_are_numbered_across_partitions_of_hot_key(many_tasks, mean_run):
    rng = random.Random(mean_run)
    value = None
    rows = []
    for sequence_no in range(2_000):
        if rng.random() < 1 / mean_run:
            value = rng.choice(["a", "b", None])
        rows.append((5 if sequence_no % 4 else rng.randrange(12), sequence_no, value))

    expected = []
    for _, key_rows in groupby(sorted(rows), key=lambda row: row[0]):
        position = 0
        for run_no, (_, run) in enumerate(groupby(key_rows, key=lambda row: row[2]), 1):
            for run_position, row in enumerate(run, 1):
                position += 1
                expected.append((*row, position, run_no, run_position))

    skewed_df = create_df(many_tasks, "key int, n int, value string", rows)
    assert_same_rows(number_runs(skewed_df, "key", ["n"], "value"), expected)


def test_find_roots_handles_long_chain_hub_and_cycles(spark):
    chain = [(n, n - 1) for n in range(1, 300)]
    hub = [(1_000 + n, 150) for n in range(600)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-4, -3), (-5, -5)]

    roots_df = find_roots(
        create_df(spark, "node bigint, parent bigint", chain + hub + cycle)
    )

    assert_same_rows(
        roots_df, [(n, 0, n) for n, _ in chain] + [(n, 0, 151) for n, _ in hub]
    )


def test_connected_components_of_shuffled_path_star_and_random_edges(spark):
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(500, 900)),
        (7, 7),
        (500, 999),
    ]
    edges += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(200)]

    component_by_node = {node: {node} for a, b in edges if a != b for node in (a, b)}
    for a, b in edges:
        if a != b:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))

    components_df = connected_components(create_df(spark, "a bigint, b bigint", edges))
    assert_same_rows(
        components_df,
        [(node, min(component)) for node, component in component_by_node.items()],
    )


def exact_page_rank(edges):
    """Compute exact PageRank by solving rank = 0.15 + 0.85 * inflow as a linear system."""
    nodes = sorted({node for edge in edges for node in edge})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        adjacency[nodes.index(target), nodes.index(source)] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(zip(nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15))))


def test_influence_with_hub_rank_sink_and_dangling_nodes(spark):
    rng = random.Random(2)
    edges = [(n, 0) for n in range(3, 150)] + [(0, 1), (1, 2), (2, 1), (2, 1)]
    edges += [(rng.randrange(3, 150), rng.randrange(150, 200)) for _ in range(150)]
    retweets = [(*edge, "positive") for edge in edges]
    non_edge_tweets = [
        (0, 0, "negative"),
        (0, None, "negative"),
        (500, 500, "negative"),
    ]
    schema = "user_id bigint, retweet_of_user_id bigint, sentiment string"

    influence_df = influence(create_df(spark, schema, retweets + non_edge_tweets))
    metrics_by_user = {row[0]: row[1:] for row in collect_tuples(influence_df)}

    ranks = {user: rank for user, (rank, _, _) in metrics_by_user.items()}
    assert ranks == pytest.approx(exact_page_rank(edges), rel=1e-3)
    assert metrics_by_user[0][1:] == (147, pytest.approx(2 / 3))
    assert metrics_by_user[edges[-1][1]][2] is None


def test_page_rank_without_broadcasts(spark_without_broadcasts):
    edges = [(n, n % 3) for n in range(3, 40)] + [(0, 1), (1, 2)]
    schema = "source bigint, target bigint, weight bigint"
    ranks_df = page_rank(
        create_df(spark_without_broadcasts, schema, [(*edge, 1) for edge in edges])
    )
    assert dict(collect_tuples(ranks_df)) == pytest.approx(
        exact_page_rank(edges), rel=1e-3
    )
