"""Tests for joins, ranking and row numbering on skewed keys."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id
from corate.operators import skew
from corate.operators.matrix import MIN_PLUS, multiply
from corate.operators.ordering import top_k, with_position
from corate.operators.skew import (
    JoinLoad,
    lookup_join,
    make_reusable_lookup,
    tiled_join,
)
from tests.support import (
    assert_rows,
    get_executed_plan,
    count_shuffled_rows,
    collect_tuples,
)


@pytest.fixture
def counted_hot_rows(spark):
    """Return a lookup join where one key has a third of the rows, with auto-broadcast disabled."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "64",
    }.items():
        session.conf.set(name, value)
    skewed_df = session.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, -1, id % 1000) AS key", "id"
    )
    return lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")


def test_skew_join_applies_between_two_aggregations(counted_hot_rows):
    aggregated_df = counted_hot_rows.groupBy("key").agg(expr("sum(id / count)"))
    assert "skew=true" in get_executed_plan(aggregated_df)


def test_skew_join_applies_upstream_of_small_tiled_join(counted_hot_rows):
    small_df = counted_hot_rows.sparkSession.range(10)
    assert "skew=true" in get_executed_plan(
        tiled_join(small_df, counted_hot_rows, "id", JoinLoad(1e6))
    )


def test_reusable_lookup_shuffles_only_lookup_table_and_splits_hot_key(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_BUCKET", 5000)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(90_000).selectExpr(
        "IF(id % 3 = 0, -1, nullif(id % 1000, 0)) AS key", "id"
    )
    joined_df = make_reusable_lookup(skewed_df, "key")(
        session.range(-1, 1000).selectExpr("id key", "1 AS one")
    )
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).agg(
        F.sum("one").alias("rows")
    )
    assert 1000 < count_shuffled_rows(partition_sizes_df) < 1100
    partition_sizes = [partition.rows for partition in partition_sizes_df.collect()]
    assert sum(partition_sizes) == 90_000 - 60 and max(partition_sizes) < 15_000
    assert not session.catalog.listTables()


def to_neighbor_lists(ratings):
    """Build neighbor lists, treating each user as an item and their rated items as its neighbors."""
    neighbors_df = ratings.selectExpr(
        "user_id AS item", "item AS item2", "rating + 1 AS similarity"
    )
    return top_k(neighbors_df, "item", ["item2"], 5)


def to_edges(ratings):
    return ratings.selectExpr("item", "user_id + 100 AS item2", "rating AS length")


def test_tiled_join_matches_inner_join(table, small_tiles):
    row_counts = {
        1: (30, 17),
        2: (30, 1),
        3: (2, 40),
        4: (1, 1),
        5: (9, 0),
        6: (0, 9),
        None: (9, 9),
    }
    left = [
        (key, n) for key, (num_rows, _) in row_counts.items() for n in range(num_rows)
    ]
    right = [
        (key, n) for key, (_, num_rows) in row_counts.items() for n in range(num_rows)
    ]
    joined_df = tiled_join(
        table("key int, a int", left), table("key int, b int", right), "key"
    )
    assert_rows(
        joined_df, [(k, a, b) for k, a in left for k2, b in right if k and k == k2]
    )


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 1000, 1, 4).withColumn("group", col("id") % 2)
    top_df = top_k(df, "group", [desc("id")], 2)
    assert_rows(top_df, [(998, 0, 1), (996, 0, 2), (999, 1, 1), (997, 1, 2)])
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_top_k_with_large_k_limits_each_input_partition_first(spark):
    top_df = top_k(
        spark.range(0, 9000, 1, 4).withColumn("group", lit(0)), "group", ["id"], 1500
    )
    assert_rows(top_df, [(n, 0, n + 1) for n in range(1500)])


@pytest.mark.parametrize("count", [0, 1000])
def test_positions_are_contiguous_across_partitions(spark, count):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    indexed_df = with_position(session.range(count), [desc("id")])
    assert_rows(indexed_df, [(n, count - 1 - n) for n in range(count)])


def cells(matrix):
    return [
        (row, column, float(value)) for (row, column), value in np.ndenumerate(matrix)
    ]


def test_matrix_products_match_numpy(table, small_tiles):
    left, right = np.random.default_rng(0).integers(-3, 4, (2, 6, 6))
    left_df = table(
        "x int, y int, v double", [*cells(left), (0, None, 1.0), (None, 0, 1.0)]
    )
    right_df = table("value int, row int, z double", cells(right))
    assert_rows(multiply(left_df, right_df).drop("terms"), cells(left @ right))
    min_plus_product = (left[:, :, None] + right[None]).min(axis=1)
    assert_rows(
        multiply(left_df, right_df, MIN_PLUS).drop("terms"), cells(min_plus_product)
    )
