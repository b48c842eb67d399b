"""Test helpers for building small DataFrames, comparing results and computing brute-force references."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import product

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corate.sources.warehouse import SCHEMAS, table_path

RATINGS_SCHEMA = "user_id string, item string, rating double"
NUMERIC_ID_RATINGS_SCHEMA = "user_id bigint, item bigint, rating double"
INTERACTIONS_SCHEMA = "user_id bigint, item bigint"

# D has zero variance, E has one rater, F has no co-rated items, and Z has a zero-norm vector.
RATINGS_BY_USER = {
    "u1": {"A": 5, "B": 4, "C": 1, "D": 3},
    "u2": {"A": 4, "B": 5, "C": 2, "D": 3},
    "u3": {"A": 1, "B": 2, "C": 5},
    "u4": {"A": 3, "E": 2},
    "u5": {"B": 3, "Z": 0},
    "u6": {"F": 4},
}
TINY_RATINGS = [
    (user, item, float(x))
    for user, ratings in RATINGS_BY_USER.items()
    for item, x in ratings.items()
]


def at(**offset):
    """Return the timestamp at the given offset from 2024-12-01 00:00 UTC."""
    return datetime(2024, 12, 1, tzinfo=UTC) + timedelta(**offset)


def make_table(spark, schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def collect_tuples(df):
    """Collect a DataFrame as a sorted list of tuples, with timestamps in UTC."""
    rows = [tuple(row.values()) for row in df.toArrow().to_pylist()]
    return sort_rows(rows)


def sort_rows(rows):
    def sort_key(row):
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | None)
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual_rows = collect_tuples(df)
    expected_rows = sort_rows(expected)
    approx_rows = [
        tuple(
            pytest.approx(v, abs=tolerance) if isinstance(v, float) else v for v in row
        )
        for row in expected_rows
    ]
    assert actual_rows == approx_rows


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for every warehouse table."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def assert_matches_sql(df, connection, sql):
    """Assert that the DataFrame has the same schema and rows as the SQL query result."""
    actual, expected = df.toArrow(), connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    order_by = ", ".join(
        f'"{name}"' for name in sorted(actual.column_names, key=float_columns.count)
    )
    actual, expected = (
        connection.from_arrow(table).order(order_by).to_arrow_table()
        for table in (actual, expected)
    )
    assert actual.schema == expected.schema
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null() == expected[name].is_null(), name
            left, right = (
                table[name].fill_null(0).to_numpy() for table in (actual, expected)
            )
            np.testing.assert_allclose(left, right, rtol=1e-11, atol=1e-9, err_msg=name)
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df):
    """Execute a DataFrame and return the total shuffle records written by its exchanges."""

    def sum_shuffle_records(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def random_ratings(seed, users=25, items=14, heavy_users=3):
    """Generate at most one rating per user and item. The first ``heavy_users`` rate most items."""
    rng = random.Random(seed)
    return [
        (user, item, rng.choice([0.0, 1.0, 2.5, 4.0, 4.7]))
        for user, item in product(range(users), range(items))
        if rng.random() < (0.85 if user < heavy_users else 0.13)
    ]


def users_by_item(interactions):
    item_users = defaultdict(set)
    for user, item, *_ in interactions:
        item_users[item].add(user)
    return item_users


def brute_force_similarities(ratings, config):
    """Compute the nine similarity columns by comparing every pair of rating rows."""
    rater_counts = Counter(item for _, item, _ in ratings)
    allowed_counts = range(config.min_raters, (config.max_raters or len(ratings)) + 1)
    filtered = [row for row in ratings if rater_counts[row[1]] in allowed_counts]
    co_ratings = defaultdict(list)
    for (user, item, x), (user2, item2, y) in product(filtered, filtered):
        if user == user2 and item < item2:
            co_ratings[item, item2].append((x, y))

    result = []
    for (item, item2), values in co_ratings.items():
        size, (xs, ys) = len(values), zip(*values)
        if size < config.min_intersection:
            continue
        correlation = regularized = None
        if len(set(xs)) > 1 and len(set(ys)) > 1:
            correlation = statistics.correlation(xs, ys)
            regularized = statistics.fmean(
                [correlation, config.prior_correlation], [size, config.prior_count]
            )
        norm_product = math.hypot(*xs) * math.hypot(*ys)
        union_size = rater_counts[item] + rater_counts[item2] - size
        cosine = sum(x * y for x, y in values) / norm_product if norm_product else None
        scores = (
            correlation,
            regularized,
            cosine,
            size / union_size if union_size else None,
        )
        result.append(
            (item, item2, *scores, size, rater_counts[item], rater_counts[item2])
        )
    return result
