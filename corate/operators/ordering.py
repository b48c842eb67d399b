"""Ranking and row numbering that avoid shuffling a whole group or table to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    rint,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from corate.operators.skew import Keys, as_list, lookup_join
from corate.storage.scratch import materialize

# Scores are compared to this many decimals, and count as positive only above SCORE_PRECISION.
SCORE_DECIMALS = 9
SCORE_PRECISION = 10.0**-SCORE_DECIMALS
# Largest rank limit that Spark pushes down below the shuffle.
MAX_PUSHDOWN_LIMIT = 1000
# Page size, in rows, for fetching long lists.
PAGE_ROWS = 8
PAGES_PER_RUN = 10_000


def score_desc(score: Column | str) -> Column:
    """Return a descending sort key for a score, rounded to ignore floating-point noise."""
    value = col(score) if isinstance(score, str) else score
    return 0.0 - rint(value * 10**SCORE_DECIMALS)


def _rank_and_limit(
    df: DataFrame, keys: list[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    if k < 1:
        raise ValueError("k must be at least 1")
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def top_k(
    df: DataFrame, group_by: Keys, order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Each input partition is first limited to ``k`` rows per group, so even for a skewed group the
    final task receives at most ``k`` rows from each partition.
    """
    keys = as_list(group_by)
    if k > MAX_PUSHDOWN_LIMIT:
        tagged = df.withColumn("input_partition", spark_partition_id())
        df = _rank_and_limit(tagged, [*keys, "input_partition"], order, k).select(
            *df.columns
        )
    return _rank_and_limit(df, keys, order, k)


def top_k_overall(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the global top ``k`` rows with a 1-based ``rank``. No task sorts over ``k`` rows."""
    return _rank_and_limit(df.orderBy(*order).limit(k), [], order, k)


def collect_in_rank_order(value_col: str) -> Column:
    """Collect a group's ``top_k`` output (at most ``k`` rows) into an array ordered by rank."""
    return sort_array(collect_list(struct("rank", value_col)))[value_col]


def with_position(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a consecutive, 0-based ``position`` in the given sort order.

    The rows are range-partitioned, sorted and materialized. Only one summary row per partition is
    collected to the driver.
    """
    id_columns = {
        "range_id": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order).withColumns(id_columns))
    partitions = (
        sorted_df.groupBy("range_id").agg(F.min("position"), count("*")).collect()
    )
    offsets = [0] * (max((row.range_id for row in partitions), default=0) + 1)
    start = 0
    for range_id, first_id, row_count in sorted(partitions):
        offsets[range_id] = start - first_id
        start += row_count
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[range_id]")
    return sorted_df.withColumn("position", col("position") + offset).drop("range_id")


def _with_group_bounds(
    df: DataFrame, ranked: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the first (``top``) and last (``end``) position of each row's group in ``ranked``."""
    top = F.min("position").alias("top")
    end = F.max("position").alias("end")
    if not keys:
        return df.withColumns({"top": lit(0), "end": ranked.select(end).scalar()})
    return lookup_join(df, ranked.groupBy(*keys).agg(top, end), keys)


def with_group_position(
    df: DataFrame, group_by: Keys, order: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 0-based ``position`` within its group and the group size, ``group_rows``."""
    keys = as_list(group_by)
    ranked = with_position(df, [*keys, *order])
    group_columns = {
        "position": expr("position - top"),
        "group_rows": expr("end - top + 1"),
    }
    return (
        _with_group_bounds(ranked, ranked, keys)
        .withColumns(group_columns)
        .drop("top", "end")
    )


def join_list_prefixes(
    requests: DataFrame, lists: DataFrame, on: Keys, order: Sequence[Column | str]
) -> DataFrame:
    """Join each request to the first ``depth`` rows of the list with the same join key.

    Rows are fetched in whole pages, so a few extra may be returned. The cost is proportional to the
    requested depths, regardless of list length or request skew. List rows get a ``position`` that
    increases with ``order``. With no join keys, ``lists`` is treated as a single list.
    """
    keys = as_list(on)
    ranked = with_position(lists, [*keys, *order])
    # Generate page numbers in batches so that a large depth does not create a huge array.
    batch_starts = f"sequence(top div {PAGE_ROWS}, last_page, {PAGES_PER_RUN})"
    pages = f"sequence(run, least(run + {PAGES_PER_RUN} - 1, last_page))"
    page_requests = (
        _with_group_bounds(requests, ranked, keys)
        .withColumn("last_page", expr(f"least(top + depth, end) div {PAGE_ROWS}"))
        .selectExpr("*", f"explode({batch_starts}) AS run")
        .select(*requests.columns, expr(f"explode({pages}) AS page"))
    )
    paged = ranked.withColumn("page", expr(f"position div {PAGE_ROWS}"))
    return lookup_join(page_requests, paged, [*keys, "page"]).drop("page")
