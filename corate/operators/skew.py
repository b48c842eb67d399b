"""Skew-resistant joins for data in which one key holds a large share of the rows.

There are two kinds of skew. In a many-to-one join a hot key inflates one *input* partition;
adaptive query execution can split it, and ``lookup_join`` keeps the join eligible for that. In a
many-to-many join a hot key can have a small input but a huge *output*, which Spark does not
detect; ``tiled_join`` counts rows per key and splits the hot keys into tiles. Loops that join the
same rows in every iteration can salt their hot keys once with ``make_reusable_lookup``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from corate.storage.scratch import (
    materialize,
    materialize_bucketed,
    materialize_with_count,
)

# Approximate number of rows from each side of the join in one tile.
TILE_ROWS = 1000
# Output rows per task, sized to fit comfortably in memory and in the CPU cache, respectively.
ROWS_PER_TASK = 8_000_000
ROWS_PER_SMALL_TASK = 500_000
SMALL_TASKS_PER_CORE = 32
MAX_TASKS = 200_000
# Narrow tables are broadcast up to this many rows, which is tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
# Bucket size for rows reused across iterations. A salted key fills at most a quarter of a bucket.
ROWS_PER_BUCKET = 4_000_000

Keys = str | Sequence[str]


def as_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def lookup_join(
    df: DataFrame, table: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` that has at most a few rows per key and no null keys.

    Spark broadcasts the table if it is small enough. Otherwise it splits skewed partitions, but
    only if no aggregation before or after the join shares the join's partitioning. Null-safe
    join keys are partitioned differently from grouping keys, so this join can always be split.
    """
    key_aliases = {key: f"lookup_{key}" for key in as_list(on)}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is small enough.

    Above ``MAX_BROADCAST_ROWS`` a join shuffles both sides, as it would without this call.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def make_reusable_lookup(df: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that inner-joins ``df`` to a new lookup table in each loop iteration.

    ``df`` must be materialized and have distinct rows. Unless it is small, it is shuffled once
    into buckets by key and salt. Each iteration then shuffles only its lookup table, whose row
    for a hot key is replicated to every salt value.
    """
    row_count = df.count()
    if row_count <= ROWS_PER_BUCKET:
        return lambda table: lookup_join(df, table, key)
    required_salts = ceil(4 * F.count("*") / ROWS_PER_BUCKET).alias("key_parts")
    salt_counts_df = df.groupBy(key).agg(required_salts).filter("key_parts > 1")
    hot_keys = broadcast_if_small(materialize(salt_counts_df))
    join_keys = [key, "key_part"]
    num_salts = coalesce("key_parts", lit(1))

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return lookup_join(input_df, hot_keys, key, "left").select(
            *input_df.columns, salt.alias("key_part")
        )

    row_salt = pmod(xxhash64(*df.columns), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(num_cores, math.ceil(row_count / ROWS_PER_BUCKET))
    bucketed_df = materialize_bucketed(with_salt(df, row_salt), join_keys, num_buckets)
    return lambda table: bucketed_df.join(with_salt(table, all_salts), join_keys).drop(
        "key_part"
    )


@dataclass(frozen=True)
class JoinLoad:
    """The output size of a many-to-many join, and the hot keys that exceed one tile.

    Attributes:
        joined_rows: The total number of output rows.
        hot_rows: The number of output rows produced by hot keys.
        hot_keys: The hot keys with their ``left_rows`` and ``right_rows``; None if there are none.
    """

    joined_rows: float
    hot_rows: float = 0.0
    hot_keys: DataFrame | None = None

    @property
    def light_rows(self) -> float:
        """The number of output rows produced by keys that are not hot."""
        return self.joined_rows - self.hot_rows

    def crowded(self, left: DataFrame, on: Keys, column: str) -> DataFrame | None:
        """Find values of a left column for which hot keys produce too many rows for one task.

        Returns None if there are none. No Spark job runs unless ``hot_rows`` exceeds one task.
        """
        if self.hot_rows <= ROWS_PER_TASK:
            return None
        sizes_df = (
            lookup_join(left, self.hot_keys, on)
            .groupBy(column)
            .agg(F.sum("right_rows").alias("n"))
        )
        skewed_df, count = materialize_with_count(
            sizes_df.filter(col("n") > ROWS_PER_TASK).select(column)
        )
        return skewed_df if count else None

    @classmethod
    def of_self_join(
        cls, df: DataFrame, on: Keys, is_left: Column, is_right: Column
    ) -> JoinLoad:
        """Measure the self-join of the ``is_left`` rows of ``df`` with its ``is_right`` rows."""
        key_counts_df = df.groupBy(*as_list(on)).agg(
            count_if(is_left).alias("left_rows"), count_if(is_right).alias("right_rows")
        )
        output_rows = col("left_rows").cast("double") * col("right_rows")
        is_hot = greatest("left_rows", "right_rows") > TILE_ROWS
        totals = Observation()
        observed_df = key_counts_df.observe(
            totals,
            F.sum(output_rows).alias("all"),
            F.sum(when(is_hot, output_rows)).alias("hot"),
        )
        observed_df.write.format("noop").mode("append").save()
        joined_rows = totals.get["all"] or 0.0
        hot_rows = totals.get["hot"]
        if hot_rows is None:
            return cls(joined_rows)
        return cls(joined_rows, hot_rows, materialize(key_counts_df.filter(is_hot)))

    @classmethod
    def of_join(cls, left: DataFrame, right: DataFrame, on: Keys) -> JoinLoad:
        """Measure the join of two tables."""
        keys, is_left = as_list(on), col("is_left")
        combined_df = left.select(*keys, lit(True)).union(
            right.select(*keys, lit(False))
        )
        return cls.of_self_join(
            combined_df.toDF(*keys, "is_left"), keys, is_left, ~is_left
        )


def estimate_num_tasks(
    table: DataFrame, joined_rows: float, prefer_small: bool = False
) -> int:
    """Estimate the task count for a stage that expands ``table``. Spark would use its input size.

    Args:
        prefer_small: Use smaller partitions. Aggregation is much faster if they fit the CPU cache.
    """
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    num_small_tasks = min(
        joined_rows / ROWS_PER_SMALL_TASK, SMALL_TASKS_PER_CORE * num_cores
    )
    num_tasks = max(
        num_cores, joined_rows / ROWS_PER_TASK, num_small_tasks if prefer_small else 0
    )
    return min(MAX_TASKS, math.ceil(num_tasks))


def _replicate_to_tiles(
    df: DataFrame, hot_keys: DataFrame, keys: list[str], side: str, other_side: str
) -> DataFrame:
    """Hash each row into a block of its own side and replicate it to every block of the other."""
    num_blocks, num_other_blocks = (
        coalesce(ceil(col(f"{name}_rows") / TILE_ROWS), lit(1))
        for name in (side, other_side)
    )
    return (
        lookup_join(df, hot_keys, keys, "left")
        .filter(num_other_blocks > 0)
        .select(
            *df.columns,
            pmod(xxhash64(*df.columns), num_blocks).alias(f"{side}_block"),
            explode(sequence(lit(0), num_other_blocks - 1)).alias(
                f"{other_side}_block"
            ),
        )
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    load: JoinLoad | None = None,
    packed_as: str | None = None,
) -> DataFrame:
    """Perform an exact inner join, splitting hot keys to balance the output across tasks.

    Both sides are read twice, first to count their keys, so they should be materialized tables
    or cheap views of them. Rows are distributed by a hash of their values, so exact duplicates
    should be aggregated into counts beforehand.

    Args:
        packed_as: Collect the right rows of each tile into one sorted array column of this name.
    """
    keys = as_list(on)
    load = load or JoinLoad.of_join(left, right, keys)
    right_row = struct(*right.drop(*keys).columns)

    def pack_rows(df: DataFrame, group_cols: list[str]) -> DataFrame:
        if packed_as is None:
            return df
        return df.groupBy(*group_cols).agg(
            sort_array(collect_list(right_row)).alias(packed_as)
        )

    if load.hot_keys is None and load.joined_rows <= ROWS_PER_SMALL_TASK:
        return left.join(pack_rows(right, keys), keys)
    block_cols = []
    if load.hot_keys is not None:
        left = _replicate_to_tiles(left, load.hot_keys, keys, "left", "right")
        right = _replicate_to_tiles(right, load.hot_keys, keys, "right", "left")
        block_cols = ["left_block", "right_block"]
    tile_keys = keys + block_cols
    # Spark would raise a lower count to its default and then stop splitting hot keys upstream.
    shuffle_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(estimate_num_tasks(left, load.joined_rows), shuffle_partitions)
    left, right = (
        side.repartition(num_partitions, *tile_keys) for side in (left, right)
    )
    return left.join(pack_rows(right, tile_keys).hint("merge"), tile_keys).drop(
        *block_cols
    )


def exclude_flagged_pairs(right: DataFrame, flag: str) -> DataFrame:
    """Prepare the right side of a join so that pairs of two flagged rows are never generated.

    The left side has the column ``flag``, and the right side has the same name suffixed with 2.
    Include ``flag`` in the join keys; no post-join filter is needed.
    """
    allowed_left_flags = expr(
        f"explode(IF(`{flag}2`, array(false), array(false, true)))"
    )
    return right.withColumn(flag, allowed_left_flags)
