"""Approximate aggregates from mergeable sketches whose size does not grow with the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from corate.functions.scalars import utc_day
from corate.operators.pairing import attach_to_both
from corate.storage.scratch import materialize

# Sketches have up to 2**14 buckets, which gives a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 20_000


def build_daily_audience_sketches(visits: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the users of each ``item`` on each UTC ``day``."""
    sketch = hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch")
    return visits.groupBy("item", utc_day(col("at")).alias("day")).agg(sketch)


def estimate_audience_sizes(sketches: DataFrame, period: Column) -> DataFrame:
    """Estimate distinct ``users`` per item and period, which is any expression over ``day``."""
    distinct_users = hll_sketch_estimate(hll_union_agg("sketch")).alias("users")
    return sketches.groupBy("item", period.alias("period")).agg(distinct_users)


def estimate_top_item_overlaps(visits: DataFrame, k: int = 50) -> DataFrame:
    """Estimate ``union``, ``size`` and Jaccard for every pair of the ``k`` most visited items.

    The popularity band excludes these items from the exact jobs. Their audiences are compared
    using theta sketches, which avoids a self-join of the visits.
    """
    top_items_df = (
        visits.groupBy("item")
        .count()
        .orderBy(desc("count"), "item")
        .limit(k)
        .select("item")
    )
    sketch = theta_sketch_agg("user_id", SKETCH_BITS).alias("sketch")
    sketches = materialize(
        visits.join(broadcast(top_items_df), "item").groupBy("item").agg(sketch)
    )
    pairs = (
        sketches.agg(collect_list("item").alias("top"))
        .select("top", explode("top").alias("item"))
        .select("item", explode("top").alias("item2"))
        .filter("item < item2")
    )
    union_size = theta_sketch_estimate(theta_union("sketch", "sketch2", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("sketch", "sketch2"))
    overlaps_df = attach_to_both(pairs, sketches).select(
        "item", "item2", union_size.alias("union"), intersection_size.alias("size")
    )
    return overlaps_df.withColumn(
        "jaccard_similarity", least(expr("size / union"), lit(1.0))
    )


def estimate_count_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 95, 99)
) -> DataFrame:
    """Estimate quantiles of the rating count per item and per user, to help choose thresholds.

    Returns:
        ``subject`` (``item`` or ``user``), ``percent`` and the ``row_count`` at that percentile.
    """
    keys_df = ratings.selectExpr(
        "CAST(item AS STRING) AS item", "CAST(user_id AS STRING) AS `user`"
    )
    counts = (
        keys_df.unpivot([], keys_df.columns, "subject", "key")
        .groupBy("subject", "key")
        .count()
    )
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("count", fractions, QUANTILE_ACCURACY).alias(
        "row_count"
    )
    quantiles_df = (
        counts.groupBy("subject")
        .agg(quantiles)
        .withColumn("percent", lit(list(percentiles)))
    )
    return quantiles_df.select("subject", inline(arrays_zip("percent", "row_count")))
