"""Input profiling reports: data statistics, job cost estimates and threshold tuning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    inline,
    length,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)

from corate.config import BOOKS, DEFAULT, SimilarityConfig
from corate.functions.scalars import to_microseconds, utc_day
from corate.functions.text import contains_ignoring_ascii_case
from corate.operators.extraction import RATING_FORMATS, MessageFormat
from corate.operators.ordering import top_k_overall
from corate.operators.similarity import (
    compute_audience_similarities,
    filter_and_encode_items,
    rater_counts,
    with_rater_counts,
)
from corate.operators.skew import lookup_join
from corate.sources.ratings import is_valid_rating
from corate.storage.scratch import materialize


def count_text_lengths(messages: DataFrame) -> DataFrame:
    """Count ``messages`` by text ``length``, measured in Unicode code points."""
    return messages.groupBy(length("text").alias("length")).agg(
        count("*").alias("messages")
    )


def count_extraction_misses(
    messages: DataFrame, formats: Sequence[MessageFormat] = RATING_FORMATS
) -> DataFrame:
    """Count candidate, matched and missed messages per format and UTC day.

    A candidate contains the format's keyword, ignoring case. A spike in ``missed`` means that an
    app has changed its wording.
    """
    text = col("text")
    match_results = [
        when(
            contains_ignoring_ascii_case(text, fmt.keyword),
            struct(lit(fmt.kind).alias("kind"), fmt.matches(text).alias("is_match")),
        )
        for fmt in formats
    ]
    day = utc_day(col("created_at")).alias("day")
    candidates = messages.select("message_id", day, inline(array(*match_results)))
    return (
        candidates.filter("kind IS NOT NULL")
        .distinct()
        .groupBy("kind", "day")
        .agg(count("*").alias("candidates"), count_if("is_match").alias("matched"))
        .withColumn("missed", col("candidates") - col("matched"))
    )


def compute_arrival_delays(
    log: DataFrame, event_id_column: str, event_time_column: str
) -> DataFrame:
    """Compute a histogram of event arrival delays, including duplicate delivery counts.

    Returns:
        One row per ``delay_hours`` bucket (the delay rounded up to 0 or a power of two), with
        the number of distinct ``events`` and of duplicate ``copies``.
    """
    hours = (
        unix_micros("received_at") - unix_micros(event_time_column)
    ) / to_microseconds(timedelta(hours=1))
    exponent = length(F.bin(ceil(hours) - 1))
    delay_bucket = when(hours <= 0, 0).when(hours <= 1, 1).otherwise(F.pow(2, exponent))
    events = log.groupBy(
        event_id_column, delay_bucket.cast("bigint").alias("delay_hours")
    ).count()
    return events.groupBy("delay_hours").agg(
        count("*").alias("events"), F.sum(col("count") - 1).alias("copies")
    )


def profile_items(
    log: DataFrame,
    config: SimilarityConfig = DEFAULT,
    scale: tuple[float, float] = (1.0, 5.0),
) -> DataFrame:
    """Report each item's rows, duplicates, raters, out-of-range ratings and popularity ``band``."""
    valid_rating = when(is_valid_rating(), col("rating")).alias("rating")
    events = log.groupBy("item_id", "rating_id", "user_id", valid_rating).agg(
        count("*").alias("copies")
    )
    rating = col("rating")
    copies = col("copies")
    num_raters = col("num_raters")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, copies).otherwise(0))

    band = when(config.in_band(num_raters), "kept").when(
        num_raters < config.min_raters, "rare"
    )
    return (
        events.groupBy("item_id")
        .agg(
            F.sum(copies).alias("total_rows"),
            F.sum(copies - 1).alias("repeated_rows"),
            count_rows_where(rating.isNotNull()).alias("num_raters"),
            count_distinct(when(rating.isNotNull(), col("user_id"))).alias(
                "distinct_raters"
            ),
            count_rows_where(~rating.between(*scale)).alias("out_of_range"),
            F.sum(rating * copies).alias("mean_rating"),
        )
        .withColumn("mean_rating", try_divide("mean_rating", num_raters))
        .withColumn("band", band.otherwise("popular"))
    )


def get_heaviest_users(
    ratings: DataFrame, config: SimilarityConfig = BOOKS, k: int = 100
) -> DataFrame:
    """Return the ``k`` users with the most rating pairs, and their ``share`` of the total.

    Pair counts are computed without generating the pairs.
    """
    entries = materialize(
        ratings.groupBy("user_id", "item").agg(count("*").alias("weight"))
    )
    user_stats = materialize(
        with_rater_counts(entries, config)
        .groupBy("user_id")
        .agg(
            F.sum("weight").alias("rating_rows"),
            count("*").alias("distinct_items"),
            expr(
                "(sum(weight) * sum(weight) - sum(weight * weight)) div 2 AS rating_pairs"
            ),
        )
        .filter("rating_pairs > 0")
    )
    share = col("rating_pairs") / user_stats.select(F.sum("rating_pairs")).scalar()
    order = [desc("rating_pairs"), "user_id"]
    return top_k_overall(user_stats, order, k).withColumn("share", share)


def _explode_combinations(param_grid: Mapping[str, Sequence[int]]) -> Column:
    """Return a generator expression that emits one row per combination of parameter values."""
    combinations = (
        struct(*(lit(value).alias(name) for name, value in zip(param_grid, values)))
        for values in product(*param_grid.values())
    )
    return inline(array(*combinations))


def sweep_thresholds(
    ratings: DataFrame,
    min_raters: Sequence[int] = (2, 3),
    max_raters: Sequence[int] = (100, 1000, 10_000),
    min_intersections: Sequence[int] = (2, 5, 50),
) -> DataFrame:
    """Compute cost and coverage for every threshold combination from one run with the loosest.

    Returns:
        The three thresholds and the counts of ``kept_items``, the ``rating_pairs`` they generate,
        the ``pairs`` with enough overlap, and the ``covered_items`` that appear in such a pair.
    """
    band_grid = {"min_raters": min_raters, "max_raters": max_raters}
    full_grid = {**band_grid, "min_intersection": min_intersections}
    entries = ratings.select("user_id", "item")
    loosest_config = SimilarityConfig(
        min(min_raters), max(max_raters), min(min_intersections)
    )
    encoded_items = filter_and_encode_items(rater_counts(entries), loosest_config)
    counts = encoded_items.table.select("item", "num_raters")

    def expand_and_filter(
        df: DataFrame, param_grid: Mapping[str, Sequence[int]]
    ) -> DataFrame:
        expanded = df.select("*", _explode_combinations(param_grid))
        return expanded.filter("num_raters BETWEEN min_raters AND max_raters")

    item_counts = (
        expand_and_filter(counts, band_grid)
        .groupBy(*band_grid)
        .agg(count("*").alias("kept_items"))
    )
    per_user = (
        expand_and_filter(lookup_join(entries, counts, "item"), band_grid)
        .groupBy(*band_grid, "user_id")
        .count()
    )
    pair_counts = per_user.groupBy(*band_grid).agg(
        expr("sum(count * (count - 1) div 2) AS rating_pairs")
    )
    coverage = (
        expand_and_filter(
            compute_audience_similarities(entries, loosest_config, items=encoded_items),
            full_grid,
        )
        .filter(
            "num_raters2 BETWEEN min_raters AND max_raters AND size >= min_intersection"
        )
        .select(*full_grid, explode(array("item", "item2")).alias("item"))
        .groupBy(*full_grid, "item")
        .count()
        .groupBy(*full_grid)
        .agg(expr("sum(count) div 2 AS pairs"), count("*").alias("covered_items"))
    )
    return (
        ratings.sparkSession.range(1, numPartitions=1)
        .select(_explode_combinations(full_grid))
        .join(item_counts, list(band_grid), "left")
        .join(pair_counts, list(band_grid), "left")
        .join(coverage, list(full_grid), "left")
        .fillna(0)
    )
