"""Numerically stable sufficient statistics for correlation and cosine similarity.

Computing variance from raw sums of squares suffers catastrophic cancellation when ratings are far
from 0, and cannot distinguish a constant 4.7 from a nearly constant series. Each item's ratings are
therefore shifted by the point in their range closest to 0, which never increases their magnitude,
and scaled by a power of two if their squares would overflow or underflow. Each pair also tracks the
minimum and maximum rating on both sides, so zero variance is detected exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnan,
    least,
    lit,
    var_pop,
    when,
)

from corate.functions import measures
from corate.operators.pairing import Folded, Terms, is_weighted, product_of

_SAFE_MAGNITUDE, _RESCALE = 2.0**470, 2.0**480

# Sufficient statistics for all measures: the sums of xy, x, y, xx and yy over a pair's ratings.
RATING_TERMS: Terms = {
    "dot_product": product_of("rating"),
    "rating_sum": lambda x, y: x["rating"],
    "rating2_sum": lambda x, y: y["rating"],
    "rating_norm_sq": lambda x, y: x["rating"] * x["rating"],
    "rating2_norm_sq": lambda x, y: y["rating"] * y["rating"],
}

# The same sums over the cross product of a user's repeated ratings, computed from pre-aggregates.
AGGREGATED_TERMS: Terms = {
    "dot_product": product_of("total"),
    "rating_sum": lambda x, y: x["total"] * y["weight"],
    "rating2_sum": lambda x, y: x["weight"] * y["total"],
    "rating_norm_sq": lambda x, y: x["squares"] * y["weight"],
    "rating2_norm_sq": lambda x, y: x["weight"] * y["squares"],
}

# ``rating`` is NaN for an entry whose repeated ratings differ. Spark sorts NaN above all numbers.
RANGE_TERMS: Terms = {
    "least": Folded(lambda x, y: x["rating"], F.min, least),
    "greatest": Folded(lambda x, y: x["rating"], F.max, greatest),
    "least2": Folded(lambda x, y: y["rating"], F.min, least),
    "greatest2": Folded(lambda x, y: y["rating"], F.max, greatest),
}


def aggregate_repeated_ratings(ratings: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate ratings per user and item into their count, sums, min, max and variance."""
    rating = col("rating").cast("double")
    return ratings.groupBy("user_id", "item", *extra_keys).agg(
        count("*").alias("weight"),
        F.sum(rating).alias("total"),
        F.sum(rating * rating).alias("squares"),
        F.min(rating).alias("low"),
        F.max(rating).alias("high"),
        when(F.min(rating) < F.max(rating), var_pop(rating))
        .otherwise(0.0)
        .alias("variance"),
    )


def get_sum_terms(entries: DataFrame) -> Terms:
    """Return the five sum terms that match the schema of ``entries`` (weighted or unweighted)."""
    return AGGREGATED_TERMS if is_weighted(entries) else RATING_TERMS


def raw_value_columns(entries: DataFrame) -> dict[str, Column]:
    """Return the input columns for the sum terms, without scaling or shifting."""
    names = ("weight", "total", "squares") if is_weighted(entries) else ("rating",)
    return {name: col(name) for name in names}


def scale_and_pivot_from_range(min_rating: Column, max_rating: Column) -> list[Column]:
    """Return the ``scale`` for a rating range and the ``pivot`` to subtract after scaling."""
    magnitude = greatest(-min_rating, max_rating)
    scale = (
        when(magnitude > _SAFE_MAGNITUDE, 1 / _RESCALE)
        .when(magnitude < 1 / _SAFE_MAGNITUDE, _RESCALE)
        .otherwise(1.0)
    )
    pivot = greatest(min_rating, least(max_rating, lit(0.0))) * scale
    return [scale.alias("scale"), pivot.alias("pivot")]


def scale_and_pivot_aggregates(entries: DataFrame) -> list[Column]:
    """Return ``scale`` and ``pivot`` as aggregate expressions over an item's entries."""
    min_col, max_col = ("low", "high") if is_weighted(entries) else ("rating", "rating")
    return scale_and_pivot_from_range(F.min(min_col), F.max(max_col))


def shifted_value_columns(entries: DataFrame) -> dict[str, Column]:
    """Return inputs for the sums and ``RANGE_TERMS``, adjusted by ``scale`` and ``pivot``."""
    scale, pivot = col("scale"), col("pivot")
    if not is_weighted(entries):
        return {"rating": col("rating") * scale - pivot}
    weight = col("weight")
    constant = when(expr("low = high"), col("low") * scale - pivot)
    total = coalesce(constant * weight, col("total") * scale - pivot * weight)
    return {
        "weight": weight,
        "total": total,
        "squares": col("variance") * scale * scale * weight + total / weight * total,
        "rating": coalesce(constant, lit(float("nan"))),
    }


def correlation() -> Column:
    """Compute a pair's Pearson correlation from its ``size``, shifted sums and ranges."""
    low, high, low2, high2 = map(col, RANGE_TERMS)
    has_variance = ((low < high) | isnan(low)) & ((low2 < high2) | isnan(low2))
    return when(has_variance, measures.pearson(col("size"), *map(col, RATING_TERMS)))


def correlation_and_cosine() -> tuple[Column, Column]:
    """Compute correlation and cosine from a pair's ``size``, shifted sums, ranges and pivots."""
    size, pivot, pivot2 = map(col, ("size", "pivot", "pivot2"))
    xy, x, y, xx, yy = map(col, RATING_TERMS)
    cosine = measures.cosine(
        xy + pivot2 * x + pivot * (y + size * pivot2),
        xx + pivot * (2 * x + size * pivot),
        yy + pivot2 * (2 * y + size * pivot2),
    )
    return correlation(), cosine
