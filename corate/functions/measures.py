"""Similarity measures computed from aggregated sums. Undefined scores are null, never NaN."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import lit, ln, nanvl, sqrt, try_divide, when

# Relative floating-point error that each term can add to a variance computed from sums.
_ROUNDING_ERROR_PER_TERM = 2.0**-51


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return nanvl(try_divide(numerator, denominator), lit(None))


def _scaled_variance(size: Column, sum_x: Column, sum_xx: Column) -> Column:
    """Return the population variance multiplied by ``size`` squared."""
    return size * sum_xx - sum_x * sum_x


def has_nonzero_variance(size: Column, sum_x: Column, sum_xx: Column) -> Column:
    """Return whether the variance computed from the sums exceeds the rounding tolerance.

    Sums of multiples of 0.25 are exact in floating point. Sums of values such as 4.7 are not, so
    a variance within their accumulated rounding error is treated as zero.
    """
    scaled_sum_xx = size * sum_xx
    is_exact = (sum_x * 4 % 1 == 0) & (sum_xx * 16 % 1 == 0)
    tolerance = (
        scaled_sum_xx * when(is_exact, 1).otherwise(size) * _ROUNDING_ERROR_PER_TERM
    )
    return _scaled_variance(size, sum_x, sum_xx) > tolerance


def pearson(
    size: Column,
    sum_xy: Column,
    sum_x: Column,
    sum_y: Column,
    sum_xx: Column,
    sum_yy: Column,
) -> Column:
    """Compute the Pearson correlation of ``size`` (x, y) pairs. Neither x nor y may be constant.

    The correlation is shift-invariant, and centering the values near 0 improves precision.
    """
    covariance = size * sum_xy - sum_x * sum_y
    return cosine(
        covariance,
        _scaled_variance(size, sum_x, sum_xx),
        _scaled_variance(size, sum_y, sum_yy),
    )


def shrink_toward_prior(
    value: Column, size: Column, prior_count: float, prior: Column | float = 0.0
) -> Column:
    """Return the mean of ``value`` and ``prior``, weighted by ``size`` and ``prior_count``."""
    return try_divide(value * size + prior * prior_count, size + prior_count)


def cosine(sum_xy: Column, sum_xx: Column, sum_yy: Column) -> Column:
    """Compute the cosine similarity of two vectors, or null if either has zero norm."""
    return _safe_divide(sum_xy, sqrt(sum_xx) * sqrt(sum_yy))


def jaccard(intersection: Column, count: Column, count2: Column) -> Column:
    """Compute the Jaccard similarity (intersection over union), or null if the union is empty."""
    return try_divide(intersection, count + count2 - intersection)


def log_likelihood_ratio(
    intersection: Column, count: Column, count2: Column, total: Column
) -> Column:
    """Compute the G-test statistic for the overlap of two subsets of ``total`` elements.

    The higher the statistic, the less likely the overlap is due to chance.
    """
    complement = total - count
    complement2 = total - count2
    contingency_cells = [
        (intersection, count, count2),
        (count - intersection, count, complement2),
        (count2 - intersection, complement, count2),
        (complement - count2 + intersection, complement, complement2),
    ]
    terms = [
        when(
            observed > 0, observed * ln(observed / row_total * (total / column_total))
        ).otherwise(0.0)
        for observed, row_total, column_total in contingency_cells
    ]
    return 2 * reduce(add, terms)
