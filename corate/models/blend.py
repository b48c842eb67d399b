"""Blend the four similarity measures into the probability that a user will like both items."""

from __future__ import annotations

import math
from datetime import timedelta

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    unix_micros,
)

from corate.config import SHOP, SimilarityConfig
from corate.functions.scalars import to_microseconds
from corate.operators.pairing import rows_of_pairs
from corate.operators.similarity import compute_entry_similarities
from corate.sources.ratings import get_latest_ratings
from corate.storage.scratch import materialize

# Model features as SQL expressions. Null scores default to 0, and counts are log-transformed.
FEATURES = {
    "correlation": "coalesce(correlation, 0)",
    "regularized_correlation": "coalesce(regularized_correlation, 0)",
    "is_constant": "double(correlation IS NULL)",
    "cosine_similarity": "coalesce(cosine_similarity, 0)",
    "log_cosine_distance": "ln(1.001 - coalesce(cosine_similarity, 0))",
    "jaccard_similarity": "jaccard_similarity",
    "log_size": "ln(size)",
    "log_fewer_raters": "ln(least(num_raters, num_raters2))",
    "log_more_raters": "ln(greatest(num_raters, num_raters2))",
}


def build_labeled_pairs(
    rating_log: DataFrame,
    config: SimilarityConfig = SHOP,
    horizon: timedelta = timedelta(days=90),
    like_threshold: float = 4.0,
) -> DataFrame:
    """Materialize labeled item similarities as of a cutoff ``horizon`` before the latest rating.

    ``label`` is 1 if some user likes both items and rated at least one of them after the cutoff,
    and 0 otherwise.
    """
    rated_at = unix_micros("rated_at")
    max_rated_at = rating_log.select(F.max(rated_at)).first()[0] or 0
    is_past = (rated_at <= max_rated_at - to_microseconds(horizon)).alias("is_past")
    ratings = get_latest_ratings(rating_log, with_order=True).select(
        "user_id", "item", "rating", is_past
    )
    pairs = materialize(compute_entry_similarities(ratings.filter("is_past"), config))
    likes = ratings.filter(col("rating") >= like_threshold)
    co_likes = rows_of_pairs(pairs.select("item", "item2"), likes)
    positives = co_likes.filter("NOT (is_past AND is_past2)").selectExpr(
        "item", "item2", "1 AS label"
    )
    return materialize(
        pairs.join(positives.distinct(), ["item", "item2"], "left").fillna({"label": 0})
    )


def fit_blend(labeled_pairs: DataFrame) -> DataFrame:
    """Fit a logistic regression on ``label``, returning one row of ``intercept`` and weights.

    If all labels are the same, the feature weights are 0 and only the base rate is learned.
    """
    num_pairs, num_positives = labeled_pairs.select(
        count("*"), count_if(col("label") == 1)
    ).first()
    intercept = math.log((num_positives + 1) / (num_pairs - num_positives + 1))
    weights = [0.0] * len(FEATURES)
    if 0 < num_positives < num_pairs:
        features = array_to_vector(array(*map(expr, FEATURES.values()))).alias(
            "features"
        )
        regression = LogisticRegression(regParam=1e-4, maxIter=30, tol=1e-4)
        model = regression.fit(labeled_pairs.select("label", features))
        intercept = model.intercept
        weights = model.coefficients.tolist()
    row = {"intercept": intercept, **dict(zip(FEATURES, weights))}
    return labeled_pairs.sparkSession.createDataFrame(pa.Table.from_pylist([row]))


def blended_probability(model: DataFrame) -> Column:
    """Return the predicted probability as a column expression over a similarity table."""
    weights = model.first()
    terms = (weights[name] * expr(feature) for name, feature in FEATURES.items())
    return 1 / (1 + exp(-sum(terms, lit(weights["intercept"]))))
