"""Tests for recommendation quality metrics, using cases that can be computed by hand."""

import math

from pyspark.sql.functions import col

from corate.config import MOVIES
from corate.operators import evaluation
from tests.support import INTERACTIONS_SCHEMA, NUMERIC_ID_RATINGS_SCHEMA, assert_rows


def test_user_without_recommendations_counts_as_miss(table):
    recommendations = table(
        f"{INTERACTIONS_SCHEMA}, rank int", [(1, 10, 1), (1, 11, 2), (3, 10, 1)]
    )
    relevant_items = table(INTERACTIONS_SCHEMA, [(1, 11), (1, 12), (1, 13), (2, 10)])
    rank2_discount = 1 / math.log2(3)
    expected = (2, 1, 1 / 4, 1 / 6, rank2_discount / (1 + rank2_discount) / 2)
    assert_rows(
        evaluation.list_accuracy(recommendations, relevant_items, k=2), [expected]
    )


def test_stronger_prior_reduces_error_when_splits_disagree(table):
    correlated = [(user, item, float(user)) for user in (1, 2) for item in (7, 8)]
    anticorrelated = [(3, 7, 1.0), (3, 8, 2.0), (4, 7, 2.0), (4, 8, 1.0)]
    ratings = table(NUMERIC_ID_RATINGS_SCHEMA, correlated + anticorrelated)
    errors = evaluation.prior_count_errors(
        ratings, col("user_id") < 3, MOVIES, [0, 2, 18]
    )
    assert_rows(errors, [(0.0, 1, 2.0), (2.0, 1, 1.5), (18.0, 1, 1.1)])
