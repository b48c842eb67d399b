"""Test models against dense linear algebra where the result is unique, otherwise on held-out data."""

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from corate.models import blend
from corate.models.segments import cluster_users_by_genre
from corate.models.svd import truncated_svd
from tests.support import (
    INTERACTIONS_SCHEMA,
    NUMERIC_ID_RATINGS_SCHEMA,
    assert_rows,
    collect_tuples,
)
from tests.traffic import measure_rows_shuffled_or_written


@pytest.mark.parametrize(
    ("rows", "values"),
    [
        (
            [(u, item, 1.0) for u in range(40) for item in range(u % 2, 40, 2)],
            [20.0, 20.0],
        ),
        ([(1, 1, 1000.0), (2, 2, -0.1), (3, 3, 0.0)], [1000.0, 0.1]),
        ([(1, 1, 0.0)], []),
    ],
)
def test_svd_of_low_rank_matrix_returns_only_nonzero_singular_values(
    table, rows, values
):
    spectrum_df = truncated_svd(table(NUMERIC_ID_RATINGS_SCHEMA, rows)).spectrum
    assert_rows(
        spectrum_df.drop("energy_share"),
        list(enumerate(values, start=1)),
        tolerance=1e-4,
    )


@pytest.mark.parametrize(
    ("items", "rating"),
    [
        (100_000, "IF(id < 10, 5D, 4D)"),
        (3000, "IF(id < 10, 5D - id / 100, 4.7D - id / 30000)"),
    ],
    ids=["two values", "clustered"],
)
def test_svd_finds_top_singular_values_with_small_spectral_gap(spark, items, rating):
    diagonal_df = spark.range(items).selectExpr(
        "id AS user_id", "id AS item", f"{rating} AS rating"
    )
    expected = diagonal_df.toArrow()["rating"].to_numpy()
    _, singular_values, energy_shares = np.array(
        collect_tuples(truncated_svd(diagonal_df).spectrum)
    ).T
    np.testing.assert_allclose(-np.sort(-singular_values), expected[:10], rtol=0.005)
    np.testing.assert_allclose(
        -np.sort(-energy_shares), expected[:10] ** 2 / (expected @ expected), rtol=0.01
    )


def test_clustering_handles_fewer_profiles_than_segments_and_malformed_genres(table):
    genres = [(1, ["a", "a", None]), (2, ["", "a"]), (3, []), (4, None)]
    catalog_df = table("item bigint, genres array<string>", genres)
    ratings_df = table(
        INTERACTIONS_SCHEMA,
        [(user, item) for user in (1, 2) for item in (1, 2, 3, 4, 5)],
    )
    users_df, segments_df = cluster_users_by_genre(ratings_df, catalog_df, min_items=2)
    assert_rows(users_df, [(1, 2, 0, 0.0), (2, 2, 0, 0.0)])
    assert segments_df.first().profile == {"": 0.25, "a": 0.75}


def test_clustering_handles_high_cardinality_genres(spark):
    catalog_df = spark.range(6000).selectExpr(
        "id AS item", "array(string(id), 'g' || id % 2) genres"
    )
    ratings_df = spark.range(6000).selectExpr("id % 20 AS user_id", "id AS item")
    users_df = cluster_users_by_genre(ratings_df, catalog_df, segments=2).users
    assert (
        len(collect_tuples(users_df.selectExpr("user_id % 2", "segment").distinct()))
        == 2
    )


def test_blend_predicts_base_rate_for_single_label_and_null_scores(spark):
    null_cols = ("correlation", "regularized_correlation", "cosine_similarity")
    constant_cols = ("label", "jaccard_similarity", "size", "num_raters", "num_raters2")
    column_exprs = {
        **dict.fromkeys(null_cols, expr("double(NULL)")),
        **dict.fromkeys(constant_cols, lit(1)),
    }
    pairs_df = spark.range(2).withColumns(column_exprs)
    assert_rows(
        pairs_df.select(blend.blended_probability(blend.fit_blend(pairs_df))),
        [(0.75,)] * 2,
    )


def test_svd_does_not_shuffle_vectors_of_non_heavy_users(spark):
    ratings_df = spark.range(20_000).selectExpr(
        "id AS user_id", "id % 40 AS item", "id % 40D rating"
    )
    svd, rows_moved = measure_rows_shuffled_or_written(
        spark, lambda: truncated_svd(ratings_df, rank=2)
    )
    singular_values = [value for _, value, _ in collect_tuples(svd.spectrum)]
    np.testing.assert_allclose(
        singular_values, np.array([39, 38]) * np.sqrt(500), rtol=0.003
    )
    assert rows_moved < 4 * 20_000
