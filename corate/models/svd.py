"""Truncated singular value decomposition of the user-by-item matrix.

Uses a block Krylov method. The search space is a table with one narrow row per item, matrix
products are computed block by block, and only matrices as wide as that row are collected to the
driver. Neither the number of users nor the number of items is limited by one machine's memory.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, posexplode, sqrt, try_divide

from corate.models.search_space import SearchSpace

# Extra vectors tracked beyond the requested rank, so the trailing components converge faster.
OVERSAMPLING = 6
# The search space is truncated to this many blocks of top Ritz vectors before each expansion.
RETAINED_BLOCKS = 3
MAX_ITERATIONS = 200
# Squared norms below this fraction of the largest are treated as floating-point noise.
RANK_TOLERANCE = 1e-13


class Decomposition(NamedTuple):
    """The top singular values and right singular vectors of a matrix.

    Attributes:
        spectrum: 1-based ``component``, its ``singular_value`` and its ``energy_share``.
        items: Per ``item``, a ``vector`` of its loadings on the orthonormal singular vectors.
    """

    spectrum: DataFrame
    items: DataFrame


def _whitening_transform(gram: np.ndarray) -> np.ndarray:
    """Return the transform that orthonormalizes columns with this Gram matrix.

    Linearly dependent directions are dropped.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    independent = eigenvalues > RANK_TOLERANCE * eigenvalues[-1]
    return eigenvectors[:, independent] / np.sqrt(eigenvalues[independent])


class _RitzVectors(NamedTuple):
    """Ritz values (``squares``) and vectors of a search space, in descending order of value.

    A stored row holds an item's basis coordinates, followed by those of their image. Each column
    of ``basis`` maps such a row to a Ritz vector, and each column of ``image`` to its image.
    """

    squares: np.ndarray
    basis: np.ndarray
    image: np.ndarray

    def errors(self, count: int) -> np.ndarray:
        """Return the coefficients of the relative residuals of the first ``count`` vectors."""
        return self.image[:, :count] / self.squares[:count] - self.basis[:, :count]


def _compute_ritz_vectors(gram: np.ndarray, max_vectors: int) -> _RitzVectors:
    """Run the Rayleigh-Ritz step on the Gram matrix of the stored rows."""
    width = len(gram) // 2
    whitening = _whitening_transform(gram[:width, :width])
    eigenvalues, eigenvectors = np.linalg.eigh(
        whitening.T @ gram[:width, width:] @ whitening
    )
    top_vectors = (whitening @ eigenvectors[:, ::-1])[:, :max_vectors]
    padding = np.zeros_like(top_vectors)
    basis = np.vstack([top_vectors, padding])
    image = np.vstack([padding, top_vectors])
    return _RitzVectors(eigenvalues[::-1][:max_vectors], basis, image)


def _residual_threshold(iterations: int, num_items: int, tolerance: float) -> float:
    """Return the residual bound needed to rule out a larger singular value not yet found.

    A small residual shows only that a Ritz value is near *some* squared singular value. A
    component that is larger by ``tolerance`` has a weight of about ``1 / sqrt(num_items)`` in a
    random initial vector. That weight grows like a Chebyshev polynomial with each iteration, and
    shows up in the residuals.
    """
    growth = math.cosh(2 * math.sqrt(tolerance) * iterations)
    return tolerance * min(1.0, growth / math.sqrt(max(num_items, 1)))


def truncated_svd(
    ratings: DataFrame, rank: int = 10, tolerance: float = 0.01
) -> Decomposition:
    """Compute the top ``rank`` singular values and vectors, or fewer if the matrix rank is lower.

    Args:
        ratings: A materialized DataFrame with one row per user and item. Missing ratings are 0.
        tolerance: Maximum relative error of each squared singular value.
    """
    ratings = ratings.select("user_id", "item", "rating")
    totals = ratings.selectExpr(
        "nvl(sum(rating * rating), 0)", "approx_count_distinct(item)"
    )
    energy, num_items = totals.first()
    if num_items == 0:
        empty_vectors = ratings.select(
            "item", array().cast("array<double>").alias("vector")
        )
        return _build_decomposition(empty_vectors, np.zeros(0), energy)
    block_width = rank + OVERSAMPLING
    space = SearchSpace(ratings, num_items, block_width)
    for iteration in range(MAX_ITERATIONS):
        gram = space.gram()
        ritz = _compute_ritz_vectors(gram, RETAINED_BLOCKS * block_width)

        num_nonzero = min(
            block_width, int(np.sum(ritz.squares > RANK_TOLERANCE * energy))
        )
        residuals = ritz.errors(num_nonzero)
        residual_gram = residuals.T @ gram @ residuals
        threshold = max(
            _residual_threshold(iteration, num_items, tolerance) ** 2, RANK_TOLERANCE
        )
        if np.all(np.diag(residual_gram)[:rank] <= threshold):
            num_components = min(rank, num_nonzero)
            vectors = space.combined(ritz.basis[:, :num_components])
            return _build_decomposition(vectors, ritz.squares[:num_components], energy)

        # Expand the search space with the residuals, which point in the directions it is missing.
        space.advance(
            ritz.basis, ritz.image, residuals @ _whitening_transform(residual_gram)
        )
    raise RuntimeError(
        f"the decomposition did not converge within {MAX_ITERATIONS} steps"
    )


def _build_decomposition(
    vectors: DataFrame, eigenvalues: np.ndarray, energy: float
) -> Decomposition:
    exploded = posexplode(lit(eigenvalues.tolist()).cast("array<double>")).alias(
        "at", "square"
    )
    spectrum = vectors.sparkSession.range(1, numPartitions=1).select(exploded)
    return Decomposition(
        spectrum.select(
            (col("at") + 1).alias("component"),
            sqrt("square").alias("singular_value"),
            try_divide("square", lit(energy)).alias("energy_share"),
        ),
        vectors,
    )
