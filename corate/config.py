"""Thresholds and priors for similarity jobs, with presets for the built-in sources."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column


@dataclass(frozen=True)
class SimilarityConfig:
    """Filter thresholds for items and pairs, and the prior used to regularize correlations.

    Attributes:
        min_raters: Items with fewer ratings are filtered out as noise.
        max_raters: Items with more ratings are filtered out, because very popular items carry
            little signal about user preferences. None disables the upper bound.
        min_intersection: Pairs with fewer co-ratings are filtered out.
        prior_count: Number of pseudo-observations added to the regularized correlation.
        prior_correlation: The correlation assumed for those pseudo-observations.
        min_common_users: Pairs co-rated by fewer distinct users are filtered out. A value of 2
            prevents repeated ratings from a single account from producing pairs.
    """

    min_raters: int = 3
    max_raters: int | None = 10_000
    min_intersection: int = 50
    prior_count: float = 10.0
    prior_correlation: float = 0.0
    min_common_users: int = 1

    def __post_init__(self) -> None:
        for name in ("min_raters", "min_intersection", "min_common_users"):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")
        if self.max_raters is not None and self.max_raters < self.min_raters:
            raise ValueError("max_raters must not be below min_raters")
        if not self.prior_count >= 0:
            raise ValueError("prior_count must not be negative")
        if not -1 <= self.prior_correlation <= 1:
            raise ValueError("prior_correlation must lie between -1 and 1")

    def in_band(self, num_raters: Column) -> Column:
        """Return whether a rater count is between ``min_raters`` and ``max_raters``, inclusive."""
        if self.max_raters is None:
            return num_raters >= self.min_raters
        return num_raters.between(self.min_raters, self.max_raters)

    def without_band(self) -> SimilarityConfig:
        """Return a copy of this config with the rater-count filter disabled."""
        return replace(self, min_raters=1, max_raters=None)


# Presets for the built-in jobs. Sparser sources use lower thresholds.
DEFAULT = SimilarityConfig()
MOVIES = SimilarityConfig(min_raters=1, max_raters=None, min_intersection=1)
BOOKS = SimilarityConfig(min_raters=2, max_raters=1000, min_intersection=2)
SONGS = SimilarityConfig(min_raters=2, max_raters=1000, min_intersection=5)
PLACES = SimilarityConfig(min_raters=2, max_raters=1000, min_intersection=2)
REVIEWS = SimilarityConfig(min_raters=2, max_raters=1000, min_intersection=2)

# Presets for recommendations based on a shop's star ratings, user-to-user similarity,
# and implicit feedback such as visits and purchases.
SHOP = SimilarityConfig(min_raters=3, max_raters=10_000, min_intersection=5)
PEERS = SimilarityConfig(min_raters=2, max_raters=1000, min_intersection=5)
IMPLICIT = SimilarityConfig(min_raters=2, max_raters=1000, min_intersection=2)
