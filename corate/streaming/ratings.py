"""Streaming jobs over rating files, a rating log, and a change feed of updates and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from corate.config import BOOKS, DEFAULT, SimilarityConfig
from corate.jobs.updates import RatingStore
from corate.operators import changes
from corate.operators.similarity import rater_counts
from corate.operators.skew import lookup_join
from corate.sources import tsv
from corate.sources.ratings import RATING_COLUMNS, accepted
from corate.sources.warehouse import SCHEMAS
from corate.storage.tables import MergeTable, make_sum_combiner
from corate.streaming.co_ratings import CoRatings
from corate.streaming.runner import StreamJob


class RaterCounts(StreamJob):
    """Maintain each item's rater count and mean rating from a stream of rating files.

    The ``in_band`` column flags items whose rater count is within the configured bounds.
    """

    input_schema = "line string"
    input_format = "text"

    def __init__(
        self, spark: SparkSession, root: str, config: SimilarityConfig = BOOKS
    ) -> None:
        super().__init__(spark, root)
        self.config = config
        schema = "item string, num_raters bigint, total double"
        self.counts = MergeTable(
            spark, f"{root}/item_counts", schema, make_sum_combiner("item")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return accepted(tsv.parse_rating_lines(stream_df)).select("item", "rating")

    def update(self, batch_df: DataFrame, version: int) -> None:
        self.counts.merge(
            rater_counts(batch_df, F.sum("rating").alias("total")), version
        )

    def result(self) -> DataFrame:
        num_raters = col("num_raters")
        return self.counts.current().select(
            "item",
            num_raters,
            (col("total") / num_raters).alias("mean_rating"),
            self.config.in_band(num_raters).alias("in_band"),
        )


class RatingUpserts(StreamJob):
    """Apply a change feed to the stored ratings, and maintain each item's rater count and mean.

    Each item keeps a count per rating value rather than a running sum, so that retractions are
    exact and accumulate no floating-point error.
    """

    input_schema = SCHEMAS["rating_changes"]

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.store = RatingStore(spark, root)
        schema = "item bigint, rating double, raters bigint"
        self.tally = MergeTable(
            spark, f"{root}/item_tally", schema, make_sum_combiner("item", "rating")
        )

    def seed(self, log_df: DataFrame) -> None:
        """Initialize the tables from a rating log. This is a no-op once the job has run."""
        self.store.seed(log_df)
        grouped_ratings = self.store.events.read(as_of=0).groupBy("item", "rating")
        self.tally.replace(grouped_ratings.agg(count("*").alias("raters")), version=0)

    def update(self, batch_df: DataFrame, version: int) -> None:
        deltas_df = self.store.merge_feed(batch_df, version).selectExpr(
            "item", "stack(2, rating, 1L, old_rating, -1L) AS (rating, raters)"
        )
        self.tally.merge(
            self.tally.combine(deltas_df.filter("rating IS NOT NULL")), version
        )

    def result(self) -> DataFrame:
        counts_df = self.tally.current().filter("raters > 0")
        mean_rating = expr("sum(rating * raters) / sum(raters) AS mean_rating")
        return counts_df.groupBy("item").agg(
            F.sum("raters").alias("num_raters"), mean_rating
        )


class ItemSimilarities(StreamJob):
    """Maintain the four similarity scores over each user's latest ratings in a rating log.

    Each batch reads stored ratings only for its own users, and generates pairs only for changed
    ratings. See ``co_ratings``.
    """

    input_schema = SCHEMAS["ratings"]

    def __init__(
        self, spark: SparkSession, root: str, config: SimilarityConfig = DEFAULT
    ) -> None:
        super().__init__(spark, root)
        self.store = RatingStore(spark, root)
        self.scores = CoRatings(spark, root, "bigint", config)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return changes.log_events(stream_df)

    def update(self, batch_df: DataFrame, version: int) -> None:
        def get_user_ratings(users_df: DataFrame) -> DataFrame:
            events_df = lookup_join(
                self.store.events.read_near(users_df, version),
                users_df,
                "user_id",
                "semi",
            )
            return changes.surviving_ratings(events_df).select(*RATING_COLUMNS)

        applied_df = self.store.merge_events(batch_df, version)
        self.scores.update(
            applied_df.filter("NOT rating <=> old_rating"), get_user_ratings, version
        )

    def result(self) -> DataFrame:
        return self.scores.similarities()
