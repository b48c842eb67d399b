"""Streaming jobs over story visits: per-visit recommendations and co-visit counts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    timestamp_micros,
    unix_micros,
)

from corate.functions.scalars import to_microseconds, utc_day
from corate.operators.changes import not_yet_in
from corate.operators.ordering import collect_in_rank_order
from corate.operators.ranking import top_neighbors
from corate.operators.sequences import DEFAULT_SESSION_GAP, find_new_covisits
from corate.operators.similarity import compute_audience_similarities
from corate.operators.skew import lookup_join
from corate.sources.ratings import get_interactions
from corate.sources.visits import get_valid_visits
from corate.sources.warehouse import SCHEMAS
from corate.storage.tables import MergeTable, VersionedTable, day_bucket
from corate.streaming.runner import StreamJob


class VisitRecommendations(StreamJob):
    """For each distinct visit, recommend the precomputed neighbors of the visited story.

    ``publish_lists`` may be called at any time. Each batch uses the latest neighbor lists.

    Duplicate visits share a timestamp, so each batch is deduplicated only against the stored
    output for its own days. Late data is never dropped, and no streaming state is needed.
    """

    input_schema = SCHEMAS["story_visits"]

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        recommendation_schema = "story_id bigint, recommended array<bigint>"
        self.lists = VersionedTable(spark, f"{root}/neighbors", recommendation_schema)
        self.answers = VersionedTable(
            spark,
            f"{root}/answers",
            f"visit_id bigint, user_id bigint, {recommendation_schema}, visited_at timestamp",
            bucket=day_bucket(utc_day(col("visited_at"))),
        )

    def publish_lists(self, neighbors_df: DataFrame) -> None:
        """Publish the output of ``top_neighbors`` as one ranked recommendation list per story."""
        grouped_neighbors = neighbors_df.groupBy(col("item").alias("story_id"))
        self.lists.replace(
            grouped_neighbors.agg(collect_in_rank_order("item2").alias("recommended"))
        )

    def seed(self, log_df: DataFrame, k: int = 3) -> None:
        """Publish each story's top ``k`` neighbors by Jaccard similarity of readers in a log."""
        similarities_df = compute_audience_similarities(
            get_interactions(get_valid_visits(log_df))
        )
        self.publish_lists(top_neighbors(similarities_df, "jaccard_similarity", k))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter("story_id IS NOT NULL").drop("received_at")

    def update(self, batch_df: DataFrame, version: int) -> None:
        new_visits_df = not_yet_in(
            self.answers.read_near(batch_df, version - 1), batch_df, "visit_id"
        )
        enriched_df = lookup_join(new_visits_df, self.lists.read(), "story_id", "left")
        recommended = coalesce("recommended", array())
        self.answers.append(enriched_df.withColumn("recommended", recommended), version)

    def result(self) -> DataFrame:
        return self.answers.read().drop("visited_at")


def _merge_covisit_counts(counts: DataFrame) -> DataFrame:
    grouped_pairs = counts.groupBy("item", "item2")
    return grouped_pairs.agg(
        F.sum("covisits").alias("covisits"), F.max("last_seen").alias("last_seen")
    )


class CovisitCounts(StreamJob):
    """Count how often the same user visits two stories at most ``max_gap`` apart.

    Visit history is stored in a table, so visits are paired no matter how late they arrive.
    """

    input_schema = SCHEMAS["story_visits"]

    def __init__(
        self, spark: SparkSession, root: str, max_gap: timedelta = DEFAULT_SESSION_GAP
    ) -> None:
        super().__init__(spark, root)
        self.within = max_gap
        self.visits = VersionedTable(
            spark,
            f"{root}/visits",
            "user_id bigint, item bigint, at timestamp, event_id bigint",
        )
        schema = "item bigint, item2 bigint, covisits bigint, last_seen timestamp"
        self.counts = MergeTable(
            spark, f"{root}/covisits", schema, _merge_covisit_counts
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_valid_visits(stream_df)

    def update(self, batch_df: DataFrame, version: int) -> None:
        # Skip old files: visits before the lookback window cannot be co-visits or duplicates.
        min_event_micros = batch_df.select(F.min(unix_micros("at"))).first()[0] or 0
        is_recent = col("at") >= timestamp_micros(
            lit(min_event_micros - to_microseconds(self.within))
        )
        history_df = self.visits.read(version - 1).filter(is_recent)
        self.visits.append(not_yet_in(history_df, batch_df, "event_id"), version)
        new_covisits_df = find_new_covisits(
            self.visits.added_by(version), history_df, self.within
        )
        self.counts.merge(new_covisits_df, version)

    def result(self) -> DataFrame:
        return self.counts.current()
