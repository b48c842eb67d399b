"""Incrementally update stored ratings, pair sums and similarities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from corate.config import SHOP, SimilarityConfig
from corate.operators import changes
from corate.operators.moments import AGGREGATED_TERMS, aggregate_repeated_ratings
from corate.operators.pairing import Between, attach_to_both, pair_sums
from corate.operators.ranking import unpivot_measures
from corate.operators.similarity import compute_entry_similarities, rater_counts
from corate.operators.skew import lookup_join
from corate.sources import tsv
from corate.sources.warehouse import SCHEMAS
from corate.storage.scratch import materialize, scratch_scope
from corate.storage.tables import (
    MergeTable,
    ReplaceableTable,
    VersionedTable,
    hash_bucket,
    make_sum_combiner,
)

_SIMILARITY_MEASURE = "regularized_correlation"


class RatingStore:
    """Stores the latest rating per user and item, applying upserts and deletes from a CDC feed."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.events = MergeTable(
            spark,
            f"{root}/ratings",
            changes.EVENT_SCHEMA,
            changes.newest_events,
            bucket=hash_bucket("user_id"),
        )
        self.quarantine = VersionedTable(
            spark, f"{root}/quarantine", f"{SCHEMAS['rating_changes']}, reason string"
        )

    def seed(self, rating_log: DataFrame) -> None:
        """Initialize the store from a rating log as version 0. No-op if already initialized."""
        self.events.replace(
            changes.newest_events(changes.log_events(rating_log)), version=0
        )

    def merge_events(self, events: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert events that supersede the stored ones and return them with their ``old_rating``.

        Replaying a committed ``version`` returns the same rows and writes nothing.
        """
        stored_events = self.events.read_near(
            events, None if version is None else version - 1
        )
        effective_events = materialize(changes.effective_events(events, stored_events))
        self.events.merge(effective_events, version)
        return effective_events

    def merge_feed(self, feed: DataFrame, version: int | None = None) -> DataFrame:
        """Apply a change feed with ``merge_events``, quarantining invalid rows."""
        invalid = changes.invalid_changes(feed)
        quarantined = self.quarantine.read()
        self.quarantine.append(
            invalid.join(quarantined, "change_id", "left_anti"), version
        )
        return self.merge_events(changes.change_events(feed), version)

    def ratings(self) -> DataFrame:
        """Return ``user_id``, ``item``, ``rating`` and ``updated_at`` for all active ratings."""
        active_ratings = changes.surviving_ratings(self.events.read())
        return active_ratings.select("user_id", "item", "rating", "updated_at")


class SimilarityStore:
    """Stores published item pairs with ``size`` and ``similarity`` (regularized correlation)."""

    def __init__(
        self, spark: SparkSession, path: str, config: SimilarityConfig = SHOP
    ) -> None:
        self.config = config
        schema = "item bigint, item2 bigint, size bigint, similarity double"
        self.pairs = ReplaceableTable(spark, path, schema, key=["item", "item2"])

    def rebuild(self, ratings: DataFrame) -> None:
        """Recompute all similarities from a materialized table of one rating per user and item."""
        self.pairs.replace_all(
            unpivot_measures(
                compute_entry_similarities(ratings, self.config), _SIMILARITY_MEASURE
            )
        )

    def refresh(self, ratings: DataFrame, changed_items: DataFrame) -> DataFrame:
        """Recompute only the pairs that involve ``changed_items``, whose ratings have changed.

        Args:
            ratings: The full current snapshot of ratings.

        Returns:
            The ``similarity_differences`` that were merged into the table.
        """
        published = self.pairs.current()
        rescored = changes.rescore_touched(ratings, changed_items, self.config)
        differences = materialize(
            changes.similarity_differences(published, rescored, changed_items)
        )
        upserts = differences.filter("change != 'removed'").withColumnsRenamed(
            {"new_size": "size", "new_similarity": "similarity"}
        )
        self.pairs.replace_keys(differences, upserts)
        return differences


class PairSumStore:
    """Incrementally maintains pair statistics over all ingested rating files.

    Each batch adds the pairs among its own ratings, and the pairs they form with earlier ratings
    by the same users. Ratings are committed first and all other tables are derived from them, so
    the next run can recover from a partial failure.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.entries = VersionedTable(
            spark,
            f"{root}/ratings",
            "file_name string, user_id string, item string, "
            "weight bigint, total double, squares double",
        )
        sum_columns_ddl = ", ".join(f"{name} double" for name in AGGREGATED_TERMS)
        self.pairs = MergeTable(
            spark,
            f"{root}/pair_sums",
            f"item string, item2 string, size bigint, {sum_columns_ddl}",
            make_sum_combiner("item", "item2"),
        )
        self.counts = MergeTable(
            spark,
            f"{root}/item_counts",
            "item string, num_raters bigint",
            make_sum_combiner("item"),
        )

    def add(self, lines: DataFrame) -> None:
        """Ingest whole files as ``file_name`` and ``line`` rows, skipping any already ingested."""
        self._derive(self.entries.next_version() - 1)
        ingested_files = self.entries.read().select("file_name").distinct()
        parsed = tsv.parse_rating_lines(
            lookup_join(lines, ingested_files, "file_name", "left_anti")
        )
        version = self.entries.next_version()
        entries = aggregate_repeated_ratings(
            parsed.filter("item IS NOT NULL"), "file_name"
        )
        self.entries.append(entries, version)
        self._derive(version)

    def _derive(self, version: int) -> None:
        if self.counts.has(version):
            return
        new_entries = self.entries.added_by(version).drop("file_name")
        prior_entries = self.entries.read(as_of=version - 1).drop("file_name")
        user_history = lookup_join(
            prior_entries,
            new_entries.select("user_id").distinct(),
            "user_id",
            "left_semi",
        )
        combined = new_entries.withColumn("is_fresh", lit(True)).union(
            user_history.withColumn("is_fresh", lit(False))
        )
        with scratch_scope(self.spark):
            entries = materialize(
                make_sum_combiner("user_id", "item", "is_fresh")(combined)
            )
            new_pairs = Between.involving(col("is_fresh"))
            self.pairs.merge(
                pair_sums(entries, AGGREGATED_TERMS, between=new_pairs), version
            )
        self.counts.merge(rater_counts(new_entries), version)

    def statistics(self) -> DataFrame:
        """Return the ``compute_pair_statistics`` table without thresholds, for ``score_pairs``."""
        committed_version = self.counts.next_version() - 1
        return attach_to_both(
            self.pairs.current(committed_version),
            self.counts.current(committed_version),
        )
