"""Jobs that publish and incrementally update tables and exports for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from corate.jobs.updates import PairSumStore, RatingStore, SimilarityStore
from corate.operators import changes
from corate.operators.catalog import titled_neighbor_lists
from corate.operators.history import validity_periods
from corate.operators.ordering import with_position
from corate.operators.skew import lookup_join
from corate.plans import inputs
from corate.sources.warehouse import load_table
from corate.storage import files
from corate.storage.scratch import materialize
from corate.storage.tables import publish


def latest_rating_similarities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish shop item similarities computed from the latest rating per user and item.

    Ratings are deduplicated, so ``size`` counts distinct users and Jaccard is between 0 and 1. IDs
    remain numeric. Readers see the previous table until the new one is fully written.
    """
    similarities = inputs.compute_shop_similarities(spark, data_dir).withColumnsRenamed(
        inputs.ITEM_PAIR_ALIASES
    )
    return publish(similarities, inputs.resolve_output_dir(spark, output))


def neighbor_lists_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export one JSON record per catalog item, with its neighbors and their titles, for serving.

    Records are denormalized so a page can be rendered without further lookups. Items without a
    title are never recommended, and items without neighbors get empty lists. The output directory
    contains only the files from the last successful export.
    """
    similarities = inputs.compute_shop_similarities(spark, data_dir)
    catalog = inputs.catalog(spark, data_dir)
    records = titled_neighbor_lists(similarities, catalog).withColumnsRenamed(
        inputs.ITEM_PAIR_ALIASES
    )
    output_dir = inputs.resolve_output_dir(spark, output)
    with files.exporting(spark, output_dir) as staging_dir:
        records.write.json(staging_dir, ignoreNullFields=False)
    return spark.read.schema(records.schema).json(output_dir)


def rating_changes_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Seed the store with current shop ratings and merge the change feed's upserts and deletes.

    The latest event per user and item takes precedence regardless of arrival order, and invalid
    changes are quarantined. Returns all active ratings with their ``updated_at``.
    """
    store = RatingStore(spark, inputs.resolve_output_dir(spark, output))
    store.seed(load_table(spark, data_dir, "ratings"))
    store.merge_feed(load_table(spark, data_dir, "rating_changes"))
    return store.ratings().withColumnsRenamed(inputs.ITEM_PAIR_ALIASES)


def rating_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every version of each shop rating with its validity period (SCD Type 2).

    The current ratings table does not retain overwritten or deleted ratings. Use ``ratings_as_of``
    on this table for a point-in-time snapshot, to reproduce past recommendations or to backtest
    without data leakage.
    """
    log_events = changes.log_events(load_table(spark, data_dir, "ratings"))
    change_events = changes.change_events(load_table(spark, data_dir, "rating_changes"))
    periods = validity_periods(log_events.union(change_events)).withColumnsRenamed(
        inputs.ITEM_PAIR_ALIASES
    )
    return publish(periods, inputs.resolve_output_dir(spark, output))


def similarity_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the change feed to the similarity store and return added, removed and updated pairs.

    Only pairs involving an item with a changed rating are recomputed. Each row has the ``change``
    type and the old and new size and similarity, which are null where the pair is absent.
    """
    store = SimilarityStore(spark, inputs.resolve_output_dir(spark, output))
    log_events = changes.log_events(load_table(spark, data_dir, "ratings"))
    old_ratings = materialize(changes.newest_events(log_events))
    store.rebuild(old_ratings)

    change_events = changes.change_events(load_table(spark, data_dir, "rating_changes"))
    effective_events = materialize(changes.effective_events(change_events, old_ratings))
    new_ratings = materialize(changes.ratings_after(old_ratings, effective_events))
    changed_pairs = store.refresh(new_ratings, changes.touched_items(effective_events))
    return changed_pairs.withColumnsRenamed(inputs.ITEM_PAIR_ALIASES)


def pair_statistics_merge(
    spark: SparkSession, data_dir: str, output: str | None = None, num_batches: int = 3
) -> DataFrame:
    """Incrementally aggregate the movie exports into stored pair sums, in batches of files.

    Each batch adds only the pairs that involve its own ratings. The result matches the
    ``pair_statistics`` query over all files, so any similarity measure can be computed from it.
    """
    lines = load_table(spark, data_dir, "movie_rating_lines")
    file_names = with_position(lines.select("file_name").distinct(), ["file_name"])
    file_batch_id = floor(col("position") * num_batches / max(file_names.count(), 1))
    store = PairSumStore(spark, inputs.resolve_output_dir(spark, output))
    for batch_id in range(num_batches):
        store.add(
            lookup_join(
                lines,
                file_names.filter(file_batch_id == batch_id),
                "file_name",
                "left_semi",
            )
        )
    return store.statistics()
