"""End-to-end job that incrementally ingests scraped messages and publishes similar items."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from corate.config import PLACES, REVIEWS, SONGS
from corate.jobs.ingest import Manifest, ingest_scraped_messages
from corate.operators.extraction import CHECKIN, REVIEW, SONG, extract_ratings
from corate.operators.ordering import with_position
from corate.operators.ranking import top_neighbors
from corate.operators.similarity import item_similarities
from corate.storage import files
from corate.storage.scratch import materialize, scratch_scope
from corate.storage.tables import VersionedTable

# Thresholds and measure per message kind. Check-ins have no rating values to correlate.
SIMILARITY_SETTINGS_BY_KIND = {
    SONG: (SONGS, "regularized_correlation"),
    CHECKIN: (PLACES, "jaccard_similarity"),
    REVIEW: (REVIEWS, "regularized_correlation"),
}
_NEIGHBORS_SCHEMA = (
    "kind string, item string, rank int, neighbor string, score double, size bigint"
)
# Each load's line IDs are offset by its version times this value, so they increase across loads.
_MAX_LINES_PER_LOAD = 2**42


class CrawlRecommender:
    """Maintains the top ``k`` neighbors of each song, venue and film from the files in ``crawl``.

    Messages are deduplicated by ID, keeping the latest valid record. Files are ordered by refresh,
    then by path. ``root`` stores the messages, a quarantine table of invalid lines, and the
    ``lists`` table of neighbors, which is fully overwritten whenever new files are loaded.
    """

    def __init__(self, spark: SparkSession, crawl: str, root: str, k: int = 10) -> None:
        self.spark = spark
        self.crawl = crawl
        self.root = root
        self.k = k
        self.manifest = Manifest(spark, f"{root}/manifest")
        self.lists = VersionedTable(spark, f"{root}/lists", _NEIGHBORS_SCHEMA)

    def refresh(self) -> None:
        """Resume any interrupted refresh, then process new files."""
        self._complete(self.manifest.next_version() - 1)
        if files.exists(self.spark, self.crawl):
            self._complete(self.manifest.record_new_files({"crawl": self.crawl}))

    def similar_to(self, kind: str, item: str) -> DataFrame:
        """Return the published neighbors of a ``song``, venue (``checkin``) or film (``review``)."""
        matches_item = (col("kind") == kind) & (col("item") == item)
        return self.lists.read().filter(matches_item).orderBy("rank")

    def _complete(self, version: int) -> None:
        def with_line_ids(lines_df: DataFrame) -> DataFrame:
            indexed_df = lines_df.withColumn("place", monotonically_increasing_id())
            numbered_df = with_position(indexed_df, ["path", "block_start", "place"])
            return numbered_df.withColumn(
                "line_id", col("position") + version * _MAX_LINES_PER_LOAD
            )

        if self.lists.has(version):
            return
        with scratch_scope(self.spark):
            if (lines_df := self.manifest.lines(version, with_line_ids)) is not None:
                ingest_result = ingest_scraped_messages(
                    lines_df.select("line_id", "line"), self.root
                )
                self.lists.replace(self._rank(ingest_result.accepted), version)

    def _rank(self, messages: DataFrame) -> DataFrame:
        extracted_df = materialize(
            extract_ratings(
                messages.select("user_id", "text"), list(SIMILARITY_SETTINGS_BY_KIND)
            )
        )
        neighbor_dfs = []
        for message_format, (config, measure) in SIMILARITY_SETTINGS_BY_KIND.items():
            ratings_df = extracted_df.filter(col("kind") == message_format.kind).drop(
                "kind"
            )
            scoring_input_df = (
                ratings_df.distinct() if message_format.distinct else ratings_df
            )
            neighbors_df = top_neighbors(
                item_similarities(scoring_input_df, config), measure, self.k, True
            )
            neighbor_dfs.append(
                neighbors_df.withColumn("kind", lit(message_format.kind))
            )
        column_renames = {"item2": "neighbor", "similarity": "score"}
        return reduce(DataFrame.union, neighbor_dfs).withColumnsRenamed(column_renames)
