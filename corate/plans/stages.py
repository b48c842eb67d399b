"""Individual stages of the similarity pipeline, exposed as queries for inspection and reuse."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from corate.config import BOOKS, MOVIES, SHOP
from corate.operators import extraction, similarity
from corate.plans import inputs
from corate.sources import ratings, tsv
from corate.sources.archive import restore_lines
from corate.sources.warehouse import load_table
from corate.storage.scratch import materialize, scratch_path

_PAIR_COLUMNS = ("item", "item2", "size")


def tsv_ratings_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid ratings from the movie export files."""
    archive_df = load_table(spark, data_dir, "movie_rating_lines")
    export_dir = restore_lines(archive_df, scratch_path(spark, "exports"))
    return tsv.read_ratings(spark, export_dir, on_bad="drop")


def ratings_adapter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the valid rows of the shop rating log to the user, item and rating schema."""
    return ratings.as_ratings(
        load_table(spark, data_dir, "ratings"), item="item_id", on_bad="drop"
    )


def implicit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each story visit by a known user to an implicit rating of 1."""
    visits_df = load_table(spark, data_dir, "story_visits")
    return ratings.as_ratings(visits_df, item="story_id", rating=None, on_bad="drop")


def distinct_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the shop ratings, keeping a user's conflicting ratings."""
    return ratings.deduplicate_ratings(ratings_adapter(spark, data_dir))


def message_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author and text of every message."""
    return inputs.messages(spark, data_dir)


def message_keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that contain the song rating hashtag."""
    return extraction.filter_by_keyword(
        inputs.messages(spark, data_dir), extraction.SONG.keyword
    )


def regex_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, artist and stars of each song rating as raw regex capture groups."""
    groups = {"song": 1, "artist": 2, "stars": 3}
    return extraction.extract_groups(
        inputs.messages(spark, data_dir), extraction.SONG, groups
    )


def extract_song_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract song ratings from messages, including duplicates."""
    return extraction.message_ratings(inputs.messages(spark, data_dir), extraction.SONG)


def extract_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract check-ins at New York venues as distinct implicit ratings of 1."""
    return extraction.message_ratings(
        inputs.messages(spark, data_dir), extraction.CHECKIN
    )


def extract_movie_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract distinct movie ratings from messages."""
    return extraction.message_ratings(
        inputs.messages(spark, data_dir), extraction.REVIEW
    )


def item_rater_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings of each book."""
    return similarity.rater_counts(inputs.load_book_ratings(spark, data_dir))


def ratings_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every book rating with its book's rater count."""
    return similarity.with_rater_counts(inputs.load_book_ratings(spark, data_dir))


def popularity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter book ratings by rater count, excluding rare books and bestsellers."""
    return similarity.with_rater_counts(
        inputs.load_book_ratings(spark, data_dir), BOOKS
    )


def co_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of movie ratings by the same user, which underlie the movie similarities."""
    return similarity.build_co_rating_pairs(inputs.load_movie_ratings(spark, data_dir))


def _load_movie_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        similarity.aggregate_repeated_ratings(
            inputs.load_movie_ratings(spark, data_dir)
        )
    )


def pair_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sufficient statistics of every similarity measure for all co-rated movies."""
    return similarity.compute_pair_statistics(
        _load_movie_entries(spark, data_dir), MOVIES
    )


def min_intersection_filter(
    spark: SparkSession, data_dir: str, min_intersection: int = 3
) -> DataFrame:
    """Compute pair statistics for movie pairs with at least ``min_intersection`` co-ratings."""
    config = replace(MOVIES, min_intersection=min_intersection)
    return similarity.compute_pair_statistics(
        _load_movie_entries(spark, data_dir), config
    )


def score_pairs(
    spark: SparkSession, data_dir: str, min_intersection: int = 1
) -> DataFrame:
    """Compute all four scores for movie pairs with at least ``min_intersection`` co-ratings."""
    config = replace(MOVIES, min_intersection=min_intersection)
    return similarity.compute_entry_similarities(
        _load_movie_entries(spark, data_dir), config
    )


def pearson_correlation(
    spark: SparkSession, data_dir: str, min_intersection: int = 1
) -> DataFrame:
    """Compute the Pearson correlation of each movie pair over its common raters."""
    return score_pairs(spark, data_dir, min_intersection).select(
        *_PAIR_COLUMNS, "correlation"
    )


def regularized_correlation(
    spark: SparkSession, data_dir: str, min_intersection: int = 1
) -> DataFrame:
    """Compute the Pearson correlation, shrunk toward 0 for pairs with few co-ratings."""
    return score_pairs(spark, data_dir, min_intersection).select(
        *_PAIR_COLUMNS, "regularized_correlation"
    )


def cosine_similarity(
    spark: SparkSession, data_dir: str, min_intersection: int = 1
) -> DataFrame:
    """Compute the cosine similarity of each movie pair over its common raters."""
    return score_pairs(spark, data_dir, min_intersection).select(
        *_PAIR_COLUMNS, "cosine_similarity"
    )


def jaccard_similarity(
    spark: SparkSession, data_dir: str, min_intersection: int = 1
) -> DataFrame:
    """Compute the Jaccard similarity of each movie pair's raters, ignoring rating values."""
    return score_pairs(spark, data_dir, min_intersection).select(
        *_PAIR_COLUMNS, "jaccard_similarity"
    )


def tsv_similarities_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the similarities for the full shop rating log as TSV files and read them back."""
    output_dir = inputs.resolve_output_dir(spark, output)
    similarities_df = similarity.item_similarities(
        ratings_adapter(spark, data_dir), SHOP
    )
    tsv.write_similarities(similarities_df, output_dir)
    return tsv.read_similarities(spark, output_dir)


def tsv_ratings_side_output(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the check-ins as TSV rating files, usable by any file-based job, and read them back."""
    output_dir = inputs.resolve_output_dir(spark, output)
    tsv.write_ratings(extract_checkins(spark, data_dir), output_dir)
    return tsv.read_ratings(spark, output_dir)
