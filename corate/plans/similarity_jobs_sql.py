"""Reference SQL for the queries in ``similarity_jobs``."""

from corate.plans import inputs_sql as sql

ITEM_SIMILARITIES = sql.similarities(sql.LOGGED_RATINGS, 3, 10_000, 50)

MOVIE_SIMILARITIES = sql.similarities(sql.MOVIE_RATINGS)

BOOK_SIMILARITIES = sql.similarities(sql.BOOK_RATINGS, 2, 1000, 2)

SONG_SIMILARITIES = sql.similarities(sql.SONG_RATINGS, 2, 1000, 5)

LOCATION_SIMILARITIES = sql.similarities(sql.CHECKIN_RATINGS, 2, 1000, 2)

REVIEW_SIMILARITIES = sql.similarities(sql.REVIEW_RATINGS, 2, 1000, 2)


def _job_report_sql(
    job_name: str, ratings_sql: str, pairs_sql: str, *rater_bounds: int
) -> str:
    return f"""
    SELECT '{job_name}' AS job, (SELECT count(*) FROM ({ratings_sql})) AS rating_rows,
        (SELECT count(DISTINCT item) FROM ({sql.counted(ratings_sql, *rater_bounds)})) AS kept_items,
        count(*) AS pairs, count(*) - count(correlation) AS undefined_correlations
    FROM ({pairs_sql})"""


SIMILARITY_JOBS_BATCH = " UNION ALL ".join(
    [
        _job_report_sql("movie_similarities", sql.MOVIE_RATINGS, MOVIE_SIMILARITIES),
        _job_report_sql(
            "book_similarities", sql.BOOK_RATINGS, BOOK_SIMILARITIES, 2, 1000
        ),
        _job_report_sql(
            "song_similarities", sql.SONG_RATINGS, SONG_SIMILARITIES, 2, 1000
        ),
        _job_report_sql(
            "location_similarities", sql.CHECKIN_RATINGS, LOCATION_SIMILARITIES, 2, 1000
        ),
        _job_report_sql(
            "review_similarities", sql.REVIEW_RATINGS, REVIEW_SIMILARITIES, 2, 1000
        ),
    ]
)

SIMILARITY_FILES_RESCORE = f"""
    SELECT item, item2, size, correlation,
        correlation * size / (size + 50) AS regularized_correlation
    FROM ({BOOK_SIMILARITIES})"""
