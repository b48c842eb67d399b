"""Reference SQL for the queries in ``stages``."""

from corate.plans import inputs_sql as sql

TSV_RATINGS_SCAN = sql.MOVIE_RATINGS

RATINGS_ADAPTER = sql.LOGGED_RATINGS

IMPLICIT_RATINGS = """
    SELECT user_id, story_id::VARCHAR AS item, 1::DOUBLE AS rating FROM story_visits
    WHERE user_id IS NOT NULL AND story_id IS NOT NULL"""

DISTINCT_RATINGS = f"SELECT DISTINCT * FROM ({sql.LOGGED_RATINGS})"

MESSAGE_SCAN = "SELECT user_id, text FROM messages"

MESSAGE_KEYWORD_FILTER = (
    "SELECT user_id, text FROM messages WHERE contains(text, '#iTunes')"
)

REGEX_EXTRACT = f"""
    SELECT user_id, song, artist, stars FROM ({sql.matches(sql.SONG_REGEX, "song", "artist", "stars")})"""

EXTRACT_SONG_RATINGS = sql.SONG_RATINGS

EXTRACT_CHECKINS = sql.CHECKIN_RATINGS

EXTRACT_MOVIE_REVIEWS = sql.REVIEW_RATINGS

ITEM_RATER_COUNTS = (
    f"SELECT item, count(*) AS num_raters FROM ({sql.BOOK_RATINGS}) GROUP BY item"
)

RATINGS_WITH_COUNTS = sql.counted(sql.BOOK_RATINGS)

POPULARITY_FILTER = sql.counted(sql.BOOK_RATINGS, 2, 1000)

CO_RATING_PAIRS = sql.co_ratings(sql.MOVIE_RATINGS)

PAIR_STATISTICS = f"""
    SELECT item, item2, count(*) AS size, sum(rating * rating2) AS dot_product,
        sum(rating) AS rating_sum, sum(rating2) AS rating2_sum,
        sum(rating * rating) AS rating_norm_sq, sum(rating2 * rating2) AS rating2_norm_sq,
        num_raters, num_raters2
    FROM ({CO_RATING_PAIRS}) GROUP BY ALL"""

MIN_INTERSECTION_FILTER = f"SELECT * FROM ({PAIR_STATISTICS}) WHERE size >= 3"

SCORE_PAIRS = sql.similarities(sql.MOVIE_RATINGS)

PEARSON_CORRELATION = f"SELECT item, item2, size, correlation FROM ({SCORE_PAIRS})"

REGULARIZED_CORRELATION = (
    f"SELECT item, item2, size, regularized_correlation FROM ({SCORE_PAIRS})"
)

COSINE_SIMILARITY = f"SELECT item, item2, size, cosine_similarity FROM ({SCORE_PAIRS})"

JACCARD_SIMILARITY = (
    f"SELECT item, item2, size, jaccard_similarity FROM ({SCORE_PAIRS})"
)

TSV_SIMILARITIES_ROUNDTRIP = sql.similarities(sql.LOGGED_RATINGS, 3, 10_000, 5)

TSV_RATINGS_SIDE_OUTPUT = f"""
    SELECT user_id::VARCHAR AS user_id, item, rating FROM ({sql.CHECKIN_RATINGS})"""
