"""Shared building blocks for the reference SQL queries, in the DuckDB dialect.

The queries favor obvious correctness over speed: they enumerate every pair of ratings and use
the built-in correlation function. Each query constant or builder yields a single ``SELECT``.
"""

from __future__ import annotations

from corate.operators.extraction import (
    ANY_CITY_PATTERN,
    CHECKIN_PATTERN,
    HASHTAG_PATTERN,
    REVIEW_PATTERN,
    SONG_PATTERN,
)


def with_ctes(query: str, **ctes: str) -> str:
    """Prepend materialized CTEs to a query, in the order given."""
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED ({sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\n{query}"


USABLE_RATINGS = """
    SELECT user_id, item_id AS item, rating, rated_at, rating_id FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)"""

LOGGED_RATINGS = (
    f"SELECT user_id, item::VARCHAR AS item, rating FROM ({USABLE_RATINGS})"
)


def latest_ratings(ratings: str) -> str:
    """Select the latest rating for each user and item."""
    return f"""
    SELECT * FROM ({ratings})
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item ORDER BY rated_at DESC, rating_id DESC) = 1"""


SHOP_RATINGS = latest_ratings(USABLE_RATINGS)

_SHOP_SPLIT = f"""
    SELECT *, count(*) OVER (PARTITION BY user_id) >= 5
        AND row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, rating_id DESC) = 1
        AS is_last
    FROM ({SHOP_RATINGS})"""
SHOP_TRAINING = f"SELECT * FROM ({_SHOP_SPLIT}) WHERE NOT is_last"
SHOP_HELD_OUT = f"SELECT * FROM ({_SHOP_SPLIT}) WHERE is_last"

RATING_EVENTS = f"""
    SELECT user_id, item, rating, rated_at AS updated_at, 0 AS priority, rating_id AS id,
        'set' AS kind
    FROM ({USABLE_RATINGS})
    UNION ALL
    SELECT user_id, item_id, rating, changed_at, 1, change_id, change_kind
    FROM rating_changes
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
        AND (change_kind = 'delete' OR (change_kind = 'set' AND isfinite(rating)))"""

CHANGED_RATINGS = f"""
    SELECT user_id, item, rating, updated_at FROM ({RATING_EVENTS})
    QUALIFY kind = 'set' AND row_number() OVER (
        PARTITION BY user_id, item ORDER BY updated_at DESC, priority DESC, id DESC) = 1"""

ITEM_GENRES = """
    SELECT item, genre, 1 / count(*) OVER (PARTITION BY item) AS share
    FROM (SELECT DISTINCT item_id AS item, unnest(genres) AS genre FROM item_titles)
    WHERE genre IS NOT NULL"""

STORY_VISITS = """
    SELECT DISTINCT visit_id, user_id, story_id AS item, visited_at FROM story_visits
    WHERE user_id IS NOT NULL AND story_id IS NOT NULL"""

STORY_READERS = f"SELECT DISTINCT user_id, item FROM ({STORY_VISITS})"


def lines_with_status(table: str) -> str:
    """Select every line of an export with its first three fields and validation status."""
    return rf"""
    SELECT line_id, file_name, fields[1] AS user_id, fields[2] AS item,
        try_cast(fields[3] AS DOUBLE) AS rating,
        CASE
            WHEN len(fields) < 3 THEN 'too_few_fields'
            WHEN fields[1] = '' OR fields[2] = '' THEN 'empty_key'
            WHEN regexp_full_match(fields[3], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(rating) THEN 'ok'
            ELSE 'bad_rating'
        END AS status
    FROM (SELECT *, string_split(line, chr(9)) AS fields FROM {table})"""


def _valid_lines(table: str) -> str:
    return f"SELECT user_id, item, rating FROM ({lines_with_status(table)}) WHERE status = 'ok'"


MOVIE_RATINGS = _valid_lines("movie_rating_lines")
BOOK_RATINGS = _valid_lines("book_rating_lines")


def _to_regex_literal(pattern: str) -> str:
    """Convert a regex to a SQL literal in which ``.`` matches no line terminator, as in Java."""
    return (
        "'"
        + pattern.replace(".", r"[^\n\r\x{85}\x{2028}\x{2029}]").replace("'", "''")
        + "'"
    )


SONG_REGEX = _to_regex_literal(SONG_PATTERN)
CHECKIN_REGEX = _to_regex_literal(CHECKIN_PATTERN.format(city="New York"))
CHECKIN_ANY_CITY_REGEX = _to_regex_literal(ANY_CITY_PATTERN)
REVIEW_REGEX = _to_regex_literal(REVIEW_PATTERN)
HASHTAG_REGEX = _to_regex_literal(HASHTAG_PATTERN)


def matches(pattern: str, *groups: str) -> str:
    """Select the messages that match ``pattern``, with one column per capture group."""
    return f"""
    SELECT *, unnest(regexp_extract(text, {pattern}, {list(groups)})) FROM messages
    WHERE regexp_matches(text, {pattern})"""


def _posted_ratings_sql(
    kind: str, matched_messages: str, item_expr: str, rating_expr: str
) -> str:
    return f"""
    SELECT *, '{kind}' AS kind, {item_expr} AS item, {rating_expr}::DOUBLE AS rating FROM ({matched_messages})
    WHERE user_id IS NOT NULL AND NOT contains({item_expr}, chr(9))"""


SONG_POSTS = _posted_ratings_sql(
    "song",
    matches(SONG_REGEX, "song", "artist", "stars"),
    "song || ' by ' || artist",
    "stars",
)
CHECKIN_POSTS = _posted_ratings_sql(
    "checkin", matches(CHECKIN_REGEX, "venue"), "venue", "1"
)
REVIEW_POSTS = _posted_ratings_sql(
    "review", matches(REVIEW_REGEX, "film", "stars"), "film", "stars"
)
ALL_POSTS = " UNION ALL BY NAME ".join((SONG_POSTS, CHECKIN_POSTS, REVIEW_POSTS))

SONG_RATINGS = f"SELECT user_id, item, rating FROM ({SONG_POSTS})"
CHECKIN_RATINGS = f"SELECT DISTINCT user_id, item, rating FROM ({CHECKIN_POSTS})"
REVIEW_RATINGS = f"SELECT DISTINCT user_id, item, rating FROM ({REVIEW_POSTS})"


def counted(ratings: str, min_raters: int = 0, max_raters: int | None = None) -> str:
    """Add ``num_raters`` and keep the items with ``min_raters`` to ``max_raters`` ratings."""
    return f"""
    SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY item) AS num_raters FROM ({ratings}))
    WHERE num_raters BETWEEN {min_raters} AND {"num_raters" if max_raters is None else max_raters}"""


def co_ratings(ratings: str, min_raters: int = 0, max_raters: int | None = None) -> str:
    """Self-join ratings on user, for the items with ``min_raters`` to ``max_raters`` ratings."""
    return with_ctes(
        """
        SELECT a.item, a.rating, a.num_raters,
            b.item AS item2, b.rating AS rating2, b.num_raters AS num_raters2
        FROM kept a JOIN kept b ON a.user_id = b.user_id AND a.item < b.item""",
        kept=counted(ratings, min_raters, max_raters),
    )


def similarities(
    ratings: str, min_raters: int = 0, max_raters: int | None = None, overlap: int = 1
) -> str:
    """Select the nine similarity columns for each item pair."""
    return f"""
    SELECT item, item2, correlation, correlation * size / (size + 10) AS regularized_correlation,
        cosine_similarity, size / nullif(num_raters + num_raters2 - size, 0) AS jaccard_similarity,
        size, num_raters, num_raters2
    FROM (
        SELECT item, item2, num_raters, num_raters2, count(*) AS size,
            CASE WHEN min(rating) < max(rating) AND min(rating2) < max(rating2)
                THEN corr(rating, rating2) END AS correlation,
            sum(rating * rating2) / nullif(sqrt(sum(rating ^ 2) * sum(rating2 ^ 2)), 0)
                AS cosine_similarity
        FROM ({co_ratings(ratings, min_raters, max_raters)})
        GROUP BY item, item2, num_raters, num_raters2 HAVING count(*) >= {overlap})"""


def overlaps(
    events: str, min_raters: int = 2, max_raters: int | None = 1000, overlap: int = 2
) -> str:
    """Select overlap size, rater counts and Jaccard similarity over each item's distinct users."""
    interactions = f"SELECT DISTINCT user_id, item, 1 AS rating FROM ({events})"
    return f"""
    SELECT item, item2, size, num_raters, num_raters2, jaccard_similarity
    FROM ({similarities(interactions, min_raters, max_raters, overlap)})"""


def directed_pairs_by_score(
    pairs: str, score_col: str = "regularized_correlation"
) -> str:
    """Select both directions of each pair with a non-null score, aliased as ``similarity``."""
    return with_ctes(
        """
        SELECT item, item2, similarity, size, num_raters, num_raters2 FROM defined
        UNION ALL SELECT item2, item, similarity, size, num_raters2, num_raters FROM defined""",
        defined=f"SELECT *, {score_col} AS similarity FROM ({pairs}) WHERE {score_col} IS NOT NULL",
    )


def top_k_per_group(query: str, partition_by: str, order_by: str, k: int) -> str:
    """Select the top ``k`` rows of each group, with their rank."""
    return f"""
    SELECT *, (row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INT AS rank
    FROM ({query}) QUALIFY rank <= {k}"""


def nearest_neighbors(directed_pairs: str, k: int = 10) -> str:
    """Select each item's ``k`` nearest neighbors by similarity."""
    return top_k_per_group(
        directed_pairs, "item", "round(similarity, 9) DESC, item2", k
    )


SHOP_PAIRS = similarities(SHOP_RATINGS, 3, 10_000, 5)


def positive_pairs(pairs: str) -> str:
    """Select both directions of each pair with a positive regularized correlation."""
    return f"SELECT * FROM ({directed_pairs_by_score(pairs)}) WHERE similarity > 1e-9"


SHOP_NEIGHBORS = nearest_neighbors(positive_pairs(SHOP_PAIRS))

PEER_RATINGS = counted(SHOP_RATINGS, 2, 1000)
_USERS_AS_ITEMS = (
    f"SELECT item AS user_id, user_id AS item, rating FROM ({PEER_RATINGS})"
)
SHOP_PEERS = nearest_neighbors(positive_pairs(similarities(_USERS_AS_ITEMS, overlap=5)))

STORY_PAIRS = overlaps(STORY_READERS)
STORY_EDGES = directed_pairs_by_score(STORY_PAIRS, "jaccard_similarity")
