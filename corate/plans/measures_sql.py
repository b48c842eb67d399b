"""Reference SQL for the queries in ``measures``."""

from corate.plans import inputs_sql as sql

_SHOP_CO_RATINGS = sql.co_ratings(sql.SHOP_RATINGS, 3, 10_000)

FULL_VECTOR_COSINE = sql.with_ctes(
    f"""
    SELECT p.item AS item_id, item2 AS item_id2, count(*) AS size,
        sum(rating * rating2) AS dot_product,
        dot_product / nullif(max(a.norm * b.norm), 0) AS cosine_similarity
    FROM ({_SHOP_CO_RATINGS}) p JOIN norms a ON a.item = p.item JOIN norms b ON b.item = p.item2
    GROUP BY p.item, item2 HAVING count(*) >= 5""",
    norms=f"SELECT item, sqrt(sum(rating ^ 2)) AS norm FROM ({sql.SHOP_RATINGS}) GROUP BY item",
)

_CENTERED_RATINGS = f"""
    SELECT user_id, item, rating - avg(rating) OVER (PARTITION BY user_id) AS rating
    FROM ({sql.SHOP_RATINGS})"""

ADJUSTED_COSINE_SIMILARITIES = f"""
    SELECT item AS item_id, item2 AS item_id2, count(*) AS size,
        CASE WHEN least(sum(rating ^ 2), sum(rating2 ^ 2)) >= 1e-12
            THEN sum(rating * rating2) / sqrt(sum(rating ^ 2) * sum(rating2 ^ 2))
        END AS adjusted_cosine
    FROM ({sql.co_ratings(_CENTERED_RATINGS, 3, 10_000)}) GROUP BY item, item2 HAVING count(*) >= 5"""

RANK_CORRELATION_SIMILARITIES = f"""
    SELECT item AS item_id, item2 AS item_id2, count(*) AS size,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_correlation
    FROM (
        SELECT item, item2,
            rank() OVER (PARTITION BY item, item2 ORDER BY rating)
                + (count(*) OVER (PARTITION BY item, item2, rating) - 1) / 2 AS x,
            rank() OVER (PARTITION BY item, item2 ORDER BY rating2)
                + (count(*) OVER (PARTITION BY item, item2, rating2) - 1) / 2 AS y
        FROM ({_SHOP_CO_RATINGS}))
    GROUP BY item, item2 HAVING count(*) >= 5"""

_MERGED_MOVIES = f"""
    SELECT user_id, title AS item, max(rating) AS rating FROM (
        SELECT *, trim(regexp_replace(lower(nfc_normalize(item)), ' +', ' ', 'g'), ' ') AS title
        FROM ({sql.MOVIE_RATINGS}))
    WHERE title != '' GROUP BY user_id, title"""

MERGED_TITLE_SIMILARITIES = sql.similarities(_MERGED_MOVIES, 2, 1000, 2)

_ARTIST_RATINGS = f"""
    SELECT user_id, artist AS item, avg(rating) AS rating
    FROM ({sql.SONG_POSTS}) GROUP BY user_id, artist"""

ARTIST_SIMILARITIES = f"""
    SELECT * RENAME (item AS artist, item2 AS artist2)
    FROM ({sql.similarities(_ARTIST_RATINGS, 2, None, 5)})"""
