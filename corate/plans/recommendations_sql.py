"""SQL equivalents of the queries in ``recommendations``."""

from corate.plans import inputs_sql as sql

_TOP_UNSEEN_ITEMS = sql.top_k_per_group(
    "FROM offers o ANTI JOIN rated r ON r.user_id = o.user_id AND r.item = o.offer",
    "user_id",
    "round(score, 9) DESC, offer",
    10,
)

USER_RECOMMENDATIONS = sql.with_ctes(
    f"SELECT user_id, rank, offer AS item_id, score, because_item_id FROM ({_TOP_UNSEEN_ITEMS})",
    rated=sql.SHOP_RATINGS,
    offers=f"""
    SELECT user_id, item2 AS offer, sum(rating * similarity) AS score,
        first(item ORDER BY round(rating * similarity, 9) DESC, item) AS because_item_id
    FROM rated JOIN ({sql.SHOP_NEIGHBORS}) USING (item) GROUP BY user_id, item2""",
)

BECAUSE_YOU_RATED = sql.with_ctes(
    f"""
    SELECT user_id, rank, item AS last_item_id, offer AS item_id, score AS similarity
    FROM ({_TOP_UNSEEN_ITEMS}) WHERE rank <= 5""",
    rated=sql.SHOP_RATINGS,
    offers=f"""
    SELECT user_id, item, item2 AS offer, similarity AS score
    FROM (SELECT user_id, last(item ORDER BY rated_at, rating_id) AS item FROM rated GROUP BY 1)
    JOIN ({sql.positive_pairs(sql.SHOP_PAIRS)}) USING (item)""",
)

USER_BASED_RECOMMENDATIONS = sql.with_ctes(
    f"SELECT user_id, rank, offer AS item_id, score, peers FROM ({_TOP_UNSEEN_ITEMS})",
    rated=sql.PEER_RATINGS,
    offers=f"""
    SELECT p.item AS user_id, r.item AS offer, sum(similarity * rating) AS score, count(*) AS peers
    FROM ({sql.SHOP_PEERS}) p JOIN rated r ON r.user_id = p.item2 GROUP BY p.item, r.item""",
)

STORY_RECOMMENDATIONS = sql.with_ctes(
    f"SELECT user_id, rank, offer AS story_id, score, sources FROM ({_TOP_UNSEEN_ITEMS})",
    rated=sql.STORY_READERS,
    offers=f"""
    SELECT user_id, item2 AS offer, sum(similarity) AS score, count(*) AS sources
    FROM rated JOIN ({sql.nearest_neighbors(sql.STORY_EDGES)}) USING (item) GROUP BY user_id, item2""",
)

NEXT_PLACE_TRANSITIONS = sql.with_ctes(
    f"""
    SELECT venue, rank, next_venue, movers, moves, share
    FROM ({sql.top_k_per_group("FROM routes", "venue", "movers DESC, moves DESC, next_venue", 5)})""",
    steps=f"""
    SELECT user_id, venue, lead(venue) OVER visits AS next_venue,
        lead(epoch_us(created_at)) OVER visits - epoch_us(created_at) AS pause
    FROM (SELECT DISTINCT * FROM ({sql.CHECKIN_POSTS}))
    WINDOW visits AS (PARTITION BY user_id ORDER BY created_at, message_id)""",
    routes="""
    SELECT venue, next_venue, count(DISTINCT user_id) AS movers, count(*) AS moves,
        count(*) / sum(count(*)) OVER (PARTITION BY venue) AS share
    FROM steps WHERE venue != next_venue AND pause <= 86400000000 GROUP BY venue, next_venue""",
)

GENRE_TOP_RATED = sql.with_ctes(
    f"""
    SELECT genre, rank, item AS item_id, num_raters, score
    FROM ({sql.top_k_per_group("FROM contenders", "genre", "round(score, 9) DESC, item", 10)})""",
    rated=sql.SHOP_RATINGS,
    contenders=f"""
    SELECT genre, item, count(*) AS num_raters,
        (sum(rating) + 10 * (SELECT avg(rating) FROM rated)) / (count(*) + 10) AS score
    FROM rated JOIN ({sql.ITEM_GENRES}) USING (item) GROUP BY genre, item""",
)

COLD_START_NEIGHBORS = sql.with_ctes(
    f"""
    SELECT item_id, rank, neighbor_id, genre_jaccard, raters AS neighbor_raters
    FROM (
        {sql.top_k_per_group("FROM alike", "item_id", "genre_jaccard DESC, raters DESC, neighbor_id", 5)}
    )""",
    rated=sql.SHOP_RATINGS,
    tagged=f"""
    SELECT item, genre, count(*) OVER (PARTITION BY item) AS genres,
        (SELECT count(*) FROM rated r WHERE r.item = g.item) AS raters
    FROM ({sql.ITEM_GENRES}) g""",
    alike="""
    SELECT c.item AS item_id, w.item AS neighbor_id, w.raters,
        count(*) / (c.genres + w.genres - count(*)) AS genre_jaccard
    FROM tagged c JOIN tagged w USING (genre) WHERE c.raters < 3 AND w.raters >= 3
    GROUP BY c.item, w.item, w.raters, c.genres, w.genres""",
)

GENRE_AFFINITY_PRODUCT = f"""
    SELECT user_id, genre, count(*) AS terms, sum(rating * share) AS affinity
    FROM ({sql.SHOP_RATINGS}) JOIN ({sql.ITEM_GENRES}) USING (item) GROUP BY user_id, genre"""

NEIGHBOR_RATING_PREDICTIONS = sql.with_ctes(
    """
    SELECT user_id, item AS item_id, rating AS actual, coalesce(found, 0) AS neighbors,
        coalesce(mean, (SELECT avg(rating) FROM training)) + coalesce(shift, 0) AS predicted
    FROM held_out LEFT JOIN means USING (item) LEFT JOIN shifts USING (user_id)""",
    training=sql.SHOP_TRAINING,
    held_out=sql.SHOP_HELD_OUT,
    means="SELECT item, avg(rating) AS mean FROM training GROUP BY item",
    alike=sql.positive_pairs(sql.similarities("FROM training", 3, 10_000, 5)),
    shifts="""
    SELECT user_id, count(*) AS found,
        sum(similarity * (t.rating - mean)) / sum(similarity) AS shift
    FROM held_out h JOIN training t USING (user_id)
    JOIN alike s ON s.item = h.item AND s.item2 = t.item JOIN means m ON m.item = t.item
    GROUP BY user_id""",
)

SLOPE_ONE_PREDICTIONS = sql.with_ctes(
    """
    SELECT user_id, h.item AS item_id, h.rating AS actual, coalesce(sum(n), 0)::BIGINT AS support,
        coalesce(sum(n * (t.rating + difference)) / sum(n), avg(t.rating)) AS predicted
    FROM held_out h JOIN training t USING (user_id)
    LEFT JOIN differences d ON d.item = h.item AND d.item2 = t.item
    GROUP BY user_id, h.item, h.rating""",
    training=sql.SHOP_TRAINING,
    held_out=sql.SHOP_HELD_OUT,
    differences="""
    SELECT a.item, b.item AS item2, count(*) AS n, avg(a.rating - b.rating) AS difference
    FROM training a JOIN training b USING (user_id) GROUP BY a.item, b.item""",
)
