"""Reference SQL for the final state of each streaming job after it has consumed its full input."""

from corate.plans import inputs_sql as sql

STREAM_MESSAGE_RATINGS = f"""
    SELECT kind, user_id, item, rating, min(created_at) AS first_seen
    FROM ({sql.ALL_POSTS}) GROUP BY ALL"""

STREAM_LOCATION_NEIGHBORS = f"""
    SELECT item AS venue, rank, item2 AS neighbor, size, similarity AS jaccard_similarity
    FROM ({sql.nearest_neighbors(sql.directed_pairs_by_score(sql.overlaps(sql.CHECKIN_RATINGS), "jaccard_similarity"))})"""

STREAM_TRENDING_PLACES = sql.with_ctes(
    f"""
    SELECT window_start, rank, venue, visitors
    FROM ({sql.top_k_per_group("FROM weeks", "window_start", "visitors DESC, venue", 10)})""",
    weeks=f"""
    SELECT make_timestamp(epoch_us(created_at))::DATE - back::INT AS window_start, venue,
        count(DISTINCT user_id) AS visitors
    FROM ({sql.CHECKIN_POSTS}), range(7) days(back)
    WHERE received_at <= created_at + INTERVAL 24 HOURS GROUP BY ALL""",
)

STREAM_RATER_COUNTS = f"""
    SELECT item, count(*) AS num_raters, avg(rating) AS mean_rating,
        count(*) BETWEEN 2 AND 1000 AS in_band
    FROM ({sql.BOOK_RATINGS}) GROUP BY item"""

STREAM_ITEM_SIMILARITIES = f"""
    SELECT * RENAME (item AS item_id, item2 AS item_id2)
    FROM ({sql.similarities(sql.SHOP_RATINGS, 3, 10_000, 50)})"""

STREAM_RATING_UPSERTS = f"""
    SELECT item AS item_id, count(*) AS num_raters, avg(rating) AS mean_rating
    FROM ({sql.CHANGED_RATINGS}) GROUP BY item"""

STREAM_VISIT_RECOMMENDATIONS = f"""
    SELECT DISTINCT visit_id, user_id, story_id, coalesce(listed, []) AS recommended
    FROM story_visits LEFT JOIN (
        SELECT item, list(item2 ORDER BY rank) AS listed
        FROM ({sql.nearest_neighbors(sql.STORY_EDGES, 3)}) GROUP BY item) ON item = story_id
    WHERE story_id IS NOT NULL"""

STREAM_COVISITS = sql.with_ctes(
    """
    SELECT a.item AS story_id, b.item AS story_id2, count(*) AS covisits,
        max(greatest(a.visited_at, b.visited_at)) AS last_seen
    FROM visits a JOIN visits b ON a.user_id = b.user_id AND a.item < b.item
    WHERE abs(epoch_us(a.visited_at) - epoch_us(b.visited_at)) <= 1800000000 GROUP BY ALL""",
    visits=sql.STORY_VISITS,
)
