"""SQL equivalents of the queries in ``overlaps``."""

from corate.plans import inputs_sql as sql


def _aliased_overlaps_sql(events: str, alias: str) -> str:
    return f"SELECT * RENAME (item AS {alias}, item2 AS {alias}2) FROM ({sql.overlaps(events)})"


STORY_SIMILARITIES = _aliased_overlaps_sql(sql.STORY_READERS, "story_id")

_SESSION_ITEMS = f"""
    SELECT item,
        user_id || '/' || count_if(starts) OVER (PARTITION BY user_id ORDER BY visited_at)
            AS user_id
    FROM (
        SELECT *, coalesce(epoch_us(visited_at) - lag(epoch_us(visited_at))
            OVER (PARTITION BY user_id ORDER BY visited_at) > 1800000000, true) AS starts
        FROM ({sql.STORY_VISITS}))"""

SESSION_SIMILARITIES = _aliased_overlaps_sql(_SESSION_ITEMS, "story_id")

TIME_DECAYED_SIMILARITIES = sql.with_ctes(
    f"""
    SELECT p.item AS story_id, item2 AS story_id2, count(*) AS size,
        sum(rating * rating2) AS decayed_overlap,
        decayed_overlap / nullif(max(a.norm * b.norm), 0) AS decayed_cosine
    FROM ({sql.co_ratings("FROM weights", 2, 1000)}) p
    JOIN norms a ON a.item = p.item JOIN norms b ON b.item = p.item2
    GROUP BY p.item, item2 HAVING count(*) >= 2""",
    log_end="SELECT max(epoch_us(visited_at)) FROM story_visits",
    weights=f"""
    SELECT user_id, item,
        pow(0.5, ((FROM log_end) - max(epoch_us(visited_at))) / 86400e6 / 7) AS rating
    FROM ({sql.STORY_VISITS}) GROUP BY user_id, item""",
    norms="SELECT item, sqrt(sum(rating * rating)) AS norm FROM weights GROUP BY item",
)

STORY_ASSOCIATION_RULES = sql.with_ctes(
    """
    SELECT story_id, story_id2, size, size / a AS confidence, size * n / (a * b) AS lift,
        2 * sum(if(seen > 0, seen * ln(seen / expected), 0)) AS log_likelihood_ratio
    FROM cells GROUP BY story_id, story_id2, size, a, b, n""",
    rules=f"""
    SELECT item AS story_id, item2 AS story_id2, size, num_raters AS a, num_raters2 AS b,
        (SELECT count(DISTINCT user_id) FROM ({sql.STORY_READERS})) AS n
    FROM ({sql.directed_pairs_by_score(sql.overlaps(sql.STORY_READERS, 0, None, 5), "size")})""",
    cells="""
    SELECT *, unnest([size, a - size, b - size, n - a - b + size]) AS seen,
        unnest([a * b, a * (n - b), (n - a) * b, (n - a) * (n - b)]) / n AS expected
    FROM rules""",
)


def _extend_itemsets_sql(size: int) -> str:
    return f"""
    SELECT user_id, list_append(story_ids, item) AS story_ids
    FROM sets{size - 1} s JOIN readers USING (user_id) WHERE item > s.story_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY s.story_ids, item) >= 10"""


FREQUENT_STORY_SETS = sql.with_ctes(
    """
    SELECT story_ids, len(story_ids)::INT AS set_size, count(*) AS readers
    FROM (FROM sets2 UNION ALL FROM sets3 UNION ALL FROM sets4) GROUP BY story_ids""",
    readers=sql.STORY_READERS,
    sets1="SELECT user_id, [item] AS story_ids FROM readers",
    **{f"sets{size}": _extend_itemsets_sql(size) for size in (2, 3, 4)},
)

PURCHASE_SIMILARITIES = _aliased_overlaps_sql(
    """
    SELECT o_custkey AS user_id, l_partkey AS item
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL""",
    "part_id",
)

HASHTAG_SIMILARITIES = _aliased_overlaps_sql(
    f"""
    SELECT user_id, lower(tag) AS item FROM ({sql.matches(sql.HASHTAG_REGEX, "tag")})
    WHERE user_id IS NOT NULL""",
    "tag",
)

_BRANCH_VISITS = f"""
    SELECT user_id, struct_pack(city, venue) AS item
    FROM ({sql.matches(sql.CHECKIN_ANY_CITY_REGEX, "venue", "city")})
    WHERE user_id IS NOT NULL AND NOT contains(venue, chr(9))"""

CITY_LOCATION_SIMILARITIES = f"""
    SELECT item.city AS city, item.venue AS venue, item2.venue AS venue2, * EXCLUDE (item, item2)
    FROM ({sql.overlaps(_BRANCH_VISITS)}) WHERE item.city = item2.city"""

CROSS_DOMAIN_SIMILARITIES = sql.with_ctes(
    """
    SELECT s.item AS song, f.item AS film, count(*) AS size,
        s.num_raters AS song_raters, f.num_raters AS film_raters,
        count(*) / (s.num_raters + f.num_raters - count(*)) AS jaccard_similarity
    FROM songs s JOIN films f USING (user_id)
    GROUP BY s.item, f.item, s.num_raters, f.num_raters HAVING count(*) >= 2""",
    songs=sql.counted(
        f"SELECT DISTINCT user_id, item FROM ({sql.SONG_POSTS})", 2, 1000
    ),
    films=sql.counted(
        f"SELECT DISTINCT user_id, item FROM ({sql.REVIEW_POSTS})", 2, 1000
    ),
)
