"""Reference SQL for the queries in ``reports``."""

from corate.plans import inputs_sql as sql
from corate.plans.reports import EVENT_LOGS

TEXT_LENGTH_HISTOGRAM = """
    SELECT length(text)::INT AS length, count(*) AS messages FROM messages GROUP BY 1"""

EXTRACTION_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{kind}' AS kind, make_timestamp(epoch_us(created_at))::DATE AS day,
        count(*) AS candidates,
        count(*) FILTER (regexp_matches(text, {pattern})) AS matched, candidates - matched AS missed
    FROM (SELECT DISTINCT * FROM messages)
    WHERE contains(lower(regexp_replace(text, '[^[:ascii:]]', '?', 'g')), '{keyword}')
    GROUP BY 1, 2"""
    for kind, keyword, pattern in [
        ("song", "#itunes", sql.SONG_REGEX),
        ("checkin", "new york", sql.CHECKIN_REGEX),
        ("review", "rotten tomatoes", sql.REVIEW_REGEX),
    ]
)

ITEM_RATING_PROFILE = """
    SELECT item_id, count(*) AS total_rows, count(*) - count(DISTINCT rating_id) AS repeated_rows,
        count(*) FILTER (usable) AS num_raters,
        count(DISTINCT user_id) FILTER (usable) AS distinct_raters,
        count(*) FILTER (usable AND rating NOT BETWEEN 1 AND 5) AS out_of_range,
        avg(rating) FILTER (usable) AS mean_rating,
        CASE WHEN num_raters < 3 THEN 'rare' WHEN num_raters > 10000 THEN 'popular' ELSE 'kept' END
            AS band
    FROM (
        SELECT *, user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating) AS usable
        FROM ratings)
    GROUP BY item_id"""

HEAVY_USER_REPORT = sql.with_ctes(
    f"""
    SELECT rank, user_id, rating_rows, distinct_items, rating_pairs, share
    FROM ({sql.top_k_per_group("FROM caused", "0", "rating_pairs DESC, user_id", 100)})
    JOIN users USING (user_id)""",
    kept=sql.counted(sql.BOOK_RATINGS, 2, 1000),
    users="""
    SELECT user_id, count(*) AS rating_rows, count(DISTINCT item) AS distinct_items
    FROM kept GROUP BY user_id""",
    caused="""
    SELECT user_id, count(*) AS rating_pairs, count(*) / sum(count(*)) OVER () AS share
    FROM kept a JOIN kept b USING (user_id) WHERE a.item < b.item GROUP BY user_id""",
)

THRESHOLD_SWEEP = sql.with_ctes(
    """
    SELECT g.*,
        (SELECT count(DISTINCT item) FROM kept k
            WHERE (k.min_raters, k.max_raters) = (g.min_raters, g.max_raters)) AS kept_items,
        (SELECT coalesce(sum(size), 0)::BIGINT FROM shared
            WHERE least(num_raters, num_raters2) >= g.min_raters
                AND greatest(num_raters, num_raters2) <= g.max_raters) AS rating_pairs,
        coalesce(ends // 2, 0) AS pairs, coalesce(items, 0) AS covered_items
    FROM grid g LEFT JOIN coverage USING (min_raters, max_raters, min_intersection)""",
    bands="FROM (VALUES (2), (3)) a(min_raters), (VALUES (100), (1000), (10000)) b(max_raters)",
    grid="FROM bands, (VALUES (2), (5), (50)) c(min_intersection)",
    kept=f"""
    FROM ({sql.counted(sql.SHOP_RATINGS)})
    JOIN bands ON num_raters BETWEEN min_raters AND max_raters""",
    shared=sql.overlaps(sql.SHOP_RATINGS, 0, None, 1),
    coverage=f"""
    SELECT min_raters, max_raters, min_intersection, count(*) AS ends, count(DISTINCT item) AS items
    FROM ({sql.directed_pairs_by_score("FROM shared", "size")}) JOIN grid ON size >= min_intersection
        AND num_raters BETWEEN min_raters AND max_raters
        AND num_raters2 BETWEEN min_raters AND max_raters
    GROUP BY ALL""",
)

COPIED_RATING_PROFILES = f"""
    SELECT user_id, min(user_id) OVER alike AS group_id, count(*) OVER alike AS group_size,
        len(profile) AS profile_items
    FROM (
        SELECT user_id, list((item, rating) ORDER BY item) AS profile
        FROM ({sql.SHOP_RATINGS}) GROUP BY user_id HAVING count(*) >= 5)
    WINDOW alike AS (PARTITION BY profile) QUALIFY group_size > 1"""

_MEASURES = (
    "SELECT unnest(['correlation', 'regularized', 'cosine', 'jaccard']) AS measure"
)


def _neighbors_by_measure_sql(pairs_sql: str) -> str:
    neighbors_sql = " UNION ALL ".join(
        f"SELECT '{measure}' AS measure, * FROM ({sql.nearest_neighbors(sql.directed_pairs_by_score('FROM scored', score_col))})"
        for measure, score_col in [
            ("correlation", "correlation"),
            ("regularized", "regularized_correlation"),
            ("cosine", "cosine_similarity"),
            ("jaccard", "jaccard_similarity"),
        ]
    )
    return sql.with_ctes(neighbors_sql, scored=pairs_sql)


MEASURE_AGREEMENT = sql.with_ctes(
    """
    SELECT m.measure, n.measure AS measure2, count(DISTINCT item) AS compared_items,
        count(*) FILTER (is_shared) AS shared_neighbors,
        count(*) FILTER (is_shared AND is_first) AS same_first
    FROM measures m JOIN measures n ON m.measure < n.measure
    LEFT JOIN compared c ON c.measure = m.measure AND c.measure2 = n.measure
    GROUP BY m.measure, n.measure""",
    measures=_MEASURES,
    lists=_neighbors_by_measure_sql(sql.SHOP_PAIRS),
    compared="""
    SELECT item, a.measure, b.measure AS measure2, a.item2 = b.item2 AS is_shared,
        a.rank = 1 AND b.rank = 1 AS is_first
    FROM lists a JOIN lists b USING (item)""",
)

MEASURE_EVALUATION = sql.with_ctes(
    """
    SELECT m.measure, count(s.user_id) AS test_users, count(rank) AS hits,
        coalesce(sum(1 / rank), 0) / nullif(count(s.user_id), 0) AS mean_reciprocal_rank
    FROM measures m LEFT JOIN steps s ON true
    LEFT JOIN lists l ON l.measure = m.measure AND l.item = s.previous AND l.item2 = s.item
    GROUP BY m.measure""",
    measures=_MEASURES,
    training=sql.SHOP_TRAINING,
    lists=_neighbors_by_measure_sql(sql.similarities("FROM training", 3, 10_000, 5)),
    steps=f"""
    SELECT user_id, item, previous FROM ({sql.SHOP_HELD_OUT}) JOIN (
        SELECT user_id, last(item ORDER BY rated_at, rating_id) AS previous
        FROM training GROUP BY user_id) USING (user_id)""",
)

_RATINGS_MONTH_AGO = sql.latest_ratings(f"""
    SELECT * FROM ({sql.USABLE_RATINGS})
    WHERE rated_at <= (SELECT max(rated_at) FROM ratings) - INTERVAL 720 HOURS""")

NEIGHBOR_CHURN = sql.with_ctes(
    """
    SELECT item AS item_id,
        count(a.rank)::INT AS old_neighbors, count(b.rank)::INT AS new_neighbors,
        count(a.rank + b.rank)::INT AS kept, count(*) FILTER (a.rank + b.rank = 2) > 0 AS same_first
    FROM earlier a FULL JOIN later b USING (item, item2) GROUP BY item""",
    earlier=sql.nearest_neighbors(
        sql.positive_pairs(sql.similarities(_RATINGS_MONTH_AGO, 3, 10_000, 5))
    ),
    later=sql.SHOP_NEIGHBORS,
)

RECOMMENDATION_COVERAGE = sql.with_ctes(
    """
    SELECT if(raters = 0, 0, length(raters::VARCHAR))::INT AS popularity_class,
        count(*) AS catalog_items, count(*) FILTER (listed > 0) AS with_neighbors,
        count(*) FILTER (appearances > 0) AS recommended, sum(appearances)::BIGINT AS slots
    FROM items GROUP BY 1""",
    rated=sql.SHOP_RATINGS,
    lists=sql.SHOP_NEIGHBORS,
    items="""
    SELECT (SELECT count(*) FROM rated WHERE item = item_id) AS raters,
        (SELECT count(*) FROM lists WHERE item = item_id) AS listed,
        (SELECT count(*) FROM lists WHERE item2 = item_id) AS appearances
    FROM item_titles""",
)

ARRIVAL_DELAYS = sql.with_ctes(
    """
    SELECT log, delay_hours, count(DISTINCT id) AS events, count(*) - count(DISTINCT id) AS copies
    FROM (
        SELECT log, id, list_min(list_filter(steps, lambda step: delay / 3.6e9 <= step))
            AS delay_hours
        FROM delays, (SELECT [0] || [1::BIGINT << n FOR n IN range(40)] AS steps))
    GROUP BY ALL""",
    delays=" UNION ALL ".join(f"""
    SELECT '{table}' AS log, {id_col} AS id, epoch_us(received_at) - epoch_us({event_time_col}) AS delay
    FROM {table}""" for table, (id_col, event_time_col) in EVENT_LOGS.items()),
)

RATING_BURSTS = sql.with_ctes(
    sql.top_k_per_group(
        "FROM bursts", "true", "round(surprise, 9) DESC, item_id, day", 100
    ),
    voices=f"""
    SELECT item, make_timestamp(epoch_us(rated_at))::DATE AS day, user_id, avg(rating) AS rating
    FROM (SELECT DISTINCT * FROM ({sql.USABLE_RATINGS})) GROUP BY ALL""",
    days="""
    SELECT item, day, count(*) AS raters, avg(rating) AS mean_rating,
        min(day) OVER (PARTITION BY item) AS first_day
    FROM voices GROUP BY item, day""",
    bursts="""
    SELECT d.item AS item_id, d.day, raters, mean_rating, (count(v.day) + 1) / 28 AS usual_raters,
        avg(v.rating) AS usual_rating,
        raters * ln(raters / usual_raters) - raters + usual_raters AS surprise
    FROM days d LEFT JOIN voices v ON v.item = d.item AND v.day BETWEEN d.day - 28 AND d.day - 1
    WHERE d.day - 28 >= first_day
    GROUP BY d.item, d.day, raters, mean_rating HAVING raters > usual_raters""",
)


def _correlated_pairs_sql(ratings_sql: str) -> str:
    return f"FROM ({sql.similarities(ratings_sql, 3, 10_000, 5)}) WHERE correlation IS NOT NULL"


COPIED_PROFILE_IMPACT = sql.with_ctes(
    """
    SELECT item AS item_id, item2 AS item_id2,
        CASE WHEN a.size IS NULL THEN 'added' WHEN b.size IS NULL THEN 'removed' ELSE 'updated' END
            AS change,
        a.size AS old_size, b.size AS new_size,
        a.regularized_correlation AS old_similarity, b.regularized_correlation AS new_similarity
    FROM with_copies a FULL JOIN without_copies b USING (item, item2)
    WHERE a.size IS DISTINCT FROM b.size""",
    copies=f"FROM ({COPIED_RATING_PROFILES}) WHERE user_id != group_id",
    with_copies=_correlated_pairs_sql(sql.SHOP_RATINGS),
    without_copies=_correlated_pairs_sql(
        f"FROM ({sql.SHOP_RATINGS}) ANTI JOIN copies USING (user_id)"
    ),
)

PRIOR_COUNT_TUNING = sql.with_ctes(
    """
    SELECT prior_count::DOUBLE AS prior_count, count(truth) // 2 AS pairs,
        sqrt(avg((correlation * size / (size + prior_count) - truth) ^ 2)) AS rmse
    FROM unnest([0, 2, 5, 10, 25, 50, 100]) choices(prior_count) LEFT JOIN forecasts ON true
    GROUP BY ALL""",
    evens=_correlated_pairs_sql(f"FROM ({sql.SHOP_RATINGS}) WHERE user_id & 1 = 0"),
    odds=_correlated_pairs_sql(f"FROM ({sql.SHOP_RATINGS}) WHERE user_id & 1 = 1"),
    forecasts="""
    SELECT unnest([a.size, b.size]) AS size, unnest([a.correlation, b.correlation]) AS correlation,
        unnest([b.correlation, a.correlation]) AS truth
    FROM evens a JOIN odds b USING (item, item2)""",
)

RECOMMENDATION_BACKTEST = sql.with_ctes(
    """
    SELECT method, count(user_id) AS test_users, coalesce(sum(found), 0)::BIGINT AS hits,
        avg(found / 10) AS precision, avg(found / liked) AS recall,
        avg(gain / list_sum([1 / log2(n + 2) FOR n IN range(least(liked, 10))])) AS ndcg
    FROM methods LEFT JOIN users USING (method) GROUP BY method""",
    methods="SELECT unnest(['neighbors', 'popularity']) AS method",
    past=sql.latest_ratings(f"""
    FROM ({sql.USABLE_RATINGS})
    WHERE rated_at <= (SELECT max(rated_at) FROM ratings) - INTERVAL 720 HOURS"""),
    wanted=f"""
    FROM ({sql.SHOP_RATINGS}) ANTI JOIN past USING (user_id, item)
    WHERE rating >= 4 AND user_id IN (SELECT user_id FROM past)""",
    scores=f"""
    SELECT 'neighbors' AS method, user_id, item2 AS item, sum(rating * similarity) AS score
    FROM past JOIN ({sql.nearest_neighbors(sql.positive_pairs(_correlated_pairs_sql("FROM past")))}) USING (item)
    GROUP BY user_id, item2
    UNION ALL
    SELECT 'popularity', user_id, item, raters
    FROM (SELECT DISTINCT user_id FROM wanted),
        (SELECT item, count(*) AS raters FROM past GROUP BY item)""",
    offers=sql.top_k_per_group(
        "FROM scores ANTI JOIN past USING (user_id, item)",
        "method, user_id",
        "round(score, 9) DESC, item",
        10,
    ),
    users="""
    SELECT method, user_id, count(*) AS liked, count(rank) AS found,
        coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM (FROM wanted, methods) LEFT JOIN offers USING (method, user_id, item) GROUP BY ALL""",
)
