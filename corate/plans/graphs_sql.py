"""Reference SQL for the queries in ``graphs``. Fixed iteration counts are unrolled into CTEs."""

from corate.plans import inputs_sql as sql

SIMILARITY_COMPONENTS = f"""
    WITH RECURSIVE links AS (SELECT item, item2 FROM ({sql.STORY_EDGES}) WHERE similarity >= 0.2),
    reach(item, reached) AS (
        SELECT item, item FROM links
        UNION SELECT r.item, l.item2 FROM reach r JOIN links l ON l.item = r.reached)
    SELECT item AS story_id, min(reached) AS component_id, count(*) AS component_size
    FROM reach GROUP BY item"""

MIN_PLUS_PRODUCT = sql.with_ctes(
    """
    SELECT a.item AS story_id, b.item2 AS story_id2, count(*) AS go_betweens,
        min(a.length + b.length) AS distance, count(direct.item) > 0 AS linked
    FROM links a JOIN links b ON a.item2 = b.item AND a.item < b.item2
    LEFT JOIN links direct ON direct.item = a.item AND direct.item2 = b.item2
    GROUP BY a.item, b.item2""",
    links=f"SELECT *, 1 - similarity AS length FROM ({sql.STORY_EDGES}) WHERE similarity >= 0.1",
)

WALK_FROM_ITEM = sql.with_ctes(
    "SELECT item AS story_id, score FROM step10",
    edges=f"""
    SELECT *, count(*) OVER (PARTITION BY user_id) AS stories
    FROM ({sql.counted(sql.STORY_READERS)})""",
    seed="SELECT item FROM edges ORDER BY num_raters DESC, item LIMIT 1",
    step0="SELECT DISTINCT item, (item = (FROM seed))::DOUBLE AS score FROM edges",
    **{f"step{i + 1}": f"""
        SELECT item, 0.85 * sum(received / stories) + if(item = (FROM seed), 0.15, 0) AS score
        FROM (
            SELECT *, sum(score / num_raters) OVER (PARTITION BY user_id) AS received
            FROM edges JOIN step{i} USING (item))
        GROUP BY item""" for i in range(10)},
)

ITEM_PAGERANK = sql.with_ctes(
    "SELECT item AS item_id, score FROM step20",
    moves=f"""
    SELECT item, item2, similarity / sum(similarity) OVER (PARTITION BY item) AS share
    FROM ({sql.SHOP_NEIGHBORS})""",
    step0="SELECT item, 1 / count(*) OVER () AS score FROM moves GROUP BY item",
    **{
        f"step{i + 1}": f"""
        SELECT item, 0.15 * score + 0.85 * coalesce(received, 0) AS score
        FROM step0 LEFT JOIN (
            SELECT item2, sum(score * share) AS received
            FROM moves JOIN step{i} USING (item) GROUP BY item2) ON item = item2"""
        for i in range(20)
    },
)

ITEM_COMMUNITIES = sql.with_ctes(
    """
    SELECT item AS item_id, label AS community_id,
        count(*) OVER (PARTITION BY label) AS community_size
    FROM step10""",
    lists=sql.SHOP_NEIGHBORS,
    hears="""
    SELECT item, item2 FROM lists UNION SELECT item2, item FROM lists
    UNION SELECT item, item FROM lists UNION SELECT item2, item2 FROM lists""",
    step0="SELECT DISTINCT item, item AS label FROM hears",
    **{
        f"step{i + 1}": f"""
        SELECT h.item, label FROM hears h JOIN step{i} s ON s.item = h.item2
        GROUP BY h.item, label
        QUALIFY row_number() OVER (PARTITION BY h.item ORDER BY count(*) DESC, label) = 1"""
        for i in range(10)
    },
)
