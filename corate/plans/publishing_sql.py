"""SQL equivalents of the queries in ``publishing``."""

from corate.plans import inputs_sql as sql
from corate.plans.stages_sql import PAIR_STATISTICS

LATEST_RATING_SIMILARITIES = f"""
    SELECT * RENAME (item AS item_id, item2 AS item_id2) FROM ({sql.SHOP_PAIRS})"""

NEIGHBOR_LISTS_EXPORT = sql.with_ctes(
    """
    SELECT item_id, title,
        coalesce(ids, []) AS neighbor_ids, coalesce(titles, []) AS neighbor_titles
    FROM item_titles LEFT JOIN lists ON item = item_id""",
    titled=f"""
    SELECT * FROM ({sql.positive_pairs(sql.SHOP_PAIRS)})
    JOIN item_titles ON item2 = item_id WHERE title IS NOT NULL""",
    lists=f"""
    SELECT item, list(item2 ORDER BY rank) AS ids, list(title ORDER BY rank) AS titles
    FROM ({sql.nearest_neighbors("FROM titled")}) GROUP BY item""",
)

RATING_CHANGES_MERGE = f"SELECT * RENAME (item AS item_id) FROM ({sql.CHANGED_RATINGS})"


def _non_null_similarities_sql(ratings: str) -> str:
    return f"""
    SELECT item AS item_id, item2 AS item_id2, size, regularized_correlation AS similarity
    FROM ({sql.similarities(ratings, 3, 10_000, 5)}) WHERE correlation IS NOT NULL"""


SIMILARITY_CHANGES = sql.with_ctes(
    """
    SELECT item_id, item_id2,
        CASE WHEN a.size IS NULL THEN 'added' WHEN b.size IS NULL THEN 'removed' ELSE 'updated' END
            AS change,
        a.size AS old_size, b.size AS new_size,
        a.similarity AS old_similarity, b.similarity AS new_similarity
    FROM earlier a FULL JOIN later b USING (item_id, item_id2)
    WHERE a.size IS DISTINCT FROM b.size OR abs(a.similarity - b.similarity) > 1e-9""",
    earlier=_non_null_similarities_sql(sql.SHOP_RATINGS),
    later=_non_null_similarities_sql(sql.CHANGED_RATINGS),
)

PAIR_STATISTICS_MERGE = PAIR_STATISTICS

RATING_HISTORY = f"""
    SELECT user_id, item AS item_id, rating, updated_at AS valid_from,
        lead(updated_at) OVER (
            PARTITION BY user_id, item ORDER BY updated_at, priority, id) AS valid_to
    FROM ({sql.RATING_EVENTS})
    QUALIFY kind = 'set' AND valid_to IS DISTINCT FROM updated_at"""
