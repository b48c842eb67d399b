"""SQL equivalents of the queries in ``rankings``."""

from corate.plans import inputs_sql as sql
from corate.plans.similarity_jobs_sql import BOOK_SIMILARITIES

TOP_PAIRS = sql.with_ctes(
    f"""
    SELECT measure, rank, item, item2, score, size
    FROM ({sql.top_k_per_group("FROM scores", "measure", "round(score, 9) DESC, item, item2", 100)})""",
    scores=f"""
    UNPIVOT ({BOOK_SIMILARITIES}) ON correlation, regularized_correlation
    INTO NAME measure VALUE score""",
)

SIMILAR_TO_ITEM = sql.with_ctes(
    f"""
    SELECT measure, rank, item, neighbor, score, size
    FROM ({sql.top_k_per_group("FROM scores", "measure", "round(score, 9) DESC, neighbor", 10)})""",
    favorite=f"""
    SELECT item AS chosen FROM ({sql.counted(sql.BOOK_RATINGS, 2, 1000)})
    ORDER BY num_raters DESC, item LIMIT 1""",
    partners=f"""
    SELECT chosen AS item, if(item = chosen, item2, item) AS neighbor, size,
        correlation, cosine_similarity AS cosine, jaccard_similarity AS jaccard
    FROM ({BOOK_SIMILARITIES}) JOIN favorite ON chosen IN (item, item2)""",
    scores="UNPIVOT partners ON correlation, cosine, jaccard INTO NAME measure VALUE score",
)

TOP_NEIGHBORS = f"""
    SELECT item AS item_id, rank, item2 AS neighbor_id, similarity, size, num_raters, num_raters2
    FROM ({sql.nearest_neighbors(sql.directed_pairs_by_score(sql.SHOP_PAIRS))})"""


def _next_pick_sql(rank: int) -> str:
    previous_cte = f"picks{rank - 1}"
    return f"""
    SELECT * FROM {previous_cte} UNION ALL
    SELECT item, {rank}, item2, similarity FROM (
        SELECT c.item, c.item2, c.similarity, coalesce(max(s.similarity), 0) AS redundancy
        FROM (FROM candidates ANTI JOIN {previous_cte} USING (item, item2)) c
        LEFT JOIN {previous_cte} p ON p.item = c.item
        LEFT JOIN alike s ON s.item = c.item2 AND s.item2 = p.item2
        GROUP BY ALL)
    QUALIFY row_number() OVER (
        PARTITION BY item ORDER BY round(similarity - redundancy / 2, 9) DESC, item2) = 1"""


DIVERSIFIED_NEIGHBORS = sql.with_ctes(
    "SELECT item AS item_id, rank, item2 AS neighbor_id, similarity FROM picks5",
    alike=sql.positive_pairs(sql.SHOP_PAIRS),
    candidates=sql.nearest_neighbors("FROM alike", 20),
    picks1="SELECT item, rank, item2, similarity FROM candidates WHERE rank = 1",
    **{f"picks{rank}": _next_pick_sql(rank) for rank in range(2, 6)},
)

USER_SIMILARITIES = f"""
    SELECT item AS user_id, rank, item2 AS neighbor_id, similarity, size FROM ({sql.SHOP_PEERS})"""

SONGS_FOR_ARTIST = sql.with_ctes(
    f"""
    SELECT artist, rank, song, size, jaccard_similarity
    FROM ({sql.top_k_per_group("FROM candidates", "artist", "jaccard_similarity DESC, song", 10)})""",
    listens=f"SELECT DISTINCT user_id, artist, item FROM ({sql.SONG_POSTS})",
    songs=sql.counted("FROM listens", 2, 1000),
    artists=sql.counted("SELECT DISTINCT user_id, artist AS item FROM listens"),
    candidates="""
    SELECT a.item AS artist, s.item AS song, count(*) AS size,
        count(*) / (a.num_raters + s.num_raters - count(*)) AS jaccard_similarity
    FROM artists a JOIN songs s ON a.user_id = s.user_id AND a.item != s.artist
    GROUP BY a.item, s.item, a.num_raters, s.num_raters HAVING count(*) >= 5""",
)
