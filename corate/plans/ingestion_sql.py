"""Reference SQL for the queries in ``ingestion``."""

from corate.plans import inputs_sql as sql

RATING_FILES_INGEST = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, file_name,
        row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_number,
        status, if(status = 'ok', user_id, NULL) AS user_id,
        if(status = 'ok', item, NULL) AS item, if(status = 'ok', rating, NULL) AS rating
    FROM ({sql.lines_with_status(f"{source}_rating_lines")})"""
    for source in ("movie", "book")
)

SCRAPED_MESSAGES_INGEST = sql.with_ctes(
    """
    SELECT message_id, user_id, text, created_at FROM typed
    WHERE message_id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY line_id DESC) = 1""",
    documents="SELECT line_id, line::JSON AS doc FROM scraped_message_lines WHERE json_valid(line)",
    typed=r"""
    SELECT line_id, try_cast(doc ->> '$.id' AS BIGINT) AS message_id,
        try_cast(doc ->> '$.user.id' AS BIGINT) AS user_id, doc ->> '$.text' AS text,
        try_cast(doc ->> '$.created_at' AS TIMESTAMPTZ) AS created_at
    FROM documents
    WHERE json_type(doc, '$.id') LIKE '%BIGINT' AND json_type(doc, '$.user.id') LIKE '%BIGINT'
        AND json_type(doc, '$.text') = 'VARCHAR'
        AND regexp_full_match(
            doc ->> '$.created_at', '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}Z')""",
)

MESSAGE_RATINGS_EXTRACT = f"""
    SELECT DISTINCT message_id, kind, user_id, item, rating, created_at FROM ({sql.ALL_POSTS})"""


def _neighbor_lists_sql(
    kind: str, ratings: str, min_overlap: int, score_col: str
) -> str:
    pairs = sql.directed_pairs_by_score(
        sql.similarities(ratings, 2, 1000, min_overlap), score_col
    )
    return f"""
    SELECT '{kind}' AS kind, item, rank, item2 AS neighbor, similarity AS score, size
    FROM ({sql.nearest_neighbors(f"SELECT * FROM ({pairs}) WHERE similarity > 1e-9")})"""


CRAWL_RECOMMENDATIONS = sql.with_ctes(
    " UNION ALL ".join(
        [
            _neighbor_lists_sql("song", sql.SONG_RATINGS, 5, "regularized_correlation"),
            _neighbor_lists_sql(
                "checkin", sql.CHECKIN_RATINGS, 2, "jaccard_similarity"
            ),
            _neighbor_lists_sql(
                "review", sql.REVIEW_RATINGS, 2, "regularized_correlation"
            ),
        ]
    ),
    messages=SCRAPED_MESSAGES_INGEST,
)
