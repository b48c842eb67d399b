"""What some of the corpus queries return, in SQL for DuckDB. The tests compare the two."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
    WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
    windows AS (
        SELECT item_id, size, unnest(list_transform(
            range(1, len(words) - size + 2), lambda at_word: words[at_word:at_word + size - 1]
        )) AS phrase
        FROM items WHERE size > 0),
    stretches AS (
        SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start, unnest(list_transform(
            range(1, len(words) - size + 2), lambda at_word: words[at_word:at_word + size - 1]
        )) AS phrase
        FROM texts, (SELECT DISTINCT size FROM windows)),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
            string_agg(DISTINCT item, ',' ORDER BY item) AS listed
        FROM (
            SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
            FROM stretches JOIN windows USING (phrase))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
        coalesce(hits.n_items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
        hits.n_hit IS NOT NULL AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id)"""

# Base32 takes the digest's bits five at a time.
_BASE32_SHA1 = """array_to_string(list_transform(range(32), lambda place: substring(
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
    ('0b' || substring(unhex(sha1(payload))::BIT::VARCHAR, 5 * place + 1, 5))::INT + 1, 1)), '')"""

ARCHIVED_PAGES = f"""
    SELECT page_id, strlen(payload) AS payload_bytes, {_BASE32_SHA1} AS payload_digest,
        if(page_id = first_id, 'response', 'revisit') AS record_type,
        nullif(first_id, page_id) AS refers_to
    FROM (
        SELECT *, min(page_id) OVER (PARTITION BY payload) AS first_id
        FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))"""
