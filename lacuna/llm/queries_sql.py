"""DuckDB reference queries for the corpus query columns that SQL can express. They favour clarity over speed."""

_WORDS = r"""(
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents)"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        CASE WHEN payload_bytes >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""

UNIGRAM_BASELINE = f"""
WITH tokens AS (SELECT doc_id, held_out, unnest(words || [' ']) AS token FROM {_WORDS} JOIN (
    SELECT doc_id, xor(4294967295, list_reduce(
        flatten([[ascii(digit), 0, 0, 0, 0, 0, 0, 0] FOR digit IN string_split(doc_id::VARCHAR, '')])::BIGINT[],
        lambda crc, byte: xor(xor(crc, byte) >> 1, 3988292384 * (xor(crc, byte) & 1)), 4294967295)) % 7 = 2 AS held_out
    FROM documents) USING (doc_id)),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""


def _linked_documents_sql(width: int) -> str:
    return f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start : start + {width - 1}], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - {width - 2}, 2))) AS start FROM {_WORDS}
        WHERE len(words) > 0)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT s.doc_id, other FROM shared s JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE s.doc_id <> other AND 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT reach.doc_id, other FROM reach JOIN links ON links.doc_id = reached)
SELECT doc_id, n_shingles, (SELECT min(reached) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""


SIMILAR_DOCUMENT_GROUPS = _linked_documents_sql(4)

NEAR_DUPLICATE_COMPONENTS = f"SELECT * EXCLUDE (n_links), doc_id = component_id AS kept FROM ({_linked_documents_sql(5)})"

NEXT_TEXTS = """
SELECT doc_id, text, coalesce(lead(text) OVER by_id, first_value(text) OVER by_id) AS next_text
FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents) WINDOW by_id AS (ORDER BY doc_id)
"""
