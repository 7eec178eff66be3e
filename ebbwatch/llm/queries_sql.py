"""DuckDB SQL reference implementations of selected corpus queries, run against views of the corpus tables."""

EXACT_DEDUP = r"""
WITH normalised AS (
    SELECT doc_id, coalesce(length(text), 0) AS n, regexp_replace(coalesce(text, ''), '[ \t-\r]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER equals AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER equals = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW equals AS (PARTITION BY content ORDER BY n DESC, doc_id NULLS LAST)
"""

SUBSTRING_DEDUP = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words
    FROM documents
),
words AS (
    SELECT row_no, coalesce(doc_id, 9223372036854775807) AS owner, len(words) AS n_words,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
),
windows AS (
    SELECT *, CASE WHEN place + 12 <= n_words THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (SELECT *, passage IS NOT NULL AND owner > min(owner) OVER (PARTITION BY passage) AS repeats FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (row_no)
GROUP BY row_no, doc_id
"""

WARC_ROUND_TRIP = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 THEN max(page_id) OVER (PARTITION BY payload) END AS original
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN nullif(original, page_id) IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM originals
"""
