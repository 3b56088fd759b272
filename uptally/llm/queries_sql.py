"""DuckDB equivalents of the training-data queries that can be expressed in plain SQL."""

REPEATED_PASSAGES = r"""
WITH words AS (
    SELECT doc_id, unnest(split) AS word, generate_subscripts(split, 1) AS place, len(split) AS size
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS split FROM documents)
), windows AS (
    SELECT *, if(place + 34 <= size, string_agg(word, ' ') OVER ahead, NULL) AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), repeats AS (
    SELECT doc_id, word, place, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digits,
           nullif(max(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(digits, 1 + n // 4 * 5, 5))::BIGINT >> (15 - n % 4 * 5)) & 31)]
           FOR n IN range(32)], '') AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads"""
