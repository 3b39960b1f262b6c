"""DuckDB reference queries for the corpus jobs. They compare texts directly and write no files."""

SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER (ORDER BY doc_id, text) AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (
    SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts),
windows AS (
    SELECT row_no, doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50),
repeats AS (
    SELECT row_no, place, true AS starts_repeat
    FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
uncovered AS (
    SELECT row_no, place, word
    FROM words LEFT JOIN repeats USING (row_no, place)
    QUALIFY count(starts_repeat) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING) = 0),
kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM uncovered GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_no)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * i + 1, 5))::INT + 1]
           FOR i IN range(32)], '') AS payload_digest,
       if(nullif(original, page_id) IS NULL, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to,
       NULL::VARCHAR AS error
FROM payloads
"""

_LOWERCASE_TEXT_SQL = """
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_NUMBERED_DOCUMENTS_SQL = (
    "SELECT row_number() OVER (ORDER BY doc_id, text) AS row_no, * FROM documents"
)
_SEARCH_TERM_SQL = rf"""
    unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"""

BEST_MATCHES_SQL = f"""
WITH postings AS (
    SELECT row_no, doc_id, term, count(*) AS tf
    FROM (SELECT row_no, doc_id, {_SEARCH_TERM_SQL} FROM ({_NUMBERED_DOCUMENTS_SQL})) GROUP BY ALL),
corpus AS (SELECT count(DISTINCT row_no) AS n_docs, sum(tf) AS n_terms FROM postings),
weighted AS (
    SELECT row_no, doc_id, term, tf,
           75 + 25 * sum(tf) OVER (PARTITION BY row_no) * n_docs // n_terms AS m,
           floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1))) AS w
    FROM postings, corpus),
scores AS (
    SELECT item_id, text, doc_id,
           sum(w::bigint * (1000000000 * tf // (1000 * tf + 12 * m)))::bigint AS score
    FROM (SELECT *, {_SEARCH_TERM_SQL} FROM (SELECT DISTINCT item_id, text FROM benchmark))
    JOIN weighted USING (term)
    GROUP BY item_id, text, row_no, doc_id)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id, text ORDER BY score DESC, doc_id)::int AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""

SOURCE_DIVERGENCES_SQL = rf"""
WITH texts AS (
    SELECT row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM ({_NUMBERED_DOCUMENTS_SQL})),
uses AS (SELECT row_no, lang, source, unnest(terms) AS term FROM texts),
kept AS (
    SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT row_no) >= 3),
shares AS (
    SELECT lang, source, term, own,
           1 + 1000000000 * (own + 1) // sum(own + 1) OVER (PARTITION BY lang, source) AS p,
           1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS q
    FROM (SELECT lang, source, term, n, count(row_no) AS own
          FROM (SELECT DISTINCT lang, source FROM texts) JOIN kept USING (lang)
          LEFT JOIN uses USING (lang, source, term) GROUP BY ALL)),
padded AS (
    SELECT lang, source, term, p FROM shares
    UNION ALL SELECT DISTINCT lang, source, '', 1 FROM texts),
valued AS (
    SELECT lang, a.source, 'pair' AS part, b.source AS item,
           sum((a.p - b.p) * (a.p - b.p) // b.p)::bigint AS value
    FROM padded a JOIN padded b USING (lang, term) WHERE a.source != b.source GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // q)::bigint
    FROM shares WHERE own > 0 AND p > q)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::int AS rank
FROM valued QUALIFY part = 'pair' OR rank <= 200
"""
