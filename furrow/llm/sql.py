"""Brute-force DuckDB SQL versions of the corpus queries, used as references in the tests."""

_ASCII_LOWER_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LOWER_TEXT_EXPR = _ASCII_LOWER_TEMPLATE.format("coalesce(text, '')")
_WORDS_EXPR = (
    rf"regexp_extract_all({_LOWER_TEXT_EXPR}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_dot_product(q.weights, d.weights)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id % 100 = 0 AND q.vec_id <> d.vec_id
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""

SITE_RULE_MATCHES = f"""
WITH sites(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), located AS (
    SELECT row_number() OVER () AS row_no, page_id,
        {_ASCII_LOWER_TEMPLATE.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, s.host || s.path AS rule, s.verdict
FROM located p LEFT JOIN sites s
    ON ends_with('.' || p.host, '.' || s.host) AND starts_with(p.path, s.path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule) DESC) = 1
"""

BASE_LICENSE_PHRASES = f"""
WITH phrases(label, phrase) AS (
    VALUES ('cc-by', ['cc', 'by']), ('gpl', ['general', 'public', 'license']),
        ('reserved', ['all', 'rights', 'reserved'])
), texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_EXPR} AS words FROM documents
), places AS (
    SELECT row_no, label, unnest(list_filter(
        range(len(words)), lambda i: words[i + 1] = phrase[1] AND words[i + 2] = phrase[2]
            AND (len(phrase) = 2 OR words[i + 3] = phrase[3]))) AS start
    FROM texts JOIN phrases ON list_contains(words, phrase[1])
)
SELECT doc_id, len(words) AS n_words, count(start) AS n_base,
    min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (row_no) GROUP BY row_no, doc_id, n_words
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_EXPR} AS words FROM documents
), items AS (
    SELECT item_id, {_WORDS_EXPR} AS words, least(len(words), 10) AS width FROM benchmark
), item_windows AS (
    SELECT item_id, width, unnest(list_transform(
        range(len(words) - width + 1), lambda i: words[i + 1:i + width])) AS run
    FROM items WHERE width > 0
), numbered AS (
    SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts
), runs AS (
    SELECT row_no, start, list(word) OVER (
        PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM numbered
), text_windows AS (
    SELECT row_no, start, ahead[:width] AS run
    FROM runs, (SELECT DISTINCT width FROM item_windows)
), hits AS (
    SELECT row_no, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS position
    FROM text_windows JOIN item_windows USING (run)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT position) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (row_no) GROUP BY row_no, doc_id, n_words
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all({_LOWER_TEXT_EXPR}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT row_no, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS start
    FROM texts
), shingles AS (
    SELECT DISTINCT row_no, string_agg(word, ' ') OVER (
        PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM numbered QUALIFY start <= greatest(n - 5, 0)
), sizes AS (
    SELECT row_no, doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (row_no) GROUP BY ALL
), shared AS (
    SELECT x.row_no AS a, y.row_no AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON a = x.row_no JOIN sizes y ON b = y.row_no
    WHERE 100 * common >= 75 * (x.n_shingles + y.n_shingles - common)
), reachable(origin, reached) AS (
    SELECT row_no, row_no FROM texts
    UNION SELECT origin, b FROM reachable JOIN links ON reached = a
)
SELECT own.doc_id, own.n_shingles, min(other.doc_id) AS component_id, count(*) AS group_size
FROM reachable JOIN sizes own ON origin = own.row_no JOIN sizes other ON reached = other.row_no
GROUP BY own.row_no, own.doc_id, own.n_shingles
"""

ARCHIVED_PAYLOADS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY payload_digest) AS first_id,
        payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id AS is_revisit
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, first_id, NULL) AS refers_to
FROM payloads
"""
