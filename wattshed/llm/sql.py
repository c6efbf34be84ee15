"""Reference implementations of selected queries in DuckDB SQL, used by the tests to verify results."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM (SELECT doc_id, sha256({_LOWERCASE_TEXT}) AS text_sha256 FROM documents)
WINDOW same AS (PARTITION BY text_sha256)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS list FROM documents),
placed AS (SELECT doc_id, len(list) AS n, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM words),
shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
            AS shingle
    FROM placed QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

ARCHIVED_PAGES = """
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END
        AS refers_to
    FROM (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
        FROM pages))
"""

_TERMS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_MATCHES = f"""
WITH
postings AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest({_TERMS}) AS term FROM documents) GROUP BY ALL
),
lengths AS (SELECT doc_id, sum(tf) AS length FROM postings GROUP BY doc_id),
corpus AS (SELECT count(*) AS n_docs, sum(length) AS n_terms FROM lengths),
norms AS (SELECT doc_id, 100 - 75 + 75 * length * n_docs // n_terms AS norm FROM lengths, corpus),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, corpus GROUP BY term, n_docs
),
scores AS (
    SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 8 * norm)))::BIGINT AS score
    FROM (SELECT item_id, unnest({_TERMS}) AS term FROM benchmark)
    JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

# DuckDB has no built-in CRC-32, so compute it bit by bit. 3988292384 is the reversed polynomial, 0xEDB88320.
_FEATURE_BYTES = "list_transform(regexp_extract_all(hex(feature), '..'), lambda pair: ('0x' || pair)::BIGINT)"
_CRC_STEP = "list_reduce(range(8), lambda bits, _: xor(bits >> 1, (bits & 1) * 3988292384), xor(crc, byte))"
_FEATURE_CRC = f"xor(list_reduce({_FEATURE_BYTES}, lambda crc, byte: {_CRC_STEP}, 4294967295), 4294967295)"

IMPORTANCE_SAMPLE = f"""
WITH
texts AS (
    SELECT doc_id, false AS is_target, {_TERMS} AS words FROM documents
    UNION ALL SELECT NULL, true, {_TERMS} FROM benchmark
),
features AS (
    SELECT doc_id, is_target, unnest(words) AS feature FROM texts
    UNION ALL
    SELECT doc_id, is_target, unnest(words[:-2]) || ' ' || unnest(words[2:]) FROM texts WHERE len(words) > 1
),
buckets AS (SELECT feature, {_FEATURE_CRC} % 10000 AS bucket FROM (SELECT DISTINCT feature FROM features)),
hashed AS (SELECT doc_id, is_target, bucket FROM features JOIN buckets USING (feature)),
counts AS (
    SELECT bucket, count_if(NOT is_target)::DOUBLE AS s, count_if(is_target)::DOUBLE AS t FROM hashed GROUP BY bucket
),
gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
),
weights AS (
    SELECT doc_id, count(*) AS n_features, floor(sum(gain) / count(*))::BIGINT AS weight
    FROM hashed JOIN gains USING (bucket) WHERE NOT is_target GROUP BY doc_id
),
scores AS (
    SELECT doc_id, len(words) >= 20 AS is_eligible, coalesce(n_features, 0) AS n_features,
        coalesce(weight, 0) AS weight,
        floor(-1000 * ln(-ln((('0x' || sha256('7:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296)))::BIGINT
            + coalesce(weight, 0) AS score
    FROM texts LEFT JOIN weights USING (doc_id) WHERE NOT is_target
)
SELECT doc_id, n_features, weight, score,
    CASE WHEN is_eligible AND row_number() OVER draw <= 25 * count(*) OVER (PARTITION BY is_eligible) // 100
        THEN row_number() OVER draw END AS rank
FROM scores WINDOW draw AS (PARTITION BY is_eligible ORDER BY score DESC, doc_id)
"""
