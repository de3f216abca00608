"""Independent DuckDB reference SQL for testing the comment queries."""

from tallyfit.plans.design_sql import finite_vector_sql
from tallyfit.plans.prices_sql import csv_fields_sql, decimal_sql

_SPLIT_EXPR = "CASE WHEN md5('42:' || id)[1] <= '3' THEN 'test' ELSE 'train' END"


def _multiply_uint32_sql(value: str, factor: int) -> str:
    return f"(({value})::HUGEINT * {factor} % 4294967296)::BIGINT"


def _rotate_left_sql(value: str, bits: int) -> str:
    return f"(((({value}) << {bits}) | (({value}) >> {32 - bits})) & 4294967295)"


def _murmur3_mix_sql(block: str) -> str:
    return _multiply_uint32_sql(
        _rotate_left_sql(_multiply_uint32_sql(block, 0xCC9E2D51), 15), 0x1B873593
    )


def hashed_tokens_sql(source_table: str) -> str:
    """Build the ``comments``, ``tokens`` and ``hashed`` (tokens with signed MurmurHash3) CTEs."""
    mix_expr = f"({_rotate_left_sql(f'xor(h, {_murmur3_mix_sql("k")})', 13)} * 5 + {0xE6546B64}) & 4294967295"
    return rf"""
    comments AS (
        SELECT id, {_SPLIT_EXPR} AS split, lower(coalesce(comment_text, '')) AS text FROM {source_table}),
    cut AS (
        SELECT id, split, regexp_replace(text, '[\s\x0B]+$', '') AS stripped,
               CASE WHEN stripped = '' AND text <> '' THEN []
                    ELSE regexp_split_to_array(stripped, '[\s\x0B]') END AS words
        FROM comments),
    tokens AS (
        SELECT id, split, (generate_subscripts(words, 1) - 1)::INT AS pos, unnest(words) AS token
        FROM cut),
    term_bytes AS (
        SELECT token, strlen(token) AS size,
               list_transform(regexp_extract_all(hex(token) || '00000000', '..'),
                              lambda pair: ('0x' || pair)::BIGINT) AS b
        FROM (SELECT DISTINCT token FROM tokens)),
    term_blocks AS (
        SELECT token, size, list_transform(range(1, size + 2, 4), lambda i:
            b[i] + (b[i + 1] << 8) + (b[i + 2] << 16) + (b[i + 3] << 24)) AS blocks
        FROM term_bytes),
    term_hashes AS (
        SELECT token,
               list_reduce(blocks[:size // 4], lambda h, k: {mix_expr}, 42::BIGINT) AS body,
               xor(xor(body, {_murmur3_mix_sql("blocks[-1]")}), size) AS h0,
               {_multiply_uint32_sql("xor(h0, h0 >> 16)", 0x85EBCA6B)} AS h1,
               {_multiply_uint32_sql("xor(h1, h1 >> 13)", 0xC2B2AE35)} AS h2,
               xor(h2, h2 >> 16) AS h3,
               h3 - (h3 >> 31) * 4294967296 AS hash
        FROM term_blocks),
    hashed AS (SELECT id, split, token, hash FROM tokens JOIN term_hashes USING (token))
    """


def bucket_sql(width: int | str) -> str:
    """Return a SQL expression that maps ``hash`` to a non-negative bucket index."""
    return f"((hash % {width} + {width}) % {width})::INT"


_FORUM_TOKENS_CTE = hashed_tokens_sql("forum_comments")
DISTINCT_FEED = "(SELECT DISTINCT id, comment_text FROM comment_feed)"
RATINGS_CTE = """
    ratings AS (
        SELECT id, label_name, label FROM forum_comments
        UNPIVOT INCLUDE NULLS (label FOR label_name IN (COLUMNS(* EXCLUDE (id, comment_text)))))
"""

_RECORDS_CTE = rf"""
    lines AS (
        SELECT file_id, regexp_extract_all(csv_text, '("[^"]*"|[^"\r\n])+') AS found
        FROM comment_files),
    numbered AS (
        SELECT file_id, generate_subscripts(found, 1) AS line_no, unnest(found) AS line FROM lines),
    parsed AS (SELECT file_id, line_no, {csv_fields_sql("line")} AS cells FROM numbered),
    headers AS (SELECT file_id, cells AS header FROM parsed WHERE line_no = 1),
    records AS (
        SELECT file_id, header, cells FROM parsed JOIN headers USING (file_id)
        WHERE line_no > 1 AND len(cells) = len(header))
"""

TYPED_COMMENTS = f"""
    WITH {_RECORDS_CTE},
    rated AS (
        SELECT *, list_transform(cells, lambda c: CASE c WHEN '0' THEN 0 WHEN '1' THEN 1 END) AS r
        FROM records)
    SELECT file_id, cells[1] AS id, cells[2] AS comment_text, r[3] AS hostile, r[4] AS crude,
           r[5] AS mocking, r[6] AS spam, r[7] AS menacing, r[8] AS escalated
    FROM rated WHERE cells[1] <> ''
"""

COLUMN_TYPES = f"""
    WITH {_RECORDS_CTE},
    column_cells AS (
        SELECT unnest(header) AS column_name, unnest(cells) AS cell FROM records
        UNION ALL SELECT unnest(header), NULL FROM headers)
    SELECT column_name,
           CASE WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]{{1,18}}')) FILTER (cell <> '')
                THEN 'bigint'
                WHEN bool_and({decimal_sql("cell")} IS NOT NULL) FILTER (cell <> '') THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(*) FILTER (cell <> '') AS filled_cells, count(*) FILTER (cell = '') AS empty_cells,
           column_name NOT IN ('id', 'comment_text') AS is_label
    FROM column_cells GROUP BY column_name
"""

SPLIT_BY_ID = f"SELECT id, {_SPLIT_EXPR} AS split FROM forum_comments"

LONG_LABELS = f"WITH {RATINGS_CTE} SELECT * FROM ratings WHERE label IN (0, 1)"

LABEL_BALANCE = f"""
    WITH {RATINGS_CTE}
    SELECT {_SPLIT_EXPR} AS split, label_name, count(*) FILTER (label = 1) AS positives,
           count(*) FILTER (label = 0) AS negatives, count(*) - positives - negatives AS unrated,
           positives / nullif(positives + negatives, 0) AS positive_rate,
           positives > 0 AND negatives > 0 AS has_both
    FROM ratings GROUP BY split, label_name
"""

TOKENS = f"WITH {_FORUM_TOKENS_CTE} SELECT id, pos, token FROM tokens"

HASHED_TERM_COUNTS = f"""
    WITH {_FORUM_TOKENS_CTE}
    SELECT id, {bucket_sql(262144)} AS bucket, count(*) AS term_count FROM hashed GROUP BY ALL
"""

TRAINING_IDF = f"""
    WITH {_FORUM_TOKENS_CTE}
    SELECT *, ln((docs + 1) / (doc_freq + 1)) AS idf
    FROM (
        SELECT {bucket_sql(262144)} AS bucket, count(DISTINCT id) AS doc_freq,
               (SELECT count(*) FROM comments WHERE split = 'train') AS docs
        FROM hashed WHERE split = 'train' GROUP BY bucket)
"""

TFIDF_WEIGHTS = f"""
    WITH {_FORUM_TOKENS_CTE},
    counts AS (
        SELECT id, split, {bucket_sql(2000)} AS bucket, count(*) AS tf FROM hashed GROUP BY ALL)
    SELECT id, bucket, split,
           tf * ln(((SELECT count(*) FROM comments WHERE split = 'train') + 1)
                   / (count(*) FILTER (split = 'train') OVER (PARTITION BY bucket) + 1)) AS tfidf
    FROM counts
"""

MEAN_WORD_VECTORS = f"""
    WITH {_FORUM_TOKENS_CTE},
    vectors AS (SELECT * FROM word_vectors WHERE {finite_vector_sql("embedding", 100)}),
    sums AS (
        SELECT id, place, sum(component::DOUBLE) AS total
        FROM (
            SELECT id, unnest(range(100)) AS place, unnest(embedding) AS component
            FROM tokens JOIN vectors ON word = token)
        GROUP BY id, place),
    cells AS (SELECT id, len(words) AS size, unnest(range(100)) AS place FROM cut)
    SELECT id, place::INT AS pos, coalesce(total / size, 0) AS component
    FROM cells LEFT JOIN sums USING (id, place)
"""

HASH_COLLISIONS = f"""
    WITH {_FORUM_TOKENS_CTE},
    widths AS (SELECT unnest([500, 1000, 2000, 262144]) AS num_features),
    loads AS (
        SELECT num_features, {bucket_sql("num_features")} AS bucket, count(*) AS held
        FROM term_hashes, widths GROUP BY ALL)
    SELECT num_features, coalesce(sum(held), 0)::BIGINT AS terms, count(held) AS used_buckets,
           coalesce(sum(held) FILTER (held > 1), 0)::BIGINT AS colliding_terms,
           coalesce(max(held), 0) AS max_bucket_terms
    FROM widths LEFT JOIN loads USING (num_features) GROUP BY num_features
"""

VOCABULARY_COVERAGE = f"""
    WITH {_FORUM_TOKENS_CTE},
    judged AS (
        SELECT id, token,
               count(*) FILTER (split = 'train') OVER (PARTITION BY token) >= 5 AS is_known
        FROM tokens)
    SELECT split, count(DISTINCT id) AS comment_count, count(token) AS tokens,
           count(*) FILTER (is_known) AS known_tokens,
           count(DISTINCT token) FILTER (is_known) AS known_words,
           count(DISTINCT id) - count(DISTINCT id) FILTER (is_known) AS uncovered_comments
    FROM comments LEFT JOIN judged USING (id) GROUP BY split
"""

FEED_IDF = f"""
    WITH {hashed_tokens_sql(DISTINCT_FEED)},
    used AS (
        SELECT {bucket_sql(2000)} AS bucket, count(DISTINCT id) AS found FROM hashed GROUP BY ALL)
    SELECT bucket, coalesce(found, 0) AS doc_freq, docs, ln((docs + 1) / (doc_freq + 1)) AS idf
    FROM (SELECT unnest(range(2000))::INT AS bucket, (SELECT count(*) FROM comments) AS docs)
    LEFT JOIN used USING (bucket)
"""
