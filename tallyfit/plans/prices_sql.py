"""Independent DuckDB reference implementations of the price queries, used in tests."""

_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def decimal_sql(text: str) -> str:
    """Build SQL that parses all of ``text`` as a finite decimal number, yielding null if invalid."""
    number = f"try_cast({text} AS DOUBLE)"
    is_decimal = (
        f"regexp_full_match({text}, '{_DECIMAL_PATTERN}') AND isfinite({number})"
    )
    return f"CASE WHEN {is_decimal} THEN {number} END"


def csv_fields_sql(record: str) -> str:
    """Build SQL that splits a CSV record into a list of unquoted fields."""
    return f"""list_transform(
        regexp_extract_all({record} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)"""


_MOMENT_AGGREGATES = "count(price) AS n, avg(price) AS mean, var_pop(price) AS var_pop"

_PRICES_CTE = f"""
    split AS (SELECT *, {csv_fields_sql("raw_record")} AS fields FROM listing_records),
    trimmed AS (
        SELECT *, list_transform(fields, lambda f:
            regexp_replace(f, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')) AS texts
        FROM split),
    numbered AS (
        SELECT *, list_transform(texts, lambda t: {decimal_sql("t")}) AS numbers FROM trimmed),
    priced AS (SELECT *, numbers[10] AS price FROM numbered),
    distinct_prices AS (
        SELECT DISTINCT record_id, shard_id, exported_at, price FROM priced WHERE price IS NOT NULL)
"""

_SUMMARY_LINES_CTE = rf"""
    worded AS (
        SELECT *, regexp_extract_all(summary_line, '[^ \t\n\x0B\f\r]+') AS words FROM moment_lines),
    parsed AS (
        SELECT line_id, run_id, len(words) AS word_count, {decimal_sql("words[1]")} AS c,
               {decimal_sql("words[2]")} AS m, {decimal_sql("words[3]")} AS v
        FROM worded),
    judged AS (
        SELECT *, coalesce(word_count = 3 AND c = floor(c) AND c BETWEEN 0 AND 1e12
                           AND m IS NOT NULL AND v >= 0, false) AS is_good
        FROM parsed)
"""

# Merges the summaries in parts(key, c, m, v), i.e. count, mean and variance, in two passes.
_MERGED_SUMMARIES_CTE = """
    centred AS (
        SELECT *, sum(c * m) OVER same / nullif(sum(c) OVER same, 0) AS mean
        FROM parts WINDOW same AS (PARTITION BY key)),
    merged AS (
        SELECT key, count(*) AS parts, coalesce(sum(c::BIGINT), 0)::BIGINT AS n, max(mean) AS mean,
               sum(c * (v + (m - mean) * (m - mean))) / nullif(sum(c), 0) AS var_pop
        FROM centred GROUP BY key)
"""

PRICE_MOMENTS = f"WITH {_PRICES_CTE} SELECT {_MOMENT_AGGREGATES} FROM priced"

SHARD_SUMMARIES = f"""
    WITH {_PRICES_CTE}
    SELECT shard_id, count(price) AS n, coalesce(avg(price), 0) AS mean,
           coalesce(var_pop(price), 0) AS var_pop
    FROM priced GROUP BY shard_id
"""

RUN_TOTALS = f"""
    WITH {_SUMMARY_LINES_CTE},
    parts AS (SELECT run_id AS key, c, m, v FROM judged WHERE is_good), {_MERGED_SUMMARIES_CTE},
    runs AS (SELECT run_id, count(*) FILTER (NOT is_good) AS bad_lines FROM judged GROUP BY run_id)
    SELECT run_id, coalesce(n, 0) AS n, mean, var_pop, bad_lines
    FROM runs LEFT JOIN merged ON key = run_id
"""

VARIANCE_CROSSCHECK = f"""
    WITH {_PRICES_CTE}
    SELECT unnest(['direct', 'merged']) AS route, *
    FROM (SELECT {_MOMENT_AGGREGATES}, var_samp(price) AS var_samp FROM priced)
"""

TITLES_AND_PRICE_TEXTS = f"""
    WITH {_PRICES_CTE}
    SELECT record_id, shard_id, nullif(fields[2], '') AS title, nullif(fields[10], '') AS price_text
    FROM split
"""

VALID_PRICES = f"""
    WITH {_PRICES_CTE} SELECT record_id, shard_id, price FROM priced WHERE price IS NOT NULL
"""

REJECT_REPORT = f"""
    WITH {_PRICES_CTE}
    SELECT shard_id,
           CASE WHEN price IS NOT NULL THEN 'valid'
                WHEN texts[10] IS NULL THEN 'no_field'
                WHEN texts[10] = '' THEN 'empty'
                WHEN texts[10] = 'price' THEN 'header'
                ELSE 'not_number' END AS status,
           count(*) AS records, min(record_id) AS first_record_id
    FROM priced GROUP BY ALL
"""

FIELD_MOMENTS = f"""
    WITH {_PRICES_CTE},
    cells AS (
        SELECT (generate_subscripts(numbers, 1) - 1)::INT AS field_no, unnest(numbers) AS x
        FROM numbered)
    SELECT field_no, count(*) AS n, avg(x) AS mean, var_pop(x) AS var_pop, var_samp(x) AS var_samp
    FROM cells WHERE x IS NOT NULL GROUP BY field_no
"""

PRICE_ROLLUP = f"""
    WITH {_PRICES_CTE},
    listings AS (
        SELECT fields[5] AS district, fields[9] AS room_kind, price
        FROM priced WHERE price IS NOT NULL),
    levels AS (
        SELECT 2 AS depth, district, room_kind, price FROM listings
        UNION ALL SELECT 1, district, '*', price FROM listings
        UNION ALL SELECT 0, '*', '*', price FROM listings)
    SELECT depth, district, room_kind, {_MOMENT_AGGREGATES} FROM levels GROUP BY depth, district, room_kind
"""

SUMMARIES_AFTER_WEEKLY_LOADS = f"""
    WITH {_PRICES_CTE}
    SELECT shard_id,
           count(DISTINCT coalesce(date_trunc('week', exported_at)::VARCHAR, 'undated')) AS loads,
           {_MOMENT_AGGREGATES}
    FROM priced WHERE price IS NOT NULL GROUP BY shard_id
"""

RUNNING_MOMENTS = f"""
    WITH {_PRICES_CTE},
    dated AS (
        SELECT shard_id, exported_at::DATE AS price_day, price FROM priced
        WHERE price IS NOT NULL AND exported_at IS NOT NULL),
    days AS (SELECT shard_id, price_day AS export_day, count(*) AS day_n FROM dated GROUP BY ALL)
    SELECT days.shard_id, export_day, day_n, {_MOMENT_AGGREGATES}
    FROM days JOIN dated ON dated.shard_id = days.shard_id AND price_day <= export_day
    GROUP BY days.shard_id, export_day, day_n
"""

MOMENTS_WITH_ARCHIVE = f"""
    WITH {_PRICES_CTE}, {_SUMMARY_LINES_CTE},
    parts AS (
        SELECT unnest(['archive', 'all']) AS key, c, m, v FROM judged WHERE is_good
        UNION ALL SELECT unnest(['fresh', 'all']), 1, price, 0 FROM priced WHERE price IS NOT NULL
        UNION ALL SELECT unnest(['archive', 'fresh', 'all']), 0, 0, 0), {_MERGED_SUMMARIES_CTE}
    SELECT key AS origin, n, mean, var_pop FROM merged
"""

TYPED_PRICE_MOMENTS = f"""
    SELECT {_MOMENT_AGGREGATES}, var_samp(price) AS var_samp
    FROM (SELECT l_extendedprice AS price FROM lineitem) WHERE isfinite(price)
"""

DISTINCT_SHARD_MOMENTS = f"""
    WITH {_PRICES_CTE} SELECT shard_id, {_MOMENT_AGGREGATES} FROM distinct_prices GROUP BY shard_id
"""

DISTINCT_HOURLY_MOMENTS = f"""
    WITH {_PRICES_CTE}
    SELECT exported_at::DATE AS export_day, hour(exported_at)::INT AS export_hour, {_MOMENT_AGGREGATES}
    FROM distinct_prices WHERE exported_at IS NOT NULL GROUP BY ALL
"""

DISTINCT_RUN_TOTALS = f"""
    WITH {_SUMMARY_LINES_CTE},
    parts AS (SELECT DISTINCT line_id, run_id AS key, c, m, v FROM judged WHERE is_good), {_MERGED_SUMMARIES_CTE}
    SELECT key AS run_id, parts AS merged_lines, n, mean, var_pop,
           CASE WHEN n > 1 THEN var_pop * n / (n - 1) END AS var_samp
    FROM merged
"""
