"""Independent DuckDB reference SQL for testing the queries that score with saved label models."""

from tallyfit.plans.comments_sql import (
    DISTINCT_FEED,
    RATINGS_CTE,
    bucket_sql,
    hashed_tokens_sql,
)

_MARGINS_CTE = f"""
    models AS (
        SELECT *, len(coefficients) AS width FROM label_models
        WHERE isfinite(intercept) AND len(coefficients) > 0
          AND len(list_filter(coefficients, lambda c: isfinite(c))) = len(coefficients)),
    weights AS (
        SELECT label_name, generate_subscripts(coefficients, 1) - 1 AS bucket,
               unnest(coefficients) AS coefficient
        FROM models),
    totals AS (
        SELECT id, label_name, sum(coefficient) AS total
        FROM (SELECT id, label_name, {bucket_sql("width")} AS bucket FROM hashed, models)
        JOIN weights USING (label_name, bucket) GROUP BY id, label_name),
    margins AS (
        SELECT id, label_name, intercept + coalesce(total, 0) AS margin,
               1 / (1 + exp(least(-margin, 700))) AS probability
        FROM (SELECT id, label_name, intercept FROM comments, models)
        LEFT JOIN totals USING (id, label_name))
"""

LABEL_SCORES = f"""
    WITH {hashed_tokens_sql("forum_comments")}, {_MARGINS_CTE}
    SELECT *, (margin > 0)::INT AS prediction FROM margins
"""

# AUC is computed from the mid-ranks of the positives, as in the Mann-Whitney U test.
CLASSIFIER_REPORT = f"""
    WITH {hashed_tokens_sql("forum_comments")}, {_MARGINS_CTE}, {RATINGS_CTE},
    rated AS (
        SELECT *, round(margin, 6) AS score, coalesce(label IN (0, 1), false) AS is_rated
        FROM margins JOIN ratings USING (id, label_name)),
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY label_name, is_rated ORDER BY score)
                  + (count(*) OVER (PARTITION BY label_name, is_rated, score) - 1) / 2 AS mid_rank
        FROM rated)
    SELECT label_name,
           count(*) FILTER (label = 1 AND margin > 0) AS tp,
           count(*) FILTER (label = 0 AND margin > 0) AS fp,
           count(*) FILTER (label = 1 AND margin <= 0) AS fn,
           count(*) FILTER (label = 0 AND margin <= 0) AS tn,
           (sum(mid_rank) FILTER (label = 1) - (tp + fn) * (tp + fn + 1) / 2)
               / nullif((tp + fn) * (fp + tn), 0) AS auc
    FROM models LEFT JOIN ranked USING (label_name)
    WHERE label_name IN (SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (id, comment_text)
                                                  FROM forum_comments))
    GROUP BY label_name
"""

FEED_FLAGS = f"""
    WITH {hashed_tokens_sql(DISTINCT_FEED)}, {_MARGINS_CTE} SELECT * FROM margins WHERE margin > 0
"""
