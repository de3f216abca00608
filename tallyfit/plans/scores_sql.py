"""Independent DuckDB reference implementations of the score log queries, used in tests."""

_VALID_SCORES_SQL = "SELECT * FROM score_log WHERE isfinite(score) AND truth IN (0, 1)"


def _exact_auc_sql(source_sql: str, keys: str) -> str:
    """Build SQL that computes AUC from the positives' mid-ranks, as in the Mann-Whitney U test."""
    return f"""
    SELECT {keys}, count(*) FILTER (truth = 1) AS positives,
           count(*) FILTER (truth = 0) AS negatives,
           (sum(mid_rank) FILTER (truth = 1) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score)
                  + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS mid_rank
        FROM ({source_sql}))
    GROUP BY {keys}
    """


EXACT_AUC = _exact_auc_sql(_VALID_SCORES_SQL, "scorer, label_name")

EXACT_DAILY_AUC = _exact_auc_sql(
    f"SELECT DISTINCT *, scored_at::DATE AS scored_day FROM ({_VALID_SCORES_SQL})"
    " WHERE scored_at IS NOT NULL",
    "scorer, label_name, scored_day",
)

ROC_POINTS = f"""
    WITH counts AS (
        SELECT scorer, label_name, score, count(*) FILTER (truth = 1) AS positives,
               count(*) FILTER (truth = 0) AS negatives
        FROM ({_VALID_SCORES_SQL}) GROUP BY ALL)
    SELECT scorer, label_name, row_number() OVER down AS point_no, score + 0 AS threshold,
           (sum(positives) OVER down)::BIGINT AS tp, (sum(negatives) OVER down)::BIGINT AS fp,
           tp / nullif(sum(positives) OVER whole, 0) AS tpr,
           fp / nullif(sum(negatives) OVER whole, 0) AS fpr
    FROM counts
    WINDOW whole AS (PARTITION BY scorer, label_name),
           down AS (PARTITION BY scorer, label_name ORDER BY score DESC)
"""
