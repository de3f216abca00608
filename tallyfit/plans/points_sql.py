"""Independent DuckDB reference implementations of the packed point queries, used in tests."""

from tallyfit.plans.design_sql import finite_vector_sql

_POINTS_CTE = f"""
    flat AS (
        SELECT point_id, source_id, observed_at, features[1] AS x0, features[2] AS x1,
               features[3] AS x2, features[4] AS y, {finite_vector_sql("features", 4)} AS is_usable,
               isfinite(x0) AND isfinite(x1) AND isfinite(x2) AS is_scorable
        FROM packed_points),
    usable AS MATERIALIZED (SELECT * FROM flat WHERE is_usable),
    scored AS (
        SELECT *, CASE WHEN is_scorable THEN 0.3 * x0 + 1.2 * x1 - 0.5 * x2 + 0.95 END AS prediction
        FROM flat)
"""


def _gradient_descent_sql(learning_rates: str, tolerance: float) -> str:
    """Build CTEs ending in ``trail`` (weights per full-batch step) and ``fitted`` (last step)."""
    return f"""
    WITH RECURSIVE {_POINTS_CTE},
    trail(rate, step, w0, w1, w2, w3) AS (
        SELECT unnest([{learning_rates}])::DOUBLE, 0, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE
        WHERE EXISTS (FROM usable)
        UNION ALL
        SELECT rate, step + 1, w0 - rate * g0 / n, w1 - rate * g1 / n, w2 - rate * g2 / n,
               w3 - rate * g3 / n
        FROM (
            SELECT rate, step, w0, w1, w2, w3, count(*) AS n, sum(2 * r * x0) AS g0,
                   sum(2 * r * x1) AS g1, sum(2 * r * x2) AS g2, sum(2 * r) AS g3
            FROM (
                SELECT *, w0 * x0 + w1 * x1 + w2 * x2 + w3 - y AS r
                FROM trail, usable WHERE step < 200)
            GROUP BY rate, step, w0, w1, w2, w3)
        WHERE sqrt(g0 * g0 + g1 * g1 + g2 * g2 + g3 * g3) >= {tolerance}),
    fitted AS (SELECT * FROM trail ORDER BY step DESC LIMIT 1)
    """


UNPACKED_POINTS = f"""
    WITH {_POINTS_CTE} SELECT point_id, x0, x1, x2, 1::DOUBLE AS bias, y AS label FROM usable
"""

FULL_BATCH_WEIGHTS = f"""
    {_gradient_descent_sql("0.01", tolerance=1e-4)}
    SELECT unnest(range(4))::INT AS pos, unnest([w0, w1, w2, w3]) AS weight,
           (SELECT count(*) FROM usable) AS n
    FROM fitted
"""

ERRORS_BY_RATE_AND_STEP = f"""
    {_gradient_descent_sql("0.001, 0.01, 0.1", tolerance=0)}
    SELECT rate, step::INT AS steps_done, avg(pow(w0 * x0 + w1 * x1 + w2 * x2 + w3 - y, 2)) AS mse
    FROM trail, usable GROUP BY rate, step
"""

FITTED_PREDICTIONS = f"""
    {_gradient_descent_sql("0.1", tolerance=1e-4)}
    SELECT point_id, CASE WHEN is_scorable THEN w0 * x0 + w1 * x1 + w2 * x2 + w3 END AS prediction
    FROM flat LEFT JOIN fitted ON true
"""

# Cramer's rule on each source's centred normal equations [a b c; b d e; c e f] w = [p q s].
RIDGE_PER_SOURCE = f"""
    WITH {_POINTS_CTE},
    sums AS (
        SELECT source_id, count(*) AS n, avg(x0) AS m0, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my,
               regr_sxx(x0, x0) + 1 AS a, regr_sxy(x0, x1) AS b, regr_sxy(x0, x2) AS c,
               regr_sxx(x1, x1) + 1 AS d, regr_sxy(x1, x2) AS e, regr_sxx(x2, x2) + 1 AS f,
               regr_sxy(x0, y) AS p, regr_sxy(x1, y) AS q, regr_sxy(x2, y) AS s
        FROM usable GROUP BY source_id HAVING count(*) >= 10),
    solved AS (
        SELECT source_id, n, a * (d * f - e * e) - b * (b * f - e * c) + c * (b * e - d * c) AS det,
               (p * (d * f - e * e) - b * (q * f - e * s) + c * (q * e - d * s)) / det AS w0,
               (a * (q * f - e * s) - p * (b * f - e * c) + c * (b * s - q * c)) / det AS w1,
               (a * (d * s - q * e) - b * (b * s - q * c) + p * (b * e - d * c)) / det AS w2,
               my - w0 * m0 - w1 * m1 - w2 * m2 AS intercept
        FROM sums)
    SELECT source_id, n, w0, w1, w2, intercept,
           avg(pow(w0 * x0 + w1 * x1 + w2 * x2 + intercept - y, 2)) AS mse
    FROM solved JOIN usable USING (source_id) GROUP BY ALL
"""

DEPLOYED_PREDICTIONS = f"WITH {_POINTS_CTE} SELECT point_id, prediction FROM scored"

PREDICTIONS_BY_SOURCE = f"""
    WITH {_POINTS_CTE}
    SELECT source_id, count(*) AS points, count(prediction) AS scored,
           avg(prediction) AS mean_prediction, min(prediction) AS min_prediction,
           max(prediction) AS max_prediction
    FROM scored GROUP BY source_id
"""

DISTINCT_PREDICTIONS = (
    f"WITH {_POINTS_CTE} SELECT DISTINCT point_id, source_id, prediction FROM scored"
)

DAILY_ERRORS = f"""
    WITH {_POINTS_CTE}
    SELECT observed_at::DATE AS observed_day, count(*) AS n, avg(r * r) AS mse, avg(abs(r)) AS mae,
           avg(r) AS bias
    FROM (SELECT DISTINCT point_id, observed_at, prediction - y AS r FROM scored WHERE is_usable)
    WHERE observed_at IS NOT NULL GROUP BY observed_day
"""
