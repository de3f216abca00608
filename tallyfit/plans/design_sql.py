"""Independent DuckDB reference SQL for testing the design table queries.

Gradient descent is implemented as a recursive CTE that computes each step directly from the rows.
"""


def finite_vector_sql(vector_col: str, width: int) -> str:
    """Return a SQL predicate that checks a list has exactly ``width`` elements, all finite."""
    finite_count = f"len(list_filter({vector_col}, lambda v: isfinite(v)))"
    return f"(len({vector_col}) = {width} AND {finite_count} = {width})"


def _fill_nulls_sql(vector_col: str) -> str:
    # list_dot_product fails on null elements even in rows that have already been filtered out.
    return f"list_transform({vector_col}, lambda v: coalesce(v, 0))"


_VALID_ROWS_CTE = f"""
    sound AS (
        SELECT row_id, {_fill_nulls_sql("features")} AS x, label AS y FROM design_rows
        WHERE {finite_vector_sql("features", 55)}),
    usable AS (SELECT * FROM sound WHERE isfinite(y)),
    models AS (
        SELECT * REPLACE ({_fill_nulls_sql("weights")} AS weights) FROM linear_models
        WHERE {finite_vector_sql("weights", 55)}),
    newest AS (SELECT * FROM models ORDER BY model_id DESC LIMIT 1),
    residuals AS (
        SELECT model_id, row_id, x, list_dot_product(x, weights) AS prediction,
               list_dot_product(x, weights) - y AS r
        FROM usable, models),
    ranked AS (
        SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS row_no, count(*) OVER () AS n
        FROM usable)
"""

_LOSS_DERIVATIVES = {"MSE": "2 * r", "MAE": "sign(r)"}
_PENALTY_DERIVATIVES = {"none": "0", "l1": "sign(weight)", "l2": "2 * weight"}
_INITIAL_WEIGHTS_SQL = "SELECT list_transform(range(55), lambda i: ln(2)) AS w"


def _gradient_descent_sql(
    loss: str, penalty: str, steps: int = 300, start: str = _INITIAL_WEIGHTS_SQL
) -> str:
    """Build CTEs for the weights after each step, ``trail(step, w)``, and the last, ``fitted(w)``."""
    return f"""
    WITH RECURSIVE {_VALID_ROWS_CTE},
    batched AS MATERIALIZED (
        SELECT x, y, row_no // size AS batch_no, (n + size - 1) // size AS batches
        FROM (SELECT *, greatest(30, (n + 33) // 34) AS size FROM ranked)),
    trail(step, w) AS (
        SELECT 0, w FROM ({start}) WHERE EXISTS (FROM usable)
        UNION ALL
        SELECT step + 1, list(weight - 0.001 * (g + {_PENALTY_DERIVATIVES[penalty]}) ORDER BY pos)
        FROM (
            SELECT step, pos, weight, avg({_LOSS_DERIVATIVES[loss]} * feature) AS g
            FROM (
                SELECT step, r, generate_subscripts(x, 1) AS pos, unnest(x) AS feature,
                       unnest(w) AS weight
                FROM (
                    SELECT step, w, x, list_dot_product(x, w) - y AS r
                    FROM trail JOIN batched ON batch_no = step % batches WHERE step < {steps}))
            GROUP BY step, pos, weight)
        GROUP BY step),
    fitted AS (SELECT w FROM trail WHERE step = {steps})
    """


_SELECT_WEIGHTS_SQL = "SELECT (generate_subscripts(w, 1) - 1)::INT AS pos, unnest(w) AS weight FROM fitted"

MINIBATCH_MSE_WEIGHTS = _gradient_descent_sql("MSE", "none") + _SELECT_WEIGHTS_SQL
MINIBATCH_MAE_WEIGHTS = _gradient_descent_sql("MAE", "none") + _SELECT_WEIGHTS_SQL
MINIBATCH_L1_WEIGHTS = _gradient_descent_sql("MSE", "l1") + _SELECT_WEIGHTS_SQL
MINIBATCH_L2_WEIGHTS = _gradient_descent_sql("MSE", "l2") + _SELECT_WEIGHTS_SQL
MINIBATCH_MAE_L2_WEIGHTS = _gradient_descent_sql("MAE", "l2") + _SELECT_WEIGHTS_SQL

ROBUST_PREDICTIONS = f"""
    {_gradient_descent_sql("MAE", "l1")},
    scored AS (SELECT row_id, list_dot_product(x, w) AS prediction FROM sound, fitted)
    SELECT row_id, prediction FROM design_rows LEFT JOIN scored USING (row_id)
"""

TRAINING_HISTORY = f"""
    {_gradient_descent_sql("MSE", "l2")}
    SELECT *, loss + penalty AS objective
    FROM (
        SELECT (step + 1)::INT AS iteration, batch_no::INT AS batch_no, count(*) AS batch_rows,
               avg(pow(list_dot_product(x, w) - y, 2)) AS loss,
               max(list_dot_product(w, w)) AS penalty
        FROM trail JOIN batched ON batch_no = step % batches WHERE step < 300
        GROUP BY step, batch_no)
"""

RESUMED_WEIGHTS = f"""
    {_gradient_descent_sql("MSE", "none", steps=50, start="SELECT weights AS w FROM newest")}
    SELECT (generate_subscripts(w, 1) - 1)::INT AS pos, unnest(weights) AS start_weight,
           unnest(w) AS weight
    FROM fitted, newest
"""

VECTOR_WIDTHS = """
    WITH vectors AS (
        SELECT 'design_rows' AS table_name, row_id AS key, features FROM design_rows
        UNION ALL SELECT 'packed_points', point_id, features FROM packed_points),
    measured AS (
        SELECT table_name, coalesce(len(features), -1)::INT AS width,
               len(list_filter(features, lambda v: isfinite(v))) < len(features) AS is_spoiled,
               arg_min(len(features), key) OVER (PARTITION BY table_name) AS inferred
        FROM vectors)
    SELECT table_name, width, count(*) AS row_count, count(*) FILTER (is_spoiled) AS spoiled_rows,
           coalesce(bool_or(width = inferred), false) AS is_inferred
    FROM measured GROUP BY table_name, width
"""

FEATURE_MOMENTS = """
    WITH cells AS (
        SELECT unnest(range(56))::INT AS pos, unnest(list_append(features, label)) AS cell
        FROM design_rows WHERE len(features) = 55),
    finite AS (SELECT pos, CASE WHEN isfinite(cell) THEN cell END AS x FROM cells)
    SELECT pos, count(x) AS n, count(*) - count(x) AS missing, avg(x) AS mean, var_pop(x) AS var_pop
    FROM finite GROUP BY pos
"""

BATCH_ASSIGNMENT = f"""
    WITH {_VALID_ROWS_CTE}
    SELECT row_id, row_no, row_no // 30 AS batch_no,
           (count(*) OVER (PARTITION BY row_no // 30))::INT AS batch_rows,
           len(list_filter(range(300), lambda t: t % ((n + 29) // 30) = row_no // 30))::INT
               AS visits
    FROM ranked
"""

CROSS_PRODUCT_SUMS = f"""
    WITH {_VALID_ROWS_CTE},
    cells AS (
        SELECT row_id, unnest(range(56))::INT AS pos, unnest(list_append(x, y)) AS z FROM usable)
    SELECT a.pos AS i, b.pos AS j, sum(a.z * b.z) AS total, count(*) AS n
    FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.pos <= b.pos GROUP BY i, j
"""

MODEL_LOSSES = f"""
    WITH {_VALID_ROWS_CTE},
    errors AS (
        SELECT model_id, count(*) AS n, avg(r * r) AS mse, avg(abs(r)) AS mae
        FROM residuals GROUP BY model_id)
    SELECT model_id, n, mse, mae,
           CASE reg WHEN 'none' THEN 0
                    WHEN 'l1' THEN list_sum(list_transform(weights, lambda w: abs(w)))
                    WHEN 'l2' THEN list_dot_product(weights, weights) END AS penalty,
           penalty + CASE loss WHEN 'MSE' THEN mse WHEN 'MAE' THEN mae END AS objective
    FROM errors JOIN models USING (model_id)
"""


def _gradient_sql(loss: str) -> str:
    return f"""
    WITH {_VALID_ROWS_CTE}
    SELECT model_id, pos, avg({_LOSS_DERIVATIVES[loss]} * feature) AS gradient
    FROM (SELECT model_id, r, unnest(range(55))::INT AS pos, unnest(x) AS feature FROM residuals)
    GROUP BY model_id, pos
    """


MSE_GRADIENT = _gradient_sql("MSE")
MAE_SUBGRADIENT = _gradient_sql("MAE")

LARGEST_RESIDUALS = f"""
    WITH {_VALID_ROWS_CTE}
    SELECT model_id,
           (row_number() OVER (PARTITION BY model_id ORDER BY abs(r) DESC, row_id))::INT AS place,
           row_id, prediction, r AS residual
    FROM residuals QUALIFY place <= 100
"""

LATEST_MODEL_PREDICTIONS = f"""
    WITH {_VALID_ROWS_CTE},
    scored AS (SELECT row_id, list_dot_product(x, weights) AS prediction FROM sound, newest)
    SELECT row_id, model_id, prediction FROM design_rows LEFT JOIN scored USING (row_id), newest
"""

PREDICTION_MOMENTS = f"""
    WITH {_VALID_ROWS_CTE},
    predicted AS (SELECT model_id, list_dot_product(x, weights) AS p FROM sound, models)
    SELECT model_id, loss, reg, count(p) AS scored, avg(p) AS mean_prediction,
           var_pop(p) AS var_prediction
    FROM models LEFT JOIN predicted USING (model_id) GROUP BY model_id, loss, reg
"""
