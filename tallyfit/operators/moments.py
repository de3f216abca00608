"""Count, mean and variance summaries that can be stored and merged without the raw values.

A summary is a row with ``n``, ``mean`` and ``var_pop``; when ``n = 0`` the other two are null.
Variance is never computed as the mean of squares minus the squared mean, which avoids catastrophic
cancellation on large values with a small variance.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    first,
    posexplode,
    var_pop,
    when,
)

from tallyfit.functions.numbers import finite_or_null

SUMMARY_COLUMNS = ("n", "mean", "var_pop")

# Decompose n into hexadecimal place values (0x2A5 gives 5, 0xA0, 0x200), plus exactly one zero.
_HEX_COMPONENTS_SQL = ", ".join(
    f"n & shiftleft(15L, {shift})" for shift in range(0, 64, 4)
)
_COUNT_COMPONENTS_SQL = f"if(n > 0, array_append(array_remove(array({_HEX_COMPONENTS_SQL}), 0L), 0L), array(0L))"


def build_summary_aggregates(value_col: Column | str) -> list[Column]:
    """Build the count, mean and variance aggregates for ``value_col``. Nulls are ignored."""
    return [
        count(value_col).alias("n"),
        avg(value_col).alias("mean"),
        var_pop(value_col).alias("var_pop"),
    ]


def summarize(df: DataFrame, value_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Return one summary of ``value_col`` per key, or exactly one row if there are no keys."""
    return df.groupBy(*keys).agg(*build_summary_aggregates(value_col))


def with_sample_variance(summaries_df: DataFrame) -> DataFrame:
    """Add ``var_samp``, the sample variance with divisor ``n - 1``; null when ``n < 2``."""
    return summaries_df.withColumn(
        "var_samp", expr("if(n > 1, var_pop * (n / (n - 1)), null)")
    )


def merge_summaries(
    summaries_df: DataFrame, keys: Sequence[str] = (), tallies: Sequence[str] = ()
) -> DataFrame:
    """Merge any number of summaries per key in one scan, summing the ``tallies`` columns.

    Spark's variance is numerically stable and supports partial aggregation, but not weights. Each
    count is therefore decomposed into hexadecimal place values. Summaries with the same place value
    have equal weight, so they can be aggregated unweighted. Even for a hot key, at most 241 partial
    summaries remain for the final merge.
    """
    partial_df = (
        summaries_df.withColumn("_weight", explode(expr(_COUNT_COMPONENTS_SQL)))
        .groupBy(*keys, "_weight")
        .agg(
            expr("sum(_weight) AS n"),
            expr("avg(mean) AS mean"),
            expr("avg(var_pop) + var_pop(mean) AS var_pop"),
            *(
                expr(f"sum({name}) FILTER (WHERE _weight = 0) AS {name}")
                for name in tallies
            ),
        )
    )
    return _merge_summaries_two_pass(partial_df, keys, tallies)


def add_summaries(
    stored: DataFrame,
    increments: DataFrame,
    keys: Sequence[str],
    tallies: Sequence[str] = (),
) -> DataFrame:
    """Merge two tables that each hold at most one summary per key."""
    columns = [*keys, *tallies, *SUMMARY_COLUMNS]
    return _merge_summaries_two_pass(
        stored.select(*columns).union(increments.select(*columns)), keys, tallies
    )


def _merge_summaries_two_pass(
    summaries_df: DataFrame, keys: Sequence[str], tallies: Sequence[str]
) -> DataFrame:
    """Merge summaries in two passes. Callers must guarantee a small, bounded row count per key."""
    mean_sql = (
        "_anchor + aggregate(_parts, 0D, (s, p) -> s + p.n / n * (p.mean - _anchor))"
    )
    variance_sql = "aggregate(_parts, 0D, (s, p) -> s + p.n / n * (p.var_pop + pow(p.mean - mean, 2)))"
    return (
        summaries_df.groupBy(*keys)
        .agg(
            expr("coalesce(sum(n), 0) AS n"),
            expr("max_by(mean, nullif(n, 0)) AS _anchor"),
            expr("collect_list(if(n > 0, struct(n, mean, var_pop), null)) AS _parts"),
            *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in tallies),
        )
        .withColumn("mean", expr(mean_sql))
        .select(
            *keys,
            *tallies,
            "n",
            "mean",
            expr(f"if(n > 0, {variance_sql}, null) AS var_pop"),
        )
    )


def compute_running_summaries(
    df: DataFrame, value_col: str, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Compute ``period_n`` and the cumulative summary for each key and non-empty period.

    Values are pre-aggregated to one summary per period, so the window runs over periods rather than
    raw rows. Each period adds a non-negative term to the sum of squared deviations (Chan, Golub and
    LeVeque, 1979).
    """
    period_window = Window.partitionBy(*keys).orderBy(period_col)
    cumulative_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = period_window.rowsBetween(Window.unboundedPreceding, -1)
    offset_sum = expr("sum(n * (mean - _anchor))")
    mean_delta_sql = "mean - _anchor - _offset_before / (_total - n)"
    return (
        summarize(df, value_col, [*keys, period_col])
        .filter("n > 0")
        .withColumns(
            {
                "_anchor": first("mean").over(cumulative_window),
                "_total": F.sum("n").over(cumulative_window),
            }
        )
        .withColumn("_offset_before", offset_sum.over(preceding_window))
        .withColumn("_jump", expr(f"if(_total > n, {mean_delta_sql}, 0D)"))
        .withColumn(
            "_added", expr("n * (var_pop + _jump * _jump * ((_total - n) / _total))")
        )
        .select(
            *keys,
            period_col,
            col("n").alias("period_n"),
            col("_total").alias("n"),
            (col("_anchor") + offset_sum.over(cumulative_window) / col("_total")).alias(
                "mean"
            ),
            (F.sum("_added").over(cumulative_window) / col("_total")).alias("var_pop"),
        )
    )


def rollup_summaries(
    df: DataFrame, value_col: str, keys: Sequence[str], wildcard: str = "*"
) -> DataFrame:
    """Summarize each rollup level of the string ``keys``; ``depth`` counts the keys grouped by."""
    depth = expr(f"{len(keys)} - bit_count(grouping_id()) AS depth")
    rollup_df = (
        df.rollup(*keys)
        .agg(depth, *build_summary_aggregates(value_col))
        .filter("n > 0")
    )
    key_cols = [
        when(col("depth") > level, col(key)).otherwise(wildcard).alias(key)
        for level, key in enumerate(keys)
    ]
    return rollup_df.select("depth", *key_cols, *SUMMARY_COLUMNS)


def summarize_array_elements(df: DataFrame, array_col: Column) -> DataFrame:
    """Summarize the finite values at each array index ``pos``, with ``missing`` count and range."""
    elements_df = df.select(posexplode(array_col).alias("pos", "value"))
    return (
        elements_df.withColumn("value", finite_or_null(col("value")))
        .groupBy("pos")
        .agg(
            *build_summary_aggregates("value"),
            expr("count_if(value IS NULL) AS missing"),
            expr("min(value) AS lowest"),
            expr("max(value) AS highest"),
        )
    )
