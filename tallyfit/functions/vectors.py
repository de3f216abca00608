"""Expressions over ``array<double>`` feature vectors.

Long sums are generated as SQL strings, so a single call builds the whole expression and the same
string can be used as the body of a SQL function.
"""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import arrays_zip, expr, unwrap_udt

from tallyfit.functions.columns import quoted

# Dot products up to this width are unrolled, which keeps them in whole-stage codegen.
# Beyond it the generated method would be too large for the JVM to compile, and a loop is faster.
MAX_UNROLLED_WIDTH = 56


def double_literal_sql(value: float) -> str:
    """Format a finite number as a SQL double literal that round-trips exactly."""
    return f"{float(value)!r}D"


def double_array_sql(values: Iterable[float]) -> str:
    """Format finite numbers as a constant SQL array that is cheap to parse at any length."""
    return f"from_json('{json.dumps([float(value) for value in values])}', 'array<double>')"


def all_finite_sql(vector: str) -> str:
    """Build a null-safe SQL check that the array is non-null with only non-null finite elements."""
    # array_contains returns null if there is no match and the array has a null element. Use float
    # constants because a double would force a float array to be upcast and copied first.
    return " AND ".join(
        f"(array_contains({vector}, float('{value}')) <=> false)"
        for value in ("NaN", "Infinity", "-Infinity")
    )


def valid_vector_sql(vector: str, width: int) -> str:
    """Build a null-safe SQL check that the array has exactly ``width`` elements, all finite."""
    return f"((array_size({vector}) <=> {width}) AND {all_finite_sql(vector)})"


def is_valid_vector(column: str, width: int) -> Column:
    """Check that the named array column has exactly ``width`` elements, all finite. Never null."""
    return expr(valid_vector_sql(quoted(column), width))


def dot_sql(vector: str, weights: Sequence[float]) -> str:
    """Build SQL for the dot product of an array's leading elements, summed left to right."""
    if len(weights) > MAX_UNROLLED_WIDTH:
        operands = f"slice({vector}, 1, {len(weights)}), {double_array_sql(weights)}"
        return f"aggregate(zip_with({operands}, (_x, _w) -> _x * _w), 0D, (_sum, _t) -> _sum + _t)"
    terms = [
        f"get({vector}, {i}) * {double_literal_sql(weight)}"
        for i, weight in enumerate(weights)
    ]
    return f"({' + '.join(terms) or '0D'})"


def sparse_entries(vector: Column | str) -> Column:
    """Return the stored entries of a sparse ML vector as ``array<struct<bucket, value>>``.

    Unlike ``vector_to_array``, this avoids densifying, which is costly for wide hashed features.
    """
    vector_struct = unwrap_udt(vector)
    return arrays_zip(
        vector_struct["indices"].alias("bucket"), vector_struct["values"].alias("value")
    )
