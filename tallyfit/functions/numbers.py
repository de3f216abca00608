"""Strict number parsing and finiteness checks."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, when

from tallyfit.functions.columns import quoted

# An ASCII decimal number such as 5, -5., .5 or +4e1.
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
# An integer with at most this many digits always fits in 64 bits.
MAX_DIGITS = 18


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite; null for null. Relies on NaN sorting above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(value), value)


def parse_decimal(column: str, *, allow_padding: bool = True) -> Column:
    """Parse the named string column as a finite decimal number, returning null if invalid.

    A plain cast is too permissive for dirty exports: it accepts ``80d``, ``0x1p3`` and ``nan``, and
    one NaN propagates through an entire aggregate. The regex is slow, so the two most common cases
    have fast paths: words, which sort after all digits, and digit-only strings.
    """
    col_sql = quoted(column)
    padding = r"\s*+" if allow_padding else ""
    number_sql = rf"""CASE
        WHEN {col_sql} >= ':' OR {col_sql} = '' THEN null
        WHEN octet_length({col_sql}) <= {MAX_DIGITS} AND trim(LEADING '0123456789' FROM {col_sql}) = ''
            THEN double(bigint({col_sql}))
        WHEN {col_sql} RLIKE r'\A{padding}{DECIMAL_PATTERN}{padding}\z' THEN double({col_sql})
    END"""
    return expr(
        f"nullif(nullif({number_sql}, double('Infinity')), double('-Infinity'))"
    )


def is_integer_text(text: Column) -> Column:
    """Check whether ``text`` is an optionally signed integer of at most ``MAX_DIGITS`` digits."""
    return text.rlike(rf"\A[+-]?+[0-9]{{1,{MAX_DIGITS}}}+\z")


def sigmoid(margin: Column) -> Column:
    """Apply the logistic function. Extreme margins saturate to 0 or 1, never NaN."""
    return 1.0 / (1.0 + exp(-margin))
