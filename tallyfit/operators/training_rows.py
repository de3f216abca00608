"""Validate feature tables and convert them to the schema that the solvers expect.

*Training rows* have a fixed-width ``features array<double>`` and a ``label``, all finite. Rows for
mini-batch gradient descent also have a unique integer ``key`` that defines their order.
"""

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, desc, expr, get, when
from pyspark.sql.types import ArrayType, DataType, NumericType

from tallyfit.functions.columns import quoted
from tallyfit.functions.vectors import all_finite_sql, valid_vector_sql


class NoTrainingRowsError(ValueError):
    """Raised when the input has no valid training rows."""

    def __init__(self, message: str = "there is no usable row to fit"):
        super().__init__(message)


def get_column_type(df: DataFrame, col_name: str) -> DataType:
    """Return a column's data type, raising ``ValueError`` if the column is missing."""
    if col_name not in df.columns:
        raise ValueError(f"column {col_name!r} is missing; the table has {df.columns}")
    return df.schema[col_name].dataType


def as_double_array(df: DataFrame, vector_col: str) -> Column:
    """Convert an ML vector column or a numeric array column to ``array<double>``."""
    data_type = get_column_type(df, vector_col)
    column = col(quoted(vector_col))
    if isinstance(data_type, VectorUDT):
        return when(column.isNotNull(), vector_to_array(column))
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return column.cast("array<double>")
    raise TypeError(
        f"column {vector_col!r} is {data_type.simpleString()}, not a vector or numeric array"
    )


def infer_vector_width(df: DataFrame, vector_col: str, *, are_alike: bool) -> int:
    """Return a vector column's width from its ML metadata, or else its most common nonzero width.

    If mixed widths are an error anyway, set ``are_alike`` to use the first non-empty vector and
    skip the aggregation.
    """
    width = array_size(as_double_array(df, vector_col)).alias("width")
    declared_width = df.schema[vector_col].metadata.get("ml_attr", {}).get("num_attrs")
    if declared_width is not None:
        return declared_width
    widths_df = df.select(width).filter("width > 0")
    if not are_alike:
        widths_df = (
            widths_df.groupBy("width").count().orderBy(desc("count"), desc("width"))
        )
    if (first_row := widths_df.first()) is None:
        raise NoTrainingRowsError(f"column {vector_col!r} holds no vector")
    return first_row.width


def build_width_report(df: DataFrame, vector_col: str, order_col: str) -> DataFrame:
    """Count all rows and rows with non-finite elements per vector ``width`` (-1 for null).

    ``is_inferred`` marks the width of the first non-null vector in ``order_col`` order.
    """
    vectors_df = df.select(
        col(order_col).alias("key"), as_double_array(df, vector_col).alias("v")
    )
    widths_df = vectors_df.groupBy(expr("coalesce(array_size(v), -1) AS width")).agg(
        expr("count(*) AS row_count"),
        expr(
            f"count_if(v IS NOT NULL AND NOT ({all_finite_sql('v')})) AS spoiled_rows"
        ),
        expr("min(key) AS first_key"),
    )
    # This window is cheap because its input has only one row per distinct width.
    is_first = (
        "width >= 0 AND first_key = min(first_key) OVER (PARTITION BY width >= 0)"
    )
    return widths_df.withColumn("is_inferred", expr(is_first)).drop("first_key")


def filter_valid_rows(df: DataFrame, width: int) -> DataFrame:
    """Keep rows with ``width`` finite ``features`` and a finite ``label``, with all columns."""
    return df.filter(
        f"{valid_vector_sql('features', width)} AND abs(label) < double('Infinity')"
    )


def with_validation_errors(
    df: DataFrame, vector_col: str, num_features: int, label_col: str | None
) -> DataFrame:
    """Add ``_vector``, ``_label`` and ``_defect``, the first failed check or null for a valid row.

    Without a ``label_col``, ``_label`` is omitted and the vector must have one extra element.
    """
    columns = {"_vector": as_double_array(df, vector_col)}
    checks = {
        "missing_vector": "_vector IS NULL",
        "wrong_width": f"array_size(_vector) <> {num_features + (label_col is None)}",
        "non_finite_element": f"NOT ({all_finite_sql('_vector')})",
    }
    if label_col is not None:
        if not isinstance(get_column_type(df, label_col), NumericType):
            raise TypeError(f"label column {label_col!r} must be numeric")
        columns["_label"] = col(quoted(label_col)).cast("double")
        checks["missing_label"] = "_label IS NULL"
        checks["non_finite_label"] = "NOT abs(_label) < double('Infinity')"
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{error_code}'"
        for error_code, condition in checks.items()
    )
    return df.withColumns(columns).withColumn(
        "_defect", expr(f"CASE {when_clauses} END")
    )


def handle_invalid_rows(validated_df: DataFrame, *, skip: bool) -> DataFrame:
    """Return the valid rows from :func:`with_validation_errors`.

    Invalid rows are dropped if ``skip`` is set; otherwise they fail the job.
    """
    on_invalid = "false" if skip else "raise_error('cannot fit a row: ' || _defect)"
    return validated_df.filter(f"if(_defect IS NULL, true, {on_invalid})")


def unpack_label(df: DataFrame, width: int) -> DataFrame:
    """Split packed ``features`` into the first ``width`` elements and the following ``label``."""
    return df.withColumns(
        {"features": F.slice("features", 1, width), "label": get("features", width)}
    )


def unpack_valid_rows(df: DataFrame, width: int) -> DataFrame:
    """Unpack the rows whose packed ``features`` hold ``width`` finite values and a finite label."""
    return unpack_label(df.filter(valid_vector_sql("features", width + 1)), width)


def with_bias(df: DataFrame) -> DataFrame:
    """Append a constant 1 to the features; its weight is the intercept."""
    return df.withColumn("features", expr("concat(features, array(1D))"))
