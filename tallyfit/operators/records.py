"""Parse numeric fields from a column of raw CSV records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, btrim, col, lit, posexplode, when

from tallyfit.functions.columns import with_pushdown_barrier
from tallyfit.functions.csv import split_csv_fields, csv_field, has_csv_field
from tallyfit.functions.numbers import parse_decimal

RECORD = "raw_record"
VALID = "valid"


def with_numeric_field(records: DataFrame, index: int, output_col: str) -> DataFrame:
    """Parse field ``index`` into the double column ``output_col``; null if not a finite number."""
    field_df = records.withColumn(output_col, csv_field(col(RECORD), index))
    return field_df.withColumn(
        output_col, with_pushdown_barrier(parse_decimal(output_col))
    )


def with_numeric_field_status(
    records: DataFrame, index: int, output_col: str
) -> DataFrame:
    """Apply :func:`with_numeric_field` and add a ``status`` column with the parse outcome.

    The status is ``valid``, ``no_field`` (a null or short record), ``empty``, ``header`` (the field
    equals the name ``output_col``) or ``not_number``. Only invalid records are parsed twice.
    """
    record = col(RECORD)
    field = btrim(csv_field(record, index), lit(" \t\n\v\f\r"))
    status = (
        when(col(output_col).isNotNull(), VALID)
        .when(~has_csv_field(record, index), "no_field")
        .when(field == "", "empty")
        .when(field == output_col, "header")
        .otherwise("not_number")
    )
    return with_numeric_field(records, index, output_col).withColumn("status", status)


def explode_numeric_fields(records: DataFrame) -> DataFrame:
    """Explode records into one ``field_no, value`` row per field; non-numeric values are null."""
    fields_df = records.select(
        posexplode(split_csv_fields(col(RECORD))).alias("field_no", "field")
    )
    return fields_df.select(
        "field_no", with_pushdown_barrier(parse_decimal("field")).alias("value")
    )


def parse_numeric_vectors(
    records: DataFrame, indexes: Sequence[int], output_col: str
) -> DataFrame:
    """Parse the given fields of each record into a double array; non-numeric values are null."""
    split_df = records.select(
        with_pushdown_barrier(split_csv_fields(col(RECORD))).alias("contents")
    )
    fields_df = split_df.selectExpr(
        *(f"get(contents, {index}) AS field_{index}" for index in indexes)
    )
    return fields_df.select(
        with_pushdown_barrier(array(*map(parse_decimal, fields_df.columns))).alias(
            output_col
        )
    )
