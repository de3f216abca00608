"""Labeled comments in CSV files with headers, stored in a folder or a table with one file per row.

Every column besides ``id`` and ``comment_text`` is a label. Readers return one row per record with
a ``defect`` column, which is null unless the record has the wrong number of fields or an empty id.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    arrays_overlap,
    btrim,
    coalesce,
    col,
    expr,
    get,
    lit,
    nullif,
    posexplode,
    raise_error,
    rtrim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallyfit.functions.columns import with_pushdown_barrier, quoted
from tallyfit.functions.csv import (
    split_csv_fields,
    split_csv_records,
    first_csv_record,
    unescape,
)
from tallyfit.functions.numbers import is_integer_text, parse_decimal
from tallyfit.operators.labels import get_label_columns
from tallyfit.operators.text import ID, TEXT
from tallyfit.sources.record_files import (
    DEFAULT_MAX_FIELDS,
    RFC_4180_OPTIONS,
    compute_max_fields,
)
from tallyfit.sources.tables import materialize, write_with_quarantine

ERROR_COLUMN = "defect"
RAW_RECORD = "raw_record"
# Candidate types for schema inference, from narrowest to widest.
CELL_TYPES = ("bigint", "double", "string")
_INVALID_HEADER_MESSAGE = f"a header lacks the column {ID} or {TEXT}"


def _build_typed_columns(
    cells: dict[str, Column], is_malformed: Column, raw_record: Column
) -> list[Column]:
    """Build the id, non-null text, label (0, 1 or null), error and raw record columns.

    The error and raw record are null for valid records.
    """
    comment_id = coalesce(cells[ID], lit(""))
    error = when(is_malformed, "wrong_field_count").when(comment_id == "", "empty_id")
    label_cols = [
        when(cells[label] == "0", 0).when(cells[label] == "1", 1).alias(label)
        for label in get_label_columns(list(cells))
    ]
    return [
        comment_id.alias(ID),
        coalesce(cells[TEXT], lit("")).alias(TEXT),
        *label_cols,
        error.alias(ERROR_COLUMN),
        when(error.isNotNull(), raw_record).alias(RAW_RECORD),
    ]


def store_comments(records: DataFrame, path: str) -> DataFrame:
    """Write parsed records, quarantining the invalid ones, and return the valid ones."""
    return write_with_quarantine(records, col(ERROR_COLUMN).isNull(), path).drop(
        ERROR_COLUMN, RAW_RECORD
    )


def write_comment_folder(files: DataFrame, path: str, *, packed: bool = True) -> int:
    """Write each ``csv_text`` unchanged to a new folder and return the ``max_fields`` to read it.

    If ``packed``, each task concatenates its files into one. This avoids the small files problem:
    the file count scales with data size rather than the number of uploads, most of which are tiny.
    """
    texts = files.select("csv_text").filter("csv_text <> ''")
    texts.write.option("maxRecordsPerFile", 0 if packed else 1).text(path)
    return compute_max_fields(texts, "csv_text")


class _FolderRecords(NamedTuple):
    """A folder's CSV records, including header rows, and column expressions over them."""

    rows: DataFrame
    cells: dict[str, Column]
    ragged_text: Column
    is_header: Column


def _read_folder(spark: SparkSession, path: str, max_fields: int) -> _FolderRecords:
    options = {**RFC_4180_OPTIONS, "maxColumns": max_fields}
    raw_header = spark.read.options(**options).csv(path, header=True).columns or [
        ID,
        TEXT,
    ]
    header = [name.removesuffix("\r") for name in raw_header]
    if not {ID, TEXT} <= set(header):
        raise ValueError(f"{_INVALID_HEADER_MESSAGE}: {header}")
    schema = StructType(
        [StructField(name, StringType()) for name in (*header, "_ragged")]
    )
    records = spark.read.options(**options).csv(
        path, schema=schema, columnNameOfCorruptRecord="_ragged"
    )
    cells = {name: col(quoted(name)) for name in header}
    cells[header[-1]] = rtrim(cells[header[-1]], lit("\r"))
    row = array(*cells.values())
    corrupt_record = col("_ragged")
    has_label_value = arrays_overlap(row, lit(["0", "1"]))
    looks_like_header = (
        array_contains(row, ID) & array_contains(row, TEXT) & ~has_label_value
    )
    is_header = (
        when(corrupt_record.isNotNull(), False)
        .when(row == lit(header), True)
        .when(
            looks_like_header, raise_error(f"a header differs from {','.join(header)}")
        )
        .otherwise(False)
    )
    return _FolderRecords(records, cells, corrupt_record, is_header)


def read_comment_folder(
    spark: SparkSession, path: str, max_fields: int = DEFAULT_MAX_FIELDS
) -> DataFrame:
    """Read comments from CSV files that share one header, which may be repeated within a file.

    The job fails if a header has different column names or order, or if a record has more than
    ``max_fields`` fields.
    """
    raw_df, cells, corrupt_record, is_header = _read_folder(spark, path, max_fields)
    is_blank = btrim(corrupt_record, lit("\r\n")).eqNullSafe("")
    records = raw_df.filter(~is_blank & ~is_header)
    return records.select(
        *_build_typed_columns(cells, corrupt_record.isNotNull(), corrupt_record)
    )


def read_typed_folder(
    spark: SparkSession, path: str, max_fields: int = DEFAULT_MAX_FIELDS
) -> DataFrame:
    """Read CSV files that start with the same header, inferring each column's narrowest type.

    The id, the text and any all-empty column stay strings. Records with the wrong number of fields
    are skipped; schema inference uses all the others. Empty cells in numeric columns become null.
    The files are parsed once, into a scratch table of strings.
    """
    raw_df, cells, corrupt_record, is_header = _read_folder(spark, path, max_fields)
    aliases = {name: f"cell_{index}" for index, name in enumerate(cells)}
    string_cols = [
        coalesce(cells[name], lit("")).alias(alias) for name, alias in aliases.items()
    ]
    header_file_path = when(is_header, col("_metadata.file_path")).alias("header_of")
    parsed_df = materialize(
        raw_df.filter(corrupt_record.isNull()).select(*string_cols, header_file_path),
        "cells",
    )
    # A data row can be identical to the header, so drop only one matching row per file.
    header_counts = (
        parsed_df.filter("header_of IS NOT NULL").groupBy(parsed_df.columns).count()
    )
    header_like_df = header_counts.withColumn(
        "copy", expr("explode(array_repeat(0, int(count - 1)))")
    )
    records = parsed_df.filter("header_of IS NULL").union(
        header_like_df.select(parsed_df.columns)
    )

    def infer_type(name: str) -> Column:
        return (
            lit("string")
            if name in (ID, TEXT)
            else _infer_narrowest_type(aliases[name])
        )

    def cast_column(name: str, data_type: str) -> Column:
        cell = col(aliases[name])
        return (
            cell if data_type == "string" else nullif(cell, lit("")).cast(data_type)
        ).alias(name)

    return records.select(
        *map(cast_column, aliases, records.agg(*map(infer_type, aliases)).first())
    )


def _infer_narrowest_type(cell_col: str) -> Column:
    """Build an aggregate for the first of ``CELL_TYPES`` that fits all non-empty column values."""
    cell = col(cell_col)
    type_index = (
        when(cell.isNull() | (cell == ""), None)
        .when(is_integer_text(cell), 0)
        .when(parse_decimal(cell_col, allow_padding=False).isNotNull(), 1)
        .otherwise(2)
    )
    return lit(list(CELL_TYPES))[coalesce(F.max(type_index), lit(2))]


def _parse_csv_records(files: DataFrame) -> DataFrame:
    """Explode files into ``file_id, header, record_no, record, cells`` rows, headers included."""
    text = col("csv_text")
    return (
        files.withColumn("header", with_pushdown_barrier(first_csv_record(text)))
        .withColumn("header", with_pushdown_barrier(split_csv_fields(col("header"))))
        .select(
            "file_id",
            "header",
            posexplode(split_csv_records(text)).alias("record_no", "record"),
        )
        .withColumn("cells", with_pushdown_barrier(split_csv_fields(col("record"))))
    )


def read_comment_table(files: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Parse comments from ``file_id, csv_text`` rows, resolving columns by each file's own header.

    The job fails if a header lacks the id or text column. Labels missing from a file are null.
    """
    is_data_row = expr(
        f"if(array_contains(header, '{ID}') AND array_contains(header, '{TEXT}'), record_no > 0,"
        f" raise_error('{_INVALID_HEADER_MESSAGE}, in file ' || file_id))"
    )
    cells = {
        name: unescape(get("cells", array_position("header", name).cast("int") - 1))
        for name in (ID, TEXT, *labels)
    }
    columns = _build_typed_columns(
        cells, expr("size(cells) <> size(header)"), col("record")
    )
    return _parse_csv_records(files).filter(is_data_row).select("file_id", *columns)


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type of each column in any header and count its filled and empty cells.

    Scans every record with the right number of fields, because a single value can widen the type.
    """
    return (
        _parse_csv_records(files)
        .filter("size(cells) = size(header)")
        .selectExpr(
            "record_no", "inline(arrays_zip(header, cells)) AS (column_name, cell)"
        )
        .selectExpr("column_name", "if(record_no > 0, cell, null) AS cell")
        .groupBy("column_name")
        .agg(
            _infer_narrowest_type("cell").alias("inferred_type"),
            expr("count_if(cell <> '') AS filled_cells"),
            expr("count_if(cell = '') AS empty_cells"),
            expr(f"column_name NOT IN ('{ID}', '{TEXT}') AS is_label"),
        )
        .withColumn("column_name", unescape(col("column_name")))
    )
