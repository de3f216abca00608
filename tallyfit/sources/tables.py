"""Utilities for reading input tables and writing result tables."""

import functools
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfit.functions.columns import quoted
from tallyfit.session import run_concurrently, get_task_slots
from tallyfit.sources.storage import (
    list_child_names,
    create_scratch_folder,
    get_size_in_bytes,
)

# Read schemas for the queries. Tables whose label columns are discovered at runtime are omitted.
SCHEMAS = {
    "listing_records": (
        "record_id bigint, shard_id bigint, exported_at timestamp_ntz, raw_record string"
    ),
    "moment_lines": "line_id bigint, run_id bigint, summary_line string",
    "lineitem": "l_extendedprice double",
    "packed_points": (
        "point_id bigint, source_id bigint, observed_at timestamp_ntz, features array<double>"
    ),
    "design_rows": "row_id bigint, features array<double>, label double",
    "linear_models": "model_id bigint, loss string, reg string, weights array<double>",
    "fit_requests": (
        "request_id bigint, loss string, reg string, exec_sol boolean,"
        " lr double, alph double, max_iter int, batch_count int"
    ),
    "comment_files": "file_id bigint, csv_text string",
    "comment_feed": "id string, posted_at timestamp_ntz, comment_text string",
    "score_log": (
        "score_id bigint, scorer string, label_name string,"
        " scored_at timestamp_ntz, score double, truth int"
    ),
    "word_vectors": "word string, embedding array<float>",
    "label_models": "label_name string, intercept double, coefficients array<double>",
    "documents": "doc_id bigint, text string",
}

ROW_GROUP_BYTES = 128 << 20
MIN_REPARTITION_BYTES = 512 << 10
OUTCOME = "outcome"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read an input table, applying :func:`repartition_if_needed` if ``spread`` is set."""
    path = get_table_path(data_dir, name)
    df = (spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read).parquet(
        path
    )
    return repartition_if_needed(df, path) if spread else df


def repartition_if_needed(rows: DataFrame, path: str) -> DataFrame:
    """Repartition evenly if the table at ``path`` has too few row groups to use every task slot.

    Intended for callers whose per-row cost far exceeds the cost of a shuffle. Large and very small
    tables are not shuffled.
    """
    num_slots = get_task_slots(rows.sparkSession)
    size_bytes = get_size_in_bytes(rows.sparkSession, path)
    return (
        rows.repartition(num_slots)
        if MIN_REPARTITION_BYTES < size_bytes < num_slots * ROW_GROUP_BYTES
        else rows
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    rows.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=list(partition_by) or None
    )
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return (
        written_df.selectExpr(*map(quoted, rows.columns))
        if partition_by
        else written_df
    )


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write independent tables concurrently to ``folder/<name>`` and read them back."""
    write_tasks = [
        functools.partial(write_table, df, f"{folder}/{name}")
        for name, df in tables.items()
    ]
    spark = next(iter(tables.values())).sparkSession
    return dict(zip(tables, run_concurrently(spark, write_tasks)))


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the sorted values of the first partition column, using only directory names."""
    partition_specs = (name.partition("=") for name in list_child_names(spark, path))
    return [value for name, _, value in partition_specs if name == column]


def write_with_quarantine(rows: DataFrame, is_valid: Column, path: str) -> DataFrame:
    """Write every row below ``outcome=accepted`` or ``outcome=quarantined``; return the accepted.

    One write serves both, so the input is parsed once and no row can fall between the two.
    """
    classified_df = rows.withColumn(
        OUTCOME, when(is_valid, ACCEPTED).otherwise(QUARANTINED)
    )
    return (
        write_table(classified_df, path, [OUTCOME])
        .where(col(OUTCOME) == ACCEPTED)
        .drop(OUTCOME)
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` to a scratch table on shared storage, which survives executor loss."""
    return write_table(rows, create_scratch_folder(rows.sparkSession, purpose).path)


def create_local_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a DataFrame from small local data, such as fitted weights, without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
