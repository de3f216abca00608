"""Jobs that aggregate raw CSV records into mergeable counts, means and variances."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, when

from tallyfit.functions.columns import with_pushdown_barrier, quoted
from tallyfit.functions.numbers import parse_decimal
from tallyfit.operators.caching import cached
from tallyfit.operators.moments import (
    SUMMARY_COLUMNS,
    add_summaries,
    merge_summaries,
    summarize,
)
from tallyfit.operators.records import RECORD, VALID, with_numeric_field_status
from tallyfit.sources.record_files import DEFAULT_MAX_FIELDS, SHARD, read_field
from tallyfit.sources.summary_lines import (
    parse_summary_lines,
    read_summary_lines,
    write_summary_lines,
)
from tallyfit.sources.tables import write_table, write_tables, write_with_quarantine
from tallyfit.sources.versions import SummaryTable, key_bucket

# The fields of a listing export, in order.
LISTING_FIELDS = (
    "listing_no",
    "title",
    "owner_no",
    "owner_name",
    "district",
    "area",
    "grid_x",
    "grid_y",
    "room_kind",
    "price",
    "min_nights",
    "beds",
    "reviews",
    "open_days",
)
PRICE_FIELD = LISTING_FIELDS.index("price")


def _with_parsed_value(fields_df: DataFrame) -> DataFrame:
    return fields_df.withColumn("value", with_pushdown_barrier(parse_decimal("field")))


def write_shard_summaries(df: DataFrame, value_col: str, path: str) -> DataFrame:
    """Overwrite ``path`` with one summary line per shard, then read the summaries back."""
    write_summary_lines(summarize(df, value_col, [SHARD]), path, SHARD)
    return read_summary_lines(df.sparkSession, path, SHARD)


def summarize_csv_files(
    spark: SparkSession,
    input_dir: str,
    field_index: int,
    output_dir: str,
    *,
    multi_line: bool = True,
    max_fields: int = DEFAULT_MAX_FIELDS,
) -> DataFrame:
    """Compute the count, mean and population variance of a field over a directory of CSV exports.

    Writes one line per shard to ``shard_summaries`` and the merged result to ``moments``. Each run
    fully overwrites both, so rerunning after a failure cannot double-count a shard.
    """
    read_options = {"multi_line": multi_line, "max_fields": max_fields}
    values_df = _with_parsed_value(
        read_field(spark, input_dir, field_index, **read_options)
    )
    summaries_df = write_shard_summaries(
        values_df, "value", f"{output_dir}/shard_summaries"
    )
    return write_table(merge_summaries(summaries_df), f"{output_dir}/moments")


def extract_prices(
    records_df: DataFrame, output_dir: str, field_index: int = PRICE_FIELD
) -> DataFrame:
    """Write the typed ``prices``, quarantining invalid records with their status and raw text."""
    is_valid = col("status") == VALID
    validated_df = with_numeric_field_status(records_df, field_index, "price")
    validated_df = validated_df.withColumn(RECORD, when(~is_valid, col(RECORD)))
    return write_with_quarantine(validated_df, is_valid, f"{output_dir}/prices").drop(
        RECORD, "status"
    )


def merge_summary_lines(
    lines_df: DataFrame, output_dir: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Merge the ``summary_line`` column per key and count malformed lines.

    Writes malformed lines, with all their columns, to ``quarantine`` and the result to ``merged``.
    The result includes its counts, so it can be merged again.
    """
    is_malformed = col("n").isNull()
    original_row = when(is_malformed, struct(*map(quoted, lines_df.columns))).alias(
        "_original"
    )
    parsed_df = parse_summary_lines(lines_df).select(
        *keys, *SUMMARY_COLUMNS, original_row
    )
    # Cache so the input is read and parsed once. Valid lines store only keys and three statistics.
    with cached(parsed_df) as cached_df:
        flagged_df = cached_df.withColumn("bad_lines", is_malformed.cast("bigint"))
        merged_df = merge_summaries(flagged_df, keys, ["bad_lines"])
        output_tables = write_tables(
            output_dir,
            merged=merged_df.select(*keys, *SUMMARY_COLUMNS, "bad_lines"),
            quarantine=cached_df.filter(is_malformed).select("_original.*"),
        )
    return output_tables["merged"]


def apply_load(
    table: SummaryTable,
    load_id: str,
    summaries_df: DataFrame,
    keys: Sequence[str] = (SHARD,),
) -> bool:
    """Upsert a load's summaries, one per key, into ``table``. Return False if already applied.

    ``loads`` counts the loads that contained each key. The applied load ids are committed
    atomically with the merged rows, so a failure leaves the table intact and is safe to retry.
    """
    applied_load_ids = table.note("applied_loads", [])
    if load_id in applied_load_ids:
        return False
    updates_df = summaries_df.withColumn("loads", expr("1L"))
    merge_fn = functools.partial(add_summaries, keys=keys, tallies=["loads"])
    table.upsert(
        updates_df,
        merge_fn,
        key_bucket(*keys),
        applied_loads=[*applied_load_ids, load_id],
    )
    return True


def load_csv_files(
    spark: SparkSession,
    input_dir: str,
    field_index: int,
    load_id: str,
    output_dir: str,
    max_fields: int = DEFAULT_MAX_FIELDS,
) -> DataFrame:
    """Idempotently merge CSV exports into the per-shard ``summaries`` table and return it."""
    values_df = _with_parsed_value(
        read_field(spark, input_dir, field_index, max_fields=max_fields)
    )
    table = SummaryTable(spark, f"{output_dir}/summaries")
    apply_load(table, load_id, summarize(values_df, "value", [SHARD]).filter("n > 0"))
    return table.read()
