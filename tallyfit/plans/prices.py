"""Queries on prices: counts, means and variances of dirty CSV exports and of stored summaries.

A price is valid if its trimmed field is a finite decimal number. Rows are not deduplicated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, nullif, to_date

from tallyfit.functions.csv import csv_field
from tallyfit.functions.numbers import finite_or_null
from tallyfit.jobs.prices import (
    LISTING_FIELDS,
    PRICE_FIELD,
    apply_load,
    extract_prices,
    merge_summary_lines,
    write_shard_summaries,
    summarize_csv_files,
)
from tallyfit.operators.least_squares import compute_qr_factor
from tallyfit.operators.moments import (
    SUMMARY_COLUMNS,
    add_summaries,
    merge_summaries,
    rollup_summaries,
    compute_running_summaries,
    summarize,
    build_summary_aggregates,
    with_sample_variance,
)
from tallyfit.operators.records import (
    RECORD,
    parse_numeric_vectors,
    explode_numeric_fields,
    with_numeric_field,
    with_numeric_field_status,
)
from tallyfit.operators.training_rows import unpack_valid_rows, with_bias
from tallyfit.sources.record_files import compute_max_fields, write_record_files
from tallyfit.sources.storage import create_scratch_folder
from tallyfit.sources.summary_lines import parse_summary_lines
from tallyfit.sources.tables import (
    create_local_dataframe,
    list_partition_values,
    read_table,
    write_table,
)
from tallyfit.sources.versions import SummaryTable

PRICE_PREDICTORS = ("min_nights", "beds", "reviews", "open_days")
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42


def _read_priced_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_numeric_field(
        read_table(spark, data_dir, "listing_records"), PRICE_FIELD, "price"
    )


def _extract_listing_field(name: str) -> Column:
    return csv_field(col(RECORD), LISTING_FIELDS.index(name))


def price_moments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall price count, mean and variance via CSV files and stored shard summaries."""
    output_path = create_scratch_folder(spark, "price-moments").path
    records = read_table(spark, data_dir, "listing_records")
    max_fields = compute_max_fields(records, "raw_record")
    with create_scratch_folder(spark, "exports") as export_path:
        write_record_files(records, export_path)
        return summarize_csv_files(
            spark, export_path, PRICE_FIELD, output_path, max_fields=max_fields
        )


def price_shard_summaries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each shard's mergeable price summary; all zeros if it has no valid price."""
    path = create_scratch_folder(spark, "shard-summaries").path
    summaries = write_shard_summaries(
        _read_priced_records(spark, data_dir), "price", path
    )
    return summaries.selectExpr("bigint(shard_id) AS shard_id", *SUMMARY_COLUMNS)


def moment_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each run's summary lines into totals and count its malformed lines."""
    lines = read_table(spark, data_dir, "moment_lines", spread=True)
    return merge_summary_lines(
        lines, create_scratch_folder(spark, "moment-merge").path, ["run_id"]
    )


def price_variance_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price moments from records (``direct``) and from shard summaries (``merged``).

    The two rows should match.
    """
    route = expr("if(grouping(shard_id) = 1, 'direct', 'merged') AS route")
    rollup_df = (
        _read_priced_records(spark, data_dir)
        .rollup("shard_id")
        .agg(route, *build_summary_aggregates("price"))
    )
    # An empty summary per route keeps both rows in the result when there are no records.
    empty_summaries = create_local_dataframe(
        spark, "route string, n bigint", [("direct", 0), ("merged", 0)]
    )
    route_summaries = merge_summaries(
        rollup_df.unionByName(empty_summaries, allowMissingColumns=True), ["route"]
    )
    return with_sample_variance(route_summaries)


def listing_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's title and price text, unquoted but otherwise raw; null if empty."""
    return read_table(spark, data_dir, "listing_records").select(
        "record_id",
        "shard_id",
        nullif(_extract_listing_field("title"), lit("")).alias("title"),
        nullif(_extract_listing_field("price"), lit("")).alias("price_text"),
    )


def valid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the valid prices as a typed table, quarantining the other records."""
    records = read_table(spark, data_dir, "listing_records").drop("exported_at")
    return extract_prices(records, create_scratch_folder(spark, "prices").path)


def price_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by shard and price status, with the lowest record id as an example."""
    records = read_table(spark, data_dir, "listing_records")
    return (
        with_numeric_field_status(records, PRICE_FIELD, "price")
        .groupBy("shard_id", "status")
        .agg(count("*").alias("records"), F.min("record_id").alias("first_record_id"))
    )


def listing_field_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile an unknown export by computing moments for each field with any numeric value."""
    fields = explode_numeric_fields(
        read_table(spark, data_dir, "listing_records", spread=True)
    )
    return with_sample_variance(
        summarize(fields, "value", ["field_no"]).filter("n > 0")
    )


def price_moments_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up price moments by district and room kind; ``*`` marks a rolled-up key."""
    keys = ["district", "room_kind"]
    listings = _read_priced_records(spark, data_dir).withColumns(
        {k: _extract_listing_field(k) for k in keys}
    )
    return rollup_summaries(listings, "price", keys)


def price_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert shard summaries in one load per calendar week and return the stored table.

    Records without a timestamp form one extra load. The first load is replayed at the end to
    simulate a scheduler retry, which is a no-op. The records are read once for all loads.
    """
    base_path = create_scratch_folder(spark, "summary-upsert").path
    week = expr(
        "coalesce('week-' || string(trunc(date(exported_at), 'week')), 'undated')"
    )
    priced_df = _read_priced_records(spark, data_dir).withColumn("load_id", week)
    summaries = summarize(priced_df, "price", ["load_id", "shard_id"]).filter("n > 0")
    loads = write_table(summaries, f"{base_path}/loads", ["load_id"])
    load_ids = list_partition_values(spark, f"{base_path}/loads", "load_id") or [
        "undated"
    ]
    table = SummaryTable(spark, f"{base_path}/summaries")
    for load_id in [*load_ids, load_ids[0]]:
        apply_load(table, load_id, loads.filter(col("load_id") == load_id))
    return table.read()


def running_price_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shard's cumulative price moments through each day that has a valid price."""
    dated_df = _read_priced_records(spark, data_dir).filter("exported_at IS NOT NULL")
    daily_df = dated_df.withColumn("export_day", to_date("exported_at"))
    running_df = compute_running_summaries(
        daily_df, "price", ["shard_id"], "export_day"
    )
    return running_df.withColumnRenamed("period_n", "day_n")


def price_moments_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price moments for ``fresh`` records, ``archive`` summary lines, and ``all``."""
    fresh = summarize(_read_priced_records(spark, data_dir), "price")
    lines = read_table(spark, data_dir, "moment_lines", spread=True)
    archive = merge_summaries(parse_summary_lines(lines))
    fresh = fresh.withColumn("origin", expr("explode(array('fresh', 'all'))"))
    archive = archive.withColumn("origin", expr("explode(array('archive', 'all'))"))
    return add_summaries(archive, fresh, ["origin"])


def listing_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price on four listing fields by least squares, using rows where all are numeric."""
    num_features = len(PRICE_PREDICTORS)
    field_indexes = [
        LISTING_FIELDS.index(name) for name in (*PRICE_PREDICTORS, "price")
    ]
    records = read_table(spark, data_dir, "listing_records", spread=True)
    training_df = unpack_valid_rows(
        parse_numeric_vectors(records, field_indexes, "features"), num_features
    )
    qr_factor = compute_qr_factor(with_bias(training_df), num_features + 1)
    term_weights = (
        zip((*PRICE_PREDICTORS, "intercept"), qr_factor.solve()) if qr_factor.n else ()
    )
    weight_rows = [(term, weight, qr_factor.n) for term, weight in term_weights]
    return create_local_dataframe(
        spark, "term string, weight double, n bigint", weight_rows
    )


def typed_price_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, and population and sample variance of finite line item prices.

    The column is already numeric, so no parsing is needed.
    """
    items = read_table(spark, data_dir, "lineitem")
    prices = items.select(finite_or_null(col("l_extendedprice")).alias("price"))
    return with_sample_variance(summarize(prices, "price"))


def sampled_price_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean price and its standard error, parsing only a 10% sample of the records."""
    sample = read_table(spark, data_dir, "listing_records").sample(
        SAMPLE_FRACTION, SAMPLE_SEED
    )
    summary = with_sample_variance(
        summarize(with_numeric_field(sample, PRICE_FIELD, "price"), "price")
    )
    return summary.selectExpr(
        "n", "mean", "var_samp", "sqrt(try_divide(var_samp, n)) AS std_error"
    )
