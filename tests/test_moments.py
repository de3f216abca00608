"""Tests for computing and merging summary statistics, and for the jobs that write them."""

import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfit.jobs.prices import (
    extract_prices,
    merge_summary_lines,
    summarize_csv_files,
)
from tallyfit.operators.moments import (
    merge_summaries,
    compute_running_summaries,
    summarize,
)
from tallyfit.sources import record_files
from tallyfit.sources.tables import create_local_dataframe, read_table
from tests.comparing import assert_rows_equal

SUMMARY_SCHEMA = "n bigint, mean double, var_pop double"

# Synthetic data: a header, four valid prices, and ragged, empty and malformed records.
DIRTY_CSV = '''\
a,b,c,d,e,f,g,h,i,price
1,plain,,,,,,,,10
2,"comma, and ""quote""",,,,,,,,20
3,"two
lines",,,,,,,, 30
4,wide,,,,,,,,4e1,extra
5,empty,,,,,,,,
6,junk,,,,,,,,$5
7,short
'''


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.floats(-1e6, 1e6)), min_size=30, max_size=90
    )
)
def test_merged_shard_summaries_match_global_statistics(spark, rows):
    summaries_df = summarize(
        create_local_dataframe(spark, "shard int, x double", rows), "x", ["shard"]
    )
    values = [value for _, value in rows]
    expected = (len(values), statistics.fmean(values), statistics.pvariance(values))
    assert_rows_equal(merge_summaries(summaries_df), [expected])


def test_variance_is_numerically_stable_with_large_offset(spark):
    values_df = spark.range(7000).selectExpr(
        "id DIV 70 AS shard", "1e9D + id DIV 1000 AS x"
    )
    running_df = compute_running_summaries(
        values_df.selectExpr("*", "1 AS key"), "x", ["key"], "shard"
    )
    assert_rows_equal(
        merge_summaries(summarize(values_df, "x", ["shard"])),
        [(7000, 1e9 + 3, 4.0)],
        1e-7,
    )
    assert running_df.filter("shard = 99").first().var_pop == pytest.approx(4.0)


def test_merge_preserves_precision_with_highly_skewed_counts(spark):
    summaries_df = create_local_dataframe(
        spark, SUMMARY_SCHEMA, [(1, 1e6, 0.0), (10**18 - 1, 0.0, 0.0)]
    )
    merged = merge_summaries(summaries_df).first()
    assert merged == (
        10**18,
        *(pytest.approx(x, rel=1e-14, abs=0) for x in (1e-12, 1e-6)),
    )


@pytest.mark.parametrize("rows", [[], [(0, 0.0, 0.0)], [(0, None, None)]])
def test_merging_empty_summaries_returns_zero_count(spark, rows):
    assert_rows_equal(
        merge_summaries(create_local_dataframe(spark, SUMMARY_SCHEMA, rows)),
        [(0, None, None)],
    )


def test_large_shard_is_written_as_multiple_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(record_files, "RECORDS_PER_FILE", 40)
    records_df = spark.range(101).selectExpr(
        "least(id, 1) AS shard_id", "'x,' || id AS raw_record"
    )
    record_files.write_record_files(records_df, export_dir := f"{tmp_path}/exports")
    assert len(list(tmp_path.glob("exports/shard_id=1/part-*"))) == 3
    expected = [(str(min(i, 1)), str(i)) for i in range(101)]
    assert_rows_equal(record_files.read_field(spark, export_dir, 1), expected)


def test_extract_prices_accepts_or_quarantines_every_record(spark, odd_dir, tmp_path):
    records_df = read_table(spark, odd_dir, "listing_records")
    accepted_ids = {
        row.record_id for row in extract_prices(records_df, str(tmp_path)).collect()
    }
    quarantine_df = spark.read.parquet(f"{tmp_path}/prices/outcome=quarantined")
    rejected_rows = [
        row for row in records_df.collect() if row.record_id not in accepted_ids
    ]
    assert accepted_ids and rejected_rows
    assert_rows_equal(quarantine_df.select(*records_df.columns), rejected_rows)


def test_invalid_lines_are_quarantined_and_run_summaries_are_mergeable(spark, tmp_path):
    rows = [
        (1, 1, "0\t0\t0"),
        (2, 1, "1\t10\t0"),
        (3, 2, f"3 30 {200 / 3}"),
        (4, 2, "2\tnan\t1"),
    ]
    lines_df = create_local_dataframe(
        spark, "line_id int, run_id int, summary_line string", rows
    )
    run_summaries_df = merge_summary_lines(lines_df, str(tmp_path), ["run_id"])
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/quarantine"), rows[3:])
    assert_rows_equal(merge_summaries(run_summaries_df), [(4, 25.0, 125.0)])
