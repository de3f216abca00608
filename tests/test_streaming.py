"""Tests for streaming jobs under restarts, replayed batches and late duplicates."""

from datetime import datetime

import pytest
from tallyfit.sources.tables import read_table
from tallyfit.streaming.runtime import (
    create_checkpointed_writer,
    deduplicate_stream,
    read_parquet_stream,
    start,
)


def make_listing_record(record_id, year, price):
    return record_id, 1, datetime(year, 3, 3, 9, 30), "," * 9 + str(price)


def make_packed_point(x, y):
    return 1, 1, None, [x, y]


def test_hot_key_duplicates_are_dropped_before_shuffle(spark, tmp_path):
    spark.range(0, 30_000, 1, 2).selectExpr("least(id, 9) AS key").write.parquet(
        f"{tmp_path}/in"
    )
    deduplicated_df = deduplicate_stream(
        read_parquet_stream(spark, f"{tmp_path}/in", "key bigint"), "key"
    )
    writer = (
        create_checkpointed_writer(deduplicated_df, str(tmp_path))
        .format("noop")
        .trigger(availableNow=True)
    )
    (query := start(spark, writer)).awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numRowsUpdated == 10
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10
