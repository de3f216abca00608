"""Tests for input batching, prefetching and broadcast caching in Python workers."""

import threading
import uuid

import numpy as np

from tallyfit.operators import arrow_tasks
from tallyfit.operators.arrow_tasks import (
    split_ranges_by_size,
    once_per_worker,
    stream_results,
)


def test_ranges_respect_size_limit_except_for_oversized_items():
    ranges = split_ranges_by_size(np.array([0, 4, 6, 25, 0, 10, 1]), 10)
    assert [(part.start, part.stop) for part in ranges] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


def test_input_is_prefetched_only_while_output_is_blocked(monkeypatch):
    second_item_read = threading.Event()

    def generate_inputs():
        yield 1
        second_item_read.set()
        yield from (2, 3)

    results = stream_results(generate_inputs(), lambda item: [item, -item])
    assert next(results) == 1 and not second_item_read.is_set()
    monkeypatch.setattr(arrow_tasks, "STALL_SECONDS", 0.01)
    assert next(results) == -1 and second_item_read.wait(10)
    assert list(results) == [2, -2, 3, -3]


def test_once_per_worker_caches_value_built_from_broadcast(spark):
    get_value = once_per_worker(spark, "data", lambda data: (data, uuid.uuid4()))
    assert get_value() == get_value() and get_value()[0] == "data"
