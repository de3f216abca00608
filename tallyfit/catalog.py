"""Registry of named queries for lookup at runtime."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyfit.plans import (
    classifiers,
    comments,
    design,
    points,
    prices,
    scores,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (prices, design, points, comments, classifiers, scores, streams)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
