"""Paginate a table of models or settings so its rows can be used as query plan literals."""

import itertools
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row

from tallyfit.sources.storage import create_scratch_folder

PAGE_ROWS = 32


def pages(table: DataFrame) -> Iterator[list[Row]]:
    """Yield the rows in pages of at most ``PAGE_ROWS``. An empty table yields one empty page."""
    head = table.take(PAGE_ROWS + 1)
    if len(head) <= PAGE_ROWS:
        yield head
        return
    rows = table.toLocalIterator()
    while page := list(itertools.islice(rows, PAGE_ROWS)):
        yield page


def apply_by_page(
    table: DataFrame, page_fn: Callable[[list[Row]], DataFrame]
) -> DataFrame:
    """Return the union of ``page_fn(page)`` over all pages of the table.

    The common single-page case stays lazy. With multiple pages, each result is written to scratch
    storage, so no query plan ever contains more than one page.
    """
    results = map(page_fn, pages(table))
    first_df = next(results)
    second_df = next(results, None)
    if second_df is None:
        return first_df
    path = create_scratch_folder(table.sparkSession, "pages").path
    for result_df in itertools.chain([first_df, second_df], results):
        result_df.write.parquet(path, mode="append")
    return table.sparkSession.read.schema(first_df.schema).parquet(path)
