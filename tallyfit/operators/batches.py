"""Cyclic mini-batches: contiguous row ranges in key order, processed round-robin, one per step."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyfit.operators.ordering import Ranking
from tallyfit.sources.tables import materialize


@dataclass(frozen=True)
class BatchConfig:
    """Mini-batch sizing: ``size`` rows per batch, increased as needed to respect ``max_batches``.

    A fixed size suits a table that fits on one machine. With ``max_batches``, the batch size scales
    with the table, so a fixed number of steps still covers every row.
    """

    size: int = 30
    max_batches: int | None = None

    def rows_per_batch(self, num_rows: int) -> int:
        """Return the batch size. The last batch may be smaller."""
        return (
            max(self.size, -(-num_rows // self.max_batches))
            if self.max_batches
            else self.size
        )

    def batch_count(self, num_rows: int) -> int:
        """Return the number of batches per epoch."""
        return -(-num_rows // self.rows_per_batch(num_rows))

    def rows_visited(self, num_rows: int, steps: int) -> int:
        """Return the number of distinct rows processed in the first ``steps`` steps."""
        return min(num_rows, steps * self.rows_per_batch(num_rows))

    def ranks(self, batch_no: int, num_rows: int) -> tuple[int, int]:
        """Return a batch's row ranks as a half-open range ``[start, stop)``."""
        batch_size = self.rows_per_batch(num_rows)
        return batch_no * batch_size, min(num_rows, (batch_no + 1) * batch_size)


def assign_batches(
    df: DataFrame, key_col: str, batch_config: BatchConfig, steps: int
) -> DataFrame:
    """Return ``row_no``, ``batch_no``, ``batch_rows`` and ``visits`` for each key.

    ``key_col`` must be unique. ``visits`` is how many times the row is used in ``steps`` steps.
    """
    ranking = Ranking(materialize(df.select(key_col), "batch-keys"), [key_col])
    batch_size = batch_config.rows_per_batch(ranking.count)
    full_epochs, remaining_steps = divmod(
        steps, max(1, batch_config.batch_count(ranking.count))
    )
    return (
        ranking.numbered("row_no")
        .selectExpr("*", f"row_no DIV {batch_size} AS batch_no")
        .selectExpr(
            "*",
            f"int(least({batch_size}, {ranking.count} - batch_no * {batch_size})) AS batch_rows",
            f"{full_epochs} + int(batch_no < {remaining_steps}) AS visits",
        )
    )
