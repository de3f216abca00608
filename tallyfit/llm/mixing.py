"""Sample a corpus to match target token shares along several dimensions at once.

Iterative proportional fitting, or raking (Deming and Stephan, 1940), gives each cell, such as one
combination of source, language and topic, a weight that is the product of one factor per dimension.
The factors are adjusted in turn until the sampled tokens meet every target. Everything uses the
DataFrame API, and the documents are only aggregated and then joined to their cell's probability.
"""

import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
)
from pyspark.sql.types import StringType

from tallyfit.llm.expressions import (
    array_literal,
    column,
    let,
    unique_column_name,
    sanitize_text,
)
from tallyfit.llm.joins import join_group_aggregates, hash_uniform
from tallyfit.sources.tables import materialize

# Keywords used to infer a topic for corpora without topic labels.
TOPIC_KEYWORDS = {
    "legal": (
        "copyright",
        "license",
        "licensed",
        "licence",
        "rights",
        "terms",
        "privacy",
        "court",
    ),
    "computing": (
        "http",
        "https",
        "www",
        "api",
        "password",
        "token",
        "server",
        "software",
    ),
    "commerce": (
        "price",
        "cart",
        "checkout",
        "shipping",
        "discount",
        "subscribe",
        "newsletter",
    ),
    "science": (
        "theorem",
        "experiment",
        "hypothesis",
        "molecule",
        "protein",
        "equation",
    ),
}
DEFAULT_TOPIC = "general"

# Up to this many cells are fitted in one task, with several iterations per job, then broadcast.
MAX_LOCAL_CELLS = 100_000
ITERATIONS_PER_LOCAL_JOB = 8
# A level with fewer tokens than its target is kept in full; uncapped, its weight would diverge.
MAX_WEIGHT = 1e12
# Warn when a value's expected token count deviates from its target by more than this fraction.
TARGET_MISS_TOLERANCE = 0.01

MixtureTarget = Mapping[str | None, float] | float


class MissedTargetWarning(UserWarning):
    """A target was missed due to too few tokens, conflicting targets or the iteration limit."""


def with_word_counts_and_topics(
    documents: DataFrame,
    keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace the ``n_tokens`` (word count) and ``topic`` columns.

    The topic with the most distinct keywords in the text is chosen, and ties go to the first one.
    Texts with no keywords, including null texts, get ``DEFAULT_TOPIC``.
    """
    all_keywords = array_literal(
        [word for terms in keywords.values() for word in terms], StringType()
    )

    def select_topic(matches: Column) -> Column:
        keyword_arrays = (
            array_literal(terms, StringType()) for terms in keywords.values()
        )
        scores = array(
            lit(0), *(size(array_intersect(matches, terms)) for terms in keyword_arrays)
        )
        best_index = array_position(scores, array_max(scores)).cast("int")
        return element_at(lit([DEFAULT_TOPIC, *keywords]), best_index)

    def compute_stats(words: Column) -> Column:
        topic = let(array_intersect(words, all_keywords), select_topic)
        return struct(size(words).cast("long").alias("n_tokens"), topic.alias("topic"))

    words = regexp_extract_all(
        lower(sanitize_text(text_col)), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    stats_col = unique_column_name(documents, "description")
    with_stats = documents.withColumn(
        stats_col, explode(array(let(words, compute_stats)))
    )
    return with_stats.withColumns(
        {n: col(stats_col)[n] for n in ("n_tokens", "topic")}
    ).drop(stats_col)


def mix_documents(
    documents: DataFrame,
    targets: Mapping[str, MixtureTarget],
    token_share: float = 0.5,
    seed: int = 0,
    tokens_col: str = "n_tokens",
    id_col: str = "doc_id",
    tolerance: float = 1e-4,
    max_sweeps: int = 64,
    max_copies: int = 1,
) -> DataFrame:
    """Sample ``token_share`` of all tokens, adding ``probability, sampled, rate, copies`` columns.

    ``targets`` maps each column either to per-value weights, where omitted values have weight 0, or
    to an exponent applied to the values' current token counts: 1 preserves their shares and 0 makes
    them uniform. Each row is sampled ``copies`` times, which averages ``rate`` and never exceeds
    ``max_copies``. Raking converges when no rate has a relative change above ``tolerance``. If a
    target is still unmet, for example because a value has too few tokens even at ``max_copies``, a
    :class:`MissedTargetWarning` reports the largest deviation.

    Null is treated as a regular value. Null or negative token counts are treated as 0, and the row
    still gets its cell's probability. Sampling is based on a hash of the id, so rows with equal or
    null ids share the same random draw. Other columns pass through, but existing columns named like
    the four new ones are overwritten. Empty input gives an empty result.
    """
    if not targets or max_copies < 1:
        raise ValueError("give at least one target, and allow at least one copy")
    if not 0 < token_share <= max_copies:
        raise ValueError("token_share must be above 0 and at most max_copies")
    join_keys = {
        unique_column_name(documents, f"level_{i}"): _null_safe_key(name)
        for i, name in enumerate(targets)
    }
    tokens = greatest(column(tokens_col).cast("double"), lit(0.0))
    keyed = documents.withColumns(join_keys)
    cells = materialize(
        keyed.groupBy(*join_keys).agg(F.sum(tokens).alias("tokens")), "cells"
    )
    is_local = cells.count() <= MAX_LOCAL_CELLS
    solver = _RakingSolver(dict(zip(join_keys, targets.values())), max_copies, is_local)
    cells = solver.fit(cells, token_share, tolerance, max_sweeps)
    if miss := solver.worst_miss(cells):
        label = f"{list(targets)[miss.dimension]} {miss.level.removeprefix('=')}"
        warnings.warn(
            f"{label} gets {miss.reached:.1%} of its target",
            MissedTargetWarning,
            stacklevel=2,
        )

    rate_col = unique_column_name(keyed, "cell_rate")
    cell_rates = cells.select(*join_keys, solver.rate.alias(rate_col))
    rate = col(rate_col)
    copies = ceil(rate - hash_uniform(column(id_col), seed)).cast("int")
    return (
        keyed.join(broadcast(cell_rates) if is_local else cell_rates, list(join_keys))
        .withColumns({"probability": least(rate, lit(1.0)), "sampled": copies > 0})
        .withColumns({"rate": rate, "copies": copies})
        .drop(rate_col, *join_keys)
    )


def expand_sampled_rows(mixed: DataFrame) -> DataFrame:
    """Build the sample by repeating each row from :func:`mix_documents` ``copies`` times."""
    repeat_col = unique_column_name(mixed, "turn")
    repeated = mixed.withColumn(repeat_col, explode(array_repeat(lit(0), "copies")))
    return repeated.drop(repeat_col, "sampled", "copies")


def build_mixture_report(
    mixed: DataFrame, dimension: str, tokens_col: str = "n_tokens"
) -> DataFrame:
    """Sum the ``available``, ``expected`` and ``drawn`` tokens for each value of ``dimension``."""
    tokens = greatest(column(tokens_col), lit(0))
    return mixed.groupBy(column(dimension)).agg(
        F.sum(tokens).alias("available"),
        F.sum(tokens * col("rate")).alias("expected"),
        F.sum(tokens * col("copies")).alias("drawn"),
    )


def _null_safe_key(name: str) -> Column:
    """Encode a column as a join key that is never null."""
    return coalesce(concat(lit("="), column(name).cast("string")), lit("null"))


class _RakingSolver:
    """Fits a ``weight`` column to a cell table with ``tokens`` and a key column per dimension."""

    def __init__(
        self, targets: Mapping[str, MixtureTarget], max_copies: int, is_local: bool
    ):
        self._targets, self.is_local = targets, is_local
        self.rate = least("weight", lit(float(max_copies)))

    def fit(
        self, cells: DataFrame, token_share: float, tolerance: float, max_sweeps: int
    ) -> DataFrame:
        cells = self._with_goals(cells, token_share).withColumn(
            "weight", lit(float(token_share))
        )
        sweeps_per_job = ITERATIONS_PER_LOCAL_JOB if self.is_local else 1
        for completed_sweeps in range(0, max_sweeps, sweeps_per_job):
            cells = cells.coalesce(1) if self.is_local else cells
            for _ in range(min(sweeps_per_job, max_sweeps - completed_sweeps)):
                cells = self._sweep(cells.withColumn("before", self.rate))
            cells = materialize(cells, "cells")
            rate_change = F.abs(self.rate - col("before"))
            if cells.filter(rate_change > tolerance * col("before")).isEmpty():
                break
        return cells

    def worst_miss(self, cells: DataFrame) -> Row | None:
        """Return the ``dimension`` and ``level`` furthest from target, and the ratio ``reached``.

        Return None if every level is within ``TARGET_MISS_TOLERANCE``.
        """
        goals = [
            expr(f"struct({name} AS level, goal_{name} AS goal)")
            for name in self._targets
        ]
        expected = (col("tokens") * self.rate).alias("expected")
        exploded = cells.select(
            expected, posexplode(array(*goals)).alias("dimension", "own")
        )
        reached = try_divide(F.sum("expected"), F.max("own.goal")).alias("reached")
        marginals = exploded.groupBy("dimension", "own.level").agg(reached)
        deviation = F.abs(col("reached") - 1)
        return (
            marginals.filter(deviation > TARGET_MISS_TOLERANCE)
            .orderBy(-deviation, "dimension", "level")
            .first()
        )

    def _sweep(self, cells: DataFrame) -> DataFrame:
        for level_col in self._targets:
            factor = f"coalesce(try_divide(goal_{level_col}, margin), sign(goal_{level_col}))"
            cells = self._with_margin(cells, level_col, col("tokens") * self.rate)
            cells = cells.withColumn(
                "weight", expr(f"least(weight * {factor}, {MAX_WEIGHT}D)")
            )
        return cells

    def _with_goals(self, cells: DataFrame, token_share: float) -> DataFrame:
        """Add a column per dimension with the target token count for the cell's level."""
        cells = cells.coalesce(1) if self.is_local else cells
        for level_col, target in self._targets.items():
            weight = self._wish(level_col, target)
            cell_weight = weight * try_divide("tokens", "margin")
            cells = self._with_margin(cells, level_col, col("tokens"))
            cells = cells.withColumns(
                {f"goal_{level_col}": weight, f"part_{level_col}": cell_weight}
            )
        cell_weight_cols = [f"part_{level_col}" for level_col in self._targets]
        total_tokens, *weight_sums = cells.agg(
            F.sum("tokens"), *map(F.sum, cell_weight_cols)
        ).first()
        goals = {
            f"goal_{level_col}": col(f"goal_{level_col}")
            * (token_share * total_tokens / weight_sum if weight_sum else 0.0)
            for level_col, weight_sum in zip(self._targets, weight_sums)
        }
        return cells.withColumns(goals).drop(*cell_weight_cols)

    @staticmethod
    def _wish(level_col: str, target: MixtureTarget) -> Column:
        if not isinstance(target, Mapping):
            return when(col("margin") > 0, F.pow("margin", float(target))).otherwise(
                0.0
            )
        if not all(weight >= 0 for weight in target.values()):
            raise ValueError("target weights must not be negative")
        keys = ["null" if value is None else f"={value}" for value in target]
        weights = array_literal(map(str, target.values()), StringType()).cast(
            "array<double>"
        )
        lookup = map_from_arrays(array_literal(keys, StringType()), weights)
        return coalesce(try_element_at(lookup, level_col), lit(0.0))

    def _with_margin(
        self, cells: DataFrame, level_col: str, tokens: Column
    ) -> DataFrame:
        if self.is_local:
            return cells.withColumn(
                "margin", F.sum(tokens).over(Window.partitionBy(level_col))
            )
        marginals = cells.groupBy(level_col).agg(F.sum(tokens).alias("margin"))
        return join_group_aggregates(cells.drop("margin"), marginals, [level_col])
