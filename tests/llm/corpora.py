"""Small test corpora. All text is synthetic, including anything that looks like a secret."""

import bisect
import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyfit.llm.spot_signatures import STOP_WORDS
from tallyfit.sources.tables import create_local_dataframe
from tests.comparing import get_physical_plan

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "node",
        "slice",
        "id",
        "index",
        "rank",
        "size",
        "label",
        "row",
        "weight",
        "tokens",
        "count",
    ),
    *("level_0", "description", "cut_of", "redacted", "found_fingerprints", "odd.name"),
)
SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sho", "vel", "dra", "ün", "é", "pol", "zi")


def generate_words(seed: int, count: int) -> list[str]:
    """Generate synthetic words interspersed with English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.2:
            return rng.choice(("the", "of", "a", "is"))
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    return [generate_word() for _ in range(count)]


def generate_text(seed: int, count: int = 60) -> str:
    """Generate a single line of text using :func:`generate_words`."""
    return " ".join(generate_words(seed, count))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (4, "one"),
    (5, generate_text(5)),
    (5, generate_text(5)),
    (6, generate_text(6)),
    (6, generate_text(60)),
    (None, generate_text(7)),
    (None, None),
    (8, "﻿🙂 日本語の文章。\x00 naïve word  <|endoftext|> it's  \n\n"),
    (9, generate_text(9, 40_000)),
    (-(2**63), "?!"),
    (2**62, generate_text(5)),
]


def create_corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with columns ``doc_id, text``."""
    return create_local_dataframe(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each of ``CONFLICTING_COLUMN_NAMES``, null where the ID is even."""
    value = when(col(df.columns[0]) % 2 != 0, "mine")
    return df.withColumns({name: value for name in CONFLICTING_COLUMN_NAMES})


def create_edge_case_corpus(spark: SparkSession) -> DataFrame:
    """Create a corpus from ``EDGE_CASE_ROWS`` with conflicting columns added."""
    return with_conflicting_columns(create_corpus(spark, EDGE_CASE_ROWS))


def assert_rows_preserved(
    result_df: DataFrame, input_df: DataFrame, changed: Sequence[str] = ()
) -> None:
    """Assert that all input rows, including duplicates, are preserved except in ``changed`` columns."""
    columns = [f"`{name}`" for name in input_df.columns if name not in changed]
    assert Counter(result_df.select(columns).collect()) == Counter(
        input_df.select(columns).collect()
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan contains no Python, pandas or Arrow UDFs."""
    plan = get_physical_plan(df)
    assert not any(name in plan for name in ("Python", "Pandas", "InArrow"))


def read_texts_by_id(data_dir: str) -> dict[int, str]:
    """Read the ``documents`` table as an ID-to-text mapping, replacing nulls with empty strings."""
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return {doc_id: text or "" for doc_id, text in zip(table["doc_id"], table["text"])}


def compute_spot_signatures(
    text: str, chain_length: int = 3, spot_distance: int = 1
) -> set:
    """Compute a text's spot signatures (each anchor with its word chain) in plain Python."""
    tokens = re.findall(r"[^\W_]+", text.lower())
    anchors = [i for i, word in enumerate(tokens) if word in STOP_WORDS]
    spots = list(anchors)
    min_gap = max(chain_length * spot_distance + 1, min(40, len(tokens) / 4))
    for prev_anchor, next_anchor in zip([-1, *anchors], [*anchors, len(tokens)]):
        if not anchors or next_anchor - prev_anchor - 1 >= min_gap:
            spots += range(prev_anchor + 1, next_anchor)
    content_positions = [i for i, word in enumerate(tokens) if word not in STOP_WORDS]

    def build_signature(spot: int) -> tuple[str, ...]:
        start = bisect.bisect_right(content_positions, spot)
        chain_positions = content_positions[
            start
            + spot_distance
            - 1 : start
            + spot_distance * chain_length : spot_distance
        ]
        return tokens[spot], *(tokens[position] for position in chain_positions)

    return set(map(build_signature, spots)) or {text}


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def cluster_by_pairwise_similarity(
    sets: dict[int, set], threshold_percent: int = 80
) -> dict[int, int]:
    """Cluster sets into connected components using brute-force pairwise Jaccard similarity."""

    def are_similar(left: set, right: set) -> bool:
        if not left or 100 * min(len(left), len(right)) < threshold_percent * max(
            len(left), len(right)
        ):
            return False
        intersection_size = len(left & right)
        return 100 * intersection_size >= threshold_percent * (
            len(left) + len(right) - intersection_size
        )

    edges = [
        (a, b) for a in sets for b in sets if a < b and are_similar(sets[a], sets[b])
    ]
    return find_connected_components(sets, edges)
