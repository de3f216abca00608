"""Run pipeline stages with checkpointing so that a later run can resume an earlier one.

Each stage's output is stored as a version that records its input. A run reuses stages whose input
is unchanged and recomputes the rest. Existing data is never overwritten or deleted.
"""

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyfit.sources.versions import VersionedFolder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class StageResult:
    """A stage's output path, its row count, and whether it was reused from an earlier run."""

    name: str
    path: str
    rows: int
    is_reused: bool


def compute_files_digest(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a digest of each file's path, size and modification time, without reading its contents."""
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    digest_expr = "concat_ws(':', count(*), hex(bit_xor(xxhash64(path, length, modificationTime))))"
    return files.selectExpr(digest_expr).first()[0]


def run_stages(
    stages: Sequence[tuple[str, Stage]],
    docs: DataFrame,
    data_dir: str,
    output_dir: str,
    input_version: str,
) -> list[StageResult]:
    """Apply the named stages to ``docs`` in order and store each result under ``output_dir``.

    ``input_version`` identifies all inputs, for example via :func:`compute_files_digest`. Changes
    to a stage's code are not detected: rename the stage to rerun it and all downstream stages.
    """
    spark, results = docs.sparkSession, []
    for name, stage in stages:
        versions = VersionedFolder(spark, f"{output_dir}/{name}")
        is_reused = versions.note("origin", None) == input_version
        if not is_reused:
            versions.publish(
                functools.partial(_write_stage, stage(spark, docs, data_dir)),
                origin=input_version,
            )
        latest = versions.latest()
        results.append(StageResult(name, latest.path, latest.notes["rows"], is_reused))
        docs = spark.read.parquet(latest.path)
        input_version = latest.name
    return results


def _write_stage(rows: DataFrame, path: str) -> dict[str, int]:
    rows.write.parquet(path)
    return {"rows": rows.sparkSession.read.parquet(path).count()}
