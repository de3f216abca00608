"""Readers for a corpus and its tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyfit.session import get_task_slots
from tallyfit.sources.tables import repartition_if_needed, get_table_path

MAX_TOKENIZER_BYTES = 64 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning only if it consists of a few small files."""
    path = get_table_path(data_dir, "documents")
    documents_df = spark.read.parquet(path)
    has_enough_files = len(documents_df.inputFiles()) >= get_task_slots(spark)
    return (
        documents_df if has_enough_files else repartition_if_needed(documents_df, path)
    )


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def read_tokenizer_file(path: str | Path) -> bytes:
    """Read a vocabulary file small enough to broadcast, so executors need no local copy."""
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    return Path(path).read_bytes()
