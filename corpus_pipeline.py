"""Convert raw documents to token ids: filter, deduplicate, redact, mix and encode.

    python corpus_pipeline.py DATA_DIR OUTPUT [--stages FOLDER]

``DATA_DIR`` contains the Parquet tables ``documents`` and ``labels``. Each stage takes
``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns, regardless of name, and leave nulls unchanged. No stage truncates
long texts, and every stage returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tallyfit.llm.corpus import read_documents
from tallyfit.llm.expressions import column
from tallyfit.llm.minhash import drop_near_duplicates
from tallyfit.llm.mixing import mix_documents, with_word_counts_and_topics
from tallyfit.llm.queries import (
    MIXTURE_TARGETS,
    encode_and_verify,
    train_toxicity_model,
)
from tallyfit.llm.secret_scan import redact_secrets
from tallyfit.llm.stages import StageResult, compute_files_digest, run_stages
from tallyfit.session import build_session
from tallyfit.sources.storage import exists, scratch_scope
from tallyfit.sources.tables import materialize, get_table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (0.8 similarity on five-word shingles).

    Texts without words and rows with a null id are all kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` for modified texts.

    All rows are kept, including duplicates, and null texts remain null.
    """
    return redact_secrets(
        docs, length_col="n_chars" if "n_chars" in docs.columns else None
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to half the word count, flattening the source, language and topic distributions.

    A null source or language forms its own group. A text without words is sampled like others with
    the same source and language. Duplicate rows are either all kept or all dropped.
    """
    row = struct(*map(column, docs.columns)).alias("row")
    annotated_df = with_word_counts_and_topics(
        docs.select("doc_id", "text", "source", "lang", row)
    )
    return (
        mix_documents(annotated_df, MIXTURE_TARGETS).filter("sampled").select("row.*")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text.

    Duplicate rows are kept. A null or empty text produces no tokens.
    """
    return encode_and_verify(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", redact),
    ("mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, checkpoint_dir: str
) -> list[StageResult]:
    """Like :func:`run`, but checkpoint each stage in ``checkpoint_dir`` and skip completed ones."""
    input_digest = compute_files_digest(
        spark, [get_table_path(sf_dir, name) for name in ("documents", "labels")]
    )
    return run_stages(
        STAGES, read_documents(spark, sf_dir), sf_dir, checkpoint_dir, input_digest
    )


def main() -> None:
    """Run the pipeline and write its result as a new Parquet table."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder with the tables documents and labels")
    parser.add_argument("output", help="table to write, which must not exist yet")
    parser.add_argument(
        "--stages", help="folder that keeps each stage, for a rerun to carry on"
    )
    args = parser.parse_args()
    spark = build_session()
    if exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    with scratch_scope():
        if args.stages:
            results = run_with_checkpoints(spark, args.data_dir, args.stages)
            for result in results:
                print(
                    f"{result.name}: {result.rows} rows{' (reused)' if result.is_reused else ''}"
                )
            encoded_df = spark.read.parquet(results[-1].path)
        else:
            encoded_df = run(spark, args.data_dir)
        encoded_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
