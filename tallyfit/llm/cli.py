"""One command for each corpus operator. Each reads a Parquet table and writes a new one."""

import argparse
import json
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyfit.llm.bpe import ByteBpe
from tallyfit.llm.minhash import CirculantMinHash, drop_near_duplicates
from tallyfit.llm.mixing import (
    expand_sampled_rows,
    mix_documents,
    with_word_counts_and_topics,
)
from tallyfit.llm.neighbours import NeighbourIndex
from tallyfit.llm.repeats import MIN_LINE_BREAKS_BY_UNIT, RepeatRule, remove_repeats
from tallyfit.llm.secret_scan import redact_secrets
from tallyfit.llm.sharding import assign_shards, write_shards
from tallyfit.llm.spot_signatures import find_similar_fingerprint_groups
from tallyfit.llm.token_counts import with_token_counts
from tallyfit.llm.toxicity import ToxicityTrainer
from tallyfit.session import build_session
from tallyfit.sources.storage import scratch_scope, write_text


def _redact_secrets(rows: DataFrame, args: Namespace) -> None:
    """Replace passwords, keys and other random tokens by a placeholder."""
    redact_secrets(rows, args.placeholder).write.parquet(args.output)


def _shard(rows: DataFrame, args: Namespace) -> None:
    """Shuffle the rows reproducibly into a folder for each shard."""
    write_shards(assign_shards(rows, args.shards, args.seed), args.output)


def _group_fingerprints(rows: DataFrame, args: Namespace) -> None:
    """Group the documents whose prose is alike, whatever frames it."""
    find_similar_fingerprint_groups(rows, args.threshold).write.parquet(args.output)


def _score_toxicity(rows: DataFrame, args: Namespace) -> None:
    """Learn from the labelled documents and score all. The model is saved as _model.json."""
    model = ToxicityTrainer().fit(rows, rows.sparkSession.read.parquet(args.labels))
    model.transform(rows).write.parquet(args.output)
    write_text(rows.sparkSession, f"{args.output}/_model.json", model.to_json())


def _remove_repeats(rows: DataFrame, args: Namespace) -> None:
    """Cut out the lines or paragraphs, and the long passages, that came earlier in the corpus."""
    remove_repeats(rows, RepeatRule(args.unit), args.rank_col).write.parquet(
        args.output
    )


def _mix(rows: DataFrame, args: Namespace) -> None:
    """Sample documents to target shares of their n_tokens."""
    described = with_word_counts_and_topics(rows) if args.describe else rows
    mixed = mix_documents(
        described, args.targets, args.token_share, args.seed, max_copies=args.max_copies
    )
    expand_sampled_rows(mixed).write.parquet(args.output)


def _count_tokens(rows: DataFrame, args: Namespace) -> None:
    """Add the number of tokens of each text."""
    with_token_counts(rows, args.tokenizer).write.parquet(args.output)


def _neighbours(rows: DataFrame, args: Namespace) -> None:
    """Find the nearest embeddings of each row of a table of queries."""
    queries = rows.sparkSession.read.parquet(args.queries)
    NeighbourIndex.build(rows).search(queries, args.k).write.parquet(args.output)


def _drop_near_duplicates(rows: DataFrame, args: Namespace) -> None:
    """Keep one document of each group of near copies."""
    method = CirculantMinHash(args.shingle_words, args.threshold)
    drop_near_duplicates(rows, method).write.parquet(args.output)


def _encode(rows: DataFrame, args: Namespace) -> None:
    """Turn each text into the ids of a byte-level BPE vocabulary."""
    ByteBpe(rows.sparkSession, args.ranks).encode(rows).write.parquet(args.output)


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """The options, with the function that carries them out as ``run``."""
    parser = argparse.ArgumentParser(prog="tallyfit.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable) -> Callable:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.add_argument("--input", required=True, help="table to read")
        added.add_argument(
            "--output", required=True, help="table to write; it must not exist"
        )
        added.set_defaults(run=run)
        return added.add_argument

    command(_redact_secrets)("--placeholder", default="<SECRET>")
    command(_score_toxicity)(
        "--labels", required=True, help="table of doc_id and toxic"
    )
    command(_count_tokens)("--tokenizer", required=True, help="a .json or .model file")
    command(_encode)("--ranks", required=True, help="a .tiktoken file")

    shard, mix = command(_shard), command(_mix)
    shard("--shards", type=int, required=True)
    example = '{"source": 0.5, "lang": {"en": 3, "de": 1}}'
    mix(
        "--targets",
        type=json.loads,
        required=True,
        help=f"exponents or weights, as in {example}",
    )
    mix("--token-share", type=float, default=0.5)
    mix(
        "--max-copies",
        type=int,
        default=1,
        help="how often a scarce document may be repeated",
    )
    mix(
        "--describe",
        action="store_true",
        help="first derive n_tokens and topic from the texts",
    )
    for option in (shard, mix):
        option("--seed", type=int, default=0)

    repeats = command(_remove_repeats)
    search = command(_neighbours)
    repeats("--unit", choices=MIN_LINE_BREAKS_BY_UNIT, default=RepeatRule.unit)
    repeats(
        "--rank-col", help="numeric column by which the lowest keeps a repeated text"
    )
    search("--queries", required=True, help="table of vec_id and embedding")
    search("--k", type=int, default=10)

    fingerprints = command(_group_fingerprints)
    minhash = command(_drop_near_duplicates)
    minhash("--shingle-words", type=int, default=CirculantMinHash.shingle_words)
    for option in (fingerprints, minhash):
        option("--threshold", type=float, default=CirculantMinHash.threshold)
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, and remove its intermediate tables afterwards."""
    args = parse_arguments(argv)
    with scratch_scope():
        args.run(build_session().read.parquet(args.input), args)
