"""The command line: one subcommand per job. Options are checked before Spark is started."""

import argparse
import functools
import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfit.catalog import QUERIES
from tallyfit.functions.splits import DEFAULT_SEED, DEFAULT_TEST_FRACTION
from tallyfit.jobs import classification, fit_requests, prices, regression
from tallyfit.ml.linear_model import LinearModel
from tallyfit.ml.linear_regressor import PARAM_CHOICES, LinearRegressor
from tallyfit.operators.text import ID
from tallyfit.session import build_session
from tallyfit.sources.record_files import DEFAULT_MAX_FIELDS
from tallyfit.sources.storage import scratch_scope
from tallyfit.sources.tables import SCHEMAS, repartition_if_needed, write_table
from tallyfit.sources.versions import VersionedFolder
from tallyfit.streaming import comments as comment_streams
from tallyfit.streaming import points as point_streams
from tallyfit.streaming import prices as price_streams
from tallyfit.streaming import runtime
from tallyfit.streaming import scores as score_streams

# Each command-line option of a linear fit, with its Param and type.
FIT_OPTIONS = {
    "--features-col": ("inputCol", str),
    "--num-features": ("numFeatures", int),
    "--loss": ("loss", str),
    "--penalty": ("penalty", str),
    "--penalty-weight": ("penaltyWeight", float),
    "--ridge-alpha": ("ridgeAlpha", float),
    "--solver": ("solver", str),
    "--step-size": ("stepSize", float),
    "--max-iter": ("maxIter", int),
    "--tol": ("tol", float),
    "--batch-size": ("batchSize", int),
    "--max-batches": ("maxBatches", int),
    "--init": ("init", str),
    "--seed": ("seed", int),
}

# Each streaming job, the table whose schema its input has, and the option that it needs.
STREAMS = {
    "shard-prices": (price_streams.track_shard_prices, "listing_records", None),
    "hourly-prices": (price_streams.track_hourly_prices, "listing_records", None),
    "run-totals": (price_streams.track_run_totals, "moment_lines", None),
    "score-points": (point_streams.score_points, "packed_points", "model"),
    "daily-error": (point_streams.track_daily_error, "packed_points", "model"),
    "least-squares": (point_streams.track_least_squares, "packed_points", "width"),
    "online-descent": (point_streams.adapt_online, "packed_points", "model"),
    "flag-comments": (comment_streams.flag_comments, "comment_feed", "classifiers"),
    "document-frequencies": (
        comment_streams.track_document_frequencies,
        "comment_feed",
        "width",
    ),
    "daily-auc": (score_streams.track_daily_auc, "score_log", None),
}


def _csv_moments(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count, mean and variance of one field over a folder of CSV exports."""
    layout = {"multi_line": not args.single_line, "max_fields": args.max_fields}
    return prices.summarize_csv_files(
        spark, args.input, args.field, args.output, **layout
    )


def _merge_moments(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a folder of text files with one count, mean and variance per line."""
    line = r"substring_index(value, '\t', 3)" if args.with_shard else "value"
    lines = spark.read.text(args.input).selectExpr(
        "_metadata.file_path", f"{line} AS summary_line"
    )
    return prices.merge_summary_lines(lines, args.output)


def _add_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a folder of CSV exports into stored shard summaries, unless it was before."""
    return prices.load_csv_files(
        spark, args.input, args.field, args.load_id, args.output, args.max_fields
    )


def _fit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit a Parquet table of key, features and label, and predict every row."""
    rows = spark.read.parquet(args.input)
    return regression.fit_and_predict(rows, args.key, args.regressor, args.output)


def _fit_packed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit a Parquet table of vectors that end in their label; save the pipeline and score."""
    rows = spark.read.parquet(args.input)
    return regression.fit_save_and_score(rows, args.key, args.regressor, args.output)


def _fit_resumable(spark: SparkSession, args: Namespace) -> DataFrame:
    """Descend like fit, saving as it goes. Run again, it resumes with the saved settings."""
    rows = spark.read.parquet(args.input)
    states = f"{args.output}/states"
    if VersionedFolder(spark, states).latest():
        model = regression.resume_fit(rows, states)
    else:
        model = regression.start_resumable_fit(
            rows, args.regressor, states, args.save_every
        )
    model.write().overwrite().save(f"{args.output}/model")
    return model.weights_table(spark)


def _fit_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit a Parquet table of key, features and label once for each row of a request table."""
    rows = spark.read.parquet(args.input)
    requests = spark.read.parquet(args.requests)
    return fit_requests.process_fit_requests(
        rows, requests, args.regressor, args.output
    )


def _predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add a saved linear model's predictions to a Parquet table."""
    scored = LinearModel.load(args.model).transform(spark.read.parquet(args.input))
    return write_table(scored, f"{args.output}/predictions")


def _errors(spark: SparkSession, args: Namespace) -> DataFrame:
    """A saved linear model's mean squared and mean absolute error on a labelled Parquet table."""
    errors = LinearModel.load(args.model).errors(
        spark.read.parquet(args.input), args.by
    )
    return write_table(errors, f"{args.output}/errors")


def _split(spark: SparkSession, args: Namespace) -> DataFrame:
    """Shuffle a Parquet table into a training set and a test set of exact size."""
    rows = spark.read.parquet(args.input)
    return classification.write_train_test_split(
        rows, args.key, args.output, args.seed, args.test_share
    )


def _load_comments(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store a folder of comment CSV files as one table, with types inferred from all records."""
    return classification.load_typed_comments(
        spark, args.input, args.output, args.max_fields
    )


def _sweep_widths(spark: SparkSession, args: Namespace) -> DataFrame:
    """Held-out ROC area per label and TF-IDF width, from a folder of comment CSV files."""
    return classification.sweep_hash_widths(
        spark, args.input, args.widths, args.output, args.max_fields
    )


def _evaluate_embeddings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Held-out ROC area per label on learned word vectors, from a folder of comment CSV files."""
    return classification.evaluate_embeddings(
        spark, args.input, args.seed, args.output, args.max_fields
    )


def _compare_featurizers(spark: SparkSession, args: Namespace) -> DataFrame:
    """TF-IDF widths against word vectors, on a Parquet table of rated comments."""
    comments = repartition_if_needed(spark.read.parquet(args.input), args.input)
    return classification.compare_featurizers(
        comments, args.output, args.widths, args.seed
    )


def _train_and_score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save classifiers on a Parquet table of rated comments, then score new ones."""
    comments = repartition_if_needed(spark.read.parquet(args.input), args.input)
    feed = spark.read.parquet(args.feed)
    return classification.train_and_score(comments, feed, args.width, args.output)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    job, table, option = STREAMS[args.job]
    loaders = {
        "model": LinearModel.load,
        "classifiers": functools.partial(classification.load_label_models, spark),
        "width": int,
    }
    settings = [loaders[option](getattr(args, option))] if option else []
    writer = job(
        runtime.read_parquet_stream(spark, args.input, SCHEMAS[table]),
        args.output,
        *settings,
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    runtime.start(spark, writer.trigger(**trigger)).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a folder of Parquet tables."""
    return write_table(
        QUERIES[args.name](spark, args.input), f"{args.output}/{args.name}"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyfit", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the named queries.")

    def command(run: Callable) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.add_argument("--input", required=True, help="folder or table to read")
        added.add_argument("--output", required=True, help="folder to write")
        added.set_defaults(run=run)
        return added

    def fit_command(
        run: Callable, key: str, preset: Callable
    ) -> argparse.ArgumentParser:
        added = command(run)
        added.add_argument(
            "--key", default=key, help="integer column that identifies a row"
        )
        for flag, (name, kind) in FIT_OPTIONS.items():
            doc = getattr(LinearRegressor, name).doc
            added.add_argument(
                flag, dest=name, type=kind, choices=PARAM_CHOICES.get(name), help=doc
            )
        added.set_defaults(preset=preset)
        return added

    moments = command(_csv_moments)
    load = command(_add_load)
    for added in (moments, load):
        added.add_argument(
            "--field", type=int, default=prices.PRICE_FIELD, help="index, from 0"
        )
    moments.add_argument(
        "--single-line", action="store_true", help="no field has a line break"
    )
    load.add_argument(
        "--load-id", required=True, help="a name by which a retry is recognised"
    )
    merge = command(_merge_moments)
    merge.add_argument(
        "--with-shard", action="store_true", help="lines come from csv-moments"
    )

    fit_command(_fit, "row_id", LinearRegressor.mini_batch)
    fit_command(_fit_packed, "point_id", LinearRegressor)
    resumable = fit_command(_fit_resumable, "row_id", LinearRegressor.mini_batch)
    resumable.add_argument(
        "--save-every", type=int, default=100, help="steps between saves"
    )
    requests = fit_command(_fit_requests, "row_id", LinearRegressor.mini_batch)
    requests.add_argument("--requests", required=True, help="Parquet table of requests")
    predict = command(_predict)
    errors = command(_errors)
    for added in (predict, errors):
        added.add_argument("--model", required=True, help="folder of a saved model")
    errors.add_argument(
        "--by", nargs="+", default=[], help="columns to group the rows by"
    )

    split = command(_split)
    split.add_argument("--key", default=ID, help="column that identifies a row")
    split.add_argument("--test-share", type=float, default=DEFAULT_TEST_FRACTION)
    sweep = command(_sweep_widths)
    embeddings = command(_evaluate_embeddings)
    comparison = command(_compare_featurizers)
    training = command(_train_and_score)
    for added in (moments, load, command(_load_comments), sweep, embeddings):
        widest = "fields in the widest record; a wider one fails the job"
        added.add_argument(
            "--max-fields", type=int, default=DEFAULT_MAX_FIELDS, help=widest
        )
    for added in (sweep, comparison):
        added.add_argument(
            "--widths", type=int, nargs="+", default=classification.SWEEP_WIDTHS
        )
    for added in (split, embeddings, comparison):
        added.add_argument("--seed", type=int, default=DEFAULT_SEED)
    training.add_argument("--feed", required=True, help="Parquet table of new comments")
    training.add_argument("--width", type=int, default=max(classification.SWEEP_WIDTHS))

    stream = command(_stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument("--model", help="folder of a saved linear model")
    stream.add_argument("--classifiers", help="table of saved classifiers")
    stream.add_argument("--width", type=int, help="number of features or hash buckets")

    command(_query).add_argument("name", choices=QUERIES, metavar="NAME")
    return parser


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """The checked options. For a fit they include the ``regressor`` that they describe."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "preset" in args:
        given = {name: getattr(args, name) for name, _ in FIT_OPTIONS.values()}
        settings = {name: value for name, value in given.items() if value is not None}
        try:
            args.regressor = args.preset(
                orderCol=args.key, handleInvalid="skip", **settings
            )
        except ValueError as error:
            parser.error(str(error))
    if args.command == "stream":
        _, _, option = STREAMS[args.job]
        if option and getattr(args, option) is None:
            parser.error(f"the job {args.job} needs --{option}")
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, and show the first rows of what it wrote."""
    args = parse_arguments(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return
    with scratch_scope():
        if (result := args.run(build_session(), args)) is not None:
            result.show(truncate=40)
