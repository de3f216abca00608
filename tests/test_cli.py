"""End-to-end tests for the CLI commands."""

import pytest

from tallyfit.cli import main, parse_arguments
from tallyfit.ml.linear_model import LinearModel
from tallyfit.sources.comment_files import write_comment_folder
from tallyfit.sources.tables import read_table
from tallyfit.streaming.comments import read_stored_flags
from tests.comparing import assert_rows_equal


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command with a temporary ``--output`` and return a reader for its output tables."""

    def run_command(command: str):
        output_dir = f"{tmp_path}/{command.split()[0]}"
        main([*command.split(), "--output", output_dir])
        return lambda table: spark.read.parquet(f"{output_dir}/{table}")

    return run_command


def test_csv_moments_and_merge_moments_commands(run, tmp_path):
    (tmp_path / "export.csv").write_text("name,size\na,1\nb,3\n")
    (tmp_path / "lines.txt").write_text("1\t1\t0\n1\t3\t0\nnot a summary\n")
    read_moments = run(
        f"csv-moments --input {tmp_path}/export.csv --field 1 --single-line"
    )
    read_merged = run(f"merge-moments --input {tmp_path}/lines.txt")
    assert_rows_equal(read_moments("moments"), [(2, 2.0, 1.0)])
    assert_rows_equal(read_merged("merged"), [(2, 2.0, 1.0, 1)])


def test_shard_summaries_merge_in_batch_or_incrementally(run, tmp_path):
    (csv_path := tmp_path / "export.csv").write_text("1\n3\n")
    run(f"csv-moments --input {csv_path} --field 0")
    read_merged = run(
        f"merge-moments --input {tmp_path}/csv-moments/shard_summaries --with-shard"
    )
    assert_rows_equal(read_merged("merged"), [(2, 2.0, 1.0, 0)])
    for load_id in ("monday", "tuesday", "monday"):
        read_loaded = run(f"add-load --input {csv_path} --field 0 --load-id {load_id}")
    all_versions_df = read_loaded("summaries/*/content/*/*.parquet")
    assert_rows_equal(all_versions_df.drop("shard_id"), [(1, 2, 2, 1), (2, 4, 2, 1)])


def test_resumable_fit_keeps_original_params(run, odd_dir, tmp_path):
    command = f"fit-resumable --input {odd_dir}/design_rows.parquet --num-features 55 --save-every 2"
    run(f"{command} --max-iter 3")
    run(f"{command} --max-iter 9")
    assert (
        LinearModel.load(f"{tmp_path}/fit-resumable/model").getOrDefault("stepsDone")
        == 3
    )


def test_split_writes_train_and_test_sets_with_all_columns(run, odd_dir):
    read_output = run(
        f"split --input {odd_dir}/forum_comments.parquet --test-share 0.1"
    )
    train_df = read_output("sets/split=train")
    test_df = read_output("sets/split=test")
    assert (train_df.count(), test_df.count(), len(test_df.columns)) == (144, 16, 8)


def test_saved_model_reproduces_fit_predictions(run, odd_dir, tmp_path):
    input_arg = f"--input {odd_dir}/design_rows.parquet"
    read_fit = run(
        f"fit {input_arg} --num-features 55 --loss MAE --penalty l1 --max-iter 3"
    )
    read_predict = run(f"predict {input_arg} --model {tmp_path}/fit/model")
    predictions_df = read_predict("predictions").select("row_id", "prediction")
    assert read_fit("history").count() == 3
    assert_rows_equal(predictions_df, read_fit("predictions").collect())


def test_fit_packed_and_fit_requests_commands(run, odd_dir):
    read_packed = run(
        f"fit-packed --input {odd_dir}/packed_points.parquet --solver exact"
    )
    read_requests = run(
        f"fit-requests --input {odd_dir}/design_rows.parquet --num-features 55"
        f" --requests {odd_dir}/fit_requests.parquet"
    )
    assert read_packed("predictions").filter("prediction IS NOT NULL").count() > 150
    assert read_requests("failures").count() == 4


def test_sweep_widths_command_on_comment_files(spark, run, odd_dir, tmp_path):
    write_comment_folder(
        read_table(spark, odd_dir, "comment_files"), f"{tmp_path}/files"
    )
    read_sweep = run(f"sweep-widths --input {tmp_path}/files --widths 64")
    assert_rows_equal(read_sweep("metrics").groupBy("num_features").count(), [(64, 6)])
    assert read_sweep("comments").filter("outcome = 'quarantined'").count() == 25


def test_streaming_flags_match_batch_predictions(spark, run, odd_dir, tmp_path):
    read_table(spark, odd_dir, "comment_feed").write.parquet(
        feed_dir := f"{tmp_path}/feed"
    )
    read_output = run(
        f"train-and-score --input {odd_dir}/forum_comments.parquet --feed {feed_dir}"
    )
    run(
        f"stream flag-comments --input {feed_dir} --classifiers {tmp_path}/train-and-score/classifiers"
    )
    expected = (
        read_output("scores").filter("origin = 'feed' AND prediction = 1").collect()
    )
    assert expected
    assert_rows_equal(
        read_stored_flags(spark, f"{tmp_path}/stream"), [row[1:5] for row in expected]
    )


def test_named_query_is_listed_and_runs(run, odd_dir, capsys):
    main(["list"])
    assert "typed_price_moments" in capsys.readouterr().out
    assert (
        run(f"query typed_price_moments --input {odd_dir}")("typed_price_moments")
        .first()
        .n
        == 4
    )


@pytest.mark.parametrize(
    "line", ["fit --loss mse", "fit --step-size 0", "stream score-points"]
)
def test_invalid_options_fail_during_argument_parsing(line):
    with pytest.raises(SystemExit):
        parse_arguments([*line.split(), "--input", "nowhere", "--output", "nowhere"])
