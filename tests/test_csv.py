"""Tests for parsing CSV fields, records and files, using Python's csv module as the reference."""

import csv
import io
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, transform

from tallyfit.functions.csv import (
    split_csv_fields,
    csv_field,
    split_csv_records,
    has_csv_field,
    unescape,
)
from tallyfit.functions.numbers import parse_decimal
from tallyfit.jobs.classification import load_typed_comments
from tallyfit.plans.classifiers import tfidf_width_sweep_job, word_embedding_auc_job
from tallyfit.plans.comments import COMMENT_LABELS, comment_folder_typed_load_job
from tallyfit.plans.prices import price_moments_job
from tallyfit.sources.comment_files import (
    read_comment_folder,
    read_comment_table,
    store_comments,
    write_comment_folder,
)
from tallyfit.sources.record_files import read_field
from tallyfit.sources.tables import create_local_dataframe, read_table
from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.odd_tables import write_tables

fast_settings = settings(max_examples=8, deadline=None, database=None, derandomize=True)
cell_strategy = st.text('ab1 ,"\n\r\\é#', max_size=6)
table_strategy = st.lists(
    st.lists(cell_strategy, min_size=2, max_size=5), min_size=40, max_size=60
)


def to_csv_text(rows, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)
    return buffer.getvalue()


@fast_settings
@given(table_strategy, st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
def test_csv_records_round_trip(spark, rows, quoting):
    record_col = col("record")
    parsed_df = (
        create_local_dataframe(spark, "text string", [(to_csv_text(rows, quoting),)])
        .select(explode(split_csv_records(col("text"))).alias("record"))
        .select(
            transform(split_csv_fields(record_col), unescape),
            csv_field(record_col, 0),
            csv_field(record_col, 3),
            has_csv_field(record_col, 3),
        )
    )
    assert_rows_equal(
        parsed_df, [(row, row[0], "".join(row[3:4]), len(row) > 3) for row in rows]
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_files_round_trip_with_embedded_line_breaks(spark, tmp_path, quoting):
    rng = random.Random(quoting)
    tokens = [
        "a",
        "b c",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r",
        "\r\n",
        "\\",
        "#",
        "\0",
        "é",
        "x" * 120,
    ]
    expected = []
    for file_no in range(40):
        texts = ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(50)]
        rows = [(f"{file_no}-{i}", text, i % 2) for i, text in enumerate(texts)]
        lines = [
            to_csv_text([row], quoting)[:-2] + rng.choice(["\n", "\r\n"])
            for row in rows
        ]
        for folder, header in (("bare", ""), ("headed", "id,comment_text,spam\r\n")):
            (tmp_path / folder).mkdir(exist_ok=True)
            (tmp_path / folder / f"{file_no}.csv").write_text(
                header + "".join(lines), newline=""
            )
        expected += rows
    fields_df = read_field(spark, f"{tmp_path}/bare", 1).select("field")
    assert_rows_equal(fields_df, [(text or None,) for _, text, _ in expected])
    comments_df = read_comment_folder(spark, f"{tmp_path}/headed")
    assert_rows_equal(comments_df, [(*row, None, None) for row in expected])


@fast_settings
@given(st.lists(st.text("0129.+-eE \t\nxd", max_size=6), min_size=200, max_size=300))
def test_parse_decimal_matches_python(spark, texts):
    parsed_df = create_local_dataframe(spark, "text string", zip(texts)).select(
        "text", parse_decimal("text")
    )
    assert_rows_equal(
        parsed_df, [(text, brute_force.number(text)) for text in texts], tolerance=0
    )


def test_large_quoted_field_does_not_overflow_stack(spark):
    title = 'a "quoted", word\n' * 50_000
    records_df = create_local_dataframe(
        spark, "record string", [(to_csv_text([(1, title, 5)]).rstrip(),)]
    )
    fields_df = records_df.select(
        *(csv_field(col("record"), index) for index in (1, 2))
    )
    assert_rows_equal(fields_df, [(title, "5")])


def test_folder_and_table_readers_return_same_comments(spark, data_dir, tmp_path):
    files_df = read_table(spark, data_dir, "comment_files")
    write_comment_folder(files_df, f"{tmp_path}/files")
    table_df = read_comment_table(files_df, COMMENT_LABELS).drop(
        "file_id", "raw_record"
    )
    folder_df = read_comment_folder(spark, f"{tmp_path}/files").drop("raw_record")
    assert_rows_equal(
        folder_df.filter("defect IS NULL"), table_df.filter("defect IS NULL").collect()
    )
    assert_rows_equal(folder_df.select("defect"), table_df.select("defect").collect())


def test_invalid_records_are_quarantined_with_file_id(spark, tmp_path):
    csv_text = "spam,comment_text,id\n1,fine,a\n0,no id,\n1,short\n"
    files_df = create_local_dataframe(
        spark, "file_id bigint, csv_text string", [(7, csv_text)]
    )
    stored_df = store_comments(
        read_comment_table(files_df, ["spam", "absent"]), str(tmp_path)
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/outcome=quarantined")
    assert_rows_equal(stored_df, [(7, "a", "fine", 1, None)])
    assert_rows_equal(
        quarantine_df.select("file_id", "defect", "raw_record"),
        [(7, "empty_id", "0,no id,"), (7, "wrong_field_count", "1,short")],
    )


def test_header_missing_text_column_raises(spark, tmp_path):
    (tmp_path / "upload.csv").write_text("id,body\n1,hello\n")
    with pytest.raises(ValueError, match="header lacks"):
        read_comment_folder(spark, str(tmp_path))
    files_df = create_local_dataframe(
        spark, "file_id bigint, csv_text string", [(7, "id,body\n")]
    )
    with pytest.raises(Exception, match="header lacks .* in file 7"):
        read_comment_table(files_df, []).collect()


def test_inconsistent_column_order_across_files_raises(spark, tmp_path):
    (tmp_path / "one.csv").write_text("id,comment_text,spam,crude\n1,hello,1,0\n")
    (tmp_path / "two.csv").write_text("id,comment_text,crude,spam\n2,hello,1,0\n")
    with pytest.raises(Exception, match="header differs"):
        read_comment_folder(spark, str(tmp_path)).collect()


def test_very_wide_records_are_processed_or_quarantined(spark, tmp_path):
    wide_record = ",".join(["7"] * 21_000)
    records = [(1, 1, None, wide_record), (2, 1, None, "," * 9 + "9")]
    files = [(1, f"id,comment_text,spam\n{wide_record}\na,fine,0\n")]
    data_dir = write_tables(
        tmp_path, {"listing_records": records, "comment_files": files}
    )
    assert_rows_equal(price_moments_job(spark, data_dir), [(2, 8.0, 1.0)])
    for job in (tfidf_width_sweep_job, word_embedding_auc_job):
        assert {row.label_name for row in job(spark, data_dir).collect()} == {"spam"}
    assert comment_folder_typed_load_job(spark, data_dir).count() == 2
    files_df = read_table(spark, data_dir, "comment_files")
    max_fields = write_comment_folder(files_df, f"{tmp_path}/csv")
    validated_df = read_comment_folder(spark, f"{tmp_path}/csv", max_fields)
    assert {row.id: row.defect for row in validated_df.collect()} == {
        "7": "wrong_field_count",
        "a": None,
    }


def read_typed_cells(data_dir):
    """Parse all files with Python's CSV reader and yield cells cast to their inferred column types."""
    records = []
    for file in brute_force.read_table_rows(data_dir, "comment_files"):
        header, *rows = brute_force.parse_csv_rows(file["csv_text"]) or [None]
        records += [dict(zip(header, row)) for row in rows if len(row) == len(header)]
    for column in records[0].keys() - {"id"}:
        non_empty = [
            record[column]
            for record in records
            if record[column] and column != "comment_text"
        ]
        dtype = "string"
        if non_empty and all(
            c == c.strip() and brute_force.number(c) is not None for c in non_empty
        ):
            all_integers = all(re.fullmatch("[+-]?[0-9]{1,18}", c) for c in non_empty)
            dtype = "bigint" if all_integers else "double"
        for record in records:
            cell = record[column]
            int_value = int(cell) if cell and dtype == "bigint" else None
            float_value = float(cell) if cell and dtype == "double" else None
            yield record["id"], column, dtype, int_value, float_value, (
                cell if dtype == "string" else None
            )


def test_folder_load_infers_column_types(spark, data_dir):
    assert_rows_equal(
        comment_folder_typed_load_job(spark, data_dir), read_typed_cells(data_dir)
    )


@pytest.mark.parametrize(
    "echo", [False, True], ids=["plain", "a record repeats the header"]
)
def test_single_cell_in_any_file_can_widen_inferred_type(spark, tmp_path, echo):
    header = "id,comment_text,whole,real,huge,padded,unused,a.b"
    files = [
        f'{header}\r\n1,2,+5,5,1,1,,1\r\n\r\n,"x\r\n\\""",-0,-5.,{"9" * 19}, 1,"",\r\nragged,x,x',
        f"{header}\n2,null,,+4e1,1,NA,,.5\n,,,,,,,\n3, y ,x,x,x,x,x,x,x\n"
        + header * echo,
        header,
    ]
    data_dir = write_tables(tmp_path, {"comment_files": list(enumerate(files))})
    assert_rows_equal(
        comment_folder_typed_load_job(spark, data_dir), read_typed_cells(data_dir)
    )


def test_reload_overwrites_typed_table(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for cell, dtype in (("1", "bigint"), ("?", "string")):
        (tmp_path / "in" / "a.csv").write_text(f"id,comment_text,spam\na,b,{cell}\n")
        stored_df = load_typed_comments(spark, f"{tmp_path}/in", f"{tmp_path}/out")
        assert (stored_df.count(), stored_df.dtypes[2]) == (1, ("spam", dtype))
