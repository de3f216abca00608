"""Small edge-case tables for tests. All data is synthetic, including the malformed records."""

import csv
import io
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfit.plans.comments import COMMENT_LABELS
from tallyfit.sources.tables import SCHEMAS

ALL_SCHEMAS = {
    **SCHEMAS,
    "forum_comments": "id string, comment_text string, "
    + " int, ".join(COMMENT_LABELS)
    + " int",
    "labels": "doc_id bigint, quality int, toxic int",
}
# Adjacent IDs this large are indistinguishable when cast to double.
LARGE_ID = 2**62
BASE_TIMESTAMP = datetime(2025, 3, 3)

EDGE_CASE_PRICES = [
    *(
        "10",
        " 20.5\t",
        '"30"',
        '" 4e1\r\n"',
        "-5.",
        ".5",
        "+7",
        "0",
        "-0",
        "1E-2",
        "1e-999",
    ),
    *(
        "",
        '""',
        " ",
        "price",
        " price ",
        "Price",
        "nan",
        "inf",
        "-Infinity",
        "1e999",
        "$5",
    ),
    *(
        '"1,000"',
        "5d",
        "5f",
        "0x5",
        "1_0",
        "٣",
        "1 2",
        ".",
        "e5",
        "5e",
        "5\xa0",
        '"""5"""',
    ),
]
EDGE_CASE_TITLES = [
    *(
        "plain",
        '"comma, here"',
        '"say ""hi"", then go"',
        '"two\nlines"',
        '"crlf\r\nline"',
    ),
    *('"ends in \\"', "back\\slash", '""', "", '""""', '",,,,,,,,,,"', " é 🏡 ", "#1"),
    '"' + 'long, ""text"" ' * 3000 + '"',
]
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\t\r\n",
        "null",
        "NA",
        "A  b\tC,\n",
        " leading",
        "a\r\nb",
        "a\xa0b",
    ),
    *(
        "ÉTÉ été ΛΙΒΑ Рукю",
        'quote " and, comma',
        "back\\slash\\",
        "\x0bvertical\x0cfeed",
        "🙂 🙂",
    ),
    "again and " * 400,
]


def _random_timestamp(rng: np.random.Generator) -> datetime | None:
    if rng.random() < 0.05:
        return None
    return BASE_TIMESTAMP + timedelta(
        seconds=int(rng.choice([-1, 0, *rng.integers(0, 700_000, 8)]))
    )


def _with_duplicates(rows: list[tuple]) -> list[tuple]:
    """Append a duplicate of every seventh row and many duplicates of the first row."""
    return rows + rows[::7] + rows[:1] * (len(rows) // 3)


def _generate_listing_records(rng: np.random.Generator) -> list[tuple]:
    records = []
    for i in range(300):
        price = (
            EDGE_CASE_PRICES[i % len(EDGE_CASE_PRICES)]
            if i < 4 * len(EDGE_CASE_PRICES)
            else str(rng.integers(20, 300))
        )
        district = ("North", "north", " North", "", "*", '"East, Far"')[i % 6]
        coordinate = 52_100_000 + int(rng.integers(5))
        leading_fields = [
            i,
            EDGE_CASE_TITLES[i % len(EDGE_CASE_TITLES)],
            7,
            "owner",
            district,
            "area",
            coordinate,
            coordinate,
            "ab*"[i % 3],
        ]
        trailing_fields = [*rng.integers(0, 30, 4), "extra", 3.5][
            : (4, 4, 4, 0, 6)[i % 5]
        ]
        records.append(",".join(map(str, [*leading_fields, price, *trailing_fields])))
    rows = [
        (LARGE_ID + i, i % 4 // 2 + i % 5 // 4, _random_timestamp(rng), r)
        for i, r in enumerate(records)
    ]
    records_without_price = [
        None,
        "",
        "1,short",
        '1,"a,b,c,d,e,f,g,h,i,j"',
        ",,,,,,,,",
        ",,,,,,,,,",
    ]
    rows += [
        (-1 - i, -9, BASE_TIMESTAMP, record)
        for i, record in enumerate(records_without_price)
    ]
    return _with_duplicates(rows) + [(5, LARGE_ID + 1, None, ",,,,,,,,,12")]


def _generate_moment_lines(rng: np.random.Generator) -> list[tuple]:
    lines = [
        (1, "3\t30\t66.5"),
        (1, "0\t0\t0"),
        (2, "0\t0\t0"),
        (2, "0 5 7"),
        (3, "restarted"),
    ]
    lines += [
        (1, line)
        for line in ("12.0\t1e2\t4", " 1  10 0\r", "1e12\t7\t1\t", "-0\t1\t-0")
    ]
    lines += [
        (1, line) for line in (None, "", "1\t2", "1\t2\t3\t4", "2\tnan\t1", "2\t1\tinf")
    ]
    lines += [
        (1, line)
        for line in ("-1\t2\t3", "1.5\t2\t3", "1\t2\t-3", "1000000000001\t1\t1")
    ]
    lines += [(1, "1e300\t1\t1"), (1, "1\xa02\t3")]
    lines += [(4, f"{n}\t{2.5e8 + rng.normal()}\t{rng.random()}") for n in range(1, 90)]
    return _with_duplicates(
        [(i, run_id, line) for i, (run_id, line) in enumerate(lines)]
    )


def _generate_packed_points(rng: np.random.Generator) -> list[tuple]:
    features = rng.normal(size=(150, 3))
    features[130:, 1] = 4.0
    labels = features @ [0.5, 1.0, -0.7] + 1 + rng.normal(size=150) / 4
    points = np.column_stack([features, labels]).tolist()
    sources = [1] * 100 + [2] * 23 + [3] * 7 + [4] * 20
    invalid_points = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, 2.0, 3.0, None],
        [1.0, 2.0, 3.0, 4.0, nan],
    ]
    invalid_points += [
        [None, 2.0, 3.0, 4.0],
        [1.0, inf, 3.0, 4.0],
        [1.0, 2.0, nan, 4.0],
        [1, 2, 3, -inf],
    ]
    pairs = [
        *zip(sources, points),
        *((2, point) for point in invalid_points),
        (5, None),
    ]
    return _with_duplicates(
        [(i, s, _random_timestamp(rng), point) for i, (s, point) in enumerate(pairs)]
    )


def _generate_design_rows(rng: np.random.Generator) -> list[tuple]:
    features = rng.normal(size=(200, 55))
    features[:, 1] = 3 * features[:, 0]
    features[:, 2] = 0.1
    features[:, 3] = 0.0
    labels = features @ rng.normal(size=55) + rng.standard_t(2, 200)
    rows = list(zip(features.tolist(), labels.tolist()))
    valid_features = rows[0][0]
    rows += [(valid_features, 500.0)] * 3 + [([0.0] * 55, 0.0), (valid_features, 0.0)]
    rows += [(valid_features, label) for label in (None, nan, -inf)]
    rows += [
        (vector, 1.0)
        for vector in (None, [], valid_features[:54], [*valid_features, 1.0], [nan])
    ]
    rows += [([*valid_features[:54], value], 1.0) for value in (None, nan, inf, -inf)]
    keys = rng.permutation(len(rows)).tolist()
    return [
        (LARGE_ID + 3 * key if key % 4 else -key, *row) for key, row in zip(keys, rows)
    ]


def _generate_linear_models(rng: np.random.Generator) -> list[tuple]:
    loss_penalty_pairs = [
        ("MSE", "l1"),
        ("MAE", "l2"),
        ("mse", "none"),
        (None, "l1"),
        ("MAE", None),
    ]
    models = [(*pair, rng.normal(size=55).tolist()) for pair in loss_penalty_pairs]
    invalid_weights = (None, [1.0] * 54, [*[1.0] * 54, None], [*[1.0] * 54, nan])
    models = [
        ("MAE", "none", [0.0] * 55),
        *models,
        *(("MSE", "none", w) for w in invalid_weights),
    ]
    return [(LARGE_ID + i, *model) for i, model in enumerate(models)]


FIT_REQUESTS = [
    (1, None, None, None, None, None, None, None),
    (2, "MSE", "none", True, None, 9.0, None, None),
    (3, "MSE", "l2", True, None, 25.0, None, None),
    (4, "MSE", "l1", True, 0.002, None, 12, 5),
    (5, "MAE", "l2", True, 0.02, 7.0, 9, 1),
    (6, "MAE", "l1", False, 0.01, None, 15, 1000),
    (7, "mse", "l1 ", False, None, None, None, None),
    (8, "MSE", "none", True, nan, None, None, None),
    (9, "MSE", "none", False, None, inf, None, None),
    (10, "MAE", "none", False, None, None, 0, -1),
]


def _generate_comments(rng: np.random.Generator, id_prefix: str) -> list[tuple]:
    comments = []
    for i in range(160):
        label_values = [int(rng.random() < 0.3) for _ in COMMENT_LABELS[:-1]] + [0]
        words = [f"w{word}" for word in rng.zipf(1.5, 8)]
        words += [
            label.upper() for label, value in zip(COMMENT_LABELS, label_values) if value
        ]
        if i % 9 == 0:
            label_values[i % 4] = (None, -1, 2)[i // 9 % 3]
        comments.append(
            (
                f"{id_prefix}{i}",
                EDGE_CASE_TEXTS[i] if i < len(EDGE_CASE_TEXTS) else " ".join(words),
                *label_values,
            )
        )
    return comments


def _to_csv_text(
    records: list, line_terminator: str = "\n", quoting: int = csv.QUOTE_MINIMAL
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator, quoting=quoting)
    writer.writerows([("id", "comment_text", *COMMENT_LABELS), *records])
    return buffer.getvalue()


def _generate_comment_files(rng: np.random.Generator) -> list[tuple]:
    comments = _generate_comments(rng, "f")
    bad_records = [
        (),
        ("short", "x", 1),
        (*comments[20], 1),
        ("", *comments[21][1:]),
        ("alone",),
    ]
    bad_records += [("id", "comment_text"), ("id", "comment_text", 0, 1, 0, 0, 0, 0)]
    bad_records += [
        ("odd", "cells", "?", "0.5", "", " 1", "01", "1" * 19),
        comments[22],
    ]
    files = [
        _to_csv_text(comments[:60] + bad_records),
        _to_csv_text(comments[:20] + bad_records + comments[60:90], "\r\n"),
        _to_csv_text(
            comments[:20] + bad_records + comments[90:120], "\r\n", csv.QUOTE_ALL
        ),
        _to_csv_text(comments[120:], quoting=csv.QUOTE_ALL).removesuffix("\n"),
        _to_csv_text([]).removesuffix("\n"),
    ]
    return list(enumerate([None, "", *files, *files[1:3]]))


def _generate_score_log(rng: np.random.Generator) -> list[tuple]:
    scorers = {
        "good": lambda y_true: y_true + rng.normal(),
        "Good": lambda y_true: float(np.rint(y_true + rng.normal())),
        "inverted": lambda y_true: -y_true + rng.normal(),
        "narrow": lambda y_true: 1e9 + (y_true + rng.normal()) * 1e-4,
        "constant": lambda y_true: 0.0 if y_true else -0.0,
    }
    scores = [
        (name, label, scorer(y_true), y_true)
        for name, scorer in scorers.items()
        for label, positive_rate in (("spam", 0.3), ("escalated", 0.0))
        for y_true in (rng.random(60) < positive_rate).astype(int).tolist()
    ]
    scores += [
        ("good", "spam", score, 1) for score in (None, nan, inf, -inf, 1e308, -1e308)
    ]
    scores += [("unrated", "spam", 1.0, y_true) for y_true in (None, -1, 2)]
    return _with_duplicates(
        [
            (i, *row[:2], _random_timestamp(rng), *row[2:])
            for i, row in enumerate(scores)
        ]
    )


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Return edge-case rows for every input table, keyed by table name."""
    rng = np.random.default_rng(7)
    feed = _generate_comments(rng, "n")[:40]
    documents = _generate_comments(rng, "d")
    vectors = [
        (word, rng.normal(size=100).tolist()) for word in ("", "a", "w1", "été", "W2")
    ]
    feature_counts = {
        "hostile": 50,
        "crude": 46_351,
        "spam": 46_349,
        "off_topic": 1,
        "Mocking": 7,
    }
    label_models = [
        (name, -0.4, rng.normal(size=n).tolist()) for name, n in feature_counts.items()
    ]
    label_models += [
        ("menacing", nan, [1.0]),
        ("bare", 0.0, []),
        ("gappy", 0.0, [None]),
    ]
    return {
        "listing_records": _generate_listing_records(rng),
        "moment_lines": _generate_moment_lines(rng),
        "lineitem": [(price,) for price in (None, nan, inf, -inf, 0.0, -2.5, 7.0, 7.0)],
        "packed_points": _generate_packed_points(rng),
        "design_rows": _generate_design_rows(rng),
        "linear_models": _generate_linear_models(rng),
        "fit_requests": FIT_REQUESTS,
        "forum_comments": _generate_comments(rng, "É "),
        "comment_files": _generate_comment_files(rng),
        "comment_feed": _with_duplicates(
            [(row[0], _random_timestamp(rng), row[1]) for row in feed]
        ),
        "score_log": _generate_score_log(rng),
        "word_vectors": [
            *vectors,
            ("w3", [1.0] * 99),
            ("w4", [nan] * 100),
            ("b", [None] * 100),
        ],
        "label_models": label_models,
        "documents": [(i, row[1]) for i, row in enumerate(documents)],
        "labels": [(i, row[2], row[3]) for i, row in enumerate(documents) if i % 8]
        + [(-1, 1, 1)],
    }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to ``output_dir`` as Parquet, leaving those not in ``tables`` empty."""
    for name, ddl in ALL_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
