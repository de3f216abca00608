"""Column expressions shared by the corpus operators. All run in the JVM, without Python UDFs."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    decode,
    encode,
    from_json,
    get,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from tallyfit.functions.columns import quoted

_UTF32_BOM = b"\x00\x00\xfe\xff"


def column(name: str) -> Column:
    """Return the column with exactly this name, even if the name contains dots."""
    return col(quoted(name))


def sanitize_text(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and malformed UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name = f"_{base_name}"
    return base_name


def array_literal(values: Sequence, element_type: DataType) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of its length."""
    return from_json(
        lit(json.dumps(list(values), default=str)), ArrayType(element_type)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array, using an O(n log n) doubling scan."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - stride), lit(0)))

    def scan(values: Column) -> Column:
        last_level = log2(greatest(size(values), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_level), values, scan_step)

    return let(numbers.cast("array<bigint>"), scan)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each range of ``text`` covered by ``spans`` with ``replacement``.

    Spans are structs with ``start`` and exclusive ``end`` offsets in code points. They may be in
    any order; overlapping or adjacent spans are merged and replaced once.
    """
    # With starts and ends sorted independently, each gap runs from the i-th end to the next start.
    # A fixed-width encoding lets each gap be sliced by byte offset without scanning the text.
    text_and_gaps = struct(
        encode(text, "UTF-32").alias("wide"),
        array_prepend(sort_array(spans["end"]), 0).alias("opens"),
        array_append(sort_array(spans["start"]), F.length(text)).alias("closes"),
    )

    def join_gaps(fields: Column) -> Column:
        def extract_gap(start: Column, i: Column) -> Column:
            length = (fields["closes"][i] - start).cast("int")
            gap_bytes = substring(fields["wide"], 4 * start.cast("int") + 1, 4 * length)
            is_first_or_last = (i == 0) | (i == size(fields["opens"]) - 1)
            bytes_with_bom = concat(lit(_UTF32_BOM), gap_bytes)
            return when(
                (length > 0) | is_first_or_last, decode(bytes_with_bom, "UTF-32")
            )

        return array_join(transform(fields["opens"], extract_gap), replacement)

    return when(size(spans) > 0, let(text_and_gaps, join_gaps)).otherwise(text)
