"""Statistical randomness tests for short strings, implemented as column expressions.

Each test checks whether a token is consistent with independent, uniform draws from the alphabet of
its encoding. Generated keys pass every test, while words, paths and counters fail at least one.
"""

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    cbrt,
    coalesce,
    exp,
    get,
    instr,
    least,
    lit,
    replace,
    signum,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
)

from tallyfit.llm.expressions import let

# Each entry is (name, token regex, alphabet by character class). The first match is used.
# Letter-only tokens are treated as base36, so the missing digits distinguish ordinary words.
ENCODINGS = (
    ("hex", "[0-9a-f]+", (string.digits, "abcdef")),
    ("hex", "[0-9A-F]+", (string.digits, "ABCDEF")),
    ("base32", "[A-Z]*+[2-7][A-Z2-7]*+", (string.ascii_uppercase, "234567")),
    ("base36", "[0-9a-z]+", (string.digits, string.ascii_lowercase)),
    ("base36", "[0-9A-Z]+", (string.digits, string.ascii_uppercase)),
    (
        "base62",
        "[0-9A-Za-z]+",
        (string.digits, string.ascii_uppercase, string.ascii_lowercase),
    ),
    (
        "base64",
        ".+",
        (string.ascii_uppercase, string.ascii_lowercase, string.digits, "+/"),
    ),
)


def assess_randomness(token: Column) -> Column:
    """Return a struct of the token's ``encoding``, unpadded ``length`` and ``p_value``.

    The token must have at least two standard or URL-safe base64 characters. The p-value is the
    minimum of four tests with the Sidak correction applied. It is approximately uniform for random
    tokens and close to 0 otherwise.
    """

    def run_tests(text: Column, encoding: Column) -> Column:
        alphabet = encoding["alphabet"]
        length = F.length(text)
        n = length.cast("double")
        k = F.length(alphabet).cast("double")
        centered = transform(
            split(text, ""), lambda c: instr(alphabet, c) - (k + 1) / 2
        )
        min_p_value = least(
            _symbol_uniformity_test(text, alphabet, n, k),
            _char_class_uniformity_test(text, encoding["kinds"], n, k),
            let(
                centered,
                lambda values: least(
                    _runs_test(values), _serial_correlation_test(values, k)
                ),
            ),
        )
        return struct(
            encoding["name"].alias("encoding"),
            length.alias("length"),
            (1 - F.pow(1 - min_p_value, 4)).alias("p_value"),
        )

    normalized = translate(token, "-_=", "+/")
    return let(
        normalized,
        lambda text: let(
            _detect_encoding(text), lambda encoding: run_tests(text, encoding)
        ),
    )


def _detect_encoding(text: Column) -> Column:
    def build_struct(name: str, char_classes: tuple[str, ...]) -> Column:
        return struct(
            lit(name).alias("name"),
            lit("".join(char_classes)).alias("alphabet"),
            lit(list(char_classes)).alias("kinds"),
        )

    matches = (
        when(text.rlike(f"^{pattern}$"), build_struct(name, classes))
        for name, pattern, classes in ENCODINGS
    )
    return coalesce(*matches)


def _symbol_uniformity_test(
    text: Column, alphabet: Column, n: Column, k: Column
) -> Column:
    """Return the p-value of Pearson's chi-squared test on symbol frequencies.

    Tokens are typically shorter than their alphabet, so the asymptotic chi-squared distribution
    does not apply. The exact variance and skewness for the token length are used instead.
    """

    def add_squared_count(acc: Column, symbol: Column) -> Column:
        return acc + F.pow(n - F.length(replace(text, symbol)), 2)

    statistic = aggregate(split(alphabet, ""), lit(0.0), add_squared_count) * k / n - n
    stddev = sqrt(2 * (k - 1) * (n - 1) / n)
    skewness = 2 * (k + 2 * n - 6) / (n * stddev)
    return _gamma_upper_tail((statistic - (k - 1)) / stddev, skewness)


def _char_class_uniformity_test(
    text: Column, char_classes: Column, n: Column, k: Column
) -> Column:
    """Return the chi-squared p-value for digit, uppercase, lowercase and punctuation counts."""

    def add_class_term(acc: Column, char_class: Column) -> Column:
        expected = n * F.length(char_class) / k
        observed = size(
            F.filter(split(text, ""), lambda symbol: char_class.contains(symbol))
        )
        return acc + F.pow(observed - expected, 2) / expected

    dof = size(char_classes) - 1
    statistic = aggregate(char_classes, lit(0.0), add_class_term)
    return _gamma_upper_tail((statistic - dof) / sqrt(2 * dof), sqrt(8 / dof))


def _runs_test(centered: Column) -> Column:
    """Return the two-sided p-value for the number of runs above and below the alphabet midpoint."""
    statistic = _sum_adjacent_products(transform(centered, lambda value: signum(value)))
    return 2 * _normal_upper_tail(F.abs(statistic) / sqrt(size(centered) - 1))


def _serial_correlation_test(centered: Column, k: Column) -> Column:
    """Return the two-sided p-value for the lag-1 autocorrelation of the symbols."""
    stddev = (k * k - 1) / 12 * sqrt(size(centered) - 1)
    return 2 * _normal_upper_tail(F.abs(_sum_adjacent_products(centered)) / stddev)


def _sum_adjacent_products(values: Column) -> Column:
    def multiply_adjacent(arr: Column) -> Column:
        return transform(arr, lambda x, i: x * coalesce(get(arr, i + 1), lit(0.0)))

    return aggregate(let(values, multiply_adjacent), lit(0.0), lambda acc, x: acc + x)


def _gamma_upper_tail(score: Column, skewness: Column) -> Column:
    """Approximate the upper tail probability of a standardized gamma variable (Wilson-Hilferty)."""
    return let(
        skewness,
        lambda g: _normal_upper_tail(6 / g * (cbrt(1 + g * score / 2) - 1) + g / 6),
    )


def _normal_upper_tail(score: Column) -> Column:
    """Approximate the normal upper tail within 0.3% relative error (Borjesson and Sundberg)."""

    def upper_tail(z: Column) -> Column:
        density = exp(-z * z / 2) / math.sqrt(2 * math.pi)
        tail_prob = density / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        return when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(score, upper_tail)
