"""Detect and redact credentials using known patterns and randomness tests.

Detection uses only column expressions, so document text is never shuffled. A first pass over the
corpus calibrates a threshold for each encoding and length, and a second pass applies them.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    desc,
    explode,
    explode_outer,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tallyfit.llm.expressions import (
    column,
    let,
    replace_spans,
    prefix_sums,
    unique_column_name,
    sanitize_text,
)
from tallyfit.llm.randomness import assess_randomness

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = "[0-9a-f]{24,}"
# The randomness tests cannot distinguish words from keys below 20 characters.
CANDIDATE_PATTERN = r"[\w+/-]{20,}={0,2}"

PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "random")

# Tokens at or above the first p-value are always treated as random. The rest are lower thresholds
# that calibration may select for a given encoding and length.
P_VALUE_THRESHOLDS = (0.05, 0.03, 0.02, 0.01, 0.005, 0.002, 0.001)
DEFAULT_FALSE_DISCOVERY_RATE = 0.05


def calibrate_thresholds(
    documents: DataFrame,
    false_discovery_rate: float = DEFAULT_FALSE_DISCOVERY_RATE,
    text_col: str = "text",
) -> dict[str, float]:
    """Return the minimum p-value for reporting a token, per encoding and log2 length bucket.

    Random tokens have uniform p-values, so the count above the default threshold estimates how many
    random tokens lie above any lower one (Storey, 2002). Any excess is ordinary text that would be
    reported as false positives. The threshold is lowered as long as that fraction stays within
    ``false_discovery_rate``. The tests have less power on short tokens, which therefore keep
    stricter thresholds than long ones.

    Each distinct token in the corpus is counted once. At most 5 encodings x 31 length buckets are
    collected to the driver.
    """
    candidates = regexp_extract_all(sanitize_text(text_col), lit(CANDIDATE_PATTERN), 0)
    tokens = (
        documents.select(explode_outer(candidates).alias("token")).distinct().dropna()
    )
    scored = tokens.select(
        explode(array(assess_randomness(col("token")))).alias("result")
    )
    result = col("result")
    thresholds_met = F.filter(
        lit(list(P_VALUE_THRESHOLDS)), lambda threshold: result["p_value"] >= threshold
    )
    pass_counts = (
        scored.select(
            _stratum_key(result).alias("stratum"),
            explode(thresholds_met).alias("threshold"),
        )
        .groupBy("stratum", "threshold")
        .agg(count("*").alias("reported"))
    )
    window = Window.partitionBy("stratum").orderBy(desc("threshold"))
    threshold = col("threshold")
    reported = col("reported")
    baseline_count = F.max(
        when(threshold == P_VALUE_THRESHOLDS[0], reported).otherwise(0)
    ).over(window)
    expected_random = baseline_count * (1 - threshold) / (1 - P_VALUE_THRESHOLDS[0])
    return dict(
        pass_counts.withColumn("false_share", 1 - expected_random / reported)
        .withColumn("worst_so_far", F.max("false_share").over(window))
        .filter(col("worst_so_far") <= false_discovery_rate)
        .groupBy("stratum")
        .agg(F.min("threshold"))
        .collect()
    )


def find_secret_spans(text: Column, thresholds: Mapping[str, float]) -> Column:
    """Return an array of ``kind, start, end`` structs for the secrets in a non-null text.

    Spans are sorted by start, then by ``SECRET_KINDS`` order. Offsets are zero-based code points
    with an exclusive end. An assignment's span includes its key. A random token is omitted if a
    pattern matched exactly the same span.
    """
    threshold_map = create_map(
        *(lit(part) for entry in thresholds.items() for part in entry)
    )

    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match, ASSIGNMENT_PATTERN, 2)) >= MIN_ASSIGNED_LENGTH
        )

    def is_random(result: Column) -> Column:
        stratum_threshold = try_element_at(
            threshold_map.cast("map<string,double>"), _stratum_key(result)
        )
        return result["p_value"] >= coalesce(
            stratum_threshold, lit(P_VALUE_THRESHOLDS[0])
        )

    def scan(content: Column) -> Column:
        # Prefilter with a substring check, which is much cheaper than the regex and excludes most texts.
        assignment_text = when(
            content.contains(":") | content.contains("="), content
        ).otherwise("")
        return concat(
            _find_matches(
                assignment_text, "assign", ASSIGNMENT_PATTERN, has_long_value
            ),
            _find_matches(
                when(content.contains("AKIA"), content).otherwise(""),
                "access",
                ACCESS_KEY_PATTERN,
            ),
            _find_matches(content, "hex", HEX_STRING_PATTERN),
            _find_matches(
                content,
                "random",
                CANDIDATE_PATTERN,
                lambda token: let(assess_randomness(token), is_random),
            ),
        )

    def deduplicate_spans(spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            previous = get(spans, i - 1)
            is_duplicate = (previous["start"] == span["start"]) & (
                previous["end"] == span["end"]
            )
            return (i == 0) | (span["rank"] < len(PATTERN_KINDS)) | ~is_duplicate

        return F.filter(spans, should_keep)

    def label_span(span: Column) -> Column:
        kind = lit(list(SECRET_KINDS))[span["rank"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return transform(let(sort_array(let(text, scan)), deduplicate_spans), label_span)


def find_secrets(
    documents: DataFrame,
    false_discovery_rate: float = DEFAULT_FALSE_DISCOVERY_RATE,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column from :func:`find_secret_spans`, calibrated on the whole corpus.

    Null and empty texts have no secrets, and long texts are scanned in full. Duplicate rows and
    other columns are preserved, including nulls, but an existing ``secrets`` column is overwritten.
    Empty input returns an empty result.
    """
    thresholds = calibrate_thresholds(documents, false_discovery_rate, text_col)
    return documents.withColumn(
        "secrets", find_secret_spans(sanitize_text(text_col), thresholds)
    )


def redact_secrets(
    documents: DataFrame,
    placeholder: str = "<SECRET>",
    false_discovery_rate: float = DEFAULT_FALSE_DISCOVERY_RATE,
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Replace each secret detected by :func:`find_secrets` with ``placeholder``.

    All rows and columns are preserved. Overlapping secrets are merged into one placeholder, and
    ``length_col``, if given, is updated to the new length. Rows without secrets, including those
    with null text, are unchanged.
    """
    thresholds = calibrate_thresholds(documents, false_discovery_rate, text_col)
    text = sanitize_text(text_col)
    redacted_col = unique_column_name(documents, "redacted")

    def redact(spans: Column) -> Column:
        return when(size(spans) > 0, replace_spans(text, spans, placeholder))

    updates = {text_col: col(redacted_col)} | (
        {length_col: length(redacted_col)} if length_col else {}
    )
    return (
        documents.withColumn(
            redacted_col, let(find_secret_spans(text, thresholds), redact)
        )
        .withColumns(
            {name: coalesce(value, column(name)) for name, value in updates.items()}
        )
        .drop(redacted_col)
    )


def _stratum_key(result: Column) -> Column:
    return concat_ws(":", result["encoding"], length(F.bin(result["length"])))


def _find_matches(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return ``start, rank, end`` for leftmost non-overlapping matches that satisfy ``predicate``."""

    def compute_spans(matches: Column) -> Column:
        def build_span(match: Column, end: Column) -> Column:
            span = struct(
                (end - length(match)).alias("start"),
                lit(SECRET_KINDS.index(kind)).alias("rank"),
                end.alias("end"),
            )
            return when(predicate(match), span) if predicate else span

        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = F.filter(
            zip_with(matches, prefix_sums(segment_lengths), build_span),
            lambda s: s.isNotNull(),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), compute_spans)
