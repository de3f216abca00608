"""Read and write headerless CSV exports, whose fields are identified by position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, replace

from tallyfit.session import session_options, get_task_slots

SHARD = "shard_id"
RECORDS_PER_FILE = 250_000
# Spark's CSV reader preallocates this many fields (maxColumns) and fails on a record with more.
DEFAULT_MAX_FIELDS = 20_480

# Spark CSV reader options for RFC 4180. Line separator auto-detection uses the first line ending it
# finds, even inside quotes, and can then read a whole file as one record. Setting LF avoids that,
# but leaves the CR of a CRLF at the end of an unquoted last field. Without
# charToEscapeQuoteEscaping, a NUL next to a quote would be treated as an escape character.
RFC_4180_OPTIONS = {
    "multiLine": True,
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}


def compute_max_fields(rows: DataFrame, text_col: str) -> int:
    """Return an upper bound on the fields per record in a CSV text column, for ``max_fields``.

    This runs a separate scan. Using ``observe`` on a write instead would trigger a Spark 4.1 bug
    that leaves the session unable to send fitted Spark ML models to its tasks.
    """
    comma_count = octet_length(text_col) - octet_length(replace(text_col, lit(",")))
    long_rows = rows.filter(octet_length(text_col) > DEFAULT_MAX_FIELDS - 2)
    return max(
        DEFAULT_MAX_FIELDS, (long_rows.agg(F.max(comma_count)).first()[0] or 0) + 2
    )


def write_record_files(
    records: DataFrame, path: str, record_col: str = "raw_record"
) -> None:
    """Write records unchanged as CSV files to a new ``path``, partitioned by ``shard_id``.

    A small shard gets one file, and a large one is split across many tasks and files. This
    preserves read parallelism, because a file with line breaks inside fields is not splittable.
    """
    rebalanced_df = records.select(SHARD, record_col).hint("rebalance", SHARD)
    rebalanced_df.write.option("maxRecordsPerFile", RECORDS_PER_FILE).partitionBy(
        SHARD
    ).text(path)


def read_field(
    spark: SparkSession,
    path: str,
    index: int,
    *,
    multi_line: bool = True,
    max_fields: int = DEFAULT_MAX_FIELDS,
) -> DataFrame:
    """Read field ``index`` (0-based) of each record under ``path`` as ``shard_id, field`` strings.

    Field counts may vary, up to ``max_fields``; an empty or missing field is null. The shard id is
    the ``shard_id=...`` partition value, or the file path if the data is unpartitioned. If no field
    contains a line break, disable ``multi_line`` so that large files are read in parallel.
    """
    if index < 0:
        raise ValueError(f"field index must not be negative, got {index}")
    schema = ", ".join(f"_c{position} string" for position in range(index + 1))
    # Partition discovery defaults to one task per folder, whose overhead exceeds the listing cost.
    discovery_options = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_task_slots(spark)
        )
    }
    with session_options(spark, discovery_options):
        reader = spark.read.options(
            **RFC_4180_OPTIONS, maxColumns=max(max_fields, index + 1)
        )
        records = reader.csv(path, schema=schema, multiLine=multi_line)
    shard = col(SHARD if SHARD in records.columns else "_metadata.file_path")
    return records.select(
        shard.cast("string").alias(SHARD), col(f"_c{index}").alias("field")
    )
