"""Tokenization, hashed term counts and document frequencies, built on Spark ML."""

from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    posexplode_outer,
    unwrap_udt,
)

from tallyfit.functions.vectors import sparse_entries

ID = "id"
TEXT = "comment_text"
TOKENS = "tokens"
DEFAULT_HASH_WIDTH = 1 << 18
# Sentinel bucket that holds the total document count in a document frequency table.
ALL_DOCUMENTS = -1


def tokenize(documents: DataFrame, text_col: str = TEXT) -> DataFrame:
    """Replace the text column with lowercase ``tokens``, split on each ASCII whitespace character.

    Null text is treated as an empty string, which yields one empty token. Leading and inner empty
    tokens are kept and trailing ones are dropped. Punctuation stays attached, and a non-breaking
    space is not a delimiter.
    """
    filled_df = documents.withColumn(text_col, coalesce(text_col, lit("")))
    return (
        Tokenizer(inputCol=text_col, outputCol=TOKENS)
        .transform(filled_df)
        .drop(text_col)
    )


def explode_tokens(tokenized: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per token occurrence, with ``keep_cols``, ``pos`` and ``token``."""
    # With a non-outer explode, Catalyst infers a filter that tokenizes each text two more times.
    tokens = posexplode_outer(TOKENS).alias("pos", "token")
    return tokenized.select(*keep_cols, tokens).filter("token IS NOT NULL")


def with_term_counts(tokenized: DataFrame, width: int, output_col: str) -> DataFrame:
    """Add a sparse term frequency vector, hashing ``tokens`` into ``width`` MurmurHash3 buckets."""
    hashing_tf = HashingTF(inputCol=TOKENS, outputCol=output_col, numFeatures=width)
    return hashing_tf.transform(tokenized)


def explode_sparse_vector(
    documents: DataFrame, vector_col: str, *keep_cols: str
) -> DataFrame:
    """Return one row per sparse vector entry, with ``keep_cols``, ``bucket`` and ``value``."""
    return documents.select(*keep_cols, inline(sparse_entries(vector_col)))


def document_frequencies(tokenized: DataFrame, width: int) -> DataFrame:
    """Return ``doc_freq`` for each non-empty ``bucket`` and for ``ALL_DOCUMENTS``.

    The counts are additive, so results can be merged by summing per bucket.
    """
    buckets = array_append(unwrap_udt("counts")["indices"], ALL_DOCUMENTS)
    return (
        with_term_counts(tokenized, width, "counts")
        .select(explode(buckets).alias("bucket"))
        .groupBy("bucket")
        .agg(expr("count(*) AS doc_freq"))
    )


def with_idf(doc_freq_df: DataFrame) -> DataFrame:
    """Return ``bucket, doc_freq, docs, idf`` from a stored :func:`document_frequencies` table."""
    is_total = col("bucket") == ALL_DOCUMENTS
    num_docs = (
        doc_freq_df.filter(is_total).selectExpr("coalesce(sum(doc_freq), 0)").scalar()
    )
    buckets_df = doc_freq_df.filter(~is_total).withColumn("docs", num_docs)
    return buckets_df.withColumn("idf", expr("ln((docs + 1) / (doc_freq + 1))"))
