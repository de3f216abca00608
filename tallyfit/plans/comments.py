"""Queries that preprocess comments for training: loading, splitting, tokenizing and term weighting.

Unless stated otherwise, comments are assigned to the train or test split by hashing their id.
"""

from pyspark.ml.feature import IDF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from tallyfit.functions.columns import quoted
from tallyfit.functions.splits import TRAIN, split_by_key
from tallyfit.jobs.classification import (
    SWEEP_WIDTHS,
    load_typed_comments,
    write_train_test_split,
)
from tallyfit.ml.skip_gram import SkipGram
from tallyfit.operators.caching import cached
from tallyfit.operators.labels import (
    count_label_classes,
    get_label_columns,
    unpivot_labels,
)
from tallyfit.operators.text import (
    DEFAULT_HASH_WIDTH,
    ID,
    TEXT,
    explode_sparse_vector,
    document_frequencies,
    explode_tokens,
    tokenize,
    with_idf,
    with_term_counts,
)
from tallyfit.operators.vocabulary import (
    estimate_vocabulary_size,
    count_hash_collisions,
    compute_vocabulary_coverage,
)
from tallyfit.operators.word_vectors import (
    SkipGramOptions,
    embed_documents,
    build_vector_dictionary,
)
from tallyfit.sources.comment_files import (
    CELL_TYPES,
    infer_column_types,
    read_comment_table,
    store_comments,
    write_comment_folder,
)
from tallyfit.sources.storage import create_scratch_folder
from tallyfit.sources.tables import materialize, read_table

# Label columns of the typed comment table.
COMMENT_LABELS = ("hostile", "crude", "mocking", "spam", "menacing", "escalated")
TFIDF_WIDTH = 2000


def _read_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forum_comments")


def _read_tokenized_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    comments_df = read_table(spark, data_dir, "forum_comments", spread=True)
    return tokenize(comments_df.select(ID, split_by_key(ID).alias("split"), TEXT))


def _filter_train_split(documents: DataFrame) -> DataFrame:
    return documents.filter(col("split") == TRAIN)


def comment_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploaded CSV files and write a typed table, quarantining invalid records."""
    files_df = read_table(spark, data_dir, "comment_files", spread=True)
    records_df = read_comment_table(files_df, COMMENT_LABELS)
    return store_comments(records_df, create_scratch_folder(spark, "comments").path)


def comment_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the uploaded CSV files and flag the label columns."""
    return infer_column_types(read_table(spark, data_dir, "comment_files", spread=True))


def comment_folder_typed_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded files from a folder with schema inference and unpivot to one row per cell.

    Each value is returned in the ``<type>_value`` column that matches its inferred type.
    """
    files_df = read_table(spark, data_dir, "comment_files", spread=True)
    with create_scratch_folder(spark, "comment-files") as input_path:
        max_fields = write_comment_folder(files_df, input_path, packed=False)
        typed_df = load_typed_comments(
            spark, input_path, create_scratch_folder(spark, "load").path, max_fields
        )

    def build_cell_struct(name: str, dtype: str) -> Column:
        values = (
            col(quoted(name)) if t == dtype else lit(None).cast(t) for t in CELL_TYPES
        )
        value_cols = (value.alias(f"{t}_value") for t, value in zip(CELL_TYPES, values))
        metadata_cols = lit(name).alias("column_name"), lit(dtype).alias(
            "inferred_type"
        )
        return struct(*metadata_cols, *value_cols)

    cell_structs = [
        build_cell_struct(name, dtype) for name, dtype in typed_df.dtypes if name != ID
    ]
    return typed_df.select(ID, inline(array(*cell_structs)))


def comment_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 25% using a seeded shuffle and write both splits with all columns."""
    split_df = write_train_test_split(
        _read_comments(spark, data_dir), ID, create_scratch_folder(spark, "split").path
    )
    return split_df.select(ID, "split")


def comment_split_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split comments roughly 75/25 by id, so assignments stay stable as the table grows."""
    return _read_comments(spark, data_dir).select(ID, split_by_key(ID).alias("split"))


def comment_labels_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot to one row per comment and rated label, detecting the label columns at runtime."""
    comments_df = _read_comments(spark, data_dir)
    return unpivot_labels(
        comments_df, get_label_columns(comments_df.columns), ID
    ).filter("label IS NOT NULL")


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count classes per label and split. Training and evaluation both require both classes."""
    comments_df = _read_comments(spark, data_dir)
    return count_label_classes(
        comments_df, get_label_columns(comments_df.columns), split_by_key(ID)
    ).selectExpr(
        "*",
        "try_divide(positives, positives + negatives) AS positive_rate",
        "positives > 0 AND negatives > 0 AS has_both",
    )


def comment_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each comment into lowercase tokens with their positions."""
    return explode_tokens(_read_tokenized_comments(spark, data_dir), ID)


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per comment and non-empty hash bucket at the default hash width."""
    counts_df = with_term_counts(
        _read_tokenized_comments(spark, data_dir), DEFAULT_HASH_WIDTH, "counts"
    )
    return explode_sparse_vector(counts_df, "counts", ID).selectExpr(
        ID, "bucket", "bigint(value) AS term_count"
    )


def idf_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document frequency and IDF for each hash bucket present in the training split."""
    train_df = _filter_train_split(_read_tokenized_comments(spark, data_dir))
    return with_idf(
        materialize(document_frequencies(train_df, DEFAULT_HASH_WIDTH), "frequencies")
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hashed TF-IDF weights for all comments, fitting IDF on the training split only."""
    counts_df = with_term_counts(
        _read_tokenized_comments(spark, data_dir), TFIDF_WIDTH, "counts"
    )
    if _filter_train_split(comment_split_by_id(spark, data_dir)).isEmpty():
        # Spark's IDF fails on empty input. With no training rows, every weight is ln(1 / 1) = 0.
        weights_df = explode_sparse_vector(counts_df, "counts", ID, "split").withColumn(
            "value", lit(0.0)
        )
    else:
        idf_model = IDF(inputCol="counts", outputCol="weights").fit(
            _filter_train_split(counts_df)
        )
        weights_df = explode_sparse_vector(
            idf_model.transform(counts_df), "weights", ID, "split"
        )
    return weights_df.selectExpr(ID, "bucket", "split", "value AS tfidf")


def comment_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each comment as the mean of its pretrained word vectors, one row per component."""
    vectors = build_vector_dictionary(
        read_table(spark, data_dir, "word_vectors"), SkipGramOptions.size
    )
    tokenized_df = _read_tokenized_comments(spark, data_dir)
    embeddings_df = embed_documents(
        tokenized_df, vectors, SkipGramOptions.size, [ID], "mean"
    )
    return embeddings_df.selectExpr(ID, "posexplode(mean) AS (pos, component)")


def word_embedding_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit skip-gram vectors for words seen at least five times in training, one row per component."""
    with cached(
        _filter_train_split(_read_tokenized_comments(spark, data_dir))
    ) as train_df:
        vectors_df = SkipGram().fit(train_df).vectors
    components_df = vectors_df.selectExpr(
        "word", "train_count", "posexplode(embedding) AS (pos, value)"
    )
    return components_df.selectExpr(
        "word", "pos", "train_count", "double(value) AS component"
    )


def hash_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count colliding terms at each hash width, to help interpret a width sweep."""
    return count_hash_collisions(
        _read_tokenized_comments(spark, data_dir), (*SWEEP_WIDTHS, DEFAULT_HASH_WIDTH)
    )


def embedding_vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vocabulary coverage per split and count comments that would embed as a zero vector."""
    return compute_vocabulary_coverage(
        _read_tokenized_comments(spark, data_dir), SkipGramOptions.min_count
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct term count without shuffling the terms, to help choose a hash width."""
    return estimate_vocabulary_size(_read_tokenized_comments(spark, data_dir))
