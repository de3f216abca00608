"""Queries that run the corpus operators on whole tables, as ``(spark, data_dir) -> DataFrame``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tallyfit.llm.bpe import ByteBpe
from tallyfit.llm.corpus import read_documents, tokenizer_path
from tallyfit.llm.minhash import CirculantMinHash, find_near_duplicate_groups
from tallyfit.llm.mixing import mix_documents, with_word_counts_and_topics
from tallyfit.llm.neighbours import NeighbourIndex
from tallyfit.llm.repeats import remove_repeats
from tallyfit.llm.secret_scan import PATTERN_KINDS, find_secrets
from tallyfit.llm.sharding import assign_shards
from tallyfit.llm.token_counts import with_token_counts
from tallyfit.llm.toxicity import ToxicityModel, ToxicityTrainer
from tallyfit.sources.tables import materialize, read_table

NUM_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
COUNTING_TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Exponents that smooth the current token distribution: most for source, least for topic.
MIXTURE_TARGETS = {"source": 0.5, "lang": 0.7, "topic": 0.9}
NUM_NEIGHBOURS = 5
QUERY_ID_STEP = 50


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of pattern matches, and all spans."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_secrets(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_secrets, PATTERN_KINDS),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets("random"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with the size and checksum needed for a manifest."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    entries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(entries, NUM_SHARDS).select(
        *entries.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, and flag whether its label was held out of training."""
    scored = train_toxicity_model(spark, data_dir).transform(
        read_documents(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and passages from each document and report the removed spans."""
    cleaned = remove_repeats(read_documents(spark, data_dir).select("doc_id", "text"))
    removed_chars = aggregate(
        "removed", lit(0), lambda acc, s: acc + s["end"] - s["start"]
    )
    return cleaned.withColumns(
        {
            "n_removed": size("removed").cast("long"),
            "removed_chars": removed_chars.cast("long"),
        }
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's mixture cell, calibrated probability and whether it was sampled."""
    annotated = with_word_counts_and_topics(read_documents(spark, data_dir))
    projected = materialize(
        annotated.select("doc_id", *MIXTURE_TARGETS, "n_tokens"), "descriptions"
    )
    return mix_documents(projected, MIXTURE_TARGETS)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those over the context limit."""
    documents = read_documents(spark, data_dir)
    return with_token_counts(documents, tokenizer_path(COUNTING_TOKENIZER_FILE)).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return NeighbourIndex.build(embeddings).search(queries, NUM_NEIGHBOURS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 on four-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), CirculantMinHash(shingle_words=4)
    )


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, and digests of its token ids and decoded bytes."""
    return encode_and_verify(read_documents(spark, data_dir)).drop("token_ids")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the labelled documents, holding out about 20% of them."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return ToxicityTrainer().fit(read_table(spark, data_dir, "documents"), labels)


def encode_and_verify(documents: DataFrame) -> DataFrame:
    """Encode each document to ``token_ids``, with digests of the ids and their decoded bytes."""
    codec = ByteBpe(documents.sparkSession, tokenizer_path(BPE_RANKS_FILE))
    ids = col("token_ids")
    return codec.encode(documents).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        sha2(codec.decode(ids), 256).alias("decoded_sha256"),
        ids,
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
