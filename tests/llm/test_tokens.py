"""Tests for token counts and chunked BPE, validated against reference tokenizers on unsplit text."""

import base64
import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyfit.llm.bpe import SPLIT_PATTERN, ByteBpe
from tallyfit.llm.corpus import tokenizer_path
from tallyfit.llm.queries import (
    COUNTING_TOKENIZER_FILE,
    BPE_RANKS_FILE,
    encoding_digests,
    token_counts,
)
from tallyfit.llm.token_counts import (
    TOKENIZER_LOADERS,
    TokenCounter,
    split_before_whitespace,
    with_token_counts,
)
from tallyfit.sources.tables import create_local_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    create_corpus,
    create_edge_case_corpus,
    read_texts_by_id,
)

TEXT_FRAGMENTS = (
    *(
        "a",
        "word",
        "Élan",
        "日本語",
        "🙂",
        "12",
        "'s",
        "'ll",
        "'",
        "l",
        "!",
        "...",
        "́",
        "▁",
    ),
    *(" ", " ", "  ", "\n", "\n\n", "\r\n", "\t", " ", "　", "\x1c", "\x85", "\x00"),
    *("<|endoftext|>", "<s>", "\U00010d50", "\U000323b0"),
)


def make_reference_token_counter(filename):
    path = str(tokenizer_path(filename))
    if filename.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module")
def encode_whole():
    lines = tokenizer_path(BPE_RANKS_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("whole", **options).encode_ordinary


@pytest.fixture(scope="module")
def codec(spark):
    return ByteBpe(spark, tokenizer_path(BPE_RANKS_FILE))


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_splitting_preserves_token_counts(name):
    path = tokenizer_path(name)
    reference_count = make_reference_token_counter(name)
    count_tokens = TOKENIZER_LOADERS[path.suffix](path.read_bytes())
    tokenizer_inputs = []
    counter = TokenCounter.for_tokenizer(
        lambda texts: tokenizer_inputs.extend(texts) or count_tokens(texts)
    )

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
        )
    )
    def check_matches_reference(texts):
        assert counter(pa.array(["x", *texts])[1:]).to_pylist() == list(
            map(reference_count, texts)
        )

    check_matches_reference()
    counter(pa.array(["word " * 100_000]))
    assert max(map(len, tokenizer_inputs)) < 500


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_splits_text_without_whitespace_at_punctuation(name, monkeypatch):
    path = tokenizer_path(name)
    reference_count = make_reference_token_counter(name)
    count_tokens = TOKENIZER_LOADERS[path.suffix](path.read_bytes())
    tokenizer_inputs = []
    counter = TokenCounter.for_tokenizer(
        lambda texts: tokenizer_inputs.extend(texts) or count_tokens(texts)
    )
    long_texts = [
        "これは日本語の文章です。" * 8000,
        "data " + '{"key":12,"on":true},' * 5000,
    ]
    assert counter(pa.array(long_texts)).to_pylist() == list(
        map(reference_count, long_texts)
    )
    assert max(map(len, tokenizer_inputs)) < 20_000

    monkeypatch.setattr("tallyfit.llm.token_counts.BATCH_BYTES", 1)
    monkeypatch.setattr("tallyfit.llm.token_counts.PART_CHARS", 1)
    fragments = st.sampled_from(
        (*TEXT_FRAGMENTS, *',.;:?"/+=&、。，！？', "Z", "の", "ア", "7", "com")
    )

    @settings(max_examples=500, deadline=None, database=None)
    @given(st.lists(fragments, max_size=40).map("".join))
    def check_matches_reference(text):
        assert counter(pa.array([text])).to_pylist() == [reference_count(text)]

    check_matches_reference()


def test_skips_punctuation_split_when_tokenizer_merges_across_punctuation():
    counter = TokenCounter.for_tokenizer(
        lambda texts: [len(text.split()) for text in texts]
    )
    assert counter(pa.array(["ab," * 50_000])).to_pylist() == [1]


def test_skips_splitting_when_tokenizer_merges_across_whitespace():
    counter = TokenCounter.for_tokenizer(
        lambda texts: [len(text) // 7 for text in texts]
    )
    assert counter(pa.array(["ab " * 70])).to_pylist() == [30]


def test_splits_before_whitespace_following_visible_characters():
    pieces, start_indices = split_before_whitespace(
        pa.array([" é  b\n\nc  d", "", "日 x"]), b" \n"
    )
    assert pieces.to_pylist() == [" é", "  b", "\n\nc  d", "", "日", " x"]
    assert start_indices.tolist() == [0, 3, 4]


def test_token_counts_query_matches_reference(spark, sample_dir):
    reference_count = make_reference_token_counter(COUNTING_TOKENIZER_FILE)
    sizes = [
        (i, len(text.encode()), reference_count(text))
        for i, text in read_texts_by_id(sample_dir).items()
    ]
    assert_rows_equal(
        token_counts(spark, sample_dir), [(*row, row[2] > 512) for row in sizes]
    )


def test_counting_handles_edge_cases_and_empty_input(spark):
    documents = create_edge_case_corpus(spark).withColumn("n_tokens", lit("old"))
    path = tokenizer_path(COUNTING_TOKENIZER_FILE)
    reference_count = make_reference_token_counter(COUNTING_TOKENIZER_FILE)
    result = with_token_counts(documents, path)
    assert_rows_preserved(result, documents, changed=["n_tokens"])
    assert all(
        row.n_tokens == reference_count(row.text or "") for row in result.collect()
    )
    assert with_token_counts(documents.limit(0), path).collect() == []


def test_encoding_digests_query_matches_reference(spark, sample_dir, encode_whole):
    def compute_count_and_digests(text):
        token_ids = encode_whole(text)
        payloads = ",".join(map(str, token_ids)), text
        return len(token_ids), *(
            hashlib.sha256(payload.encode()).hexdigest() for payload in payloads
        )

    expected = [
        (doc_id, *compute_count_and_digests(text))
        for doc_id, text in read_texts_by_id(sample_dir).items()
    ]
    assert_rows_equal(encoding_digests(spark, sample_dir), expected)


@pytest.mark.parametrize("chunk, overlap", [(1, 1), (7, 7), (16, 12), (40, 30)])
def test_chunked_encoding_matches_single_pass(
    spark, codec, encode_whole, chunk, overlap
):
    rng = random.Random(chunk)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 120))) for _ in range(400)
    ]
    texts += [
        "a b " * 30 + "x" * 200 + " c d" * 30,
        " " * 300 + "y",
        "'" * 99 + "ll'll'll" * 30,
    ]
    documents = create_corpus(spark, enumerate(texts))
    encoded_df = codec.encode(documents, chunk_chars=chunk, overlap_chars=overlap)
    assert dict(encoded_df.collect()) == dict(enumerate(map(encode_whole, texts)))


def test_encoding_handles_edge_cases_and_empty_input(spark, codec, encode_whole):
    documents = create_edge_case_corpus(spark)
    encoded_df = codec.encode(documents, chunk_chars=100, overlap_chars=50)
    rows = encoded_df.withColumn("decoded", codec.decode(col("token_ids"))).collect()
    assert Counter(
        (row.doc_id, tuple(row.token_ids), row.decoded) for row in rows
    ) == Counter(
        (i, tuple(encode_whole(text or "")), (text or "").encode())
        for i, text in EDGE_CASE_ROWS
    )
    assert codec.encode(documents.limit(0)).collect() == []


def test_long_whitespace_run_round_trips(spark, codec):
    text = "start" + " " * 1_200_000 + "end"
    decoded_df = codec.encode(create_corpus(spark, [(1, text)])).select(
        codec.decode(col("token_ids"))
    )
    assert decoded_df.first()[0] == text.encode()


def test_unknown_ids_decode_to_null(spark, codec, encode_whole):
    cases = [
        None,
        [],
        [None],
        [-1],
        [10**9],
        encode_whole("🙂")[:1] + encode_whole("é"),
    ]
    df = create_local_dataframe(spark, "ids array<int>", [(ids,) for ids in cases])
    *edge_case_results, partial_utf8 = (
        row[0] for row in df.select(codec.decode(col("ids"))).collect()
    )
    assert edge_case_results == [None, b"", None, None, None]
    assert partial_utf8.startswith(b"\xf0") and partial_utf8.endswith("é".encode())
