"""Tests for line, paragraph and passage deduplication."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, size

from tallyfit.llm import repeats
from tallyfit.llm.queries import texts_without_repeats
from tallyfit.llm.repeats import RepeatRule, remove_repeats
from tallyfit.sources.tables import materialize
from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    assert_rows_preserved,
    create_corpus,
    create_edge_case_corpus,
    generate_text,
    read_texts_by_id,
)


def normalised(text):
    stripped_words = (re.sub(r"[\W_]", "", word).lower() for word in text.split())
    return tuple(word for word in stripped_words if word)


def find_duplicate_line_spans(texts):
    """Return the spans of removable duplicate lines per document, scanning in document ID order."""
    line_sets = [
        set(map(normalised, text.split("\n"))) - {()} for text in texts.values()
    ]
    doc_freq = Counter(line for lines in line_sets for line in lines)
    num_docs = sum(map(bool, line_sets))

    def is_long_or_frequent(words):
        if len(words) >= 5 or len("".join(words)) >= 20:
            return True
        return doc_freq[words] >= max(5, num_docs / 100 / 5 ** (len(words) - 1))

    seen, spans = set(), {}
    for doc_id, text in sorted(texts.items()):
        spans[doc_id] = []
        for line in re.finditer(r"\S(?:[^\n]*\S)?", text):
            if (words := normalised(line[0])) in seen and is_long_or_frequent(words):
                spans[doc_id].append(line.span())
            seen.add(words)
    return spans


def get_sliding_windows(text, window_size):
    words = normalised(text)
    return [words[i : i + window_size] for i in range(len(words) - window_size + 1)]


def get_retained_segments(text, spans):
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return [text[start:end] for start, end in zip(offsets[::2], offsets[1::2])]


@pytest.fixture
def stored(monkeypatch):
    """Record the purpose, physical plan and result of each ``materialize`` call in ``repeats``."""
    calls = []

    def materialize_spy(df, purpose):
        materialized_df = materialize(df, purpose)
        calls.append((purpose, get_physical_plan(df), materialized_df))
        return materialized_df

    monkeypatch.setattr(repeats, "materialize", materialize_spy)
    return calls


def test_line_deduplication_matches_sequential_reference(spark, sample_dir):
    texts = read_texts_by_id(sample_dir)
    rows = remove_repeats(
        create_corpus(spark, texts.items()), RepeatRule(passage_words=None)
    ).collect()
    assert {
        row.doc_id: list(map(tuple, row.removed)) for row in rows
    } == find_duplicate_line_spans(texts)


def test_query_deduplicates_long_passages_and_preserves_unique_text(spark, sample_dir):
    texts = read_texts_by_id(sample_dir)
    line_spans = find_duplicate_line_spans(texts)
    seen_windows = set()
    retained_passages = set()
    rows = sorted(texts_without_repeats(spark, sample_dir).collect())
    assert [row.doc_id for row in rows] == sorted(texts)
    for row in rows:
        text = texts[row.doc_id]
        segments, windows = get_retained_segments(
            text, row.removed
        ), get_sliding_windows(text, 34)
        assert row.text == "".join(segments) and row.removed_chars == len(text) - len(
            row.text
        )
        passages = {
            window
            for segment in segments
            for window in get_sliding_windows(segment, 50)
        }
        assert not passages & retained_passages
        if (
            not line_spans[row.doc_id]
            and seen_windows.isdisjoint(windows)
            and len(set(windows)) == len(windows)
        ):
            assert row.n_removed == 0
        seen_windows.update(windows)
        retained_passages |= passages


def test_removes_inline_passage_but_keeps_short_quote(spark):
    passage = generate_text(1, 52)
    quote = generate_text(2, 30)
    texts = [
        f"{generate_text(i, i)} {passage} {generate_text(-i - 99, 9)}"
        for i in range(10, 60)
    ]
    texts += [
        f"{generate_text(i, 30)}x {quote} x{generate_text(i + 99, 30)}"
        for i in range(200, 210)
    ]
    rows = sorted(remove_repeats(create_corpus(spark, enumerate(texts))).collect())
    assert [row.doc_id for row in rows if row.removed] == list(range(1, 50))
    for row in rows[1:50]:
        ((start, end),) = row.removed
        assert passage in texts[row.doc_id][start:end]
        assert 52 <= len(texts[row.doc_id][start:end].split()) <= 56


def test_removes_passage_at_exact_word_boundaries(spark):
    passages = [
        generate_text(length, length) for length in (50, 51, 65, 300) for _ in range(3)
    ]
    texts = [
        f"🙂 {generate_text(-i - 999, i)} a{i} {passage} z{i}"
        for i, passage in enumerate(passages)
    ]
    expected = [
        text.replace(passages[i], "") if i % 3 else text for i, text in enumerate(texts)
    ]
    # The last text has a longer overlap with the previous text than with the first occurrence.
    shared_passage = generate_text(7, 60)
    texts += [
        f"p {shared_passage} p",
        f"q one two {shared_passage} three q",
        f"r ONE, two {shared_passage} three r",
    ]
    expected += [texts[-3], "q one two  three q", "r  r"]
    rows = sorted(remove_repeats(create_corpus(spark, enumerate(texts))).collect())
    assert [row.text for row in rows] == expected


def test_removes_short_lines_with_high_document_frequency(spark):
    # The footers are synthetic test data.
    footers = (
        ["All rights reserved."] * 6 + ["Login"] * 10 + ["Yes"] * 9 + ["* * *"] * 20
    )
    footers += ["Thank you"] * 4 + [""] * 951
    rows = [
        (i, f"{generate_text(i, 12)}\n{footer}") for i, footer in enumerate(footers)
    ]
    result = remove_repeats(create_corpus(spark, rows + [rows[48]] * 5)).filter(
        size("removed") > 0
    )
    expected = [(i, f"{generate_text(i, 12)}\n") for i in (*range(1, 6), *range(7, 16))]
    assert sorted(result.select("doc_id", "text").collect()) == expected


def test_removes_second_occurrence_of_long_line_with_few_words(spark):
    # The lines are synthetic test data.
    lines = [
        "この文章は試験のために作られました。",
        "Allgemeine Geschäftsbedingungen",
        "目次",
    ]
    texts = [f"{generate_text(i, 12)}\n{line}" for i, line in enumerate(lines * 2)]
    rows = sorted(remove_repeats(create_corpus(spark, enumerate(texts))).collect())
    cleaned = [f"{generate_text(i, 12)}\n" for i in (3, 4)]
    assert [row.text for row in rows] == [*texts[:3], *cleaned, texts[5]]


def test_deduplicates_normalised_paragraphs_in_rank_order(spark):
    texts = [
        "🙂 One two,\nthree four five!\n\nOwn words",
        "ONE two three\r\nfour  five",
        "One two,",
    ]
    df = create_corpus(spark, enumerate(texts)).withColumn("place", -col("doc_id"))
    result = remove_repeats(df, RepeatRule("paragraph", min_words=2), rank_col="place")
    assert [row.text for row in sorted(result.collect())] == [
        "\n\nOwn words",
        *texts[1:],
    ]


def test_keeps_prefix_of_self_repeating_text(spark):
    (row,) = remove_repeats(create_corpus(spark, [(1, "buy now " * 5000)])).collect()
    assert 34 <= len(row.text.split()) < 70


def test_handles_edge_cases_and_empty_input(spark):
    documents = create_edge_case_corpus(spark).withColumn("removed", lit("old"))
    result = remove_repeats(documents)
    is_duplicate = col("doc_id").eqNullSafe(2**62)
    assert_rows_preserved(
        result.filter(~is_duplicate),
        documents.filter(~is_duplicate),
        changed=["removed"],
    )
    changed_rows = result.filter(size("removed") > 0).select("doc_id", "text").collect()
    assert changed_rows == [(2**62, "")]
    assert remove_repeats(documents.limit(0)).collect() == []
    empty_text_df = remove_repeats(create_corpus(spark, [(1, None), (2, "")]))
    assert sorted(empty_text_df.collect()) == [(1, None, []), (2, "", [])]


def test_each_pass_shuffles_and_sorts_occurrences_once(spark, stored):
    remove_repeats(
        create_corpus(
            spark, [(i, f"{generate_text(i, 9)} {generate_text(99)}") for i in range(3)]
        )
    )
    plans = "".join(
        plan for purpose, plan, _ in stored if purpose not in ("frequent", "common")
    )
    assert plans.count("Exchange hashpartitioning(digest") == 2
    assert plans.count("Sort [digest") == 2
    assert "RoundRobinPartitioning" not in plans


def test_broadcasts_only_hot_keys(spark, stored):
    rows = [
        (i, f"{generate_text(i // 2, 8)}\n{generate_text(9999, 8)}")
        for i in range(5000)
    ]
    result = remove_repeats(
        create_corpus(spark, rows), RepeatRule(passage_words=None)
    ).collect()
    assert {
        row.doc_id: list(map(tuple, row.removed)) for row in result
    } == find_duplicate_line_spans(dict(rows))
    assert [df.count() for purpose, _, df in stored if purpose == "common"] == [1]


@pytest.mark.parametrize(("crowd", "most"), [(4096, 99), (3, 99), (0, 99), (0, 2)])
def test_edge_case_results_are_independent_of_hot_key_thresholds(
    spark, monkeypatch, stored, crowd, most
):
    monkeypatch.setattr(repeats, "CROWD_ROWS", crowd)
    monkeypatch.setattr(repeats, "MAX_COMMON_KEYS", most)
    shared_passage = generate_text(7, 60)
    line = generate_text(8, 9)
    unique_passage = generate_text(9, 60)
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, " ?! ", " ?! "),
        *[(4, f"p {shared_passage} p", f"p {shared_passage} p")] * 2,
        (5, f"q one two {shared_passage} three q", "q one two  three q"),
        (5, f"{line}\n{line}", f"{line}\n"),
        *[(6, f"r one two {shared_passage} three r", "r  r")] * 2,
        *[(7, unique_passage, unique_passage)] * 2,
        (None, f"p {shared_passage} p", ""),
        (None, None, None),
    ]
    result = remove_repeats(
        create_corpus(spark, [(doc_id, text) for doc_id, text, _ in cases])
    )
    actual = Counter((row.doc_id, row.text) for row in result.collect())
    assert actual == Counter((doc_id, cleaned) for doc_id, _, cleaned in cases)
    assert all(df.count() <= most for purpose, _, df in stored if purpose == "common")


def test_rejects_unknown_unit():
    with pytest.raises(ValueError, match="unit"):
        RepeatRule("sentence")
