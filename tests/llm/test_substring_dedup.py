import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketyard.llm.arrays import sizes_to_offsets
from marketyard.llm.fm_index import FMIndex, CompactIntArray
from marketyard.llm.jobs import cut_repeated_passages
from marketyard.llm.substring_dedup import remove_repeated_passages
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_words,
    rank,
    load_sample_rows,
    split_words,
)

PASSAGES = st.lists(
    st.tuples(st.integers(0, 4), st.lists(st.integers(0, 2), max_size=14)),
    min_size=1,
    max_size=7,
)


def reference_substring_dedup(rows, window=50):
    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_rank_by_ngram = {}
    for doc_id, text in sorted(rows, key=lambda row: -rank(row[0])):
        min_rank_by_ngram |= dict.fromkeys(get_ngrams(split_words(text)), rank(doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(words))
            if min_rank_by_ngram[ngram] < rank(doc_id)
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def summary(rows):
    return sort_rows(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in rows
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(PASSAGES, PASSAGES)
def test_matching_statistics_match_reference(indexed, queries):
    def to_arrays(passages):
        symbols = np.array(
            [symbol for _, tokens in passages for symbol in tokens], np.int32
        )
        return (
            symbols,
            sizes_to_offsets([len(tokens) for _, tokens in passages]),
            np.array([doc_rank for doc_rank, _ in passages]),
        )

    def longest_match_length(doc_rank, suffix):
        earlier_texts = [
            bytes(tokens) for other_rank, tokens in indexed if other_rank < doc_rank
        ]
        return sum(
            any(bytes(suffix[: size + 1]) in text for text in earlier_texts)
            for size in range(len(suffix))
        )

    statistics = FMIndex(*to_arrays(indexed), alphabet_size=3).matching_statistics(
        *to_arrays(queries + indexed)
    )
    expected = [
        longest_match_length(doc_rank, tokens[i:])
        for doc_rank, tokens in queries + indexed
        for i in range(len(tokens))
    ]
    assert statistics.tolist() == expected


def test_compact_int_array_preserves_large_values():
    values = np.array([0, 254, 255, 3, 70_000])
    assert CompactIntArray(values)[np.array([4, 2, 1, 0])].tolist() == [
        70_000,
        255,
        254,
        0,
    ]


def test_sample_matches_reference(spark, sample_dir):
    reference_rows = reference_substring_dedup(load_sample_rows(spark, sample_dir))
    expected = [
        (*counts, hashlib.sha256(deduped_text.encode()).hexdigest())
        for *counts, deduped_text in reference_rows
    ]
    assert collect_sorted_rows(cut_repeated_passages(spark, sample_dir)) == sort_rows(
        expected
    )


def test_edge_case_rows_match_reference_and_preserve_columns(spark):
    result = remove_repeated_passages(
        documents(spark, EDGE_CASE_ROWS, clashing=True)
    ).collect()
    assert summary(result) == sort_rows(reference_substring_dedup(EDGE_CASE_ROWS))
    assert all(
        (row.doc_id, row.text) in EDGE_CASE_ROWS for row in result if not row.n_removed
    )
    assert {(row["row"], row["spans"], row["a.b"]) for row in result} == {
        ("row", "spans", "a.b")
    }


def test_removes_duplicates_of_at_least_50_words_ignoring_whitespace(spark):
    shared_words = generate_words(1, 50)
    respaced_text = "Before\n" + " \t".join(shared_words) + "\nafter  this."
    rows = [
        (1, " ".join(shared_words)),
        (2, respaced_text),
        (3, " ".join(shared_words[1:]) + " end"),
    ]
    result = remove_repeated_passages(documents(spark, rows))
    expected = [
        (1, rows[0][1], []),
        (2, "Before\nafter  this.", [(1, 51)]),
        (3, rows[2][1], []),
    ]
    assert collect_sorted_rows(result, "doc_id", "text", "removed_spans") == expected


@pytest.mark.parametrize("crowd", [3, 10**6])
def test_result_is_unaffected_by_sharding_and_anchor_skew(spark, crowd):
    rng = random.Random(3)
    boilerplate = generate_words(4, 15)
    rows = [
        (
            n // 2,
            " ".join(
                [
                    *rng.choices("ab", k=20),
                    *boilerplate[rng.randrange(9) :],
                    *generate_words(n, 9),
                ]
            ),
        )
        for n in range(150)
    ]
    result = remove_repeated_passages(
        documents(spark, rows), window=10, shard_passages=20, crowd=crowd
    )
    assert summary(result.collect()) == sort_rows(
        reference_substring_dedup(rows, window=10)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
