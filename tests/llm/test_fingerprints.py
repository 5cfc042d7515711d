import base64
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from marketyard.llm.arrays import get_utf8_buffers
from marketyard.llm.fingerprints import (
    compare_digests,
    digests,
    entropy_scores,
    fingerprint_documents,
    fit_rarity_ranks,
    fingerprint_similarity,
    select_features,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text

TEXTS = [generate_text(seed, 300) for seed in range(30)]


@pytest.fixture(scope="module")
def rarity(spark):
    return np.array(
        fit_rarity_ranks(documents(spark, list(enumerate([*TEXTS, None, "short"])))),
        np.int32,
    )


def compute_entropy_scores(text):
    return entropy_scores(np.frombuffer(text.encode(), np.uint8))


def compute_digest(text, rarity):
    return digests(pa.array([text or ""]), rarity)[0].as_py()


def test_rolling_entropy_matches_shannon_formula():
    text = generate_text(1, 60) + "a" * 80 + "".join(map(chr, range(33, 120)))
    data = text.encode()
    window_counts = [
        Counter(data[start : start + 64]).values() for start in range(len(data) - 63)
    ]
    expected = [
        -sum(n / 64 * math.log2(n / 64) for n in counts) * 1000 / 6
        for counts in window_counts
    ]
    assert compute_entropy_scores(text).tolist() == pytest.approx(expected, abs=1.05)


def test_rarer_scores_rank_first(rarity):
    counts = Counter(
        score for text in TEXTS for score in compute_entropy_scores(text).tolist()
    )
    counts_by_rank = [counts[score] for score in np.argsort(rarity) if score > 100]
    assert counts_by_rank == sorted(counts_by_rank)


def test_features_match_brute_force_across_block_and_text_boundaries(rarity):
    texts = [generate_text(1, 10_400), "tiny", "", generate_text(2, 2000)]
    expected, offset = [], 0
    for text in texts:
        ranks = rarity[compute_entropy_scores(text)]
        votes = Counter(
            start + int(ranks[start : start + 64].argmin())
            for start in range(len(ranks) - 63)
        )
        expected += sorted(
            offset + position for position, count in votes.items() if count >= 16
        )
        offset += len(text.encode())
    assert (
        select_features(*get_utf8_buffers(pa.array(texts)), rarity).tolist() == expected
    )


def test_similarity_tracks_overlap_across_multiple_bloom_filters(rarity):
    text = generate_text(100, 8000)
    other_text = generate_text(101, 8000)
    original = compute_digest(text, rarity)
    assert len(base64.b64decode(original)) >= 4 * 256
    for overlap in (0, 0.25, 0.5, 0.75, 1):
        prefix_length = int(overlap * len(text))
        edited = compute_digest(
            text[:prefix_length] + other_text[prefix_length : len(text)], rarity
        )
        assert (
            compare_digests(original, edited)
            == compare_digests(edited, original)
            == pytest.approx(overlap, abs=0.1)
        )
    assert compare_digests(compute_digest(text[1000:4000], rarity), original) > 0.8


def test_edge_case_fingerprints_match_individually_computed_digests(spark, rarity):
    result = fingerprint_documents(
        documents(spark, EDGE_CASE_ROWS, clashing=True), rarity.tolist()
    )
    self_similarity = fingerprint_similarity("fingerprint", "fingerprint")
    null_similarity = fingerprint_similarity("fingerprint", "lang")
    actual = result.select("doc_id", "fingerprint", self_similarity, null_similarity)
    assert collect_sorted_rows(actual) == sort_rows(
        (doc_id, compute_digest(text, rarity), 1.0, None)
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
