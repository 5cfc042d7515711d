import random
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from marketyard.llm.jobs import link_similar_documents
from marketyard.llm.near_duplicates import (
    LshBanding,
    JoinSettings,
    compute_band_hashes,
    choose_banding,
    jaccard_join,
    deduplicate_by_class,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_words,
    generate_text,
    load_sample_rows,
    split_words,
)


def reference_duplicate_clusters(rows):
    word_lists = [split_words(text) for _, text in rows]
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        for words in word_lists
    ]
    inverted_index = defaultdict(list)
    for row_index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row_index)
    degrees = defaultdict(int)
    clusters = [{row_index} for row_index in range(len(rows))]
    for a, b in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }:
        if 5 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                clusters[a] | clusters[b],
            )
            for member in merged:
                clusters[member] = merged
    for row_index, (doc_id, _) in enumerate(rows):
        member_ids = [
            rows[member][0]
            for member in clusters[row_index]
            if rows[member][0] is not None
        ]
        yield doc_id, min(member_ids, default=None), degrees[row_index], len(
            clusters[row_index]
        )


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = choose_banding(0.8, 0.999, 256)
    assert banding == LshBanding(bands=30, rows=7)
    assert (
        banding.recall(0.8)
        >= 0.999
        > max(LshBanding(29, 7).recall(0.8), LshBanding(32, 8).recall(0.8))
    )
    with pytest.raises(ValueError):
        choose_banding(0.1, 0.999, 8)


def test_band_collision_rate_matches_theoretical_probability():
    word_lists = [generate_words(seed, 104) for seed in range(400)]
    texts = pa.array(
        [
            " ".join(window)
            for words in word_lists
            for window in (words[:94], words[10:])
        ]
    )
    band_hashes = compute_band_hashes(texts, 5, LshBanding(30, 7)).to_pylist()
    collisions = [
        len(set(a) & set(b)) for a, b in zip(band_hashes[::2], band_hashes[1::2])
    ]
    assert sum(collisions) / (30 * len(collisions)) == pytest.approx(0.8**7, rel=0.06)
    assert collisions.count(0) <= 2


def test_sample_matches_brute_force(spark, sample_dir):
    expected = sort_rows(
        reference_duplicate_clusters(load_sample_rows(spark, sample_dir))
    )
    assert collect_sorted_rows(link_similar_documents(spark, sample_dir)) == expected


def test_multi_cell_cluster_transitive_chain_and_edge_cases_match_brute_force(spark):
    rng = random.Random(0)
    template = generate_words(1, 150)
    chain_words = generate_words(2, 400)
    rows = [
        (
            100 + n,
            " ".join(f"x{n}" if rng.random() < 0.012 else word for word in template),
        )
        for n in range(150)
    ]
    # Adjacent documents in this chain have a Jaccard similarity of exactly 0.8.
    rows += [(400 - n, " ".join(chain_words[10 * n : 10 * n + 94])) for n in range(12)]
    rows += EDGE_CASE_ROWS
    result = jaccard_join(
        documents(spark, rows, clashing=True), JoinSettings(cell_bytes=50_000)
    )
    assert collect_sorted_rows(result) == sort_rows(reference_duplicate_clusters(rows))


def test_deduplication_keeps_first_row_of_each_cluster_unchanged(spark):
    originals = [
        (1, generate_text(1), "en", "web"),
        (3, generate_text(2), None, None),
        (None, generate_text(3), "de", "web"),
        (8, None),
    ]
    duplicates = [
        originals[0],
        (2, generate_text(1) + " more"),
        (None, generate_text(2)),
        (9, ""),
    ]
    deduplicated = deduplicate_by_class(
        documents(spark, duplicates + originals, clashing=True)
    )
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        documents(spark, originals, clashing=True)
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).count() == 0
