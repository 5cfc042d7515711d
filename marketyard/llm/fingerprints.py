"""Similarity digests based on statistically improbable features (Roussev, 2010).

Each 64-byte window of a text gets an entropy score, and scores are ranked by their rarity in the corpus. A window is
selected as a feature if it is the rarest in enough of its neighbourhoods. Selection depends only on nearby bytes, so
an edit affects only the features around it. Features are inserted into a sequence of small Bloom filters, and two
digests are compared by how far their bit overlap exceeds what is expected by chance.
"""

import base64
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from marketyard.llm.arrays import (
    hash_slices,
    sizes_to_offsets,
    sliding_minima,
    get_utf8_buffers,
)
from marketyard.llm.corpus import text_or_empty
from marketyard.llm.tasks import (
    Batches,
    Columns,
    make_block_udf,
    to_bytes_array,
    map_partitions,
)

WINDOW_BYTES = 64
NEIGHBOURHOOD_SIZE = 64
MIN_VOTES = 16
MAX_ENTROPY_SCORE = 1000
# Windows at or below this score, such as padding, match across unrelated texts however rare they are.
LOW_ENTROPY_THRESHOLD = 100
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

_STRIPE_BYTES = 1 << 16
_POSITION_BITS = 20
_FRACTION_BITS = 10


def _compute_entropy_deltas() -> np.ndarray:
    """Compute the fixed-point decrease in a window's score when a byte's count goes from n to n + 1."""
    counts = np.arange(WINDOW_BYTES + 1)
    entropy_terms = (
        counts * np.log2(np.maximum(counts, 1)) / (WINDOW_BYTES * np.log2(WINDOW_BYTES))
    )
    return np.diff(
        np.round(entropy_terms * (MAX_ENTROPY_SCORE << _FRACTION_BITS))
    ).astype(np.int32)


_ENTROPY_DELTAS = _compute_entropy_deltas()


def fit_rarity_ranks(docs: DataFrame) -> list[int]:
    """Rank each entropy score from 0 to 1000 by its frequency across all windows in the corpus, rarest first.

    Digests are comparable only if they were built with the same ranks, so store the ranks alongside them.
    """

    def count_scores(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(MAX_ENTROPY_SCORE + 1, np.int64)
        for batch in batches:
            for _, core_slice, scores, bytes_left in _iter_stripes(
                *get_utf8_buffers(batch["text"])
            ):
                counts += np.bincount(
                    scores[core_slice][bytes_left[core_slice] >= WINDOW_BYTES],
                    minlength=len(counts),
                )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_partitions(
        docs.select(text_or_empty().alias("text")),
        count_scores,
        "score long, windows long",
    )
    score_counts = dict(partial_counts.groupBy("score").sum("windows").collect())
    by_rarity = sorted(
        range(MAX_ENTROPY_SCORE + 1),
        key=lambda score: (
            score <= LOW_ENTROPY_THRESHOLD,
            score_counts.get(score, 0),
            score,
        ),
    )
    return np.argsort(by_rarity).tolist()


def fingerprint(text: Column | str, rarity: Sequence[int]) -> Column:
    """Compute the Base64 similarity digest of a text: 256 bytes per 160 features, about 3% of a long text's size.

    Null text is treated as empty. A text that is too short or too uniform to have any features is hashed whole as a
    single feature, so it matches only exact duplicates.
    """
    return make_block_udf(
        partial(digests, rarity=np.array(rarity, np.int32)), "string"
    )(text_or_empty(text))


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Score the containment of the smaller digest in the larger one, from 0 to 1. Return null if either is null."""

    def compare_batch(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        pairs = zip(to_bytes_array(left_digests), to_bytes_array(right_digests))
        return pa.array(
            [
                compare_digests(left, right) if left and right else None
                for left, right in pairs
            ],
            pa.float64(),
        )

    return make_block_udf(compare_batch, "double")(first, second)


def fingerprint_documents(
    docs: DataFrame, rarity: Sequence[int] | None = None
) -> DataFrame:
    """Add a `fingerprint` column computed from `text`, replacing any existing column of that name."""
    return docs.withColumn(
        "fingerprint",
        fingerprint("text", fit_rarity_ranks(docs) if rarity is None else rarity),
    )


def entropy_scores(data: np.ndarray) -> np.ndarray:
    """Compute each window's Shannon entropy, scaled to 0-1000, as a running sum over bytes entering and leaving."""
    equal_before, equal_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        equal = (data[distance:] == data[:-distance]).view(np.uint8)
        equal_before[distance:] += equal
        equal_after[:-distance] += equal
    deltas = _ENTROPY_DELTAS.take(equal_before)
    deltas[WINDOW_BYTES:] -= _ENTROPY_DELTAS.take(equal_after[:-WINDOW_BYTES])
    return MAX_ENTROPY_SCORE - (
        np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :] >> _FRACTION_BITS
    )


def select_features(
    data: np.ndarray, offsets: np.ndarray, rarity: np.ndarray
) -> np.ndarray:
    """Return the start offsets of windows with enough votes. Each neighbourhood votes for its leftmost rarest window."""
    selected = [np.zeros(0, np.int64)]
    for start, core_slice, scores, bytes_left in _iter_stripes(data, offsets):
        sort_keys = rarity.take(scores) << _POSITION_BITS | np.arange(
            len(scores), dtype=np.int32
        )
        rarest_positions = sliding_minima(sort_keys, NEIGHBOURHOOD_SIZE) & (
            (1 << _POSITION_BITS) - 1
        )
        within_text = (
            bytes_left[: len(rarest_positions)] >= WINDOW_BYTES + NEIGHBOURHOOD_SIZE - 1
        )
        votes = np.bincount(rarest_positions[within_text], minlength=len(scores))
        selected.append(
            start
            + np.flatnonzero(
                (votes[core_slice] >= MIN_VOTES)
                & (scores[core_slice] > LOW_ENTROPY_THRESHOLD)
            )
        )
    return np.concatenate(selected)


def digests(texts: pa.Array, rarity: np.ndarray) -> pa.Array:
    """Build the Base64-encoded sequence of Bloom filters for each text."""
    data, offsets = get_utf8_buffers(texts)
    starts = select_features(data, offsets, rarity)
    text_indices = offsets.searchsorted(starts, "right") - 1
    featureless = np.setdiff1d(np.arange(len(texts)), text_indices)
    hashes = hash_slices(
        data,
        np.r_[starts, offsets[featureless]],
        np.r_[starts + WINDOW_BYTES, offsets[featureless + 1]],
    )
    text_indices = np.r_[text_indices, featureless]

    unique_indices = np.sort(
        np.unique(hashes + text_indices.astype(np.uint64), return_index=True)[1]
    )
    sorted_indices = unique_indices[
        np.argsort(text_indices[unique_indices], kind="stable")
    ]
    hashes = hashes[sorted_indices]
    text_indices = text_indices[sorted_indices]
    feature_counts = np.bincount(text_indices, minlength=len(texts))
    filter_offsets = sizes_to_offsets(-(-feature_counts // FEATURES_PER_FILTER))
    filter_indices = (
        filter_offsets[text_indices]
        + (
            np.arange(len(text_indices))
            - sizes_to_offsets(feature_counts)[text_indices]
        )
        // FEATURES_PER_FILTER
    )

    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, positions = np.divmod(hashes, FILTER_BITS)
        bits[filter_indices, positions] = True
    filters = np.packbits(bits, axis=1)
    return pa.array(
        [
            base64.b64encode(filters[start:end])
            for start, end in zip(filter_offsets, filter_offsets[1:])
        ],
        pa.string(),
    )


def compare_digests(first: bytes | str, second: bytes | str) -> float:
    """Score each filter of the smaller digest against its best match, and return the mean weighted by set bits.

    Overlap only counts beyond three standard deviations above that expected of unrelated filters with the same fill
    ratio.
    """
    raw_digests = sorted(
        map(base64.b64decode, (first, second)),
        key=lambda raw: (int.from_bytes(raw).bit_count(), raw),
    )
    small, large = (
        np.frombuffer(raw, np.uint64).reshape(-1, FILTER_BITS // 64)
        for raw in raw_digests
    )
    fill_ratio = np.bitwise_count(large).sum(axis=1) / FILTER_BITS
    weighted_score = total_bits = 0.0
    for bloom_filter in small:
        set_bits = float(np.bitwise_count(bloom_filter).sum())
        cutoff = np.minimum(
            set_bits * fill_ratio
            + 3 * np.sqrt(set_bits * fill_ratio * (1 - fill_ratio)),
            set_bits - 0.5,
        )
        overlap = np.bitwise_count(large & bloom_filter).sum(axis=1)
        weighted_score += set_bits * max(
            0.0, ((overlap - cutoff) / (set_bits - cutoff)).max()
        )
        total_bits += set_bits
    return float(weighted_score / total_bits)


def _iter_stripes(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
    """Iterate over the bytes in cache-sized stripes that overlap by one neighbourhood.

    Yields the stripe's start offset, the slice of its windows that excludes the overlap, the scores of all its
    windows, and the number of bytes from each window's start to the end of its text.
    """
    for start in range(0, len(data) - WINDOW_BYTES + 1, _STRIPE_BYTES):
        low = max(0, start - NEIGHBOURHOOD_SIZE)
        high = min(len(data), start + _STRIPE_BYTES + NEIGHBOURHOOD_SIZE + WINDOW_BYTES)
        scores = entropy_scores(data[low:high])
        text_bounds = offsets[
            offsets.searchsorted(low, "right") - 1 : offsets.searchsorted(high) + 1
        ]
        bytes_left = np.repeat(
            text_bounds[1:], np.diff(text_bounds.clip(low, high))
        ) - np.arange(low, high)
        yield start, slice(
            start - low, start - low + _STRIPE_BYTES
        ), scores, bytes_left[: len(scores)]
