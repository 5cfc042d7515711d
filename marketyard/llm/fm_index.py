"""An FM-index (compressed full-text index) over one shard of passages, with search vectorized across query passages.

Matching statistics follow Ohlebusch et al. (2010): a match is extended to the left by backward search, and when that
fails, it is shortened on the right by moving to the parent LCP interval of the suffix array.
"""

import numpy as np

from marketyard.llm.arrays import (
    mark_run_starts,
    sizes_to_offsets,
    offsets_to_parent_indices,
)

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """An integer sequence stored as one bit vector per level, in the wavelet matrix layout suited to large alphabets."""

    def __init__(self, values: np.ndarray, alphabet_size: int):
        self._levels = []
        for shift in reversed(range(max(1, (alphabet_size - 1).bit_length()))):
            bits = (values >> shift & 1).astype(bool)
            words = np.packbits(
                np.r_[bits, np.zeros(64 - len(bits) % 64, bool)], bitorder="little"
            ).view(np.uint64)
            ones_before = sizes_to_offsets(np.bitwise_count(words)).astype(np.int32)
            self._levels.append(
                (shift, words, ones_before, len(bits) - int(ones_before[-1]))
            )
            values = np.concatenate([values.compress(~bits), values.compress(bits)])

    def descend(
        self, values: np.ndarray, ranges: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each range (two rows: starts and ends) down to the leaf for its value.

        Returns the leaf ranges and the count of smaller values in each input range.
        """
        smaller_counts = np.zeros(len(values), np.int64)
        for shift, words, ones_before, num_zeros in self._levels:
            word_index = ranges >> 6
            rank1 = ones_before.take(word_index) + np.bitwise_count(
                words.take(word_index) & _LOW_BIT_MASKS.take(ranges & 63)
            )
            rank0 = ranges - rank1
            goes_right = values >> shift & 1
            smaller_counts += goes_right * (rank0[1] - rank0[0])
            ranges = rank0 + goes_right * (num_zeros + rank1 - rank0)
        return ranges, smaller_counts


class CompactIntArray:
    """Non-negative integers stored in one byte each, with an overflow table for the few large values."""

    def __init__(self, values: np.ndarray):
        self._bytes = np.minimum(values, 255).astype(np.uint8)
        self._large_at = np.flatnonzero(values >= 255)
        self._large = values[self._large_at]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        values = self._bytes[positions].astype(np.int64)
        is_large = values == 255
        values[is_large] = self._large[self._large_at.searchsorted(positions[is_large])]
        return values


class FMIndex:
    """An index of integer-symbol passages, each tagged with its document rank. Stores neither text nor suffix array."""

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        ranks: np.ndarray,
        alphabet_size: int,
    ):
        text = np.insert(symbols.astype(np.int32) + 1, offsets[1:], 0)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)

        self._preceding = WaveletTree(text[suffix_array - 1], alphabet_size + 1)
        alphabet = np.arange(alphabet_size + 1)
        leaf_ranges, _ = self._preceding.descend(
            alphabet, np.zeros((2, len(alphabet)), np.int64)
        )
        self._leaf_to_suffix = (
            sizes_to_offsets(np.bincount(text, minlength=len(alphabet)))[:-1]
            - leaf_ranges[0]
        )

        self._ranks, dense_ranks = np.unique(ranks, return_inverse=True)
        passage_indices = offsets_to_parent_indices(offsets + np.arange(len(offsets)))
        self._documents = WaveletTree(
            dense_ranks.astype(np.int32)[passage_indices[suffix_array]],
            len(self._ranks) + 1,
        )

        self._common = CompactIntArray(lcp)
        self._smaller_before = CompactIntArray(_distance_to_previous_smaller(lcp))
        self._smaller_after = CompactIntArray(
            _distance_to_previous_smaller(lcp[::-1])[::-1]
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match in a lower-ranked document starting at each query position."""
        statistics = np.zeros(len(symbols), np.int64)
        starts, positions, dense_ranks = (
            offsets[:-1],
            offsets[1:] - 1,
            self._ranks.searchsorted(ranks),
        )
        lengths = np.zeros(len(ranks), np.int64)
        ranges = np.stack([lengths, lengths + self._size])
        while (active := positions >= starts).any():
            starts, positions, dense_ranks, lengths, ranges = (
                state.compress(active, axis=-1)
                for state in (starts, positions, dense_ranks, lengths, ranges)
            )
            extended_ranges = self._prepend(
                symbols[positions].astype(np.int64) + 1, ranges
            )
            found = self._documents.descend(dense_ranks, extended_ranges)[1] > 0
            must_shorten = ~found & (lengths > 0)
            ranges, lengths = np.where(found, extended_ranges, ranges), lengths + found
            ranges[:, must_shorten], lengths[must_shorten] = self._enclosing(
                *ranges[:, must_shorten]
            )
            statistics[positions] = lengths
            positions = positions - ~must_shorten
        return statistics

    def _prepend(self, symbols: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Run one backward search step, returning the suffix array range of each match with its symbol prepended."""
        return (
            self._preceding.descend(symbols, ranges)[0] + self._leaf_to_suffix[symbols]
        )

    def _enclosing(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP interval of each range and the length of its common prefix."""
        start_lcp = self._common[starts]
        end_lcp = self._common[ends]
        boundaries = np.where(start_lcp >= end_lcp, starts, ends)
        lengths = np.maximum(start_lcp, end_lcp)
        parent_ranges = np.stack(
            [
                boundaries - self._smaller_before[boundaries],
                boundaries + self._smaller_after[boundaries],
            ]
        )
        return np.where(lengths > 0, parent_ranges, [[0], [self._size]]), lengths


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the longest common prefix (LCP) array of adjacent suffixes.

    Each zero that terminates a passage is treated as a distinct symbol, so matches never cross passage boundaries.
    """
    size = len(text)
    keys = np.where(text == 0, np.arange(size), size + text.astype(np.int64))
    ranks_by_level = []
    while True:
        suffix_array = np.argsort(keys)
        prefix_ranks = np.empty(size, np.int32)
        prefix_ranks[suffix_array] = np.cumsum(
            mark_run_starts(keys[suffix_array]), dtype=np.int32
        )
        if prefix_ranks[suffix_array[-1]] == size:
            break
        step = 1 << len(ranks_by_level)
        ranks_by_level.append(prefix_ranks)
        keys = prefix_ranks.astype(np.int64) << 32
        keys[:-step] |= prefix_ranks[step:]

    lcp = np.zeros(size - 1, np.int64)
    for level, prefix_ranks in reversed(list(enumerate(ranks_by_level))):
        lcp += (
            prefix_ranks[suffix_array[:-1] + lcp]
            == prefix_ranks[suffix_array[1:] + lcp]
        ) * (1 << level)
    return suffix_array, np.r_[0, lcp, 0]


def _distance_to_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the distance from each positive value to the previous smaller value. `values` must start with 0."""
    candidates = np.arange(len(values)) - 1
    pending = np.flatnonzero(values)
    while len(pending := pending[values[candidates[pending]] >= values[pending]]):
        candidates[pending] = candidates[candidates[pending]]
    return np.arange(len(values)) - candidates
