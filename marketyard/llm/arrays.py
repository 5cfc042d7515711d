"""Vectorized NumPy helpers for concatenated text buffers: word splitting, hashing and sliding windows."""

import numpy as np
import pyarrow as pa
import xxhash

_LANE_BYTES = 8
_MAX_VECTORIZED_BYTES = 64
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data buffer and the zero-based offsets (one per text, plus the end) of a null-free array."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.r_[0, np.cumsum(sizes, dtype=np.int64)]


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(_LANE_BYTES, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    hashes = mix64(sizes.astype(np.uint64) + 1)
    hashes = mix64(
        hashes ^ (lanes[starts] & _LANE_MASKS[np.minimum(sizes, _LANE_BYTES)])
    )
    pending = np.flatnonzero(sizes > _LANE_BYTES)
    for offset in range(_LANE_BYTES, _MAX_VECTORIZED_BYTES, _LANE_BYTES):
        remaining = sizes[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                lanes[starts[pending] + offset]
                & _LANE_MASKS[np.minimum(remaining, _LANE_BYTES)]
            )
        )
        pending = pending[remaining > _LANE_BYTES]
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]]) for i in pending
    ]
    return hashes


def sliding_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes, in O(log width) passes."""
    for step in _doubling_steps(width):
        hashes = mix64(hashes[:-step]) + hashes[step:]
    return hashes


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> list[int]:
    return [
        min(1 << power, width - (1 << power))
        for power in range((width - 1).bit_length())
    ]


class WordSpans:
    """The words in a batch of texts, split on ASCII whitespace and stored as byte ranges of `data`."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = get_utf8_buffers(texts)
        in_word = ~is_space(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = self.starts.searchsorted(self.text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each `width`-word window. Windows never span two texts."""
        offsets = sizes_to_offsets(np.maximum(self.counts - width + 1, 0))
        text_indices = offsets_to_parent_indices(offsets)
        return (
            text_indices,
            np.arange(offsets[-1]) + (self.offsets - offsets)[text_indices],
        )
