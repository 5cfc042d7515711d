"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) that detects and classifies short entities.

A text is split into segments: entities of up to `MAX_SPAN_TOKENS` tokens, and single tokens outside any entity. The
score of a segmentation is the sum of its segment scores and label transition scores. A segment is scored on
span-level features (length, digit count and shape pattern) as well as on its tokens and their neighbours. Outside
tokens score 0.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from marketyard.llm.arrays import (
    hash_slices,
    mix64,
    offsets_to_parent_indices,
    get_utf8_buffers,
)

MAX_SPAN_TOKENS = 6

_SEPARATORS = b" \t\n\v\f\r,;:=\"'`<>[]{}|!?*#$%&."
# A token's shape is a bitmask with one bit set for each of these byte groups that it contains.
_SHAPE_GROUPS = [
    bytes([*range(97, 123), *range(128, 256)]),
    bytes(range(65, 91)),
    b"0123456789",
    b"@",
    b".",
    b"-/",
    b"()",
    b"+",
]
_GAP_GROUPS = [b" ", b"\n\r", b".", b",", b":="]
_LEXICON_SIZE = 1024
_MAX_DIGITS = 24
_MAX_BYTES = 63
_PATTERN_BUCKETS = 1 << 14
_CHUNK_TOKENS = 48

_TOKEN_FEATURE_SIZES = [
    _LEXICON_SIZE + 1,
    1 << len(_SHAPE_GROUPS),
    _MAX_DIGITS + 1,
    len(_GAP_GROUPS) + 1,
]
_TOKEN_FEATURE_DIM = sum(_TOKEN_FEATURE_SIZES) + 1
# Context token offsets per role: "opening" is relative to a segment's first token, and "closing" to its last.
_ROLE_OFFSETS = {"opening": (-2, -1, 0), "inside": (0,), "closing": (0, 1)}
_SPAN_FEATURE_SIZES = [
    MAX_SPAN_TOKENS,
    _MAX_DIGITS + 1,
    _MAX_BYTES + 1,
    _PATTERN_BUCKETS,
]
_SPAN_FEATURE_OFFSETS = _TOKEN_FEATURE_DIM * sum(
    map(len, _ROLE_OFFSETS.values())
) + np.cumsum([0, *_SPAN_FEATURE_SIZES])


def _build_byte_table(groups: Sequence[bytes], values: Sequence[int]) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for group, value in zip(groups, values):
        table[list(group)] = value
    return table


_IS_SEPARATOR = _build_byte_table([_SEPARATORS], [1]).astype(bool)
_SHAPE_BITS = _build_byte_table(
    _SHAPE_GROUPS, [1 << bit for bit in range(len(_SHAPE_GROUPS))]
)
_GAP_TYPES = _build_byte_table(_GAP_GROUPS, range(1, len(_GAP_GROUPS) + 1))


class Span(NamedTuple):
    """An entity span, as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


class Tokens:
    """A tokenized batch of texts. Tokens are split on whitespace and punctuation, except for a period inside a token."""

    def __init__(self, texts: pa.Array):
        data, offsets = get_utf8_buffers(texts)
        self._text_starts = offsets + np.arange(len(offsets))
        self.data = data = np.insert(data, offsets[1:], ord("\n"))
        in_token = np.r_[False, ~_IS_SEPARATOR.take(data)]
        in_token[1:-1] |= (data[:-1] == ord(".")) & in_token[:-2] & in_token[2:]
        boundaries = np.flatnonzero(in_token[1:] != in_token[:-1])
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = self.starts.searchsorted(self._text_starts)
        self.owners = offsets_to_parent_indices(self.offsets)
        self.words = hash_slices(
            np.frombuffer(data.tobytes().lower(), np.uint8), self.starts, self.ends
        )
        self.shapes = np.bitwise_or.reduceat(
            _SHAPE_BITS.take(data) * in_token[1:], self.starts
        )
        digit_positions = np.flatnonzero((data >= ord("0")) & (data <= ord("9")))
        self.digits = np.bincount(
            self.ends.searchsorted(digit_positions, "right"), minlength=len(self)
        )
        self.gaps = _GAP_TYPES.take(data[self.ends])
        self._continuations = np.flatnonzero(data & 0xC0 == 0x80)

    def __len__(self) -> int:
        return len(self.starts)

    def code_points(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of the given tokens within their texts."""
        text_starts, starts, ends = (
            byte_offsets - self._continuations.searchsorted(byte_offsets)
            for byte_offsets in (
                self._text_starts[self.owners[tokens]],
                self.starts[tokens],
                self.ends[tokens],
            )
        )
        return starts - text_starts, ends - text_starts


class SegmentFeatures:
    """The features of all candidate segments, as row indices into the weight matrix."""

    def __init__(self, tokens: Tokens, lexicon: np.ndarray):
        num_tokens = len(tokens)
        lexicon_indices = lexicon.searchsorted(tokens.words)
        word_ids = np.where(
            np.append(lexicon, np.uint64(0))[lexicon_indices] == tokens.words,
            lexicon_indices + 1,
            0,
        )
        attributes = np.stack(
            [
                word_ids,
                tokens.shapes,
                np.minimum(tokens.digits, _MAX_DIGITS),
                tokens.gaps,
            ]
        )
        attributes = (
            attributes + np.cumsum([1, *_TOKEN_FEATURE_SIZES[:-1]])[:, None]
        ).astype(np.int32)
        padded = np.pad(attributes, ((0, 0), (2, 2)))
        text_indices = np.pad(tokens.owners, 2, constant_values=-1)

        def shift_features(offset: int) -> np.ndarray:
            return padded[:, 2 + offset :][:, :num_tokens] * (
                text_indices[2 + offset :][:num_tokens] == tokens.owners
            )

        base_indices = iter(range(0, _SPAN_FEATURE_OFFSETS[0], _TOKEN_FEATURE_DIM))
        self.of_tokens = {
            role: np.concatenate(
                [shift_features(offset) + next(base_indices) for offset in offsets]
            )
            for role, offsets in _ROLE_OFFSETS.items()
        }
        self.room = tokens.offsets[tokens.owners + 1] - np.arange(num_tokens)
        self._tokens = tokens

    def of_spans(self, window: slice) -> Iterator[np.ndarray]:
        """For each segment length, yield the span-level features of the segments contained in `window`."""
        tokens = self._tokens
        starts = tokens.starts[window]
        ends = tokens.ends[window]
        shapes = tokens.shapes[window]
        gaps = tokens.gaps[window]
        token_digits = span_digits = tokens.digits[window]
        signatures = shapes + (np.minimum(token_digits, _MAX_DIGITS) << 8).astype(
            np.uint64
        )
        pattern_hash = mix64(signatures)
        for length_idx in range(min(MAX_SPAN_TOKENS, len(starts))):
            if length_idx:
                span_digits = span_digits[:-1] + token_digits[length_idx:]
                pattern_hash = mix64(
                    pattern_hash[:-1]
                    + (signatures[length_idx:] << 3)
                    + gaps[length_idx - 1 : -1]
                )
            span_bytes = np.minimum(
                ends[length_idx:] - starts[: len(span_digits)], _MAX_BYTES
            )
            values = [
                np.full(len(span_digits), length_idx),
                np.minimum(span_digits, _MAX_DIGITS),
                span_bytes,
                pattern_hash & (_PATTERN_BUCKETS - 1),
            ]
            yield np.array(values, np.int32) + _SPAN_FEATURE_OFFSETS[:-1, None].astype(
                np.int32
            )

    def scores(
        self, weights: np.ndarray, window: slice = slice(None)
    ) -> Iterator[np.ndarray]:
        """For each segment length, yield the score per entity type of the segments contained in `window`."""
        opening, inside, closing = (
            _sum_weights(weights, feature_ids[:, window])
            for feature_ids in self.of_tokens.values()
        )
        for length_idx, feature_ids in enumerate(self.of_spans(window)):
            opening = opening[: feature_ids.shape[1]] + inside[length_idx:]
            scores = _sum_weights(weights, feature_ids) + opening + closing[length_idx:]
            scores[self.room[window][: len(scores)] <= length_idx] = -np.inf
            yield scores


class SemiCRF(NamedTuple):
    """A trained model. In `transitions`, label 0 is the outside label and the rest follow the order of `kinds`."""

    kinds: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def tag(self, texts: pa.Array, stripe: int = 8192) -> list[list[Span]]:
        """Return the entities in the highest-scoring segmentation of each text.

        A candidate entity is pruned unless it outscores labelling its tokens as outside for some pair of neighbouring
        labels. This bound is exact and leaves only a few segments for Viterbi decoding.
        """
        tokens = Tokens(texts)
        features = SegmentFeatures(tokens, self.lexicon)
        transitions = self.transitions
        max_gains = (transitions[:, 1:] - transitions[:, :1]).max(axis=0) + (
            transitions[1:] - transitions[0]
        ).max(axis=1)
        candidates = defaultdict(list)
        for stripe_start in range(0, len(tokens), stripe):
            for length_idx, scores in enumerate(
                features.scores(
                    self.weights,
                    slice(stripe_start, stripe_start + stripe + MAX_SPAN_TOKENS),
                )
            ):
                for offset, kind_idx in zip(
                    *np.divmod(
                        np.flatnonzero(scores[:stripe] > -max_gains), len(self.kinds)
                    )
                ):
                    start = int(stripe_start + offset)
                    segment = (
                        start,
                        start + length_idx + 1,
                        int(kind_idx) + 1,
                        float(scores[offset, kind_idx]),
                    )
                    candidates[tokens.owners[start]].append(segment)

        entities = [[] for _ in range(len(texts))]
        for text_idx, text_candidates in candidates.items():
            for start, end, label in viterbi_decode(text_candidates, transitions):
                starts, ends = tokens.code_points(np.array([start, end - 1]))
                entities[text_idx].append(
                    Span(self.kinds[label - 1], int(starts[0]), int(ends[1]))
                )
        return entities


def viterbi_decode(
    candidates: list[tuple[int, int, int, float]], transitions: np.ndarray
) -> list[tuple[int, int, int]]:
    """Select the non-overlapping segments (start, end, label, score) with the highest total score using Viterbi."""
    transition_scores = transitions.tolist()
    best_outside = (0.0, None)
    # Best path by end position and last label, kept while another segment could still follow it directly.
    open_paths = defaultdict(dict)

    def find_best_predecessor(label: int, predecessors: Iterable[tuple]) -> tuple:
        scored_paths = (
            (score + transition_scores[prev_label][label], path)
            for prev_label, (score, path) in [(0, best_outside), *predecessors]
        )
        return max(scored_paths, key=lambda scored_path: scored_path[0])

    def close_paths_before(position: float) -> tuple:
        closed_paths = [
            path
            for end in sorted(open_paths)
            if end < position
            for path in open_paths.pop(end).items()
        ]
        return find_best_predecessor(0, closed_paths)

    for start, group in groupby(sorted(candidates), key=lambda candidate: candidate[0]):
        best_outside = close_paths_before(start)
        for _, end, label, segment_score in group:
            score, path = find_best_predecessor(label, open_paths[start].items())
            if score + segment_score > open_paths[end].get(label, (-np.inf,))[0]:
                open_paths[end][label] = score + segment_score, (
                    (start, end, label),
                    path,
                )

    best_segments, (_, path) = [], close_paths_before(np.inf)
    while path:
        segment, path = path
        best_segments.append(segment)
    return best_segments[::-1]


def fit_semi_crf(
    texts: Sequence[str],
    spans: Sequence[Sequence[Span]],
    epochs: int = 6,
    batch_size: int = 128,
    learning_rate: float = 0.4,
) -> SemiCRF:
    """Train the model by maximizing the conditional likelihood of the labelled segmentations with AdaGrad.

    Spans are expanded to token boundaries. A span longer than `MAX_SPAN_TOKENS` tokens is split into several
    entities, and a span that overlaps an earlier one is trimmed to start where that one ends.
    """
    kinds = sorted({span.kind for text_spans in spans for span in text_spans})
    batches = [
        _TrainingBatch(
            texts[start : start + batch_size], spans[start : start + batch_size], kinds
        )
        for start in range(0, len(texts), batch_size)
    ]
    batches = [batch for batch in batches if len(batch.tokens)]
    words, counts = np.unique(
        np.concatenate([batch.tokens.words for batch in batches]), return_counts=True
    )
    top_indices = np.argsort(-counts, kind="stable")[:_LEXICON_SIZE]
    lexicon = np.sort(words[top_indices[counts[top_indices] >= 3]])
    features = [SegmentFeatures(batch.tokens, lexicon) for batch in batches]

    weights = np.zeros((_SPAN_FEATURE_OFFSETS[-1], len(kinds)), np.float32)
    transitions = np.zeros((len(kinds) + 1,) * 2)
    # Very few segments are entities, so initialize every length weight with a negative bias.
    weights[_SPAN_FEATURE_OFFSETS[0] : _SPAN_FEATURE_OFFSETS[1]] = -8
    accumulators = [np.ones_like(weights), np.full_like(transitions, 1e4)]
    for _ in range(epochs):
        for batch, batch_features in zip(batches, features):
            gradients = batch.gradients(batch_features, weights, transitions)
            for params, gradient, accumulator in zip(
                (weights, transitions), gradients, accumulators
            ):
                accumulator += gradient**2
                params += learning_rate * gradient / np.sqrt(accumulator)
            transitions[0, 0] = 0
    return SemiCRF(kinds, lexicon, weights, transitions)


def compute_segment_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on scores indexed by start, length - 1, label and sequence. The initial label is outside.

    Returns the marginal probability of each segment and the expected count of each transition.
    """
    num_steps, num_lengths, num_labels, num_sequences = scores.shape
    transition_scores = transitions[:, :, None]
    alpha_end, alpha_start, beta_end, beta_start = np.full(
        (4, num_steps + num_lengths, num_labels, num_sequences), -np.inf
    )
    alpha_end[0, 0] = beta_end[num_steps] = 0
    for t in range(num_steps):
        alpha_start[t] = _logsumexp(alpha_end[t][:, None] + transition_scores)
        lookback = np.arange(min(num_lengths, t + 1))
        alpha_end[t + 1] = _logsumexp(
            alpha_start[t - lookback] + scores[t - lookback, lookback]
        )
    for t in reversed(range(num_steps)):
        beta_start[t] = _logsumexp(scores[t] + beta_end[t + 1 : t + 1 + num_lengths])
        beta_end[t] = _logsumexp(
            beta_start[t][:, None] + transition_scores.swapaxes(0, 1)
        )

    log_z = beta_end[0, 0]
    segment_beta = beta_end[np.arange(num_steps)[:, None] + np.arange(num_lengths) + 1]
    expected_transitions = np.exp(
        alpha_end[:num_steps, :, None]
        + transition_scores
        + beta_start[:num_steps, None]
        - log_z
    ).sum(axis=(0, 3))
    return (
        np.exp(alpha_start[:num_steps, None] + scores + segment_beta - log_z),
        expected_transitions,
    )


class _TrainingBatch:
    """Labelled texts, chunked at segment boundaries so that forward-backward can be vectorized across chunks."""

    def __init__(
        self, texts: Sequence[str], spans: Sequence[Sequence[Span]], kinds: list[str]
    ):
        self.tokens = tokens = Tokens(pa.array(texts, pa.string()))
        starts, ends = tokens.code_points(np.arange(len(tokens)))
        self.truth = np.zeros((len(tokens), MAX_SPAN_TOKENS, len(kinds)), bool)
        labels = np.zeros(len(tokens), int)
        is_continuation = np.zeros(len(tokens), bool)
        for text_spans, text_start, text_end in zip(
            spans, tokens.offsets, tokens.offsets[1:]
        ):
            labelled_end = text_start
            for span in sorted(text_spans, key=lambda span: span.start):
                span_end = text_start + starts[text_start:text_end].searchsorted(
                    span.end
                )
                for start in range(
                    max(
                        labelled_end,
                        text_start
                        + ends[text_start:text_end].searchsorted(span.start, "right"),
                    ),
                    span_end,
                    MAX_SPAN_TOKENS,
                ):
                    labelled_end = min(start + MAX_SPAN_TOKENS, span_end)
                    self.truth[
                        start, labelled_end - start - 1, kinds.index(span.kind)
                    ] = True
                    (
                        labels[start:labelled_end],
                        is_continuation[start + 1 : labelled_end],
                    ) = (kinds.index(span.kind) + 1, True)

        token_indices = np.arange(len(tokens))
        segment_starts = np.maximum.accumulate(token_indices * ~is_continuation)
        chunk_starts = np.unique(
            segment_starts[
                (token_indices - tokens.offsets[tokens.owners]) % _CHUNK_TOKENS == 0
            ]
        )
        self.pieces = chunk_starts.searchsorted(token_indices, "right") - 1
        self.places = token_indices - chunk_starts[self.pieces]

        self.true_moves = np.zeros((len(kinds) + 1,) * 2)
        np.add.at(
            self.true_moves,
            (
                (np.roll(labels, 1) * (self.places > 0))[~is_continuation],
                labels[~is_continuation],
            ),
            1,
        )
        np.add.at(self.true_moves, (labels[chunk_starts - 1], 0), 1)

    def gradients(
        self, features: SegmentFeatures, weights: np.ndarray, transitions: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the feature weights and the transitions, as observed minus expected counts."""
        lattice = np.full(
            (
                self.places.max() + 2,
                MAX_SPAN_TOKENS,
                len(transitions),
                self.pieces.max() + 1,
            ),
            -np.inf,
        )
        lattice[:, 0, 0] = 0
        for length_idx, scores in enumerate(features.scores(weights)):
            lattice[
                self.places[: len(scores)], length_idx, 1:, self.pieces[: len(scores)]
            ] = scores
        marginals, expected_transitions = compute_segment_marginals(
            lattice, transitions
        )
        residuals = self.truth - marginals[self.places, :, 1:, self.pieces]

        gradient = np.zeros(weights.shape)
        opening, inside, closing = np.zeros((3, len(residuals), weights.shape[1]))
        for length_idx, feature_ids in enumerate(features.of_spans(slice(None))):
            span_residuals = residuals[: feature_ids.shape[1], length_idx]
            _scatter_add(gradient, feature_ids, span_residuals)
            opening[: len(span_residuals)] += span_residuals
            closing[length_idx:] += span_residuals
            inside[length_idx:] += residuals[: len(span_residuals), length_idx:].sum(
                axis=1
            )
        for feature_ids, role_residuals in zip(
            features.of_tokens.values(), (opening, inside, closing)
        ):
            _scatter_add(gradient, feature_ids, role_residuals)
        return [gradient, self.true_moves - expected_transitions]


def _sum_weights(weights: np.ndarray, feature_ids: np.ndarray) -> np.ndarray:
    total = weights.take(feature_ids[0], axis=0)
    for ids in feature_ids[1:]:
        total += weights.take(ids, axis=0)
    return total


def _scatter_add(
    gradient: np.ndarray, feature_ids: np.ndarray, updates: np.ndarray
) -> None:
    for kind_idx, column in enumerate(updates.T):
        gradient[:, kind_idx] += np.bincount(
            feature_ids.ravel(), np.tile(column, len(feature_ids)), len(gradient)
        )


def _logsumexp(terms: np.ndarray) -> np.ndarray:
    """Compute a numerically stable log-sum-exp along the first axis."""
    max_term = np.maximum(terms.max(axis=0), -1e30)
    with np.errstate(divide="ignore"):
        return max_term + np.log(np.exp(terms - max_term).sum(axis=0))
