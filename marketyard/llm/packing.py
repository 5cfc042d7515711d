"""Pack training examples into sequences with limits on tokens, segments and loss tokens.

Uses vector bin packing with the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011): each sequence
repeatedly takes the piece whose demand vector has the largest dot product with its remaining capacity. Each task
packs its own partition in pools of bounded size, so neither texts nor tokens are shuffled.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, islice
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketyard.llm.corpus import text_or_empty
from marketyard.llm.tasks import (
    BLOCK_BYTES,
    Batches,
    Columns,
    get_block_slices,
    to_bytes_array,
    map_partitions,
    release_memory,
)
from marketyard.llm.tokenizer import ID_BYTES, load_codec, read_tokenizer_definition

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, loss_tokens long, doc_tokens long, sequence_id long, offset long,"
    " token_bytes binary"
)


class SequenceLimits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 2048
    segments: int = 32
    loss_tokens: int = 2016


class Piece(NamedTuple):
    """Tokens `start` to `end` of an example whose first `prompt_tokens` tokens are masked from the loss."""

    doc_id: int | None
    ids: bytes
    prompt_tokens: int
    start: int
    end: int

    @property
    def demand(self) -> tuple[int, int, int]:
        return (
            self.end - self.start,
            1,
            max(0, self.end - max(self.start, self.prompt_tokens)),
        )

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple["Piece", "Piece"]:
        """Split the piece into the longest prefix within both limits and the remainder."""
        split_point = min(
            self.end,
            self.start + max_tokens,
            max(self.start, self.prompt_tokens) + max_loss_tokens,
        )
        return self._replace(end=split_point), self._replace(start=split_point)


def pack_examples(
    examples_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt_chars: Column | None = None,
    max_gap: int | None = None,
    pool_size: int = 4096,
) -> DataFrame:
    """Tokenize each example (`doc_id`, `text`), append `end_id`, and pack the tokens into sequences within `limits`.

    The first `prompt_chars` characters are the prompt. Its token count sets how many leading tokens are masked from
    the loss. An example is split if it exceeds a limit on its own. If `max_gap` is set, an example is also split to
    fill a sequence that would otherwise have unused capacity for more than `max_gap` loss tokens.

    Returns one row per piece: `doc_id`, its `start` and `length` within the example's `doc_tokens`, `loss_tokens`
    (always at the end of the piece), `sequence_id`, its `offset` in that sequence, and `token_bytes`, the token IDs as
    little-endian unsigned 32-bit integers. Null text is treated as empty and produces only `end_id`; a null prompt
    length is treated as 0. Every row is packed, even if its `doc_id` is null or duplicated. Other columns are ignored.
    Each partition is sorted before packing, so a retried task produces the same sequences.
    """
    if min(*limits, pool_size) < 1:
        raise ValueError("The limits and the pool size must be positive")
    prompt = (
        F.lit("")
        if prompt_chars is None
        else text_or_empty(F.left(text_or_empty(), prompt_chars.cast("int")))
    )
    input_df = examples_df.select(
        F.col("doc_id").cast("long"),
        prompt.alias("prompt"),
        text_or_empty().alias("text"),
    )
    read_pieces = partial(
        _read_pieces,
        definition=read_tokenizer_definition(tokenizer_path),
        end_id=end_id,
        limits=limits,
    )

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        pieces = read_pieces(batches)
        pool = list(islice(pieces, pool_size))
        while pool:
            sequences = fill_sequences(pool, limits, max_gap)
            pool = list(islice(pieces, pool_size))
            if pool:
                # The last sequence holds the leftover pieces and may be underfilled, so repack it with the next pool.
                pool += sequences.pop()
            yield from _iter_output_blocks(sequences, sequence_ids, limits)

    return map_partitions(
        input_df.sortWithinPartitions(*input_df.columns), pack_partition, _PIECE_SCHEMA
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_bytes`, `segment_lengths` and `segment_loss_tokens`."""
    segments = F.sort_array(
        F.collect_list(F.struct("offset", "length", "loss_tokens", "token_bytes"))
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(segments.alias("segments"))
        .select(
            "sequence_id",
            F.aggregate(
                "segments.token_bytes", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("token_bytes"),
            F.col("segments.length").alias("segment_lengths"),
            F.col("segments.loss_tokens").alias("segment_loss_tokens"),
        )
    )


def fill_sequences(
    pool: list[Piece], limits: SequenceLimits, max_gap: int | None = None
) -> list[list[Piece]]:
    """Greedily fill sequences one at a time from a pool of pieces. Each piece must fit in an empty sequence."""
    pool = list(pool)
    demands = np.array([piece.demand for piece in pool], float).T.copy()
    pending = np.ones(len(pool), bool)
    scale = 1 / np.array(limits, float) ** 2
    sequences = []
    while pending.any():
        capacity, sequence = np.array(limits), []
        while capacity[0] and capacity[1]:
            scores = (capacity * scale) @ demands * pending
            fits = pending & (demands[0] <= capacity[0]) & (demands[2] <= capacity[2])
            if fits.any():
                best_index = np.argmax(scores * fits)
                piece, pending[best_index] = pool[best_index], False
            elif (
                max_gap is not None
                and min(capacity[0], capacity[2]) > max_gap
                and pending.any()
            ):
                best_index = np.argmax(scores)
                piece, pool[best_index] = pool[best_index].cut(
                    int(capacity[0]), int(capacity[2])
                )
                demands[:, best_index] = pool[best_index].demand
            else:
                break
            sequence.append(piece)
            capacity -= piece.demand
        sequences.append(sequence)
    return sequences


def _read_pieces(
    batches: Batches, definition: str, end_id: int, limits: SequenceLimits
) -> Iterator[Piece]:
    end_token_bytes = end_id.to_bytes(ID_BYTES, "little")
    for batch in batches:
        codec = load_codec(definition)
        release_memory()
        for block in get_block_slices(batch["text"]):
            encoded_prompts, encoded_texts = (
                to_bytes_array(codec.encode(batch[name][block]))
                for name in ("prompt", "text")
            )
            for doc_id, prompt_ids, ids in zip(
                batch["doc_id"][block].to_pylist(), encoded_prompts, encoded_texts
            ):
                remainder = Piece(
                    doc_id,
                    ids + end_token_bytes,
                    min(len(prompt_ids), len(ids)) // ID_BYTES,
                    0,
                    len(ids) // ID_BYTES + 1,
                )
                while remainder.start < remainder.end:
                    head, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
                    yield head


def _iter_output_blocks(
    sequences: list[list[Piece]], sequence_ids: Iterator[int], limits: SequenceLimits
) -> Iterator[Columns]:
    """Yield the pieces in blocks of about 1 MB, because each block is copied several times when leaving the worker."""
    sequences_per_block = max(1, BLOCK_BYTES // (limits.tokens * ID_BYTES))
    for start in range(0, len(sequences), sequences_per_block):
        block = sequences[start : start + sequences_per_block]
        yield zip(
            *(
                row
                for sequence in block
                for row in _iter_piece_rows(sequence, next(sequence_ids))
            )
        )


def _iter_piece_rows(sequence: list[Piece], sequence_id: int) -> Iterator[tuple]:
    offset = 0
    for piece in sequence:
        length, _, loss_tokens = piece.demand
        ids = piece.ids[piece.start * ID_BYTES : piece.end * ID_BYTES]
        yield piece.doc_id, piece.start, length, loss_tokens, len(
            piece.ids
        ) // ID_BYTES, sequence_id, offset, ids
        offset += length
