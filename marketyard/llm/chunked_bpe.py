"""BPE encoding with chunk-level deduplication, so that content shared between documents is encoded only once.

Texts are split by content-defined chunking: a rolling hash picks boundaries from the nearby bytes alone, so duplicates,
near-duplicates and shared passages produce the same chunks. A chunk that occurs more than once in the corpus is
encoded for one of its documents and joined to the others. Since a boundary may split a word, the text around each
boundary is then re-encoded, in a window that expands until its ends match the tokens on both sides.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketyard.llm.arrays import to_list_array, mix64, get_utf8_buffers
from marketyard.llm.corpus import text_or_empty
from marketyard.llm.tasks import (
    Columns,
    make_block_udf,
    to_bytes_array,
    compress_text,
    decompress,
    map_blocks,
)
from marketyard.llm.tokenizer import (
    ID_BYTES,
    load_codec,
    read_tokenizer_definition,
    find_word_boundaries,
)
from marketyard.operators.joins import skew_join

_HASH_WINDOW_BYTES = 32
_KEY_BYTES = 16
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


class Chunk(NamedTuple):
    start: int
    end: int
    key: bytes


def encode_documents(
    docs: DataFrame, tokenizer_path: str, chunk_bytes: int = 512, decode: bool = False
) -> DataFrame:
    """Tokenize each row of `docs`, returning `doc_id`, `token_ids` and `shared_bytes` (its bytes in shared chunks).

    The IDs match the output of the `tokenizers` library without special tokens added. This is guaranteed for
    tokenizers that never merge across whitespace, since re-encoding windows end there; for others it relies only on
    the token match at the window ends. Chunks are about `chunk_bytes` bytes long. With `decode`, the same task also
    returns the `decoded` text.

    Null text is treated as empty and has no tokens. Rows with null or duplicate IDs, and duplicate rows, are encoded
    like any other. Other columns are ignored, and empty input gives an empty result.
    """
    encoder_options = {
        "definition": read_tokenizer_definition(tokenizer_path),
        "chunk_bytes": chunk_bytes,
    }
    # Collisions on this join key are harmless: the affected rows only receive encodings that they do not need.
    doc_key = F.xxhash64("doc_id", text_or_empty()).alias("holder")
    compressed_docs = docs.select(
        doc_key,
        F.col("doc_id").cast("long"),
        compress_text(text_or_empty()).alias("body"),
    )
    list_chunks = partial(_list_chunk_keys, chunk_bytes=chunk_bytes)
    doc_chunks = map_blocks(
        docs.select(doc_key, text_or_empty().alias("text")),
        list_chunks,
        "holder long, chunk binary",
    )

    shared_chunks = (
        doc_chunks.groupBy("chunk")
        .agg(F.min("holder").alias("holder"), F.count("*").alias("uses"))
        .filter("uses > 1")
    )
    chunk_assignments = shared_chunks.groupBy("holder").agg(
        F.collect_list("chunk").alias("chunks")
    )
    assigned_docs = compressed_docs.join(chunk_assignments, "holder").select(
        "holder", "doc_id", "chunks", "body"
    )
    encoded_chunks = map_blocks(
        assigned_docs,
        partial(_encode_shared_chunks, **encoder_options),
        "chunk binary, ids binary",
    ).distinct()

    cache_entries = F.collect_set(F.concat("chunk", "ids")).alias("known")
    cache_by_doc = (
        skew_join(doc_chunks, encoded_chunks, "chunk", "inner")
        .groupBy("holder")
        .agg(cache_entries)
    )
    docs_with_cache = compressed_docs.join(cache_by_doc, "holder", "left").select(
        "holder", "doc_id", "known", "body"
    )
    schema = (
        "doc_id long, token_ids array<int>, shared_bytes long"
        + ", decoded string" * decode
    )
    return map_blocks(
        docs_with_cache,
        partial(_assemble_documents, decode=decode, **encoder_options),
        schema,
    )


def decode_token_ids(token_ids: Column | str, tokenizer_path: str) -> Column:
    """Decode token IDs as `tokenizers` does, keeping special tokens. Null lists and null IDs produce no text."""
    definition = read_tokenizer_definition(tokenizer_path)
    valid_ids = F.filter(
        F.coalesce(token_ids, F.array()).cast("array<int>"),
        lambda token_id: token_id >= 0,
    )
    return make_block_udf(
        lambda id_lists: load_codec(definition).decode(id_lists), "string"
    )(valid_ids)


def split_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[list[Chunk]]:
    """Yield each text's chunks. Boundaries come from a 32-byte rolling gear hash and never split a character."""
    data, offsets = get_utf8_buffers(texts)
    rolling_hashes = _GEAR_TABLE.take(data)
    for power in range(_HASH_WINDOW_BYTES.bit_length() - 1):
        rolling_hashes[1 << power :] += rolling_hashes[: -(1 << power)] << (1 << power)
    boundaries = np.flatnonzero(rolling_hashes[:-1] < (1 << 32) // chunk_bytes) + 1
    relative_offsets = (
        boundaries - offsets[offsets.searchsorted(boundaries, "right") - 1]
    )
    boundaries = boundaries[
        (relative_offsets >= _HASH_WINDOW_BYTES) & (data[boundaries] & 0xC0 != 0x80)
    ]
    boundaries = boundaries[np.diff(boundaries, prepend=0) >= _HASH_WINDOW_BYTES]

    content = data.tobytes()
    boundary_ranges = pairwise(boundaries.searchsorted(offsets).tolist())
    for (text_start, text_end), (low, high) in zip(
        pairwise(offsets.tolist()), boundary_ranges
    ):
        spans = (
            pairwise([text_start, *boundaries[low:high].tolist(), text_end])
            if text_start < text_end
            else []
        )
        yield [
            Chunk(
                start - text_start,
                end - text_start,
                xxhash.xxh3_128_digest(content[start:end]),
            )
            for start, end in spans
        ]


def merge_chunk_tokens(
    text: bytes,
    starts: Sequence[int],
    parts: Sequence[bytes],
    encode: Callable[[bytes], bytes],
) -> bytes:
    """Merge the token IDs of separately encoded `parts` that begin at `starts`, re-encoding around each boundary."""
    if len(parts) < 2:
        return b"".join(parts)
    word_bounds = [
        0,
        *find_word_boundaries(np.frombuffer(text, np.uint8)).tolist(),
        len(text),
    ]
    ids, next_part = bytearray(parts[0]), 1
    while next_part < len(parts):
        boundary = starts[next_part]
        left_index = bisect_left(word_bounds, boundary) - 1
        right_index = bisect_left(word_bounds, boundary + 1)
        for attempt in count():
            margin = (1 << attempt) - 1
            left = word_bounds[max(left_index - margin, 0)]
            right = word_bounds[min(right_index + margin, len(word_bounds) - 1)]
            last_part = bisect_left(starts, right) - 1
            tail_ids = encode(text[left:boundary])
            head_ids = encode(text[starts[last_part] : right])
            window_ids = encode(text[left:right])
            left_matches = left == 0 or (
                ids.endswith(tail_ids) and window_ids[:ID_BYTES] == tail_ids[:ID_BYTES]
            )
            last_token_matches = window_ids[-ID_BYTES:] == head_ids[-ID_BYTES:]
            right_matches = right == len(text) or (
                parts[last_part].startswith(head_ids) and last_token_matches
            )
            if left_matches and right_matches:
                break
        ids[len(ids) - len(tail_ids) if left else 0 :] = (
            window_ids + parts[last_part][len(head_ids) :]
        )
        next_part = last_part + 1
    return bytes(ids)


def _list_chunk_keys(block: pa.RecordBatch, chunk_bytes: int) -> Columns:
    keys_by_doc = [
        sorted({chunk.key for chunk in chunks})
        for chunks in split_chunks(block["text"], chunk_bytes)
    ]
    return np.repeat(block["holder"].to_numpy(), list(map(len, keys_by_doc))), [
        key for keys in keys_by_doc for key in keys
    ]


def _encode_shared_chunks(
    block: pa.RecordBatch, definition: str, chunk_bytes: int
) -> Columns:
    texts = decompress(block["body"])
    assigned_keys = set(to_bytes_array(block["chunks"].flatten()))
    content_by_key = {
        chunk.key: text[chunk.start : chunk.end]
        for text, chunks in zip(to_bytes_array(texts), split_chunks(texts, chunk_bytes))
        for chunk in chunks
        if chunk.key in assigned_keys
    }
    ids = load_codec(definition).encode(pa.array(content_by_key.values(), pa.binary()))
    return list(content_by_key), list(
        map(zstandard.ZstdCompressor(level=1).compress, to_bytes_array(ids))
    )


def _assemble_documents(
    block: pa.RecordBatch, definition: str, chunk_bytes: int, decode: bool
) -> Columns:
    codec = load_codec(definition)
    decompressor = zstandard.ZstdDecompressor()
    texts = decompress(block["body"])
    doc_parts = []
    uncached_texts = []
    shared_bytes = []
    for text, chunks, cache in zip(
        to_bytes_array(texts),
        split_chunks(texts, chunk_bytes),
        block["known"].to_pylist(),
    ):
        cache = {entry[:_KEY_BYTES]: entry[_KEY_BYTES:] for entry in cache or []}
        # Coalesce adjacent chunks that are unique to this document into one part, which has no token IDs yet.
        parts = {
            chunk.start: (
                decompressor.decompress(cache[chunk.key])
                if chunk.key in cache
                else None
            )
            for previous, chunk in zip([None, *chunks], chunks)
            if previous is None or previous.key in cache or chunk.key in cache
        }
        uncached_texts += [
            text[start:end]
            for start, end in pairwise([*parts, len(text)])
            if parts[start] is None
        ]
        shared_bytes.append(
            sum(chunk.end - chunk.start for chunk in chunks if chunk.key in cache)
        )
        doc_parts.append((text, parts))

    uncached_ids = iter(
        to_bytes_array(codec.encode(pa.array(uncached_texts, pa.binary())))
    )
    merged_ids = [
        merge_chunk_tokens(
            text,
            [*parts],
            [next(uncached_ids) if ids is None else ids for ids in parts.values()],
            codec.encode_one,
        )
        for text, parts in doc_parts
    ]
    data, offsets = get_utf8_buffers(pa.array(merged_ids, pa.binary()))
    token_ids = to_list_array(data.view("<i4"), offsets // ID_BYTES)
    return (
        block["doc_id"],
        token_ids,
        shared_bytes,
        *([codec.decode(token_ids)] if decode else []),
    )
