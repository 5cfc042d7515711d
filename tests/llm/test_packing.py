import struct
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketyard.llm.jobs import pack_documents
from marketyard.llm.packing import (
    SequenceLimits,
    Piece,
    assemble_sequences,
    fill_sequences,
    pack_examples,
)
from marketyard.llm.tokenizer import get_tokenizer_path
from tests.comparison import get_physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, load_sample_rows


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def pack_and_validate(pieces, limits):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.length > 0 and piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        usage = (
            sum(piece.length for piece in sequence),
            len(sequence),
            sum(piece.loss_tokens for piece in sequence),
        )
        assert all(used <= limit for used, limit in zip(usage, limits))
    return sequences


def example(doc_id, num_tokens, loss_tokens):
    return Piece(doc_id, b"", num_tokens - loss_tokens, 0, num_tokens)


def test_packs_entire_sample_with_low_padding_and_no_shuffle(spark, sample_dir, ids_of):
    result = pack_documents(spark, sample_dir)
    pieces = result.collect()
    expected = {
        doc_id: ids_of(text) for doc_id, text in load_sample_rows(spark, sample_dir)
    }
    packed_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = expected[piece.doc_id][piece.start : piece.start + piece.length]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(expected[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(struct.pack(f"<{piece.length}I", *ids))
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert sum(packed_counts.values()) > 0.99 * 2048 * len(
        pack_and_validate(pieces, SequenceLimits())
    )
    assert "Exchange" not in get_physical_plan(result)


def test_packs_each_edge_case_token_exactly_once_with_small_pool_size(
    spark, vocabulary, ids_of
):
    limits = SequenceLimits(tokens=256, segments=3, loss_tokens=200)
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    pieces = pack_examples(
        docs, vocabulary, 1, limits, F.col("n_chars") / 3, max_gap=8, pool_size=50
    ).collect()
    pack_and_validate(pieces, limits)
    packed_tokens = [
        (str(piece.doc_id), piece.start + index, token)
        for piece in pieces
        for index, token in enumerate(
            struct.unpack(f"<{piece.length}I", piece.token_bytes)
        )
    ]
    assert sorted(packed_tokens) == sorted(
        (str(doc_id), *token)
        for doc_id, text in EDGE_CASE_ROWS
        for token in enumerate(ids_of(text))
    )


def test_complementary_examples_share_a_sequence():
    pool = [example("answer", 50, 45)] * 2 + [example("question", 50, 5)] * 2
    sequences = fill_sequences(
        pool, SequenceLimits(tokens=100, segments=4, loss_tokens=50)
    )
    assert [[piece.doc_id for piece in sequence] for sequence in sequences] == [
        ["answer", "question"]
    ] * 2


def test_selects_next_example_by_dot_product_not_length():
    pool = [example("long", 60, 1), example("lossy", 55, 50), example("first", 100, 2)]
    sequences = fill_sequences(
        pool, SequenceLimits(tokens=160, segments=2, loss_tokens=160)
    )
    assert {piece.doc_id for piece in sequences[0]} == {"first", "lossy"}


def test_assembles_sequences_without_splitting_examples_by_default(
    spark, vocabulary, ids_of
):
    rows = [(n, generate_text(n, 10 + n)) for n in range(20)]
    pieces = pack_examples(
        documents(spark, rows), vocabulary, 1, SequenceLimits(300, 4, 300)
    )
    segments = []
    for sequence in assemble_sequences(pieces).collect():
        ids = iter(
            struct.unpack(f"<{sum(sequence.segment_lengths)}I", sequence.token_bytes)
        )
        segments += [
            [next(ids) for _ in range(length)] for length in sequence.segment_lengths
        ]
    assert sorted(segments) == sorted(ids_of(text) for _, text in rows)


def test_empty_input_returns_no_rows_and_limits_must_be_positive(spark, vocabulary):
    assert pack_examples(documents(spark, []), vocabulary, 1).count() == 0
    with pytest.raises(ValueError):
        pack_examples(
            documents(spark, []), vocabulary, 1, SequenceLimits(loss_tokens=0)
        )
