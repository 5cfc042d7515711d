import hashlib
import json
import struct
from functools import cache
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketyard.llm.chunked_bpe import (
    decode_token_ids,
    encode_documents,
    merge_chunk_tokens,
    split_chunks,
)
from marketyard.llm.jobs import tokenize_documents
from marketyard.llm.tokenizer import (
    Codec,
    read_tokenizer_definition,
    get_tokenizer_path,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    load_sample_rows,
)

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_STRINGS = [
    *"ab 1'\n\t.Σİé\u0301 \u0085 \u3000\x1c漢😀",
    "  ",
    "'ll",
    "the",
    "<|endof",
    "text|>",
    "ᄒ",
    "ᅡ",
]
FRAGMENTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_STRINGS), min_size=1, max_size=8).map("".join),
    max_size=8,
)


@cache
def both(name):
    return Tokenizer.from_file(get_tokenizer_path(name)), Codec(
        read_tokenizer_definition(get_tokenizer_path(name))
    )


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_with_boundary_repair(codec, fragments):
    chunks = [fragment.encode() for fragment in fragments]
    offsets = [0, *accumulate(map(len, chunks))][:-1]
    return unpack(
        merge_chunk_tokens(
            b"".join(chunks),
            offsets,
            list(map(codec.encode_one, chunks)),
            codec.encode_one,
        )
    )


def unpack(ids):
    return list(struct.unpack(f"<{len(ids) // 4}I", ids))


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(FRAGMENTS)
def test_boundary_repair_and_word_lookups_match_reference(name, fragments):
    tokenizer, codec = both(name)
    assert encode_with_boundary_repair(codec, fragments) == encode_with_reference(
        tokenizer, "".join(fragments)
    )
    encoded = codec.encode(pa.array(fragments, pa.string())).to_pylist()
    assert list(map(unpack, encoded)) == [
        encode_with_reference(tokenizer, fragment) for fragment in fragments
    ]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_latin_word_fast_path_matches_reference(name):
    tokenizer, codec = both(name)
    texts = [
        template.replace("_", chr(codepoint))
        for codepoint in range(0x260)
        for template in ("_", " The_", " _ing,", "\nab__.")
    ]
    encoded = codec.encode(pa.array(texts)).to_pylist()
    assert list(map(unpack, encoded)) == [
        encode_with_reference(tokenizer, text) for text in texts
    ]


def test_repair_window_expands_for_tokenizer_with_prepend_normalizer():
    definition = json.loads(
        read_tokenizer_definition(get_tokenizer_path("byte_bpe_50k.json"))
    )
    definition = json.dumps(
        definition | {"normalizer": {"type": "Prepend", "prepend": "x"}}
    )
    text = generate_text(1, 40)
    fragments = [text[start : start + 23] for start in range(0, len(text), 23)]
    assert encode_with_boundary_repair(
        Codec(definition), fragments
    ) == encode_with_reference(Tokenizer.from_str(definition), text)


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(2, 3000)
    before, after = split_chunks(
        pa.array([text, f"{text[:5000]} new {text[5000:]}"]), 256
    )
    assert (
        len(before) > 40
        and len({chunk.key for chunk in after} - {chunk.key for chunk in before}) <= 2
    )


@pytest.mark.parametrize("name", VOCABULARIES)
def test_edge_cases_and_prefixed_copies_match_reference(spark, name):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, f"Re: {text}") for n, (_, text) in enumerate(EDGE_CASE_ROWS)),
        (200, generate_text(200)),
    ]
    tokenizer, _ = both(name)
    result = encode_documents(
        documents(spark, rows, clashing=True), get_tokenizer_path(name), 48, decode=True
    ).collect()
    encoded = [
        (doc_id, encode_with_reference(tokenizer, text)) for doc_id, text in rows
    ]
    expected = [
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    assert sort_rows(
        (row.doc_id, row.token_ids, row.decoded) for row in result
    ) == sort_rows(expected)
    shared_bytes = {row.doc_id: row.shared_bytes for row in result}
    assert (
        shared_bytes[2**62] > 0.99 * len(dict(EDGE_CASE_ROWS)[2**62])
        and shared_bytes[200] == 0
    )


def test_sample_matches_reference(spark, sample_dir):
    tokenizer, _ = both("word_bpe_49k.json")

    def build_expected_row(doc_id, text):
        ids = encode_with_reference(tokenizer, text)
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    result = tokenize_documents(spark, sample_dir).drop("shared_bytes")
    assert collect_sorted_rows(result) == sort_rows(
        build_expected_row(*row) for row in load_sample_rows(spark, sample_dir)
    )


def test_decode_ignores_nulls_and_unknown_ids(spark):
    token_ids = spark.createDataFrame(
        [(None,), ([],), ([320, None, -1, 10**6, 49407],)], "ids array<int>"
    )
    decoded = token_ids.select(
        decode_token_ids("ids", get_tokenizer_path("word_bpe_49k.json"))
    )
    assert collect_sorted_rows(decoded) == [("",), ("",), ("a</w> <|endoftext|>",)]


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_documents(
            documents(spark, []), get_tokenizer_path(VOCABULARIES[0])
        ).count()
        == 0
    )
