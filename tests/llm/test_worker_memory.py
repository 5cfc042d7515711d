"""Tests for the memory a reused Python worker retains between tasks. The input words are synthetic."""

import sys

import pyarrow as pa
from tokenizers import Tokenizer

from marketyard.llm.tokenizer import (
    Codec,
    read_tokenizer_definition,
    get_tokenizer_path,
)


def test_codec_memory_is_bounded_for_many_distinct_words():
    definition = read_tokenizer_definition(get_tokenizer_path("byte_bpe_50k.json"))
    codec = Codec(definition)
    baseline_blocks = sys.getallocatedblocks()
    for start in range(0, 300_000, 10_000):
        text = " ".join(f"w{number}" for number in range(start, start + 10_000))
        encoded = codec.encode(pa.array([text]))[0].as_py()
        assert sys.getallocatedblocks() - baseline_blocks < 400_000
    expected = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert list(memoryview(encoded).cast("I")) == expected
