"""Tokenization with a `tokenizers` vocabulary file, encoding word by word so that frequent words can be cached."""

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import cached_property, lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from marketyard.llm.arrays import (
    to_binary_array,
    is_space,
    to_list_array,
    sizes_to_offsets,
    get_utf8_buffers,
)
from marketyard.llm.tasks import to_bytes_array

FastEncoder = Callable[[str], list[int] | None]

ID_BYTES = 4
# Each entry takes about 130 bytes, in every worker process and for the lifetime of that process.
_WORD_CACHE_SIZE = 100_000
_MAX_CACHED_WORD_LENGTH = 32

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_MARKERS = b"\x80\x81\x9a\xc2"
_IS_UNICODE_SPACE_MARKER = np.isin(np.arange(256), list(_UNICODE_SPACE_MARKERS))
_WORD_BOUNDARY = re.compile(rb"(?=\s)(?<=[^%b][^\x00-\x20])" % _UNICODE_SPACE_MARKERS)
# Split pattern that drops all whitespace, used by vocabularies with end-of-word suffixes.
_WORD_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
# Split pattern of byte-level vocabularies, and the bytes that they map to the same code point.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# All other bytes map to code points starting at 256.
_UNICODE_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=256)
)
_LATIN_WORD = re.compile("[ \n]?([A-Za-zÀ-ÖØ-öø-ÿ]+)([!#$%&*,.:;?]*)")

_BYTE_LEVEL_SPLIT_STEP = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
_REGEX_SPLIT_STEP = {
    "type": "Split",
    "pattern": _WORD_PATTERN,
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_ENCODE_STEP = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": False,
}
_NORMALIZER_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT_STEPS = [
    _BYTE_LEVEL_SPLIT_STEP,
    _REGEX_SPLIT_STEP,
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
]
_WORD_LOCAL_STEPS = [_BYTE_LEVEL_ENCODE_STEP, *_NORMALIZER_STEPS, {"type": "NFD"}]


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def read_tokenizer_definition(path: str) -> str:
    """Read a vocabulary file. Its contents are serialized with the tasks, so executors do not need the file."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=1)
def load_codec(definition: str) -> "Codec":
    """Return this worker process's cached codec, so that all of the worker's tasks share one word cache."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Codec(definition)


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte positions where ASCII whitespace follows a character that is guaranteed not to be whitespace."""
    candidates = np.flatnonzero(is_space(data[2:]) & (data[1:-1] > 0x20)) + 2
    return candidates[~_IS_UNICODE_SPACE_MARKER[data[candidates - 2]]]


class Codec:
    """Tokenizer wrapper that produces the same IDs as `tokenizers`, without adding special tokens, truncating or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_words = _respects_word_boundaries(config)
        self._encode_plain = _build_fast_encoder(config, self._tokenizer)
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token IDs, packed as little-endian uint32 bytes."""
        data, offsets = get_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._by_words:
            is_boundary[find_word_boundaries(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        distinct_word_ids = pa.array(
            self._encode_words(to_bytes_array(words.dictionary).tolist()), pa.binary()
        )
        ids, id_offsets = get_utf8_buffers(distinct_word_ids.take(words.indices))
        return to_binary_array(ids, id_offsets[boundaries.searchsorted(offsets)])

    def encode_one(self, text: bytes) -> bytes:
        """Encode a single text like `encode`, avoiding the array overhead for short inputs."""
        return b"".join(
            self._encode_words(_WORD_BOUNDARY.split(text) if self._by_words else [text])
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token IDs to text, keeping special tokens and skipping unknown IDs."""
        if self._tokenizer.decoder is not None:
            return pa.array(
                self._tokenizer.decode_batch(
                    ids.to_pylist(), skip_special_tokens=False
                ),
                pa.string(),
            )
        flat_ids = ids.flatten().to_numpy()
        tokens = self._tokens.take(np.minimum(flat_ids, len(self._tokens) - 1))
        offsets = sizes_to_offsets(pc.list_value_length(ids).to_numpy())
        if tokens.null_count:
            offsets = sizes_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        return pc.binary_join(to_list_array(tokens.drop_null(), offsets), " ")

    @cached_property
    def _tokens(self) -> pa.Array:
        """ID-to-token lookup table, with a trailing null for out-of-range IDs."""
        max_id = max(self._tokenizer.get_vocab().values())
        return pa.array(
            map(self._tokenizer.id_to_token, range(max_id + 2)), pa.string()
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        if len(self._cache) > _WORD_CACHE_SIZE:
            # Evict the newest entries, since frequent words tend to be seen first.
            self._cache = dict(islice(self._cache.items(), _WORD_CACHE_SIZE // 2))
        return [
            self._learn(word) if ids is None else ids
            for word, ids in zip(words, map(self._cache.get, words))
        ]

    def _learn(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        ids = (
            self._encode_plain(text)
            or self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        )
        encoded = array("I", ids).tobytes()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._cache[word] = encoded
        return encoded


def _respects_word_boundaries(config: dict) -> bool:
    """Check whether the tokenizer is known never to operate across word boundaries. If not, texts are encoded whole."""
    steps = _get_preprocessing_steps(config)
    return (
        any(_matches_any(step, _WORD_SPLIT_STEPS) for step in steps)
        and all(
            _matches_any(step, _WORD_SPLIT_STEPS + _WORD_LOCAL_STEPS) for step in steps
        )
        and not any(
            token["rstrip"] or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )


def _build_fast_encoder(config: dict, tokenizer: Tokenizer) -> FastEncoder:
    """Build a fast-path encoder for short Latin-script words, three times as fast as the full tokenizer.

    It supports two common vocabulary types and returns None for any other vocabulary or word. Other scripts are
    excluded because libraries may implement different Unicode versions.
    """

    def matches_pipeline(*specs: dict) -> bool:
        steps = _get_preprocessing_steps(config)
        return len(steps) == len(specs) and all(
            _matches_any(step, [spec]) for step, spec in zip(steps, specs)
        )

    if matches_pipeline(_BYTE_LEVEL_SPLIT_STEP) and _ids_match_merge_order(
        config["model"]
    ):
        encode = _build_tiktoken_encoder(config["model"]["vocab"])
    elif matches_pipeline(
        *_NORMALIZER_STEPS, _REGEX_SPLIT_STEP, _BYTE_LEVEL_ENCODE_STEP
    ):
        encode = _build_model_only_encoder(tokenizer)
    else:
        return lambda word: None
    added_token_prefixes = re.escape(
        "".join(token["content"][0] for token in config["added_tokens"])
    )
    is_short_latin = re.compile(
        f"[^{added_token_prefixes}\u0250-\U0010ffff]{{1,{_MAX_CACHED_WORD_LENGTH}}}"
    ).fullmatch
    return lambda word: encode(word) if is_short_latin(word) else None


def _ids_match_merge_order(model: dict) -> bool:
    if model["type"] != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == list(range(256, len(model["vocab"])))


def _build_tiktoken_encoder(vocabulary: dict[str, int]) -> FastEncoder:
    ranks = {
        token.translate(_UNICODE_TO_BYTE).encode("latin-1"): token_id
        for token, token_id in vocabulary.items()
    }
    return tiktoken.Encoding(
        "plain", pat_str=_BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def _build_model_only_encoder(tokenizer: Tokenizer) -> FastEncoder:
    """Build an encoder that calls the tokenizer's model directly.

    Normalization and pre-tokenization cost more than the merges, and are trivial for letters followed by punctuation.
    """
    tokenize = tokenizer.model.tokenize
    byte_to_unicode = {byte: byte for byte in _PRINTABLE_BYTES} | {
        byte: code_point for code_point, byte in _UNICODE_TO_BYTE.items()
    }

    @lru_cache
    def encode_punctuation(punctuation: str) -> list[int]:
        return [token.id for token in tokenize(punctuation)]

    def encode(word: str) -> list[int] | None:
        if not (match := _LATIN_WORD.fullmatch(word)):
            return None
        letters = match[1].lower()
        byte_level_text = (
            letters
            if letters.isascii()
            else letters.encode().decode("latin-1").translate(byte_to_unicode)
        )
        return [token.id for token in tokenize(byte_level_text)] + encode_punctuation(
            match[2]
        )

    return encode


def _get_preprocessing_steps(config: dict) -> list[dict]:
    """Return the tokenizer's normalizer and pre-tokenizer steps as a flat list."""
    stages = (config["normalizer"], "normalizers"), (
        config["pre_tokenizer"],
        "pretokenizers",
    )
    return [
        step
        for stage, steps_key in stages
        if stage
        for step in stage.get(steps_key, [stage])
    ]


def _matches_any(step: dict, specs: list[dict]) -> bool:
    return any(
        all(step.get(key) == value for key, value in spec.items()) for spec in specs
    )
