"""Fast paths for a ``tokenizers`` file that exploit repeated words and match the library's output exactly."""

from __future__ import annotations

import json
from array import array

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from evenkeel.llm.batches import lengths_to_offsets, concat_ranges
from evenkeel.llm.words import Words

# Split pattern for byte-level BPE.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Split pattern and normalizers for BPE with end-of-word suffixes.
_WORD_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Printable Latin, Cyrillic and common Han: already in NFC, with the same class and case in every Unicode version.
_STABLE_CODE_POINT_RANGES = (
    range(0x21, 0x7F),
    range(0xA1, 0x180),
    range(0x400, 0x460),
    range(0x4E00, 0x9FA6),
)

# A byte-level vocabulary maps non-printable bytes to code points starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
]
_BYTE_TO_CODE_POINT = {byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE)}

_WORD_CACHE_SIZE = 600_000


class PreTokenizer:
    """Splits text into the pre-tokens of a byte-level tokenizer. Tokens never cross pre-token boundaries."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        split_config = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or (
                split_config.get("type"),
                split_config.get("use_regex"),
                split_config.get("add_prefix_space"),
            )
            != ("ByteLevel", True, False)
            or not _has_plain_specials(config)
        ):
            raise ValueError(
                "pre-tokens can only be counted for byte-level tokenizers without a normalizer"
            )
        self._library = Tokenizer.from_str(tokenizer_json).pre_tokenizer
        self._pattern = regex.compile(_BYTE_LEVEL_SPLIT)
        self._specials = _specials_pattern(config)
        self._probed, self._disputed = set(), set()

    def split(self, text: str) -> list[str]:
        """Split ``text`` losslessly into pre-tokens. Each special token is a separate pre-token."""
        split_fn = (
            self._pattern.findall
            if self._agreed_on(set(text))
            else self._cut_by_library
        )
        parts = self._specials.split(text)
        pre_tokens = split_fn(parts[0])
        for special_token, plain_text in zip(parts[1::2], parts[2::2]):
            pre_tokens += [special_token, *split_fn(plain_text)]
        return pre_tokens

    def _cut_by_library(self, text: str) -> list[str]:
        return [
            text[start:end] for _, (start, end) in self._library.pre_tokenize_str(text)
        ]

    def _agreed_on(self, characters: set[str]) -> bool:
        """Check that the regex and the library classify these characters alike, as their Unicode tables may differ."""
        for character in characters - self._probed:
            probe = character.join("a1!a")
            if self._pattern.findall(probe) != self._cut_by_library(probe):
                self._disputed.add(character)
            self._probed.add(character)
        return self._disputed.isdisjoint(characters)


class Encoder:
    """Encodes texts as token IDs without adding special tokens.

    A tokenizer with end-of-word suffixes drops whitespace, so each distinct word is encoded once and a text's IDs are
    the concatenation of its words' IDs. Any other tokenizer falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        self._by_word = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_PRE_TOKENIZERS
            and _has_plain_specials(config)
        )
        self._split = regex.compile(_WORD_SPLIT).findall
        special_first_chars = {token["content"][0] for token in config["added_tokens"]}
        self._settled = {
            chr(point) for points in _STABLE_CODE_POINT_RANGES for point in points
        } - special_first_chars
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the ``len(texts) + 1`` offsets that delimit them."""
        if not self._by_word:
            return _concat_token_ids(
                [self._by_library(text) for text in texts.to_pylist()]
            )
        if len(self._remembered) > _WORD_CACHE_SIZE:
            self._remembered.clear()
        words = Words(texts)
        get_cached = self._remembered.get
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        ids, offsets = _concat_token_ids(
            [get_cached(word) or self._learn(word) for word in vocabulary]
        )
        lengths = np.diff(offsets)[words.codes]
        return (
            ids[concat_ranges(offsets[words.codes], lengths)],
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _learn(self, word: str) -> bytes:
        if not self._settled.issuperset(word):
            ids = self._by_library(word)
        elif (lowercased := word.lower()).isalpha():
            ids = self._remembered.get(lowercased) or self._merge(lowercased)
        else:
            ids = b"".join(
                [
                    self._remembered.get(part) or self._merge(part)
                    for part in self._split(lowercased)
                ]
            )
        self._remembered[word] = ids
        return ids

    def _merge(self, pre_token: str) -> bytes:
        byte_chars = (
            pre_token
            if pre_token.isascii()
            else pre_token.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        )
        ids = self._remembered[pre_token] = array(
            "I", [token.id for token in self._model.tokenize(byte_chars)]
        ).tobytes()
        return ids

    def _by_library(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()


def _concat_token_ids(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    byte_sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return np.frombuffer(b"".join(encoded), np.uint32), lengths_to_offsets(
        byte_sizes // 4
    )


def _has_plain_specials(config: dict) -> bool:
    """Return whether all special tokens are free of whitespace and match verbatim at any position."""
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return not any(
        regex.search(r"\s", token["content"])
        or any(token[option] for option in options)
        for token in config["added_tokens"]
    )


def _specials_pattern(config: dict) -> regex.Pattern:
    longest_first = sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )
    return regex.compile(f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})")
