"""Vectorized word splitting and shingle hashing for batches of texts."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from evenkeel.llm.batches import text_bytes


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table of the bytes that match a regex character class."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")

# 2**64 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words (maximal runs of ``word_bytes``) of a batch of texts, stored in order as flat arrays.

    If ``lower`` is set, ASCII letters are lowercased first.

    ``strings`` holds the words and ``codes`` their indices in the batch ``vocabulary``. Text ``i`` has ``counts[i]``
    words, starting at offset ``bounds[i]``. For each word, ``owner`` is the index of its text, ``position`` its
    zero-based index within that text, and ``remaining`` the number of words left in the text, including itself.
    """

    def __init__(
        self,
        texts: pa.LargeStringArray,
        word_bytes: np.ndarray = NOT_SPACE,
        *,
        lower: bool = False,
    ):
        data, text_offsets = text_bytes(pc.ascii_lower(texts) if lower else texts)
        in_word = word_bytes.take(data)
        follows_word = np.concatenate([[False], in_word])
        follows_word[text_offsets] = False
        is_word_start = in_word & ~follows_word[:-1]
        packed = data[in_word]
        offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(packed))
        self.strings = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(packed)
        )

        encoded = self.strings.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy().astype(np.int64)
        self.bounds = np.searchsorted(np.flatnonzero(is_word_start), text_offsets)
        self.counts = np.diff(self.bounds)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)
        self.position = np.arange(len(self.codes)) - self.bounds[self.owner]
        self.remaining = self.counts[self.owner] - self.position

    def shingles(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width``-word shingle starting at each word, truncated at its text's end."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]
        shingles = hashes.copy()
        for step in range(1, width):
            mixed = shingles[:-step] * _HASH_MULTIPLIER
            mixed ^= mixed >> np.uint64(29)
            np.copyto(
                shingles[:-step],
                mixed + hashes[step:],
                where=self.remaining[:-step] > step,
            )
        return shingles.view(np.int64)
