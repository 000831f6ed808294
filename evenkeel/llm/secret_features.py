"""Tokenize texts and extract shape, context and file-level features for each token."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from evenkeel.llm.batches import lengths_to_offsets, count_flags_per_segment

# Keywords that indicate whether a nearby value is a secret, grouped by category. Matching is case-insensitive.
CONTEXT_KEYWORDS = {
    "password": "password passwd pwd pass passphrase pin",
    "secret": "secret token key apikey credential credentials auth",
    "scheme": "bearer basic authorization",
    "key prefix": "sk pk rk ghp gho ghs glpat xoxb xoxp npm hf",
    "public value": "id uuid name user host port version commit sha checksum hash path file date size count",
    "address": "http https www com org net",
    "verb": "is was",
}

_LOWER, _UPPER, _DIGIT, _ACCENTED, _NOT_HEX, _MARK = (1 << bit for bit in range(6))
_WORD_CHAR_MASK = _LOWER | _UPPER | _DIGIT | _ACCENTED
# Latin, Greek and Cyrillic letters form words. Every higher code point is a separate token.
_ALPHABETS_END = 0x530
_LENGTH_BOUNDARIES = (2, 3, 5, 8, 12, 16, 20, 28, 40)
_TRANSITION_BOUNDARIES = (1, 2, 3, 5, 9)
_NUM_SHAPES = 64 * (len(_LENGTH_BOUNDARIES) + 1)
# A neighbour's id is its ASCII punctuation code, its keyword category, 0 for any other token, or 1 for a line boundary.
_EDGE, _FIRST_CUE = 1, 128
_NUM_NEIGHBOUR_FEATURES = _FIRST_CUE + len(CONTEXT_KEYWORDS)
_OFFSETS = (-3, -2, -1, 0, 1)
_SEQUENCE_TOKENS = 128


def _classify_char(character: str) -> int:
    if character.isspace():
        return 0
    if character.isascii() and character.isalnum():
        char_class = (
            _DIGIT if character.isdigit() else _LOWER if character.islower() else _UPPER
        )
        return char_class if character.lower() <= "f" else char_class | _NOT_HEX
    return _ACCENTED if character.isalpha() else _MARK


_CHAR_CLASSES = np.array(
    [*(_classify_char(chr(code_point)) for code_point in range(_ALPHABETS_END)), _MARK],
    np.uint8,
)


class Tokens:
    """Alphanumeric runs and single symbols, stored as code point spans over the newline-joined texts.

    Text ``i`` begins at ``text_starts[i]``. ``glued`` flags tokens that follow the previous one without whitespace.
    ``sequence_lengths`` holds the token count of each decoding sequence: a line, or a segment of a long line.
    """

    def __init__(self, texts: Sequence[str]):
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self._points = np.frombuffer(
            ("\n".join(texts) + "\n").encode("utf-32-le"), np.uint32
        )
        self._classes = _CHAR_CLASSES.take(self._points, mode="clip")
        is_word_char = self._classes & _WORD_CHAR_MASK > 0
        is_non_space = self._classes > 0
        continues_word = is_word_char & np.roll(is_word_char, 1)
        self.starts = np.flatnonzero(is_non_space & ~continues_word)
        self.ends = np.flatnonzero(is_non_space & ~np.roll(continues_word, -1)) + 1
        self.glued = self.starts == np.roll(self.ends, 1)
        tokens_per_line = np.diff(
            np.searchsorted(self.starts, np.flatnonzero(self._points == ord("\n"))),
            prepend=0,
        )
        self._place = np.arange(len(self.starts)) - np.repeat(
            lengths_to_offsets(tokens_per_line)[:-1], tokens_per_line
        )
        # Secrets contain no whitespace, so splitting long lines only at whitespace keeps them intact.
        chunk_starts = np.flatnonzero(~self.glued)
        is_sequence_start = (self._place[chunk_starts] == 0) | (
            np.diff(self._place[chunk_starts] // _SEQUENCE_TOKENS, prepend=0) > 0
        )
        self.sequence_lengths = np.diff(
            chunk_starts[is_sequence_start], append=len(self.starts)
        )

    def features(self) -> tuple[np.ndarray, int]:
        """Return a matrix of feature ids with one row per template, and the total number of features."""
        templates = self._templates()
        offsets = lengths_to_offsets([cardinality for _, cardinality in templates])
        features = np.empty((len(templates), len(self.starts)), np.int32)
        for row, (values, _), offset in zip(features, templates, offsets):
            row[:] = values + int(offset)
        return features, int(offsets[-1])

    def _templates(self) -> list[tuple[np.ndarray, int]]:
        """Return the per-token values and the cardinality of each feature template."""
        class_mask = np.bitwise_or.reduceat(self._classes, self.starts).astype(np.int32)
        classes = self._classes & (_LOWER | _UPPER | _DIGIT)
        prev_classes = np.roll(classes, 1)
        transitions = count_flags_per_segment(
            (classes != prev_classes) & (classes > 0) & (prev_classes > 0),
            np.append(self.starts, len(classes)),
        )
        shape = _token_shape(class_mask, self.ends - self.starts)

        # A chunk is a whitespace-delimited run of tokens, such as a key containing dashes.
        chunk_starts = np.flatnonzero(~self.glued)
        tokens_per_chunk = np.diff(chunk_starts, append=len(class_mask))
        chunk_length = (
            self.ends[chunk_starts + tokens_per_chunk - 1] - self.starts[chunk_starts]
        )
        chunk_shape = np.repeat(
            _token_shape(
                np.bitwise_or.reduceat(class_mask, chunk_starts), chunk_length
            ),
            tokens_per_chunk,
        )
        chunk_transitions = np.repeat(
            _bucketize(
                np.add.reduceat(transitions, chunk_starts), _TRANSITION_BOUNDARIES
            ),
            tokens_per_chunk,
        )

        word_ids = self._words(class_mask)
        position = self._place
        neighbours = {offset: np.roll(word_ids, -offset) for offset in _OFFSETS}
        for offset in _OFFSETS:
            neighbours[offset][
                (
                    position < -offset
                    if offset <= 0
                    else np.roll(position, -offset) < offset
                )
            ] = _EDGE
        # Find the preceding word, skipping punctuation, as in: password = "
        prev_word = neighbours[-1]
        for offset in (-2, -3, -4):
            is_punctuation = (prev_word > _EDGE) & (prev_word < _FIRST_CUE)
            prev_word = np.where(
                is_punctuation,
                np.where(position < -offset, _EDGE, np.roll(word_ids, -offset)),
                prev_word,
            )
        prev_word = np.maximum(prev_word - _FIRST_CUE + 1, 0)

        n_transition_buckets = len(_TRANSITION_BOUNDARIES) + 1
        return [
            (shape, _NUM_SHAPES),
            (
                _bucketize(transitions, _TRANSITION_BOUNDARIES) * 64 + class_mask,
                n_transition_buckets * 64,
            ),
            (
                np.minimum(transitions * 8 // (self.ends - self.starts), 7) * 10
                + shape // 64,
                80,
            ),
            (np.roll(shape, 1) * self.glued, _NUM_SHAPES),
            (np.roll(shape * self.glued, -1), _NUM_SHAPES),
            (chunk_shape, _NUM_SHAPES),
            (
                (chunk_transitions * 2 + self.glued) * _NUM_NEIGHBOUR_FEATURES
                + word_ids,
                n_transition_buckets * 2 * _NUM_NEIGHBOUR_FEATURES,
            ),
            *((neighbours[offset], _NUM_NEIGHBOUR_FEATURES) for offset in _OFFSETS),
            (
                prev_word * _NUM_NEIGHBOUR_FEATURES + neighbours[-1],
                (len(CONTEXT_KEYWORDS) + 1) * _NUM_NEIGHBOUR_FEATURES,
            ),
            (prev_word * 64 + class_mask, (len(CONTEXT_KEYWORDS) + 1) * 64),
            (self._file_kinds(class_mask, word_ids) * 64 + class_mask, 8 * 64),
        ]

    def _words(self, class_mask: np.ndarray) -> np.ndarray:
        """Return each token's id for neighbour features: its ASCII punctuation code, its keyword category, or 0."""
        first_char = self._points[self.starts].astype(np.int32)
        length = self.ends - self.starts
        word_ids = np.where(
            (class_mask == _MARK) & (first_char > ord(" ")) & (first_char < _FIRST_CUE),
            first_char,
            0,
        )
        # Prefilter tokens by length and first and last letter before comparing them in full.
        signatures = _token_signature(
            first_char,
            self._points[self.ends - 1].astype(np.int32),
            np.minimum(length, 31),
        )
        keywords = [
            (keyword, category_id)
            for category_id, group in enumerate(CONTEXT_KEYWORDS.values(), _FIRST_CUE)
            for keyword in group.split()
        ]
        keyword_signatures = [
            _token_signature(ord(keyword[0]), ord(keyword[-1]), len(keyword))
            for keyword, _ in keywords
        ]
        candidates = np.flatnonzero(
            np.isin(signatures, keyword_signatures, kind="table")
        )
        for (keyword, category_id), signature in zip(keywords, keyword_signatures):
            indices = candidates[signatures[candidates] == signature]
            lowercased = (
                self._points[self.starts[indices, None] + np.arange(len(keyword))]
                | 0x20
            )
            word_ids[indices[(lowercased == list(map(ord, keyword))).all(axis=1)]] = (
                category_id
            )
        return word_ids

    def _file_kinds(self, class_mask: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return three bits per token: whether assignment, digit and uppercase tokens each exceed 10% of its text."""
        bounds = np.searchsorted(self.starts, self.text_starts)
        tokens_per_text, file_bits = np.diff(bounds), 0
        for flags in (
            (word_ids == ord("=")) | (word_ids == ord(":")),
            class_mask & _DIGIT > 0,
            class_mask & (_UPPER | _LOWER) == _UPPER,
        ):
            file_bits = file_bits * 2 + (
                count_flags_per_segment(flags, bounds) * 10 > tokens_per_text
            )
        return np.repeat(file_bits.astype(np.int32), tokens_per_text)


def _token_signature(first_char, last_char, length):
    return (first_char & 31) << 10 | (last_char & 31) << 5 | length


def _bucketize(values: np.ndarray, boundaries: Sequence[int]) -> np.ndarray:
    """Return each value's bucket index: the number of boundaries less than or equal to it."""
    return (
        np.searchsorted(boundaries, np.arange(boundaries[-1] + 1), side="right")
        .astype(np.int32)
        .take(values, mode="clip")
    )


def _token_shape(class_mask: np.ndarray, length: np.ndarray) -> np.ndarray:
    return _bucketize(length, _LENGTH_BOUNDARIES) * 64 + class_mask
