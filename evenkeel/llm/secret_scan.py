"""Detect credentials in text with three fixed regexes, plus a conditional random field (CRF) for those they miss."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.batches import apply_text_udf, set_default_arrow_batch_size
from evenkeel.llm.crf import Crf, train_crf
from evenkeel.llm.grouping import bounded_sample
from evenkeel.llm.secret_examples import SecretInjector
from evenkeel.llm.secret_features import Tokens

TRAINING_DOCUMENTS = 2000
TRAINING_EXAMPLES = 8000

OUTSIDE, BEGIN, INSIDE = range(3)
LEARNED_KIND = "learned"

# Maps each base kind to (regex, minimum secret length). The last capture group is the secret.
BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}

Span = tuple[str, int, int]

_EXCERPT_CHARS = 120
# A chunk is the rest of the text if it fits. Otherwise it ends at the last whitespace in range, or at the size limit.
_CHUNK_PATTERN = re.compile(r"(?s).{1,250000}+\Z|.{0,250000}\s|.{250000}")
_BATCH_CHARS = 2**20


def train_tagger(
    docs: DataFrame,
    training_documents: int = TRAINING_DOCUMENTS,
    training_examples: int = TRAINING_EXAMPLES,
) -> Crf:
    """Train the tagger on synthetic secrets injected into corpus excerpts, which provide examples of ordinary text.

    Takes one excerpt from each of at most ``training_documents`` texts, sampled by a hash of their id. Excerpts with
    a base pattern secret are excluded. An empty corpus falls back to a single filler sentence.
    """
    start = (
        F.pmod(
            F.xxhash64("text"), F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(1))
        ).cast("int")
        + 1
    )
    excerpts = docs.select(
        "doc_id", F.substring("text", start, _EXCERPT_CHARS).alias("excerpt")
    )
    lines = sorted(
        {
            row.excerpt or ""
            for row in bounded_sample(
                excerpts, ["doc_id"], training_documents
            ).collect()
        }
    )
    injector = SecretInjector([line for line in lines if not base_spans(line)])
    return fit_tagger([injector.example() for _ in range(training_examples)])


def fit_tagger(examples: Sequence[tuple[str, Sequence[tuple[int, int]]]]) -> Crf:
    """Fit the tagger on texts labelled with the code point spans of their secrets."""
    tokens = Tokens([text for text, _ in examples])
    tags = np.full(len(tokens.starts), OUTSIDE)
    for (_, spans), offset in zip(examples, tokens.text_starts):
        for span in spans:
            start, end = np.searchsorted(tokens.starts, np.add(span, offset))
            tags[start:end] = INSIDE
            tags[start:end][:1] = BEGIN
    features, n_features = tokens.features()
    return train_crf(features, tokens.sequence_lengths, tags, n_features, 3)


def find_secrets(docs: DataFrame, tagger: Crf) -> DataFrame:
    """Return ``doc_id`` and ``spans`` per row: each secret's ``kind``, ``start`` and exclusive ``end`` in code points.

    Base spans are always kept, even when kinds overlap. The tagger adds ``learned`` spans that no base span contains.
    Spans are ordered by start, then by kind in ``BASE_PATTERNS`` order. A null or empty text has no spans. Duplicate
    rows are each scanned, other columns are ignored, and no shuffle is needed.
    """
    set_default_arrow_batch_size(docs.sparkSession)

    def scan_batch(batch: pa.Array) -> list:
        texts = batch.to_pylist()
        spans_by_text = [base_spans(text) for text in texts]
        for text_index, start, end in tagged_spans(texts, tagger):
            spans_by_text[text_index].append((LEARNED_KIND, start, end))
        return [
            [
                list(
                    _drop_covered_learned_spans(sorted(spans, key=lambda span: span[1]))
                )
                for spans in spans_by_text
            ]
        ]

    spans = apply_text_udf(
        "text",
        "spans array<struct<kind: string, start: long, end: long>>",
        lambda: scan_batch,
    )
    return docs.select("doc_id", spans["spans"].alias("spans"))


def base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each base pattern, excluding those whose secret is too short.

    A span covers the whole match, so an assignment's span starts at the key name.
    """
    return [
        (kind, *match.span())
        for kind, (pattern, min_length) in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex]) >= min_length
    ]


def tagged_spans(texts: Sequence[str], tagger: Crf) -> Iterator[tuple[int, int, int]]:
    """Yield the text index, start and end of each run of tokens tagged as a secret.

    Very long texts are tagged in full, but in chunks, to bound the memory used by their features.
    """
    chunks = [
        (text_index, match)
        for text_index, text in enumerate(texts)
        for match in _CHUNK_PATTERN.finditer(text)
    ]
    batch_ids = (
        np.cumsum([match.end() - match.start() for _, match in chunks]) // _BATCH_CHARS
    )
    for _, batch in groupby(zip(batch_ids, chunks), key=lambda entry: entry[0]):
        batch_chunks = [chunk for _, chunk in batch]
        for chunk_index, start, end in _predict_spans(
            Tokens([match[0] for _, match in batch_chunks]), tagger
        ):
            text_index, match = batch_chunks[chunk_index]
            yield text_index, match.start() + start, match.start() + end


def _predict_spans(tokens: Tokens, tagger: Crf) -> Iterator[tuple[int, int, int]]:
    tags = tagger.decode(tokens.features()[0], tokens.sequence_lengths)
    continues_span = (tags == INSIDE) & (np.roll(tags, 1) != OUTSIDE) & tokens.glued
    starts = tokens.starts[(tags != OUTSIDE) & ~continues_span]
    ends = tokens.ends[(tags != OUTSIDE) & ~np.roll(continues_span, -1)]
    text_indices = np.searchsorted(tokens.text_starts, starts, side="right") - 1
    offsets = tokens.text_starts[text_indices]
    return zip(
        text_indices.tolist(), (starts - offsets).tolist(), (ends - offsets).tolist()
    )


def _drop_covered_learned_spans(spans: Sequence[Span]) -> Iterator[Span]:
    max_end = 0
    for kind, start, end in spans:
        if kind != LEARNED_KIND or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)
