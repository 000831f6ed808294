"""Identifies languages by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.draws import uniform
from evenkeel.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    apply_text_udf,
    set_default_arrow_batch_size,
    concat_ranges,
)

UNDETERMINED = "und"
DOCUMENT_PROFILE_LENGTH = 400
LANGUAGE_PROFILE_LENGTH = 1200
TRAINING_DOCUMENTS = 3000
MAX_LANGUAGES = 1000

# An n-gram of one to three code points is packed into one long, using this many bits per code point.
_CODE_POINT_BITS = 21
_WORD_SEPARATOR = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """The top n-grams of each language, as parallel ``gram``, ``language`` and ``rank`` arrays sorted by n-gram."""

    names: tuple[str, ...]
    length: int
    gram: np.ndarray
    language: np.ndarray
    rank: np.ndarray

    def nearest(self, profile: np.ndarray) -> tuple[str, float]:
        """Return the language closest to a ranked n-gram profile by out-of-place distance, with a 0 to 1 similarity.

        Each n-gram contributes its rank difference, or the language profile length if it is missing from that language.
        """
        if not len(profile) or not self.names:
            return UNDETERMINED, 0.0
        starts = np.searchsorted(self.gram, profile)
        match_counts = np.searchsorted(self.gram, profile, side="right") - starts
        indices = concat_ranges(starts, match_counts)
        doc_ranks = np.repeat(np.arange(len(profile)), match_counts)
        match_scores = np.maximum(
            self.length - np.abs(self.rank[indices] - doc_ranks), 0
        )
        max_distance = self.length * len(profile)
        distances = max_distance - np.bincount(
            self.language[indices], match_scores, len(self.names)
        )
        best_index = int(distances.argmin())
        return self.names[best_index], float(1 - distances[best_index] / max_distance)


def learn_profiles(
    docs: DataFrame,
    profile_length: int = LANGUAGE_PROFILE_LENGTH,
    training_documents: int = TRAINING_DOCUMENTS,
) -> LanguageProfiles:
    """Build a profile for each non-null ``lang`` by ranking its n-grams by frequency, breaking ties by code point.

    Each language is trained on the full text of up to roughly ``training_documents`` documents, sampled by id hash.
    Texts without letters contribute nothing. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    labelled = docs.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull())
    doc_counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    fractions = F.create_map(
        *(
            F.lit(x)
            for lang, n_docs in doc_counts
            for x in (lang, training_documents / n_docs)
        )
    )
    sampled = labelled.filter(
        uniform("language", "doc_id")
        < fractions.cast("map<string, double>")[F.col("lang")]
    )

    doc_ngrams = sampled.select(
        "lang",
        apply_text_udf(
            "text", "gram array<long>, n array<long>", _make_ngram_counter
        ).alias("counted"),
    )
    ngrams = doc_ngrams.select(
        "lang", F.inline(F.arrays_zip("counted.gram", "counted.n"))
    )
    totals = ngrams.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # Take the top n-grams per hash bucket first, so that no task sorts all of a language's n-grams.
    for partition_cols in (["lang", F.pmod(F.xxhash64("gram"), F.lit(64))], ["lang"]):
        rank = (
            F.row_number().over(
                Window.partitionBy(*partition_cols).orderBy(F.desc("n"), "gram")
            )
            - 1
        )
        totals = totals.withColumn("rank", rank).filter(F.col("rank") < profile_length)
    table = totals.toArrow().sort_by([("gram", "ascending"), ("lang", "ascending")])
    names, lang_ids = np.unique(table["lang"].to_numpy(), return_inverse=True)
    return LanguageProfiles(
        tuple(names),
        profile_length,
        table["gram"].to_numpy(),
        lang_ids,
        table["rank"].to_numpy(),
    )


def identify_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    profile_length: int = DOCUMENT_PROFILE_LENGTH,
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on the top n-grams of its full text.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if ``profiles`` is empty. Ties
    are broken by language name. Duplicate rows each get a prediction; other columns are ignored.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(vars(profiles))

    def make_predictor():
        counter = NgramCounter()
        local_profiles = LanguageProfiles(**broadcast_profiles.value)

        def predict(text: str) -> tuple[str, float]:
            ngrams, counts = counter.count(text)
            top_indices = (
                np.sort(np.arange(len(ngrams)) - (counts << 32))[:profile_length]
                & 0xFFFFFFFF
            )
            return local_profiles.nearest(ngrams[top_indices])

        return lambda texts: list(zip(*map(predict, texts.to_pylist())))

    prediction = apply_text_udf(
        "text", "lang_pred string, score double", make_predictor
    )
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


class NgramCounter:
    """Counts lowercase character n-grams of length one to three. Each run of non-letters becomes one separator."""

    def __init__(self):
        self._folded = np.zeros(0x110000, np.int32)

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams in ascending order and their counts. Both are empty if there are no letters."""
        codes = self._fold(np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32))
        is_letter = codes != _WORD_SEPARATOR
        codes = codes[is_letter | np.concatenate([[True], is_letter[:-1]])].astype(
            np.int64
        )
        ngrams = np.sort(
            codes[:-2] << 2 * _CODE_POINT_BITS
            | codes[1:-1] << _CODE_POINT_BITS
            | codes[2:]
        )
        # Shorter n-grams are prefixes of the sorted trigrams, so equal ones are already adjacent.
        offsets = np.arange(len(ngrams))
        all_ngrams = []
        all_counts = []
        total = len(ngrams)
        for _ in range(3):
            run_starts = np.flatnonzero(np.diff(ngrams, prepend=0))
            ngrams = ngrams[run_starts]
            offsets = offsets[run_starts]
            all_ngrams.insert(0, ngrams)
            all_counts.insert(0, np.diff(offsets, append=total))
            ngrams = ngrams >> _CODE_POINT_BITS
        return np.concatenate(all_ngrams), np.concatenate(all_counts)

    def _fold(self, code_points: np.ndarray) -> np.ndarray:
        folded = self._folded.take(code_points)
        if not folded.all():
            for code_point in np.unique(code_points[folded == 0]):
                character = chr(code_point)
                self._folded[code_point] = (
                    ord(character.lower()[0])
                    if character.isalpha()
                    else _WORD_SEPARATOR
                )
            folded = self._folded.take(code_points)
        return folded


def _make_ngram_counter():
    counter = NgramCounter()

    def count_batch(texts: pa.Array) -> list[pa.ListArray]:
        ngrams, counts = zip(*map(counter.count, texts.to_pylist()))
        offsets = lengths_to_offsets([len(doc_ngrams) for doc_ngrams in ngrams])
        return [
            to_list_array(offsets, np.concatenate(ngrams)),
            to_list_array(offsets, np.concatenate(counts)),
        ]

    return count_batch
