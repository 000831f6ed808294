"""Test language identification on held-out documents using only their text."""

import zlib
from collections import Counter

import numpy as np
import pytest

from evenkeel.llm.jobs import language_identification
from evenkeel.llm.language import (
    NgramCounter,
    LanguageProfiles,
    identify_language,
    learn_profiles,
)
from tests.llm.corpora import read_rows, write_corpus
from tests.support import to_multiset, collect_rows


def test_predicts_known_language_unless_text_has_no_letters(spark, corpus, texts):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1

    results = collect_rows(language_identification(spark, corpus))
    expected = [
        (doc_id, is_held_out(doc_id), not any(map(str.isalpha, text or "")))
        for doc_id, text in texts
    ]
    assert to_multiset(
        (doc_id, held_out, lang == "und") for doc_id, held_out, lang, _ in results
    ) == to_multiset(expected)
    training_langs = {
        lang
        for doc_id, _, lang, *_ in read_rows(corpus, "documents")
        if not is_held_out(doc_id)
    }
    assert all(
        lang in training_langs | {"und"} and 0 <= score <= 1
        for *_, lang, score in results
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    documents = read_rows(medium_dir, "documents")
    results = collect_rows(language_identification(spark, medium_dir))
    predicted = {doc_id: lang for doc_id, held_out, lang, _ in results if held_out}
    is_correct = [
        predicted[doc_id] == lang
        for doc_id, _, lang, *_ in documents
        if predicted.get(doc_id, "und") != "und"
    ]
    assert np.mean(is_correct) > 0.97

    relabelled = [
        (row[0], row[1], "xx", None, None) if row[0] in predicted else row
        for row in documents
    ]
    assert to_multiset(
        language_identification(spark, write_corpus(tmp_path, documents=relabelled))
    ) == to_multiset(results)


def test_ngram_counts_match_reference():
    packed_ngrams, counts = NgramCounter().count("Éa, éa 7 aÉ!")
    decoded_ngrams = [
        "".join(chr(ngram >> shift & 0x1FFFFF) for shift in (42, 21, 0)).lstrip("\0")
        for ngram in packed_ngrams.tolist()
    ]
    normalized = " éa éa aé "
    expected = Counter(
        normalized[start : start + size]
        for start in range(len(normalized) - 2)
        for size in (1, 2, 3)
    )
    assert dict(zip(decoded_ngrams, counts)) == expected


def test_out_of_place_distance_matches_known_value():
    entries = np.array([[5, 0, 0], [5, 1, 2], [6, 0, 1], [7, 1, 0]]).T
    # The ranked n-grams 7, 5, 9 have distance 10 + 1 + 10 to the first language and 0 + 1 + 10 to the second.
    assert LanguageProfiles(("a", "b"), 10, *entries).nearest(np.array([7, 5, 9])) == (
        "b",
        pytest.approx(1 - 11 / 30),
    )


def test_uses_full_text_and_breaks_ties_by_language_name(frame, docs_of):
    examples = [
        (1, "aba ab", "one"),
        (2, "xyx xy", "two"),
        (3, "xyx xy", "twin"),
        (4, "1", "none"),
    ]
    profiles = learn_profiles(frame(examples, "doc_id long, text string, lang string"))
    predictions_df = identify_language(
        docs_of([(1, "xyx xy " * 5000 + "aba ab " * 9000), (2, "xy"), (3, "ü")]),
        profiles,
    )
    assert profiles.names == ("one", "twin", "two")
    assert collect_rows(predictions_df.orderBy("doc_id").select("lang_pred"))[:2] == [
        ("one",),
        ("twin",),
    ]
