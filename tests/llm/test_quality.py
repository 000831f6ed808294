"""Test that quality statistics match a reference and that learned rules are compact and accurate on held-out data."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from evenkeel.llm.decision_list import DecisionList, Threshold, learn_decision_list
from evenkeel.llm.inputs import read_table
from evenkeel.llm.jobs import quality_rules
from evenkeel.llm.quality import apply_rules, learn_rules
from tests.llm.corpora import random_text
from tests.support import to_multiset, executed_plan, collect_rows

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_statistics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return *counts, n_repeated, len(words) < 50 or 100 * n_repeated > 50 * len(words)


def test_statistics_match_reference(spark, corpus, texts):
    results = collect_rows(quality_rules(spark, corpus))
    assert to_multiset(row[:7] for row in results) == to_multiset(
        (doc_id, *reference_statistics(text or "")) for doc_id, text in texts
    )
    assert all(
        kept == (reason is None) and not (failed and kept)
        for *_, failed, kept, reason in results
    )


def test_rules_generalize_to_held_out_labels(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, data_dir / "sf0.1", name) for name in ("documents", "labels")
    )
    rules = learn_rules(docs_df, labels_df.filter("doc_id % 2 = 0"), training_rows=1500)
    predictions_df = (
        apply_rules(docs_df, rules)
        .filter("NOT base_failed")
        .select("row.doc_id", "kept")
    )
    confusion_matrix = to_multiset(
        predictions_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").select(
            "quality", "kept"
        )
    )
    assert 1 <= len(rules.rules) <= 6
    assert (
        confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
    assert rules == learn_rules(
        docs_df.repartition(5), labels_df.filter("doc_id % 2 = 0"), training_rows=1500
    )


def test_learns_conjunctions_from_noisy_labels(frame):
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in "abcd"}
    true_labels = (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.9)
    model = learn_decision_list(features, true_labels ^ (rng.random(6000) < 0.03))
    features_df = frame(
        np.column_stack(list(features.values())).tolist(),
        "a double, b double, c double, d double",
    )
    predictions = collect_rows(
        features_df.select(
            model.first_match({name: F.col(name) for name in features}).isNotNull()
        )
    )
    assert (np.ravel(predictions) == true_labels).mean() > 0.99
    assert len(model.rules) <= 4


def test_learns_no_rules_from_noise_or_constant_features():
    rng = np.random.default_rng(1)
    assert not learn_decision_list(
        {name: rng.random(30_000) for name in "abcdefgh"}, rng.random(30_000) < 0.1
    ).rules
    assert not learn_decision_list({"a": np.ones(90)}, np.arange(90) % 2 == 0).rules


def test_first_matching_rule_sets_rejection_reason(docs_of):
    rules = DecisionList(
        ((Threshold("digit_share", True, 0.5),), (Threshold("words", True, 70.0),))
    )
    docs_df = docs_of(
        [
            (1, random_text(1, 60)),
            (2, random_text(2, 80)),
            (3, " ".join(map(str, range(80)))),
            (4, None),
        ]
    )
    result_df = apply_rules(docs_df, rules)
    expected_reasons = [
        (1, None),
        (2, "words > 70"),
        (3, "digit_share > 0.5"),
        (4, "base rules"),
    ]
    assert to_multiset(result_df.select("row.doc_id", "rejected_by")) == to_multiset(
        expected_reasons
    )
    accepted_df = result_df.filter("kept").select("row.*")
    assert to_multiset(accepted_df) == to_multiset(docs_df.filter("doc_id = 1"))
    plan = executed_plan(result_df.filter("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
