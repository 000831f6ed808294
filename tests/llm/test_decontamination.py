"""Test the filtered decontamination join against brute-force n-gram matching."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from evenkeel.llm.decontamination import find_contamination
from evenkeel.llm.jobs import benchmark_decontamination
from evenkeel.llm.jobs_sql import BENCHMARK_DECONTAMINATION
from tests.llm.corpora import random_text, read_rows, query_corpus
from tests.support import to_multiset, collect_rows


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(texts, items, ngram_size=13):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            item_ids_by_ngram[words[start : start + ngram_size]].add(item_id)
    sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in texts:
        words = split_words(text)
        hit_positions = set()
        matched_item_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), sorted(hit_positions), sorted(
            map(str, matched_item_ids - {None})
        )


def test_hits_match_brute_force_reference(spark, corpus, texts):
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            20 * len(hits) >= max(n_words, 1),
        )
        for doc_id, n_words, hits, ids in reference_contamination(
            texts, read_rows(corpus, "benchmark")
        )
    ]
    assert to_multiset(benchmark_decontamination(spark, corpus)) == to_multiset(
        expected
    )


def test_job_matches_reference_sql(spark, small_dir):
    assert to_multiset(benchmark_decontamination(spark, small_dir)) == to_multiset(
        query_corpus(BENCHMARK_DECONTAMINATION, small_dir)
    )


@pytest.mark.parametrize("width", [2, 6])
def test_handles_many_near_misses_without_broadcast_joins(
    frame, docs_of, without_broadcasts, width
):
    rng = random.Random(width)
    texts = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randint(0, 40))))
        for doc_id in range(150)
    ]
    items = [
        (item_id, "-".join(rng.choices("ABcd", k=rng.randint(2, 14))))
        for item_id in range(25)
    ]
    benchmark_df = frame(items, "item_id bigint, text string").selectExpr(
        "*", "1 AS words", "2 AS doc_id"
    )
    result_df = find_contamination(docs_of(texts), benchmark_df, width).orderBy(
        "doc_id"
    )
    expected = list(reference_contamination(texts, items, width))
    assert (
        collect_rows(result_df.select("doc_id", "n_words", "hit_words", "item_ids"))
        == expected
    )


def test_hit_requires_13_words_and_contamination_requires_5_percent(frame, docs_of):
    item_words = random_text(0, 30).split()
    word_counts = {1: (12, 20), 2: (13, 247), 3: (13, 248)}
    texts = [
        (
            doc_id,
            " ".join([random_text(doc_id, n_filler), *item_words[4 : 4 + n_quoted]]),
        )
        for doc_id, (n_quoted, n_filler) in word_counts.items()
    ]
    result_df = find_contamination(
        docs_of(texts),
        frame([(1, " ".join(item_words))], "item_id bigint, text string"),
    )
    assert to_multiset(
        result_df.select("doc_id", "n_hit", "contaminated")
    ) == to_multiset([(1, 0, False), (2, 13, True), (3, 13, False)])
