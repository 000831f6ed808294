"""Test the prefix-filtered Jaccard join's pairs and clusters against an all-pairs comparison."""

import random
from itertools import combinations

import pytest

from evenkeel.llm import jaccard
from evenkeel.llm.components import connected_components
from evenkeel.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_components,
    similar_pairs,
)
from evenkeel.llm.jobs import ngram_jaccard_join
from evenkeel.llm.jobs_sql import NGRAM_JACCARD_JOIN
from tests.llm.corpora import mutate_text, random_text, query_corpus
from tests.support import to_multiset, collect_rows


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    )


def meets_jaccard_threshold(left, right, percent):
    if not left or 100 * min(len(left), len(right)) < percent * max(
        len(left), len(right)
    ):
        return False
    intersection_size = len(left & right)
    return 100 * intersection_size >= percent * (
        len(left) + len(right) - intersection_size
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return components


def reference_clusters(texts, similarity):
    shingle_sets = [shingles(text, similarity.shingle_words) for _, text in texts]
    nodes = range(len(texts))
    components = reference_components(
        nodes,
        (
            p
            for p in combinations(nodes, 2)
            if meets_jaccard_threshold(
                shingle_sets[p[0]], shingle_sets[p[1]], similarity.percent
            )
        ),
    )
    ids = [doc_id for doc_id, _ in texts]
    return [
        (
            ids[node],
            len(shingle_sets[node]),
            min({ids[n] for n in components[node]} - {None}, default=None),
        )
        for node in nodes
    ]


def borderline_texts():
    """Return variants on both sides of the threshold, a chain of overlapping texts, and short low-vocabulary texts."""
    rng = random.Random(4)
    texts = [
        mutate_text(random_text(base, 40 + 30 * base), seed, seed % 6)
        for base in range(4)
        for seed in range(25)
    ]
    chain_words = random_text(7, 260).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 160, 4)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(0, 30))) for _ in range(80)]
    return list(zip(rng.sample(range(-50, 1000), len(texts)), texts))


def test_clusters_match_all_pairs_reference(spark, corpus, texts):
    assert to_multiset(ngram_jaccard_join(spark, corpus)) == to_multiset(
        reference_clusters(texts, Similarity(3, 90))
    )


def test_job_matches_reference_sql(spark, small_dir):
    assert to_multiset(ngram_jaccard_join(spark, small_dir)) == to_multiset(
        query_corpus(NGRAM_JACCARD_JOIN, small_dir)
    )


@pytest.mark.parametrize("similarity", [Similarity(3, 90), Similarity(5, 80)], ids=str)
def test_no_false_negatives_near_threshold(docs_of, without_broadcasts, similarity):
    texts = borderline_texts()
    components_df = near_duplicate_components(docs_of(texts), similarity)
    assert to_multiset(
        components_df.select("doc_id", "n_shingles", "component_id")
    ) == to_multiset(reference_clusters(texts, similarity))


def test_each_similar_pair_of_distinct_sets_is_returned_once(docs_of):
    texts = dict(borderline_texts())
    edges_df, members_df = similar_pairs(
        docs_of(list(texts.items())), Similarity(3, 85)
    )
    shingle_sets = {
        node: shingles(texts[doc_id], 3) for doc_id, node in collect_rows(members_df)
    }
    expected = [
        frozenset(pair)
        for pair in combinations(set(shingle_sets.values()), 2)
        if meets_jaccard_threshold(*pair, 85)
    ]
    actual = [
        frozenset([shingle_sets[left], shingle_sets[right]])
        for left, right in collect_rows(edges_df)
    ]
    assert len(actual) == len(expected) and set(actual) == set(expected)


def test_indexes_only_sets_with_possible_matches(docs_of):
    duplicates = [random_text(seed % 10, 400) for seed in range(30)]
    # All of the excerpt's shingles are shared, but with a document far too long to meet the threshold.
    excerpt = random_text(10, 400)
    containing_text = f"{excerpt} {random_text(11, 2000)}"
    original = random_text(12, 400)
    texts = list(
        enumerate(
            [*duplicates, excerpt, containing_text, original, f"{original} ending"]
        )
    )
    index = jaccard._PrefixIndex.build(docs_of(texts), Similarity(3, 90))
    assert to_multiset(
        index.members.join(index.sets, "node", "left_semi").select("document.doc_id")
    ) == to_multiset([(32,), (33,)])
    assert index.members.select("node").distinct().count() == 14


def test_rarity_keys_sort_by_frequency_regardless_of_hash(frame):
    frequencies = [2, 3, 4, 8, 10**6, 2**63 - 1]
    tokens_df = frame(
        [(token, n) for n in frequencies for token in (-(2**63), -1, 0, 2**63 - 1)],
        "token long, holders long",
    )
    sorted_rows = sorted(
        collect_rows(
            tokens_df.select(
                jaccard._rarity_key(tokens_df.token, tokens_df.holders).alias("key"),
                "holders",
            )
        )
    )
    assert [n for _, n in sorted_rows] == sorted(frequencies * 4)
    assert len({key for key, _ in sorted_rows}) == len(sorted_rows)


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs passed to each verify call."""
    counts = []
    original_verify = jaccard._PrefixIndex.verify

    def count_and_verify(index, pairs_df):
        counts.append(pairs_df.count())
        return original_verify(index, pairs_df)

    monkeypatch.setattr(jaccard._PrefixIndex, "verify", count_and_verify)
    return counts


def test_large_near_duplicate_clusters_avoid_all_pairs_comparison(docs_of, compared):
    # The second original is the first plus a suffix that puts their similarity just below the threshold.
    originals = [random_text(0, 300), f"{random_text(0, 300)} {random_text(1, 36)}"]
    texts = [
        (seed, mutate_text(originals[seed % 2], seed, seed % 3)) for seed in range(1500)
    ]
    components_df = near_duplicate_components(docs_of(texts), Similarity(3, 90))
    assert to_multiset(components_df.groupBy("component_id").count()) == to_multiset(
        [(0, 750), (1, 750)]
    )
    assert sum(compared) < 3000


def test_pairs_just_below_threshold_are_pruned_before_verification(docs_of, compared):
    def make_variant(seed):
        words = random_text(0, 240).split()
        for position in random.Random(seed).sample(range(240), 3):
            words[position] += str(seed)
        return " ".join(words)

    texts = [(seed, make_variant(seed)) for seed in range(500)]
    components_df = near_duplicate_components(docs_of(texts), Similarity(3, 90))
    assert to_multiset(
        components_df.select("doc_id", "n_shingles", "component_id")
    ) == to_multiset(reference_clusters(texts, Similarity(3, 90)))
    assert sum(compared) < 500**2 / 2 / 20


def test_keeps_one_row_per_cluster_with_inclusive_threshold(docs_of):
    docs_df = docs_of(
        [
            (5, "a b c d e"),
            (2, "A B C D"),
            (2, "A B C D"),
            (3, "a b c"),
            (8, None),
            (9, None),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df, Similarity(1, 80))
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(doc_id for doc_id, *_ in collect_rows(deduplicated_df)) == [
        2,
        3,
        8,
        9,
    ]


def test_connected_components_on_path_star_and_random_graphs(frame):
    rng = random.Random(6)
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(700, n) for n in range(500, 900)]
        + [(5, 5), (1, 0)]
    )
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(170)]
    components = reference_components({node for edge in edges for node in edge}, edges)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert to_multiset(
        connected_components(frame(edges, "a long, b long"))
    ) == to_multiset(expected)
