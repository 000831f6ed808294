"""Test line deduplication against a sequential scan that removes later occurrences of three-line windows."""

import random

import pytest

from evenkeel.llm.jobs import line_dedup
from evenkeel.llm.jobs_sql import LINE_DEDUP
from evenkeel.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import query_corpus
from tests.support import to_multiset, executed_plan, collect_rows, sort_key


def reference_line_dedup(texts, width=3):
    seen, results = set(), {}
    for doc_id, text in sorted(set(texts), key=lambda row: sort_key(row[0])):
        lines, removed_indices = [] if text is None else text.split("\n"), set()
        for start in range(len(lines) - width + 1):
            window = tuple(lines[start : start + width])
            if window in seen and "".join(window).strip(" \t\r\v\f"):
                removed_indices.update(range(start, start + width))
            seen.add(window)
        cleaned_text = text and "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results[doc_id, text] = (doc_id, cleaned_text, len(lines), len(removed_indices))
    return [results[row] for row in texts]


def test_job_matches_sequential_reference(spark, corpus, texts):
    cleaned_df = line_dedup(spark, corpus)
    assert to_multiset(cleaned_df) == to_multiset(reference_line_dedup(texts))
    assert "Python" not in executed_plan(cleaned_df)


def test_job_matches_reference_sql(spark, medium_dir):
    assert to_multiset(line_dedup(spark, medium_dir)) == to_multiset(
        query_corpus(LINE_DEDUP, medium_dir)
    )


def test_merges_overlapping_windows(docs_of):
    docs_df = docs_of(
        [
            (2, "x\na\nb\nc\nd\ny\na\nb"),
            (1, "a\nb\nc\nd"),
            (3, "z\nz\nz\nz\nz"),
            (4, "ab\n\nc"),
        ]
    )
    cleaned_df = remove_repeated_lines(docs_df).orderBy("row.doc_id")
    expected = [("a\nb\nc\nd", 0), ("x\ny\na\nb", 4), ("z", 4), ("ab\n\nc", 0)]
    assert collect_rows(cleaned_df.select("text", "n_removed_lines")) == expected
    assert to_multiset(cleaned_df.select("row.*")) == to_multiset(docs_df)


def test_handles_document_with_many_lines(docs_of):
    cleaned_df = remove_repeated_lines(
        docs_of([(1, "the same line\n" * 100_000 + "end")])
    )
    assert collect_rows(cleaned_df.select("text", "n_removed_lines")) == [
        ("the same line\nend", 99_999)
    ]


@pytest.mark.parametrize("width", [1, 3])
def test_handles_skewed_windows_without_broadcast_joins(
    docs_of, without_broadcasts, width
):
    rng = random.Random(2)
    texts = [
        (doc_id, "\n".join(rng.choices(["a", "b", "", f"own {doc_id}"], k=12)))
        for doc_id in range(600)
    ]
    cleaned_df = remove_repeated_lines(docs_of(texts), width).select(
        "row.doc_id", "text", "n_lines", "n_removed_lines"
    )
    assert to_multiset(cleaned_df) == to_multiset(reference_line_dedup(texts, width))
    assert "Broadcast" not in executed_plan(cleaned_df)
