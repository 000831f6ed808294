"""Test that each pipeline stage removes exactly the test data seeded for it."""

import pytest

import corpus_pipeline
from evenkeel.llm.inputs import SCHEMAS
from tests.llm.corpora import mutate_text, random_text, write_corpus
from tests.support import to_multiset, collect_rows

CLEAN_IDS = range(30)
SHORT, COPY, QUOTING, NEAR_COPY, LEAKED = range(100, 105)
JUNK_IDS = range(200, 212)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    # The low-quality documents are deliberately corrupted for the test.
    texts = {n: random_text(n, 150) for n in CLEAN_IDS} | {
        n: random_text(n, 150).replace(" ", "### ") for n in JUNK_IDS
    }
    texts |= {
        SHORT: random_text(SHORT, 49),
        COPY: texts[1],
        QUOTING: random_text(QUOTING, 96) + "\n" + random_text(2, 36),
        NEAR_COPY: mutate_text(texts[3], 0, 2),
        LEAKED: random_text(LEAKED, 100) + " " + random_text(999, 20),
    }
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=[(n, text, "en", "web", len(text)) for n, text in texts.items()],
        labels=[(n, int(n in CLEAN_IDS), 0) for n in [*CLEAN_IDS[:20], *JUNK_IDS[:9]]],
        benchmark=[(1, random_text(999, 40))],
    )


def test_each_stage_removes_expected_documents(spark, planted, tmp_path):
    corpus_pipeline.main(["--input", planted, "--output", str(tmp_path)])
    remaining_ids = {*CLEAN_IDS, *JUNK_IDS, SHORT, COPY, QUOTING, NEAR_COPY, LEAKED}
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [{*JUNK_IDS, SHORT}, {COPY}, {NEAR_COPY}, {LEAKED}]
    ):
        remaining_ids -= removed_ids
        output_df = spark.read.parquet(str(tmp_path / name))
        assert ", ".join(map(" ".join, output_df.dtypes)) == SCHEMAS["documents"]
        assert sorted(doc_id for doc_id, *_ in collect_rows(output_df)) == sorted(
            remaining_ids
        )
    expected_texts = {n: random_text(n, 150) for n in CLEAN_IDS} | {
        QUOTING: random_text(QUOTING, 96)
    }
    assert to_multiset(output_df) == to_multiset(
        (n, text, "en", "web", len(text)) for n, text in expected_texts.items()
    )
    assert {
        doc_id
        for doc_id, *_ in collect_rows(spark.read.parquet(str(tmp_path / "packing")))
    } == remaining_ids


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


@pytest.mark.parametrize(
    ("stage", "null_texts"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [0, 3, 3, 3])),
)
def test_stages_handle_edge_cases_and_preserve_extra_columns(
    spark, odd_corpus, stage, null_texts
):
    conflicting_columns = (
        f"'extra' AS {name}"
        for name in ("row", "document", "kept", "stays", "removed", "contaminated")
    )
    docs_df = spark.read.parquet(f"{odd_corpus}/documents.parquet").selectExpr(
        "*", *conflicting_columns
    )
    output_df = stage(spark, docs_df, odd_corpus)
    assert output_df.dtypes == docs_df.dtypes
    rows = collect_rows(output_df)
    assert sum(text is None for _, text, *_ in rows) == null_texts
    assert {row[5:] for row in rows} == {("extra",) * 6} and random_text(9, 60_000) in {
        row[1] for row in rows
    }
