"""Fixtures for the provided, edge-case and empty test corpora."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from evenkeel.plans.tuning import tuned
from tests.llm.corpora import edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    documents = edge_case_documents()
    passage = " ".join(documents[0][1].split()[5:40])
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=documents,
        labels=[
            (0, 1, 0),
            (0, 1, 0),
            (1, None, None),
            (None, 0, 1),
            (2, 0, 0),
            (2, 1, 0),
            (999, 0, 0),
        ],
        benchmark=[
            *[(9, passage)] * 2,
            (10, passage.upper()),
            (None, "CAFÉ au"),
            (3, None),
            (4, "..."),
            (5, "b"),
        ],
        conversations=[
            (1, 0, "user", None),
            (1, 0, "user", None),
            (None, None, None, "x"),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["medium_dir", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def texts(corpus) -> list[tuple[int | None, str | None]]:
    """Return a (doc_id, text) pair for each document in the corpus."""
    table = pq.read_table(Path(corpus, "documents.parquet"))
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def docs_of(frame):
    """Build documents from (id, text) pairs, with extra columns whose names collide with the operators' own."""
    conflicting_columns = "row document size start length count spans n_words node shard rank _salt".split()

    def build_docs(pairs):
        df = frame(pairs, "doc_id bigint, text string")
        return df.selectExpr(
            "*",
            *(f"'extra' AS {name}" for name in conflicting_columns),
            "1 AS `odd.name`",
        )

    return build_docs


@pytest.fixture
def without_broadcasts(spark):
    with tuned(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield
