"""Helpers for building small test corpora. All text, including the malformed samples, is synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from evenkeel.llm.inputs import SCHEMAS
from evenkeel.sources.literals import to_arrow_table
from tests.support import collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n\n",
    "a",
    "A b",
    "a B",
    "123 456",
    "it's  THEY'LL   go \t\r\n\v\f end ",
    "café au lait, cafe\u0301 CAFÉ au İstanbul ΟΔΟΣ J\u030c ß",
    "a<|endoftext|>b <|endoftext|> <|startoftext|><|ENDOFTEXT|>",
    "\x00 \x1c\x1f \x85 \xa0 \u2003\u2028\u3000x\u200b\ufeff\xad",
    "日本語のテキスト 🧾🧾 Привет ½² \U0001e290\U00011f04x\U00010d50 \U0001e6c0a\U00011de0",
    "x" * 20_000,
    "la " * 3000,
]


def random_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate lines of random words with few duplicates."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    """Apply random word substitutions, insertions and deletions to a text."""
    rng, words = random.Random(seed), text.split()
    for edit in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"edit{seed}x{edit}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def edge_case_documents() -> list[tuple]:
    """Return documents covering nulls in every column, duplicate rows, IDs and texts, and one very long text."""
    texts = [
        *(random_text(seed, 120) for seed in range(4)),
        random_text(1, 120),
        random_text(9, 60_000),
        None,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, ["en", "de", None][doc_id % 3], None, None)
        for doc_id, text in enumerate(texts)
    ]
    id_edge_cases = [
        (None, random_text(20, 70)),
        (None, random_text(2, 120)),
        (3, random_text(21, 70)),
        (-(2**63), "a"),
        (2**63 - 1, "a"),
    ]
    return [
        *rows,
        rows[0],
        rows[6],
        *((*pair, "en", "web", 0) for pair in id_edge_cases),
    ]


def write_corpus(corpus_dir: Path, **tables: list[tuple]) -> str:
    """Write each table as two Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        (corpus_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(2):
            arrow_table, _ = to_arrow_table(tables.get(name, [])[part::2], schema)
            pq.write_table(
                arrow_table, corpus_dir / f"{name}.parquet" / f"{part}.parquet"
            )
    return str(corpus_dir)


def read_rows(corpus_dir: str, table_name: str) -> list[tuple]:
    return collect_rows(pq.read_table(Path(corpus_dir, f"{table_name}.parquet")))


def query_corpus(sql: str, corpus_dir: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.register(name, pq.read_table(Path(corpus_dir, f"{name}.parquet")))
        return conn.sql(sql).fetchall()
