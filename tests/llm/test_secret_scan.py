"""Test that base secrets match a regex reference and that the tagger detects others. All credentials are fake."""

import itertools
import random
import re
import string
from hashlib import sha256

import numpy as np
import pytest

from evenkeel.llm.crf import Crf
from evenkeel.llm.inputs import read_table
from evenkeel.llm.jobs import secret_scan
from evenkeel.llm.secret_examples import SecretInjector
from evenkeel.llm.secret_scan import find_secrets, tagged_spans, train_tagger
from tests.llm.corpora import random_text, read_rows
from tests.support import to_multiset, collect_rows

ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
KINDS = ["assign", "access", "hex"]


def base(text):
    spans = [
        (*match.span(), 0)
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 8
    ]
    spans += [
        (*match.span(), 1)
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        (*match.span(), 2)
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return [
        (KINDS[kind], start, end)
        for start, end, kind in sorted(spans, key=lambda span: span[::2])
    ]


@pytest.fixture(scope="module")
def tagger(spark, small_dir):
    return train_tagger(read_table(spark, small_dir, "documents"))


def test_base_spans_match_reference_and_false_positives_are_rare(spark, corpus, texts):
    expected = []
    for doc_id, text in texts:
        spans = base(text or "")
        digest = sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(sum(span[0] == kind for span in spans) for kind in KINDS),
                digest,
            )
        )
    results = collect_rows(secret_scan(spark, corpus))
    assert to_multiset(row[:5] for row in results) == to_multiset(expected)
    assert sum(row[-1] > 0 for row in results) <= len(results) / 200


def test_base_patterns_handle_edge_cases(docs_of, tagger):
    texts = [
        f'é🧾 TOKEN = "{"ab12" * 8}" and {"f" * 31} {"0" * 32}',
        "token=token=1234567 passwd:short apikey':  'a.b-c_d=e",
        "ſecret=12345678 toKen=12345678 AKIA12345678901 AKIAAKIA12345678",
        f"password:\n12345678 secret=AKIA{'1' * 40}",
    ]
    for doc_id, spans in find_secrets(
        docs_of(list(enumerate(texts))), tagger
    ).collect():
        assert [tuple(span) for span in spans if span.kind != "learned"] == base(
            texts[doc_id]
        )


def test_assignment_span_covers_name_through_value(spark, docs_of, tmp_path):
    # These are fake test credentials.
    texts = [
        'é🧾 Token = "12345678"',
        f"{'0' * 31}api_key={'f' * 32}",
        "password = 1234567",
        None,
    ]
    docs_of(list(enumerate(texts))).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (0, 1, 0, 0, "assign:3:20"),
        (1, 1, 0, 2, "hex:0:32,assign:31:71,hex:39:71"),
    ]
    expected += [(2, 0, 0, 0, ""), (3, 0, 0, 0, "")]
    results = sorted(collect_rows(secret_scan(spark, str(tmp_path))))
    assert [row[:5] for row in results] == [
        (*row[:4], sha256(row[4].encode()).hexdigest()) for row in expected
    ]
    assert results[0][5] == "assign:3:20"


def test_tagger_finds_full_spans_of_secrets_missed_by_patterns(docs_of, tagger):
    rng = random.Random(5)
    random_tokens = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=36))
        for _ in range(3)
    ]
    templates = ["use {} here", "Bearer {}", "é ({})", "pwd: {}"]
    secrets = [
        f"ghp_{random_tokens[0]}",
        random_tokens[1],
        random_tokens[2],
        "Tulip1987",
    ]
    texts = [
        f"{random_text(n, 30)} {templates[n].format(secrets[n])} {random_text(n, 9)}"
        for n in range(4)
    ]
    clean_text = "call 555-0100, mail ann7@example.org or see https://example.org/a/2024 on getUserName. The key is here."
    spans_by_doc = dict(
        find_secrets(docs_of(list(enumerate([*texts, clean_text]))), tagger).collect()
    )
    assert [
        [texts[n][span.start : span.end] for span in spans_by_doc[n]] for n in range(4)
    ] == [[secret] for secret in secrets]
    assert spans_by_doc[4] == []


def test_tagger_does_not_truncate_long_lines(tagger):
    key = "ghp_" + "a1B2c3D4" * 4
    filler = random_text(0, 70_000).replace("\n", " ")
    text = f"{filler} {key} " * 4
    assert [text[start:end] for _, start, end in tagged_spans(["", text], tagger)] == [
        key
    ] * 4


def test_precision_and_recall_on_held_out_examples(medium_dir, tagger):
    lines = [
        text[:150]
        for _, text, *_ in read_rows(medium_dir, "documents")
        if not base(text)
    ]
    injector = SecretInjector(lines, seed=99)
    examples = [injector.example() for _ in range(2000)]
    true_spans = {
        (index, *span) for index, (_, spans) in enumerate(examples) for span in spans
    }
    predicted_spans = set(tagged_spans([text for text, _ in examples], tagger))
    assert len(true_spans & predicted_spans) > 0.95 * max(
        len(true_spans), len(predicted_spans)
    )


def make_small_crf():
    rng = np.random.default_rng(3)
    lengths = np.array([2, 5, 1, 4])
    return (
        Crf(rng.normal(size=(7, 3)), rng.normal(size=(3, 3))),
        rng.integers(0, 7, (2, 12)),
        lengths,
    )


def path_scores(crf, features, lengths):
    for scores in np.split(crf.emissions(features), np.cumsum(lengths)[:-1]):
        yield {
            path: scores[range(len(path)), path].sum()
            + crf.transitions[(0, *path[:-1]), path].sum()
            for path in itertools.product(range(3), repeat=len(scores))
        }


def test_viterbi_finds_highest_scoring_path():
    crf, features, lengths = make_small_crf()
    expected_tags = [
        tag
        for paths in path_scores(crf, features, lengths)
        for tag in max(paths, key=paths.get)
    ]
    assert crf.decode(features, lengths).tolist() == expected_tags


def test_gradient_matches_finite_differences():
    crf, features, lengths = make_small_crf()
    tags = np.arange(12) % 3

    def compute_log_likelihood():
        pairs = zip(
            path_scores(crf, features, lengths), np.split(tags, np.cumsum(lengths)[:-1])
        )
        return sum(
            paths[tuple(true_tags)] - np.logaddexp.reduce(list(paths.values()))
            for paths, true_tags in pairs
        )

    baseline = compute_log_likelihood()
    for params, gradients in zip(
        (crf.weights, crf.transitions), crf.gradient(features, lengths, tags)
    ):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            assert (compute_log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradients[index], abs=1e-4
            )
            params[index] -= 1e-6
