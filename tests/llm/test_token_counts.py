"""Tests that token counts match the tokenizers library for both broadcast and shuffled pre-tokens."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from evenkeel.llm.inputs import tokenizer_file
from evenkeel.llm.jobs import COUNTING_TOKENIZER, PACKING_TOKENIZER, token_counts
from evenkeel.llm.token_counts import count_tokens
from evenkeel.llm.tokenizing import PreTokenizer
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text
from tests.support import to_multiset


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(COUNTING_TOKENIZER))


@pytest.fixture(scope="module")
def pre_tokenizer(library):
    return PreTokenizer(library.to_str())


def reference_token_counts(library, texts):
    docs = [(doc_id, text or "") for doc_id, text in texts]
    return [
        (
            doc_id,
            len(text.encode()),
            len(library.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in docs
    ]


def test_counts_match_reference_tokenizer(spark, library, corpus, texts):
    expected = [(*row, row[2] > 512) for row in reference_token_counts(library, texts)]
    assert to_multiset(token_counts(spark, corpus)) == to_multiset(expected)


@pytest.mark.parametrize("common", [0, 20])
def test_counts_match_for_shuffled_and_broadcast_pre_tokens(docs_of, library, common):
    texts = [*enumerate([*EDGE_CASE_TEXTS, random_text(0, 300)]), (4, "a"), (None, "a")]
    assert to_multiset(
        count_tokens(docs_of(texts), tokenizer_file(COUNTING_TOKENIZER), common)
    ) == to_multiset(reference_token_counts(library, texts))


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text(max_size=3)
        | st.sampled_from([" ", "  ", "\n", "'s", "'", "a", "1", "<|endoftext|>"])
    )
)
def test_encoding_pre_tokens_matches_encoding_full_text(library, pre_tokenizer, parts):
    text = "".join(parts)
    token_ids = [
        token_id
        for pre_token in pre_tokenizer.split(text)
        for token_id in library.encode(pre_token).ids
    ]
    assert token_ids == library.encode(text).ids


def test_rejects_tokenizer_with_normalizer(docs_of):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(docs_of([]), tokenizer_file(PACKING_TOKENIZER))
