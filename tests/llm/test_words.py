"""Test batched word tokenization against Python regular expressions."""

from __future__ import annotations

import re
from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from tarncast.llm import words

TEXTS = st.lists(
    st.text("abA \t\n\v.\x00é\u00a0水", max_size=90)
    | st.text("ab", min_size=25, max_size=40),
    max_size=5,
)


def decode_words(tokenized: words.Words) -> list[list[str]]:
    tokens = [
        tokenized.data[start:end].decode()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    return [tokens[start:end] for start, end in pairwise(tokenized.bounds)]


@settings(deadline=None, derandomize=True)
@given(TEXTS)
def test_tokenization_matches_regex(texts):
    data = [text.encode() for text in texts]
    assert decode_words(words.split(data, words.SPLIT_ON_WHITESPACE)) == [
        re.findall(r"[^ \t-\r]+", text) for text in texts
    ]
    assert decode_words(words.terms(data)) == [
        re.findall("水|[abé]+", text.lower()) for text in texts
    ]


@settings(deadline=None, derandomize=True)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = words.split(
        [text.encode() for text in texts * 2], words.SPLIT_ON_WHITESPACE
    )
    tokens = sum(decode_words(tokenized), [])
    hashes = tokenized.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))
