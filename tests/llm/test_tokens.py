"""Test that word-by-word encoding gives the same token IDs as tokenizing the full text."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from menuledger.llm import tokens
from menuledger.llm.tokens import Vocabulary, get_tokenizer_path
from tests.llm.support import random_text, token_ids

WHITESPACE = " \n\t\r\x0b\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"
EDGE_CASE_FRAGMENTS = [
    *WHITESPACE,
    *"\x00'.,!?;:|<>-_1é中😀aZ",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


def encode_to_lists(texts, tokenizer_name="byte_bpe_50k.json"):
    ids, offsets = Vocabulary(get_tokenizer_path(tokenizer_name), end_id=7).encode(
        pa.array(texts, pa.string())
    )
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_reference_tokenizer(texts):
    assert encode_to_lists(texts) == [[*token_ids(text), 7] for text in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_matches_each_tokenizer_when_cache_is_full(name, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_WORDS", 0)
    texts = [random_text("unseen", 6000), "", "Mixed CASE, and  two spaces."]
    assert encode_to_lists(texts, name) == [
        [*token_ids(text, name), 7] for text in texts
    ]
