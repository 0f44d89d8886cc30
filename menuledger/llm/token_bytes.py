"""A common interface for byte-level and SentencePiece tokenizers: encode space-prefixed text and map ids to bytes."""

from __future__ import annotations

import functools
from itertools import chain, pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from menuledger.llm.packed import flatten_bytes
from menuledger.llm.tasks import sizes_to_offsets
from menuledger.llm.tokens import TOKEN_ID_DTYPE, MEMO_WORDS, Encoder, CachedWordEncoder

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Bytes that a byte-level vocabulary maps to themselves. The rest map, in order, to code points starting at U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_LINE_FEED = 0x0A
# Each worker loads two tokenizers, so each gets half of the cache capacity.
_MEMO_WORDS = MEMO_WORDS // 2
# Used to detect normalization: every SentencePiece normalizer modifies this text.
_PROBE_TEXT = "  A\te\N{COMBINING ACUTE ACCENT} \N{LATIN SMALL LIGATURE FI}  "


class ByteMappedTokenizer(Protocol):
    """A tokenizer whose ``spellings`` array maps each token id to its bytes."""

    spellings: pa.Array

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text with a leading space and no special tokens. Return flat token ids and per-text offsets."""


def prepend_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each text."""
    return pc.binary_replace_slice(texts, 0, 0, " ")


class _ByteLevelTokenizer:
    def __init__(self, path: str) -> None:
        self._encoder = Encoder(path, plain_specials=True, memo_words=_MEMO_WORDS)
        unicode_to_byte = dict(
            enumerate(sorted(set(range(0x100)) - set(_VISIBLE_BYTES)), 0x100)
        )
        id_to_token = {
            token_id: token
            for token, token_id in self._encoder.tokenizer.get_vocab().items()
        }
        token_bytes = (
            id_to_token.get(i, "")
            .translate(unicode_to_byte)
            .encode("latin-1", "replace")
            for i in range(max(id_to_token) + 1)
        )
        self.spellings = pa.array(token_bytes, pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._encoder.encode(prepend_space(texts))


class _SentencePieceTokenizer:
    """SentencePiece adapter that encodes word by word when the model does not normalize text.

    Words are split between any two bytes that are never adjacent within a vocabulary piece.
    """

    def __init__(self, path: str) -> None:
        self._model = SentencePieceProcessor(model_file=path)
        self.spellings = pa.array(
            map(self._spelling, range(len(self._model))), pa.binary()
        )
        self._parts = self._parting_pairs()
        is_lossless = (
            b"".join(map(self._spelling, self._model.encode(_PROBE_TEXT)))
            == f" {_PROBE_TEXT}".encode()
        )
        supports_wordwise = (
            is_lossless
            and self._parts[_LINE_FEED].all()
            and self._parts[:, _LINE_FEED].all()
        )
        self._words = (
            CachedWordEncoder(self._ask_about_words, _MEMO_WORDS)
            if supports_wordwise
            else None
        )

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:-1])
            if self._model.is_byte(token_id)
            else piece.replace(SPACE_MARK, " ").encode()
        )

    def _parting_pairs(self) -> np.ndarray:
        data, offsets = flatten_bytes(self.spellings)
        interior_positions = np.setdiff1d(np.arange(len(data)), offsets)
        can_split = np.ones((0x100, 0x100), bool)
        can_split[data[interior_positions - 1], data[interior_positions]] = False
        # Never split before a UTF-8 continuation byte.
        can_split[:, 0x80:0xC0] = False
        return can_split

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words is None:
            return self._ask(texts.to_pylist())
        data, offsets = flatten_bytes(
            prepend_space(pc.replace_substring(texts, SPACE_MARK, " "))
        )
        is_word_start = np.ones(len(data) + 1, bool)
        is_word_start[1:-1] = self._parts.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        return self._words.encode(data, offsets, is_word_start)

    def _ask_about_words(self, words: list[bytes]) -> list[bytes]:
        """Encode each word, prefixed with a line feed so it cannot merge with the space that the model prepends."""
        ids, offsets = self._ask(["\n", *(f"\n{word.decode()}" for word in words)])
        id_bytes = ids.tobytes()
        byte_offsets = (offsets[1:] * TOKEN_ID_DTYPE.itemsize).tolist()
        return [
            id_bytes[start + byte_offsets[0] : end]
            for start, end in pairwise(byte_offsets)
        ]

    def _ask(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = self._model.encode(texts, num_threads=1)
        return np.fromiter(
            chain.from_iterable(id_lists), TOKEN_ID_DTYPE
        ), sizes_to_offsets(list(map(len, id_lists)))


@functools.lru_cache(maxsize=2)
def spelt_tokenizer(path: str) -> ByteMappedTokenizer:
    """Load a ``.model`` file as a SentencePiece tokenizer, or any other file as a byte-level ``tokenizers`` one."""
    return (
        _SentencePieceTokenizer(path)
        if path.endswith(".model")
        else _ByteLevelTokenizer(path)
    )
