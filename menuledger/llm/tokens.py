"""Encode batches of text to token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import functools
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from menuledger.llm.packed import to_binary_array, flatten_bytes
from menuledger.llm.tasks import sizes_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")
# About 20 MB per Python worker. Once the cache is full, uncached words are re-encoded in every batch they appear in.
MEMO_WORDS = 500_000
MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_CALL = 4096
_PUNCTUATION = b".,!?;:"


def get_tokenizer_path(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file path, which must be readable by every executor, and the end-of-document token id."""

    path: str
    end_id: int

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts, appending ``end_id`` to each. Return flat token ids and per-text offsets."""
        ids, offsets = _encoder(self.path).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def ids_to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``ids`` at ``offsets`` and serialize each slice as a binary value of little-endian 32-bit integers."""
    return to_binary_array(ids.astype(TOKEN_ID_DTYPE, copy=False), offsets)


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte positions where the byte-level pre-tokenizer splits regardless of context."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space, is_newline = data == 0x20, data == 0x0A
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = is_visible[:-1] & (is_space | is_newline)[1:] | is_letter[
        :-1
    ] & np.isin(data[1:], list(_PUNCTUATION), kind="sort")
    is_word_start[:-2] |= is_space[:-1] & is_visible[1:]
    is_word_start[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_visible[2:]
    return is_word_start


def _supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    """Check that splitting text at :func:`_find_word_starts` preserves its ids and that tokens cover every byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    is_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    is_plain_bpe = isinstance(model, BPE) and not (
        model.continuing_subword_prefix or model.end_of_word_suffix
    )
    covers_all_bytes = all(
        tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
    )
    has_cross_word_tokens = any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or set(token.content.encode()) & set(b" \n" + _PUNCTUATION)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        is_byte_level
        and is_plain_bpe
        and covers_all_bytes
        and tokenizer.normalizer is None
        and not has_cross_word_tokens
    )


def _token_sizes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token of a byte-level tokenizer, indexed by token id."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)


class CachedWordEncoder:
    """Encodes texts that are already split into words, caching the ids of each distinct word.

    ``encode_words`` returns the ids of each word in a list, as the raw bytes of a :data:`TOKEN_ID_DTYPE` array. The
    cache persists in the worker across tasks, so it is stored as two flat arrays rather than a million Python objects.
    """

    def __init__(
        self, encode_words: Callable[[list[bytes]], list[bytes]], capacity: int
    ) -> None:
        self._ask = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.large_binary())

    def encode(
        self, data: np.ndarray, text_offsets: np.ndarray, is_word_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets for ``data``. ``is_word_start`` marks each word's first byte."""
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = to_binary_array(data, word_offsets).dictionary_encode()

        dict_id_bytes, byte_offsets = flatten_bytes(self._ids_of(words.dictionary))
        dict_offsets = byte_offsets // TOKEN_ID_DTYPE.itemsize
        dict_indices = words.indices.to_numpy()
        counts = np.diff(dict_offsets)[dict_indices]
        id_offsets = sizes_to_offsets(counts)
        gather_indices = np.repeat(
            dict_offsets[dict_indices] - id_offsets[:-1], counts
        ) + np.arange(id_offsets[-1])
        return (
            dict_id_bytes.view(TOKEN_ID_DTYPE)[gather_indices],
            id_offsets[np.searchsorted(word_offsets, text_offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the ids of distinct ``words``, encoding any cache misses.

        The lookup builds its hash table on ``words`` and probes it with the cache, which keeps the table smaller.
        """
        positions = pc.index_in(self._words, value_set=words)
        hits = positions.drop_null().to_numpy()
        cached_ids = self._ids.filter(positions.is_valid())
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        chunks = (
            new_words.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        new_ids = pa.array(
            chain.from_iterable(self._ask(chunk.to_pylist()) for chunk in chunks),
            pa.large_binary(),
        )
        self._remember(new_words, new_ids)
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.append(hits, misses))
        )

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        cacheable = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= MAX_CACHED_WORD_BYTES
        )
        if len(to_cache := cacheable[: self._capacity - len(self._words)]):
            self._words = pa.concat_arrays([self._words, words.take(to_cache)])
            self._ids = pa.concat_arrays([self._ids, ids.take(to_cache)])


class Encoder:
    """Batch encoder that produces the same ids as the underlying tokenizer.

    With ``plain_specials``, special token strings are encoded as ordinary text.

    A byte-level tokenizer spends most of its time splitting text and tracking offsets. Arrow does this much faster, so
    the tokenizer is only called on words. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(
        self, path: str, plain_specials: bool = False, memo_words: int | None = None
    ) -> None:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = plain_specials
        self._token_sizes = (
            _token_sizes(self.tokenizer)
            if _supports_wordwise_encoding(self.tokenizer)
            else None
        )
        self._words = CachedWordEncoder(self._ask_about_words, memo_words or MEMO_WORDS)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts and return flat token ids and per-text offsets."""
        if self._token_sizes is None:
            return self._ask(texts.to_pylist())
        data, text_offsets = flatten_bytes(texts)
        return self._words.encode(data, text_offsets, _find_word_starts(data))

    def _ask_about_words(self, words: list[bytes]) -> list[bytes]:
        """Encode each word. Words the tokenizer is guaranteed to split again are concatenated to halve its overhead."""
        joined = b"".join(words)
        offsets = sizes_to_offsets(list(map(len, words)))
        ambiguous_offsets = offsets[1:][
            ~_find_word_starts(np.frombuffer(joined, np.uint8))[offsets[1:]]
        ]
        ids, _ = self._ask(
            [
                joined[start:end].decode()
                for start, end in pairwise([0, *ambiguous_offsets.tolist()])
            ]
        )
        byte_offsets = (
            np.searchsorted(sizes_to_offsets(self._token_sizes[ids]), offsets)
            * TOKEN_ID_DTYPE.itemsize
        )
        id_bytes = ids.tobytes()
        return [id_bytes[start:end] for start, end in pairwise(byte_offsets.tolist())]

    def _ask(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(id_lists), TOKEN_ID_DTYPE
        ), sizes_to_offsets(list(map(len, id_lists)))


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    return Encoder(path)
