"""Convert batches of texts to shingle sets: word n-grams hashed to 64 bits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from menuledger.llm.tasks import sizes_to_offsets


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes for all texts, and each text's offset into it."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    words = tokens.cast(pa.large_binary()).dictionary_encode()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    token_offsets = sizes_to_offsets(token_lists.value_lengths().to_numpy())
    return (
        hashes[words.indices.to_numpy()[is_word]],
        sizes_to_offsets(is_word)[token_offsets],
    )


def compute_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's distinct ``size``-word shingles as sorted 64-bit hashes.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``size`` words yields a
    single shingle of all its words, and a text with no words yields an empty set.
    """
    hashes, offsets = _hash_words(texts)
    weights = np.array(
        [xxh3_64_intdigest(b"", seed) | 1 for seed in range(size)], np.uint64
    )
    padded = np.append(hashes, np.zeros(size, np.uint64))
    window_hashes = sum(
        padded[i : i + len(hashes)] * weight for i, weight in enumerate(weights)
    ).view(np.int64)
    shingle_sets = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - start >= size:
            sorted_hashes = np.sort(window_hashes[start : end - size + 1])
            shingle_sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
        else:
            text_hash = (hashes[start:end] * weights[: end - start]).sum(keepdims=True)
            shingle_sets.append(text_hash[: end - start].view(np.int64))
    return shingle_sets


def to_list_array(sets: list[np.ndarray]) -> pa.Array:
    """Convert the sets to an Arrow list array for an ``array<bigint>`` column."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(members) for members in sets]), np.concatenate(sets)
    )
