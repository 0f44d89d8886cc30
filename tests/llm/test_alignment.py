"""Test sparse matrix products against dense ones, and token alignments against a full-text byte-range reference."""

import functools
import hashlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from menuledger.llm import alignment, queries
from menuledger.llm.alignment import align_corpus, find_token_links
from menuledger.llm.csr import CsrMatrix
from menuledger.llm.tasks import sizes_to_offsets
from menuledger.llm.token_bytes import spelt_tokenizer
from menuledger.llm.tokens import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    read_sample_rows,
    collect_sorted_tuples,
)

COLUMNS = (
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups_sha256",
    "n_group_links",
)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\xa0\x00'.,<>1é中😀aZ▁ﬁ́",
    "    ",
    "'s",
    "ing",
    "word",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
]
EDGE_CASE_TEXTS = [
    "a▁b",
    " ",
    "  two  spaces  ",
    "<|endoftext|></s><unk><0x41>",
    "𓀀𓀁 中文 naïve\r\n",
    "=" * 900,
    "a" * 901,
]


@pytest.fixture(scope="module")
def paths():
    return get_tokenizer_path(), get_tokenizer_path("piece_bpe_32k.model")


@functools.cache
def tokenizers():
    byte_level = Tokenizer.from_file(get_tokenizer_path())
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )


def piece_bytes(sp_model, piece_id):
    piece = sp_model.id_to_piece(piece_id)
    return (
        bytes([int(piece[1:-1], 16)])
        if sp_model.is_byte(piece_id)
        else piece.replace("▁", " ").encode()
    )


def reference_alignment(text):
    """Return both tokenizers' ids, the byte overlap of each linked token pair, and each group's two token ranges."""
    byte_level, sp_model = tokenizers()
    a = byte_level.encode(f" {text}", add_special_tokens=False)
    b = sp_model.encode(text or "")
    pieces = [piece_bytes(sp_model, piece_id) for piece_id in b]
    if not text or b"".join(pieces) != f" {text}".encode():
        return [], [], Counter(), []
    byte_to_token = [
        [idx for idx, token in enumerate(tokens) for _ in token]
        for tokens in (a.tokens, pieces)
    ]
    a_ends, b_ends = (
        {end: idx for idx, end in enumerate(accumulate(map(len, tokens)), 1)}
        for tokens in (a.tokens, pieces)
    )
    boundaries = [
        (0, 0),
        *((idx, b_ends[end]) for end, idx in a_ends.items() if end in b_ends),
    ]
    return (
        a.ids,
        b,
        Counter(zip(*byte_to_token)),
        [(range(i, k), range(j, m)) for (i, j), (k, m) in pairwise(boundaries)],
    )


def reference_corpus_alignment(rows):
    alignments = [(doc_id, *reference_alignment(text)) for doc_id, text, *_ in rows]
    counts = Counter(
        pair
        for _, a, b, links, _ in alignments
        for pair in {(a[i], b[j]) for i, j in links}
    )
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    results = []
    for doc_id, a, b, links, groups in alignments:
        serialized = ";".join(
            f"{','.join(str(a[i]) for i in x)}|{','.join(str(b[j]) for j in y)}"
            for x, y in groups
        )
        n_best = sum(counts[a[i], b[j]] == max_counts[a[i]] for i, j in links)
        count_sum = sum(counts[a[i], b[j]] for i, j in links)
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        sizes = len(a), len(b), len(groups), len(links)
        results.append(
            (
                doc_id,
                *sizes,
                n_best,
                count_sum,
                digest,
                sum(len(x) * len(y) for x, y in groups),
            )
        )
    return sort_rows(results), sort_rows(
        (*pair, count, count == max_counts[pair[0]]) for pair, count in counts.items()
    )


def to_csr(dense):
    return CsrMatrix(
        sizes_to_offsets(dense.sum(axis=1)), np.nonzero(dense)[1], dense.shape[1]
    )


@pytest.mark.parametrize(
    "shape", [(9, 14, 11), (1, 1, 1), (0, 3, 2), (4, 0, 3), (3, 2, 0)]
)
def test_sparse_product_matches_dense_product(shape):
    rng = np.random.default_rng(1)
    left, right = (
        (rng.random((n_rows, shape[1])) < 0.3).astype(int)
        for n_rows in (shape[0], shape[2])
    )
    product = np.zeros((shape[0], shape[2]), int)
    for rows, columns, values in to_csr(left).times(
        to_csr(right).transposed(), terms_at_once=7
    ):
        product[rows, columns] += values
    assert (product == left @ right.T).all()


@settings(max_examples=1000, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=1).map("".join)
        | st.text(min_size=1),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(paths, texts):
    byte_level, sp_model = tokenizers()
    full_text_ids = [
        [byte_level.encode(f" {text}", add_special_tokens=False).ids for text in texts],
        sp_model.encode(texts),
    ]
    for path, expected in zip(paths, full_text_ids):
        ids, offsets = spelt_tokenizer(path).encode(pa.array(texts))
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_counts_are_aggregated_across_blocks(cluster, paths):
    rows = list(
        enumerate(EDGE_CASE_TEXTS * 2 + [random_text(i % 40, 30) for i in range(60)])
    )
    result = align_corpus(documents(cluster, rows), *paths, block_bytes=700)
    assert (
        collect_sorted_tuples(result.documents, *COLUMNS),
        collect_sorted_tuples(result.id_pairs),
    ) == reference_corpus_alignment(rows)


@pytest.mark.parametrize("by_group", [False, True])
def test_token_links_match_reference(spark, paths, by_group):
    rows = list(enumerate([*EDGE_CASE_TEXTS, None, random_text("links", 200)]))
    expected = []
    for doc_id, text in rows:
        a, b, links, groups = reference_alignment(text)
        pairs = [(i, j) for x, y in groups for i in x for j in y] if by_group else links
        expected += [(doc_id, i, j, a[i], b[j], links[i, j]) for i, j in pairs]
    assert collect_sorted_tuples(
        find_token_links(documents(spark, rows), *paths, by_group)
    ) == sort_rows(expected)


def test_query_matches_reference(spark, sample_folder):
    expected, _ = reference_corpus_alignment(
        (row["doc_id"], row["text"]) for row in read_sample_rows(sample_folder)
    )
    assert (
        collect_sorted_tuples(
            queries.compute_tokenizer_alignments(spark, sample_folder)
        )
        == expected
    )


def test_edge_case_rows(odd_docs, paths):
    assert (
        collect_sorted_tuples(align_corpus(odd_docs, *paths).documents, *COLUMNS)
        == reference_corpus_alignment(EDGE_CASE_ROWS)[0]
    )


def test_empty_input_and_documents_without_tokens(spark, no_docs, paths):
    result = align_corpus(documents(spark, [(1, None), (2, "a▁b")]), *paths)
    assert collect_sorted_tuples(result.documents, *COLUMNS) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "", 0) for doc_id in (1, 2)
    ]
    assert result.id_pairs.isEmpty() and find_token_links(no_docs, *paths).isEmpty()
    assert (
        collect_sorted_tuples(align_corpus(no_docs, *paths).documents, *COLUMNS) == []
    )


def test_token_and_group_link_counts_come_from_sparse_products(paths, monkeypatch):
    product_sizes = []
    original_times = CsrMatrix.times

    def multiply_in_small_chunks(left, right):
        chunks = list(original_times(left, right, terms_at_once=7))
        product_sizes.append(sum(len(chunk.rows) for chunk in chunks))
        return iter(chunks)

    monkeypatch.setattr(CsrMatrix, "times", multiply_in_small_chunks)
    texts = ["", *EDGE_CASE_TEXTS, random_text("products", 200), ""]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": pa.array(texts)})
    summaries = alignment._summarise_alignments(batch, paths)[0]
    expected = [reference_alignment(text) for text in texts]
    group_link_counts = [
        sum(len(x) * len(y) for x, y in groups) for *_, groups in expected
    ]
    assert summaries.field("n_group_links").to_pylist() == group_link_counts
    assert product_sizes == [
        sum(len(links) for _, _, links, _ in expected),
        sum(group_link_counts),
    ]
