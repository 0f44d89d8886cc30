"""Predefined ``(spark, folder)`` queries that apply each operator to a full table in a data folder.

Large outputs, such as token ids, are reported as checksums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from menuledger.functions.sql import literals
from menuledger.llm.alignment import align_corpus
from menuledger.llm.collocations import mine_collocations
from menuledger.llm.corpus import read_corpus_table
from menuledger.llm.decontamination import flag_contamination
from menuledger.llm.exact_dedup import find_exact_duplicates
from menuledger.llm.jaccard_join import cluster_near_duplicates
from menuledger.llm.language_id import LanguageModel, identify_languages
from menuledger.llm.licenses import BASE_PHRASES, scan_licenses
from menuledger.llm.line_dedup import remove_boilerplate
from menuledger.llm.lm_scoring import score_documents
from menuledger.llm.packing import pack_documents
from menuledger.llm.pii import find_personal_data
from menuledger.llm.token_files import read_token_files, write_token_files
from menuledger.llm.tokens import Vocabulary, get_tokenizer_path
from menuledger.operators.frames import with_columns
from menuledger.workspace import create_temp_dir

PACKING_END_ID = 1
TOKEN_FILE_END_ID = 2
# Hold out a quarter of the documents, selected by id hash, as a test set for measuring accuracy.
HELD_OUT = "crc32(CAST(doc_id AS string)) % 4 <=> 2"
# Similarly, hold out a seventh of the documents from language model training.
UNSEEN_BY_MODEL = "crc32(CAST(doc_id AS string)) % 7 <=> 2"
PHRASES_PER_LANGUAGE = 2000
BASE_PII_TYPES = ("email", "ip", "card", "phone")

# DuckDB reference implementations of some of the queries, used to validate results independently.
BOILERPLATE_FREE_DOCUMENTS_SQL = """
WITH split AS (
    SELECT doc_id, source, coalesce(text, '') AS text, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS trimmed
    FROM (SELECT doc_id, source, text = '' AS is_empty, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
          FROM split)
), widespread AS (
    SELECT trimmed, TRUE AS removed FROM lines WHERE trimmed <> '' GROUP BY trimmed HAVING count(DISTINCT [source]) >= 5
)
SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (removed IS NULL), '') AS text,
       count(*) FILTER (NOT is_empty) AS n_lines, count(removed) AS n_removed
FROM lines LEFT JOIN widespread USING (trimmed)
GROUP BY doc_id
"""
DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(normal) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS normal
      FROM documents)
WINDOW copies AS (PARTITION BY normal)
"""
UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(normal, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM (SELECT *, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS normal
          FROM documents JOIN folds USING (doc_id))
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT CAST(coalesce(sum(c), 0) AS bigint) AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""
STRONGEST_PHRASES_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT lang, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS normal,
                 unnest(string_split_regex(normal, '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
), places AS (
    SELECT lang, unnest(words) AS w1, unnest(words[2:]) AS w2, unnest(words[3:]) AS w3 FROM pieces
), counts AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (SELECT lang, unnest([w1, w1 || ' ' || w2, w1 || ' ' || w2 || ' ' || w3]) AS phrase FROM places)
    WHERE phrase IS NOT NULL GROUP BY lang, phrase HAVING f >= 10
), covers AS (
    SELECT lang, unnest([array_to_string(words[:2], ' '), array_to_string(words[2:], ' ')]) AS phrase, f
    FROM counts WHERE len(words) = 3
), cuts AS (
    SELECT c.lang, c.phrase, c.f AS a, l.f AS l, r.f AS r,
           CAST(1000000 * CAST(c.f AS hugeint) * c.f // (CAST(l.f AS hugeint) * r.f) AS bigint) AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) c
    JOIN counts l ON l.lang = c.lang AND l.phrase = array_to_string(c.words[:k], ' ')
    JOIN counts r ON r.lang = c.lang AND r.phrase = array_to_string(c.words[k + 1:], ' ')
    WHERE NOT EXISTS (FROM covers v WHERE v.lang = c.lang AND v.phrase = c.phrase AND 100 * v.f >= 50 * c.f)
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM cuts JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with boilerplate lines (those repeated across many sources) removed."""
    return remove_boilerplate(read_corpus_table(spark, folder))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document chunk."""
    chunks_df = pack_documents(
        read_corpus_table(spark, folder),
        Vocabulary(get_tokenizer_path(), PACKING_END_ID),
    )
    return chunks_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicates(read_corpus_table(spark, folder))


def write_and_verify_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, read them back and return a summary row per document."""
    output_dir = create_temp_dir(spark, "token-files")
    write_token_files(
        read_corpus_table(spark, folder),
        output_dir,
        Vocabulary(get_tokenizer_path(), TOKEN_FILE_END_ID),
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def predict_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on all labelled documents that are not held out."""
    docs_df = read_corpus_table(spark, folder)
    predictions_df = identify_languages(
        docs_df, LanguageModel.fit(docs_df.filter(f"NOT ({HELD_OUT})"))
    )
    return predictions_df.selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "lang_pred", "score"
    )


def find_contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the benchmark items that it overlaps."""
    return flag_contamination(
        read_corpus_table(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )


def detect_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels and terms, with a count of matches for the most generic notice phrases."""
    base_notices = (
        f"filter(notices, notice -> notice.phrase IN ({literals(BASE_PHRASES)}))"
    )
    return with_columns(
        scan_licenses(read_corpus_table(spark, folder)), base=base_notices
    ).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS bigint) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
        "terms",
    )


def _listed(spans_expr: str) -> str:
    return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"


def detect_document_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's spans of personal data, with counts and a digest of the four commonest kinds."""
    base_spans = f"filter(spans, span -> span.kind IN ({literals(BASE_PII_TYPES)}))"
    return find_personal_data(read_corpus_table(spark, folder)).selectExpr(
        "doc_id",
        *[
            f"CAST(size(filter(spans, span -> span.kind = '{kind}')) AS bigint) AS n_{kind}"
            for kind in BASE_PII_TYPES
        ],
        f"sha2({_listed(base_spans)}, 256) AS base_sha256",
        f"{_listed('spans')} AS spans",
        "array_max(spans.score) AS top_score",
    )


def find_near_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Edges are not counted, so the cost stays roughly linear in cluster size even for very large clusters.
    """
    return cluster_near_duplicates(read_corpus_table(spark, folder), count_links=False)


def compute_language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's probability under a trigram model trained on all documents that are not held out."""
    scores_df = score_documents(
        read_corpus_table(spark, folder), f"NOT ({UNSEEN_BY_MODEL})"
    ).scores
    return scores_df.selectExpr(
        "doc_id", "NOT trained AS held_out", "* EXCEPT (doc_id, trained)"
    )


def find_top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest-scoring bigram and trigram collocations for each language."""
    return mine_collocations(
        read_corpus_table(spark, folder), top=PHRASES_PER_LANGUAGE
    ).drop("passage_words")


def compute_tokenizer_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report how frequent the alignment links are."""
    alignment = align_corpus(
        read_corpus_table(spark, folder),
        get_tokenizer_path(),
        get_tokenizer_path("piece_bpe_32k.model"),
    )
    return alignment.documents.select(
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
