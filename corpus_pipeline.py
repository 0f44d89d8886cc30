"""Pipeline that turns a raw corpus into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output
of the previous stage. Every stage except the last preserves its input schema. See each operator's docstring for
how it handles nulls, empty texts, duplicate rows and empty tables.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from menuledger.llm.corpus import read_corpus_table
from menuledger.llm.decontamination import drop_contaminated
from menuledger.llm.exact_dedup import drop_exact_duplicates
from menuledger.llm.jaccard_join import drop_near_duplicates
from menuledger.llm.language_id import LanguageModel, drop_unidentified
from menuledger.llm.packing import assemble_sequences, pack_documents
from menuledger.llm.queries import PACKING_END_ID
from menuledger.llm.tokens import Vocabulary, get_tokenizer_path
from menuledger.sinks.runs import publish_run
from menuledger.workspace import build_session, make_rolling_store


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are confidently identified as one of the corpus's labelled languages.

    Drops texts that are null, contain no letters, use an unknown script or consist of random letters. A null label
    only excludes its row from training. If no row is labelled, no model can be trained, so every text that contains
    a letter is kept.
    """
    model = LanguageModel.fit(docs)
    return (
        drop_unidentified(docs, model)
        if model.languages
        else docs.filter(docs["text"].rlike(r"\p{L}"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (word 5-gram Jaccard similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near match of a passage from the benchmark table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into chunks, each with a checksum and a position in a 2,048-token sequence."""
    chunks = pack_documents(docs, Vocabulary(get_tokenizer_path(), PACKING_END_ID))
    return chunks.selectExpr("*", "crc32(ids) AS ids_crc32")


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialised as Parquet in the shared directory and deleted once the next stage's output
    has been written.
    """
    docs = read_corpus_table(spark, sf_dir)
    materialise = make_rolling_store("pipeline-stage")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a data folder and write the padded training sequences."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder to write to")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    publish_run(
        spark,
        args.output,
        "parquet",
        sequences=assemble_sequences(run(spark, args.data)),
    )


if __name__ == "__main__":
    main()
