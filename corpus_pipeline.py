"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. Every stage except the last
preserves the `documents` schema. All stages return an empty result for empty input and process texts of any length
without truncation. Extra columns, regardless of name, are passed through until packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarncast.llm.contamination import drop_contaminated
from tarncast.llm.language import assign_languages, fit_language_model
from tarncast.llm.near_duplicates import drop_near_duplicates
from tarncast.llm.packing import pack_pieces, tokenise_and_split, join_token_ids
from tarncast.llm.queries import END_OF_DOCUMENT
from tarncast.llm.repeats import remove_repeats
from tarncast.llm.tables import read_table, tune_for_text
from tarncast.sources.workspace import materialise_as_parquet


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents, set `lang`, and drop documents that match no language.

    Texts that are null, contain no letters or use an unknown script are dropped. Low-confidence predictions, such as a
    tie or an unknown language in a known script, keep the existing label, or get `und` if it is null. Document IDs are
    ignored and duplicate rows are preserved.
    """
    tune_for_text(spark)
    return assign_languages(docs, fit_language_model(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, defined by a five-word shingle similarity of at least 0.8.

    The document with the smallest ID in each cluster is kept. Null or blank texts never match, and rows with a null ID
    are kept. Among rows that share an ID, only the one whose text sorts last is kept.
    """
    tune_for_text(spark)
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus, recompute `n_chars`, and drop documents that become blank.

    Occurrences are ordered by document ID, then by position in the text. Null or blank texts and rows with a null ID
    are skipped, and duplicate rows have the same passages removed.
    """
    tune_for_text(spark)
    deduped_df = remove_repeats(
        docs.select(
            "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("rest")
        )
    )
    updated_row = (
        F.col("rest")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    filtered_df = deduped_df.filter(
        (F.col("removed_bytes") == 0) | F.col("text").rlike(r"\S")
    )
    return filtered_df.select(updated_row.alias("row")).select("row.*")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order.

    The threshold is inclusive. Null or empty texts are kept. Document IDs are ignored, so duplicate rows are either
    all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a 2,048-token sequence.

    A null or empty text yields only the end-of-document token, and long texts are split into multiple chunks. All rows
    are packed, including duplicates and rows with a null ID. Chunks of equal length are ordered by hash.
    """
    tune_for_text(spark)
    chunks_df = materialise_as_parquet(
        tokenise_and_split(docs, END_OF_DOCUMENT), "tokens", compression="zstd"
    )
    return join_token_ids(pack_pieces(chunks_df), chunks_df)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
