"""Predefined corpus queries. Each takes a SparkSession and the input table directory, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarncast.llm import warc
from tarncast.llm.chat import format_chats
from tarncast.llm.contamination import build_contamination_report, find_leaks
from tarncast.llm.language import fit_language_model
from tarncast.llm.licences import scan_licences
from tarncast.llm.minhash import MinHash
from tarncast.llm.near_duplicates import group_near_duplicates
from tarncast.llm.packing import pack_pieces, tokenise_and_split
from tarncast.llm.quality import score_quality
from tarncast.llm.repeats import remove_repeats
from tarncast.llm.tables import read_table
from tarncast.llm.urls import (
    ALLOW,
    BLOCK,
    classify_urls,
    learn_rules,
    generate_weak_labels,
)
from tarncast.llm.whitening import (
    deduplicate_vectors,
    exact_squared_deviation,
    fit_whitening,
    is_valid_vector,
)
from tarncast.sources.workspace import new_temp_path

END_OF_DOCUMENT = 1

# Rules for the predefined URL filter, as (host, path prefix, verdict).
STATIC_URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]

# Embeddings are quantised (floored) to this many steps per unit, so vectors that differ by noise are deduplicated.
EMBEDDING_STEPS = 256


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences in each document. The base columns count only explicit mentions of a licence name."""

    def join_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    scanned = scan_licences(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "names", F.filter("matches", lambda match: match["is_name"])
    ).select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min("names.start").alias("first_word"),
        F.array_max("names.start").alias("last_word"),
        join_labels(F.col("names")).alias("base_labels"),
        join_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages within and across documents, keeping first occurrences and reporting the removed spans."""
    cleaned = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    has_repeats = (F.col("removed_bytes") > 0).alias("has_repeats")
    return cleaned.select(
        "doc_id", has_repeats, "removed_bytes", "removed_spans", "text"
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML, turn by turn, and report the repairs needed to make its roles valid."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 20% of documents flagged `held_out` are excluded from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL with the static rules, falling back to rules learned from the pages themselves."""
    pages = read_table(spark, data_dir, "pages")
    static_rules = spark.createDataFrame(
        STATIC_URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(pages, static_rules, learn_rules(generate_weak_labels(pages)))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, storing duplicates as revisit records, and list the archived records."""
    output_dir = new_temp_path(spark, "warc")
    warc.archive_pages(read_table(spark, data_dir, "pages"), output_dir)
    return warc.describe_records(warc.read_chunks(spark, output_dir)).drop(
        "captured_at"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, with the tiles of the item with the highest coverage."""
    docs = read_table(spark, data_dir, "documents")
    return build_contamination_report(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token training sequences."""
    return pack_pieces(
        tokenise_and_split(read_table(spark, data_dir, "documents"), END_OF_DOCUMENT)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a minimum similarity of 0.85."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(percent=85)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's keep/drop decision, its probability of being high quality and the rules it fails."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = score_quality(read_table(spark, data_dir, "documents"))
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality", "objections"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise and whiten each valid embedding, returning one row for each of its first four components.

    `deviation` is the squared distance from the mean times `n` squared, where `n` is the number of distinct vectors.
    It is an exact integer, or null on 64-bit overflow. `identity_error` is measured on the whitened vectors.
    """
    quantised = F.transform("embedding", lambda x: F.floor(EMBEDDING_STEPS * x)).alias(
        "embedding"
    )
    embeddings = (
        read_table(spark, data_dir, "embeddings")
        .filter(is_valid_vector("embedding"))
        .select("vec_id", quantised)
    )
    vectors = deduplicate_vectors(embeddings)
    model = fit_whitening(vectors, n_components=4)
    whitened = model.transform(embeddings).withColumn(
        "deviation", exact_squared_deviation(vectors, model.n)
    )
    # Use an outer explode: Spark infers a filter from a plain explode, which would whiten every vector twice.
    components = whitened.select(
        "vec_id", "deviation", F.posexplode_outer("whitened").alias("place", "whitened")
    )
    return components.filter(F.isnotnull("place")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("place")]
        .alias("explained"),
        F.lit(model.identity_error(vectors)).alias("identity_error"),
    )
