"""Corpus table schemas and Spark settings tuned for multi-kilobyte rows. The settings do not affect results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarncast.session import configure_session

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<double>",
}

# Python workers keep several copies of each batch in memory, so the default 64 MB is too large for long texts.
TEXT_SPARK_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def tune_for_text(spark: SparkSession) -> SparkSession:
    """Apply any text tuning settings that are not already set, and return the session."""
    return configure_session(spark, TEXT_SPARK_CONF)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet` with its declared schema."""
    return (
        tune_for_text(spark)
        .read.schema(SCHEMAS[table])
        .parquet(f"{data_dir}/{table}.parquet")
    )
