"""Read and write WARC files as a chunk table, which splits payloads into (`record_id`, `chunk_no`, `data`) rows.

The reader streams each archive into chunks that carry a running payload digest. The writer sorts the chunks and
streams them back out. Neither buffers a whole record, so payloads can be any size. Tasks open files through PyArrow,
so the files must be on a file system it supports: a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarncast.llm import warc_files
from tarncast.llm.columns import utf8
from tarncast.llm.tasks import map_rows
from tarncast.operators.skew import SkewAwareLookup
from tarncast.sources.files import SUCCESS_MARKER, Folder, escape_glob
from tarncast.sources.workspace import materialise_as_parquet

CHUNK_BYTES = 2**16
ARCHIVE_BYTES = 2**30
RESPONSE, REVISIT = "response", "revisit"

_MIN_ARCHIVE_BYTES = 2**20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_RADIX32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
) -> int:
    """Write a WARC record for each (page_id, url, html) row to a new directory and return the record count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest ID becomes the
    response record and the rest become revisit records. Null html is written as an empty payload, a null URL as
    `about:blank`, and a null ID sorts lowest. Rows that match on all three columns produce a single record.
    """
    pages = pages.select(
        F.col("page_id").cast("long"), "url", utf8("html").alias("payload")
    )
    pages = pages.withColumn("check", F.xxhash64("payload"))
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "check")))
    pages = pages.withColumn(
        "record_id",
        F.regexp_replace(
            record_hash, "^(.{8})(.{4})(.{4})(.{4})", "urn:uuid:$1-$2-$3-$4-"
        ),
    )
    payload_cols = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = materialise_as_parquet(
        pages.withColumns(payload_cols).drop("payload"), "records"
    )

    # SHA-1 collisions can be crafted, so the deduplication key includes a second hash.
    dedup_keys = ["payload_digest", "payload_bytes", "check"]
    payload_groups = records.filter(
        F.col("payload_bytes") >= min_revisit_bytes
    ).groupBy(*dedup_keys)
    responses = payload_groups.agg(
        F.max(F.struct("page_id", "record_id")).alias("response"),
        F.count("*").alias("n"),
    )
    records = SkewAwareLookup(responses.filter("n > 1").drop("n"), *dedup_keys).attach(
        records, "left"
    )
    original = F.when(
        F.col("response.record_id") != F.col("record_id"), F.col("response")
    )
    records = records.withColumns(
        {
            "captured_at": F.lit(
                f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
            ),
            "refers_to_record": original["record_id"],
            "refers_to": original["page_id"],
        }
    )
    last_chunk = F.expr(f"(greatest(octet_length(payload), 1) - 1) DIV {chunk_bytes}")
    chunks = pages.withColumn("chunk_no", F.explode(F.sequence(F.lit(0), last_chunk)))
    data = F.substring(
        "payload", (F.col("chunk_no") * chunk_bytes + 1).cast("int"), chunk_bytes
    )
    return write_archives(records, chunks.withColumn("data", data), output_dir)


def write_archives(
    records: DataFrame,
    chunks: DataFrame,
    output_dir: str,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 3,
) -> int:
    """Write HTML records and their chunks as gzipped archives to a new directory and return the record count.

    `records` has the schema returned by `describe_records`. A record with `refers_to_record` set is a revisit, and
    its chunks are skipped. Duplicate records and chunks are written once. Orphaned chunks or a payload size mismatch
    fail the job. One archive is written per shuffle partition, unless the archives would be too small or exceed
    `archive_bytes` of payload.
    """
    spark = records.sparkSession
    target = Folder(records.sparkSession, output_dir)
    if target.is_file() or target.find("*"):
        raise FileExistsError(f"{output_dir} is not empty, so it is left as it is")
    target.create()
    uri = target.uri()

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        if first_row := next(rows, None):
            filename = f"part-{TaskContext.get().partitionId():05}.warc.gz"
            yield (
                warc_files.write_file(
                    uri, filename, chain([first_row], rows), compression_level
                ),
            )

    stored_bytes = F.when(
        F.col("refers_to_record").isNull(), F.col("payload_bytes")
    ).otherwise(0)
    headers = records.select(
        "record_id",
        F.lit(warc_files.HEADER_CHUNK_NO),
        _build_record_headers(stored_bytes).cast("binary"),
        stored_bytes,
    )
    all_chunks = chunks.select(
        "record_id", "chunk_no", "data", F.lit(None).alias("stored_bytes")
    ).union(headers)
    total_bytes = records.agg(F.sum("payload_bytes")).first()[0] or 0
    n_tasks = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        1 + total_bytes // _MIN_ARCHIVE_BYTES,
    )
    n_archives = max(n_tasks, math.ceil(total_bytes / archive_bytes))
    sorted_chunks = all_chunks.repartition(
        n_archives, "record_id"
    ).sortWithinPartitions("record_id", "chunk_no")
    n_records = (
        map_rows(sorted_chunks, write_partition, "n_records long")
        .agg(F.sum("n_records"))
        .first()[0]
        or 0
    )
    target.touch(SUCCESS_MARKER)
    return n_records


def read_chunks(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Recursively read the .warc and .warc.gz files in a directory into a chunk table.

    Each row has `record_id`, `chunk_no`, `is_last`, `data`, `bytes_so_far`, `sha1_so_far`, and its record's `archive`,
    `warc_header` and `http_header`. The payload is the content after the HTTP header, or the whole block if there is
    no such header. A corrupt archive fails the job with an error that names the file.
    """

    def read_partition(archives: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (uri, *chunk)
            for (uri,) in archives
            for chunk in warc_files.read_file(uri, chunk_bytes)
        )

    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    archives = (
        spark.read.format("binaryFile").options(**options).load(escape_glob(input_dir))
    )
    schema = (
        "archive string, warc_header string, http_header string, "
        "chunk_no long, is_last boolean, data binary, bytes_so_far long, sha1_so_far string"
    )
    chunks = map_rows(archives.select("_metadata.file_path"), read_partition, schema)
    return chunks.select(
        F.btrim(_extract_header_field("WARC-Record-ID"), F.lit("<>")).alias(
            "record_id"
        ),
        "*",
    )


def describe_records(chunks: DataFrame) -> DataFrame:
    """Return one metadata row per record in a chunk table, using only the record's last chunk.

    `payload_bytes` and `payload_digest` are computed from the payload, except for revisits, whose headers give the
    values of the referenced payload. `intact` is false if a record's declared SHA-1 (hex or Base32) differs from the
    computed one.
    """
    records = chunks.filter("is_last").withColumns(
        {
            "record_type": _extract_header_field("WARC-Type"),
            "declared": F.regexp_extract(
                _extract_header_field("WARC-Payload-Digest"), r"(?i)^sha-?1:(\w+)$", 1
            ),
        }
    )
    is_revisit = F.col("record_type") == REVISIT
    declared_digest = _digest_to_hex(F.col("declared"))
    payload_bytes = F.when(
        is_revisit,
        _extract_header_field("Content-Length", "http_header").try_cast("long"),
    ).otherwise(F.col("bytes_so_far"))
    return records.select(
        _extract_header_field("Page-ID").try_cast("long").alias("page_id"),
        payload_bytes.alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.col("sha1_so_far"))
        .alias("payload_digest"),
        "record_type",
        _extract_header_field("Refers-To-Page-ID").try_cast("long").alias("refers_to"),
        "record_id",
        F.btrim(_extract_header_field("WARC-Refers-To"), F.lit("<>")).alias(
            "refers_to_record"
        ),
        _extract_header_field("WARC-Target-URI").alias("url"),
        _extract_header_field("WARC-Date").alias("captured_at"),
        (F.col("chunk_no") + 1).alias("n_chunks"),
        F.coalesce(
            is_revisit | (declared_digest == F.col("sha1_so_far")), F.lit(True)
        ).alias("intact"),
    )


def _build_record_headers(stored_bytes: Column) -> Column:
    """Build the WARC and HTTP headers that precede a payload. A revisit keeps the full response's HTTP header."""
    is_revisit = F.col("refers_to_record").isNotNull()
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("payload_bytes"),
        },
    )
    url = F.coalesce("url", F.lit("about:blank"))
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": F.concat(F.lit("<"), "record_id", F.lit(">")),
        "WARC-Date": F.col("captured_at"),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(
            F.lit("sha1:"), _digest_to_base32(F.col("payload_digest"))
        ),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.concat(F.lit("<"), "refers_to_record", F.lit(">")),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.col("refers_to"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + stored_bytes,
    }
    return F.concat(_format_header("WARC/1.1", fields), http_header)


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _extract_header_field(name: str, header_col: str = "warc_header") -> Column:
    return F.get(
        F.regexp_extract_all(header_col, F.lit(rf"\n(?i){name}:[ \t]*([^\r\n]*)")), 0
    )


def _digest_to_base32(digest: Column) -> Column:
    """Convert a hex SHA-1 to Base32, the conventional WARC encoding. Ten hex digits map to eight Base32 digits."""
    groups = (
        F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return F.translate(F.concat(*groups), _RADIX32, _BASE32)


def _digest_to_hex(digest: Column) -> Column:
    groups = (
        F.translate(F.upper(F.substring(digest, start, 8)), _BASE32, _RADIX32)
        for start in range(1, 32, 8)
    )
    decoded = F.concat(*(F.lpad(F.conv(group, 32, 16), 10, "0") for group in groups))
    return F.lower(
        F.when(F.length(digest) == 32, decoded).when(F.length(digest) == 40, digest)
    )
