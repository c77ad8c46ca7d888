"""Test WARC archives with exact round trips, an independent parser and deliberately corrupted files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import tracemalloc
from collections import defaultdict

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tarncast.llm import warc, warc_files
from tarncast.llm.queries import archived_pages
from tarncast.llm.tables import SCHEMAS, read_table
from tests.comparing import assert_same_rows
from tests.llm.texts import random_text
from tests.tables import make_df

PAGES = [
    *(
        (page_id, f"http://copy.test/{page_id}", "é" * 500)
        for page_id in (1, 9, 5, None)
    ),
    *((page_id, "http://small.test/", "x" * 999) for page_id in (2, 3)),
    (10, None, None),
    (
        11,
        "http://odd.test/a b\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00",
    ),
    *[(12, "http://long.test/", random_text(1, 30_000))] * 2,
]


def sha1(data: bytes) -> str:
    return hashlib.sha1(data).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc") / "with space"
    pages_df = (
        make_df(spark, PAGES, SCHEMAS["pages"])
        .repartition(3)
        .withColumn("payload", F.lit(0))
    )
    assert warc.archive_pages(pages_df, str(folder), chunk_bytes=333) == len(PAGES) - 1
    return folder


def test_payloads_round_trip_in_chunks_with_running_digests(spark, folder):
    chunks_df = warc.read_chunks(spark, str(folder), chunk_bytes=500)
    payloads = defaultdict(bytes)
    for chunk in chunks_df.orderBy("chunk_no").collect():
        payloads[chunk.record_id] += chunk.data
        prefix = payloads[chunk.record_id]
        assert len(chunk.data) <= 500 and (chunk.bytes_so_far, chunk.sha1_so_far) == (
            len(prefix),
            sha1(prefix),
        )
    records = {row.page_id: row for row in warc.describe_records(chunks_df).collect()}
    for page_id, _, html in PAGES:
        record = records[page_id]
        payload = (html or "").encode()
        type_and_ref = ("revisit", 9) if page_id in (1, 5, None) else ("response", None)
        assert (
            record[:5] == (page_id, len(payload), sha1(payload), *type_and_ref)
            and record.intact
        )
        assert payloads[record.refers_to_record or record.record_id] == payload
    assert payloads[records[1].record_id] == b""
    assert (records[10].url, records[11].url) == (
        "about:blank",
        "http://odd.test/a%20b%0D%0AWARC-Type:%20forged",
    )


def test_sample_pages_and_duplicates_round_trip_as_responses_and_revisits(
    spark, sample_dir, tmp_path
):
    pages_df = read_table(spark, sample_dir, "pages")
    pages_df = pages_df.union(
        pages_df.filter("page_id % 3 = 0").withColumn("page_id", -1 - F.col("page_id"))
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    payloads = {
        row.page_id: row.html.encode() for row in pages_df.orderBy("page_id").collect()
    }
    response_ids = {
        payload: page_id
        for page_id, payload in payloads.items()
        if len(payload) >= 1000
    }
    records = sorted(archived_pages(spark, str(tmp_path)).collect())
    for (page_id, payload), row in zip(payloads.items(), records, strict=True):
        response_id = response_ids.get(payload, page_id)
        type_and_ref = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        assert row[:5] == (page_id, len(payload), sha1(payload), *type_and_ref)


def test_independent_parser_accepts_written_files(folder):
    data = b"".join(
        gzip.decompress(path.read_bytes()) for path in folder.glob("*.warc.gz")
    )
    n_records = 0
    while data:
        header, _, data = data.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        block = data[: int(fields["Content-Length"])]
        data = data[int(fields["Content-Length"]) :]
        assert (
            version == "WARC/1.1"
            and data.startswith(b"\r\n\r\n")
            and fields["WARC-Date"].endswith("Z")
        )
        if fields["WARC-Type"] == "response":
            digest = hashlib.sha1(block.partition(b"\r\n\r\n")[2]).digest()
            assert (
                fields["WARC-Payload-Digest"]
                == f"sha1:{base64.b32encode(digest).decode()}"
            )
        data, n_records = data[4:], n_records + 1
    assert n_records == len(PAGES) - 1


def test_write_archives_round_trips_and_rejects_missing_chunks_or_existing_files(
    spark, folder, tmp_path
):
    chunks_df = warc.read_chunks(spark, str(folder), chunk_bytes=700)
    records_df = warc.describe_records(chunks_df)
    warc.write_archives(records_df, chunks_df, f"{tmp_path}/copy")
    assert_same_rows(
        warc.describe_records(
            warc.read_chunks(spark, f"{tmp_path}/copy", chunk_bytes=700)
        ),
        records_df,
    )
    with pytest.raises(PythonException, match="do not add up"):
        warc.write_archives(
            records_df, chunks_df.filter("chunk_no != 1"), f"{tmp_path}/torn"
        )
    with pytest.raises(FileExistsError):
        warc.write_archives(records_df, chunks_df, f"{tmp_path}/copy")


def test_reads_third_party_files_and_detects_corruption(spark, tmp_path):
    def make_record(digest: str) -> bytes:
        header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Payload-Digest: sha1:{digest}\r\ncontent-length:5\r\n\r\n"
        return f"{header}hello\r\n\r\n".encode()

    (tmp_path / "plain.warc").write_bytes(
        make_record(sha1(b"hello")) + make_record(sha1(b"other"))
    )
    records_df = warc.describe_records(warc.read_chunks(spark, str(tmp_path)))
    actual = sorted(
        records_df.select("record_type", "payload_bytes", "intact").collect()
    )
    assert actual == [("resource", 5, False), ("resource", 5, True)]
    unterminated = f"WARC/1.1\r\nContent-Type: application/http\r\nContent-Length: {2**25}\r\n\r\n".encode() + bytes(
        2**25
    )
    for corrupt in (
        make_record("")[:-7],
        gzip.compress(make_record(""))[:-12],
        b"no archive\r\n",
        unterminated,
    ):
        (tmp_path / "damaged").write_bytes(corrupt)
        with pytest.raises(ValueError, match="is damaged"):
            list(warc_files.read_file((tmp_path / "damaged").as_uri(), 4))


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    size, chunk = 2**26, bytes(2**16)
    header = (
        "id",
        warc_files.HEADER_CHUNK_NO,
        f"WARC/1.1\r\nContent-Length: {size}\r\n\r\n".encode(),
        size,
    )
    tracemalloc.start()
    try:
        warc_files.write_file(
            tmp_path.as_uri(),
            "huge",
            [header, *(("id", n, chunk, None) for n in range(1024))],
            1,
        )
        n_bytes = max(
            row[5]
            for row in warc_files.read_file((tmp_path / "huge").as_uri(), len(chunk))
        )
        assert n_bytes == size > 16 * tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
