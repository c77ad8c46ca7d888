"""Streaming reader and writer for WARC files (ISO 28500). At most one chunk of a record is held in memory."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import BinaryIO

from pyarrow import fs

HEADER_CHUNK_NO = -1

_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_MAX_HEADER_BYTES = 2**24
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)


def write_file(
    folder_uri: str, filename: str, rows: Iterable[tuple], compression_level: int
) -> int:
    """Write sorted (record_id, chunk_no, data, stored_bytes) rows to an archive and return the record count.

    Each record is a separate gzip member. Output goes to a temporary file that is renamed on completion, so a failed
    or retried task leaves no partial archive.
    """
    file_system, folder = fs.FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.{filename}.{uuid.uuid4().hex}"
    n_records = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as archive:
        for record_id, chunks in groupby(rows, lambda row: row[0]):
            compressor = zlib.compressobj(compression_level, wbits=31)
            for data in _serialize_record(record_id, chunks):
                archive.write(compressor.compress(data))
            archive.write(compressor.flush())
            n_records += 1
    file_system.move(temp_path, f"{folder}/{filename}")
    return n_records


def read_file(uri: str, chunk_bytes: int) -> Iterator[tuple]:
    """Yield (WARC header, HTTP header, chunk_no, is_last, data, size, SHA-1) per chunk of a plain or gzipped archive.

    Size and SHA-1 are cumulative over the record's payload. An empty payload yields one empty chunk.
    """
    file_system, path = fs.FileSystem.from_uri(uri)
    with io.BufferedReader(
        file_system.open_input_stream(path, compression=None)
    ) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw) if raw.peek(2).startswith(_GZIP_MAGIC) else raw
        )
        try:
            while line := stream.readline(_MAX_HEADER_BYTES):
                if not line.isspace():
                    yield from _read_record_chunks(
                        stream,
                        line + _read_header(stream, _MAX_HEADER_BYTES),
                        chunk_bytes,
                    )
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{uri} is damaged: {error}") from error


def _serialize_record(record_id: str, chunks: Iterator[tuple]) -> Iterator[bytes]:
    _, prev_chunk_no, header, remaining_bytes = next(chunks)
    if prev_chunk_no != HEADER_CHUNK_NO:
        raise ValueError(f"there are chunks of {record_id}, but no such record")
    yield header
    for _, chunk_no, data, _ in chunks if remaining_bytes else ():
        if chunk_no != prev_chunk_no:
            prev_chunk_no = chunk_no
            remaining_bytes = remaining_bytes - len(data)
            yield data
    if remaining_bytes:
        raise ValueError(
            f"the chunks of {record_id} do not add up to its payload_bytes"
        )
    yield _RECORD_END


def _read_record_chunks(
    stream: BinaryIO, warc_header: bytes, chunk_bytes: int
) -> Iterator[tuple]:
    if not (
        warc_header.startswith(b"WARC/")
        and (length_match := _CONTENT_LENGTH_PATTERN.search(warc_header))
    ):
        raise ValueError(f"expected a record, but found {warc_header[:40]!r}")
    http_header = (
        _read_header(stream, min(int(length_match[1]), _MAX_HEADER_BYTES))
        if _HTTP_CONTENT_TYPE_PATTERN.search(warc_header)
        else b""
    )
    if _MAX_HEADER_BYTES <= max(len(warc_header), len(http_header)):
        raise ValueError(f"a header does not end within {_MAX_HEADER_BYTES} bytes")
    headers = warc_header.decode(errors="replace"), http_header.decode("latin-1")
    payload_bytes = int(length_match[1]) - len(http_header)
    digest = hashlib.sha1(usedforsecurity=False)
    for chunk_no, start in enumerate(range(0, payload_bytes or 1, chunk_bytes)):
        end = min(start + chunk_bytes, payload_bytes)
        if len(data := stream.read(end - start)) < end - start:
            raise EOFError("the last record is cut short")
        digest.update(data)
        yield *headers, chunk_no, end == payload_bytes, data, end, digest.hexdigest()


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the next blank line, consuming at most `max_bytes`."""
    lines = []
    while line := stream.readline(max_bytes):
        lines.append(line)
        max_bytes -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)
