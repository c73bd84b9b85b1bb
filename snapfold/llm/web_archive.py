"""Write web pages to WARC files and read them back in chunks.

Every page becomes a record of a ``.warc.gz`` file, compressed on its own. Of
records with equal payloads one is the response; the others revisit it and
carry no payload. The reader turns archives into a table of chunks (record_id,
chunk_no, data) with the digest and length so far, so that neither it nor later
steps ever hold an oversized payload whole.

A task writes to a file name of its own and hands back the name once it is
closed; only files named so are read, so tasks that failed or ran twice leave
no records behind. Archives lie in the shared folder, which workers open through
Arrow's file systems (mounted folders, HDFS, S3 and the like).

A null payload is empty. A null url is left out of the record.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.operators.joins import shuffled_apart
from snapfold.settings import ensure_checkpoint_dir, new_work_dir
from snapfold.sources.parquet import read_table
from snapfold.sources.storage import make_dirs, qualify

CHUNKS = "file string, record_id string, record_type string, refers_to string, chunk_no int, data binary, bytes_so_far long, digest_so_far string, last boolean"
_EPOCH = "1970-01-01T00:00:00Z"


def _store(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri if urlparse(uri).scheme not in ("", "file") else urlparse(uri).path)


def base32_sha1(digest: hashlib._Hash) -> str:
    return base64.b32encode(digest.digest()).decode()


def record(kind: str, record_id: str, payload: bytes, digest: str, url: str | None, refers_to: str | None, date: str = _EPOCH) -> Iterator[bytes]:
    """One record's header and, for a response, its payload. Line ends within the url would end its field, so they are escaped."""
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}"}
    if url:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    body = b"" if refers_to else payload
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(head) + len(body))}
    yield ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode() + head
    yield body
    yield b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) below ``folder``; returns the names of the files, as a table.

    Payloads of at least ``least_bytes`` that are equal share the response with
    the smallest page_id. Only digests are shuffled to find them.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"), F.sha1(F.coalesce("html", F.lit(""))).alias("sha1"))
    shared = pages.filter(F.octet_length("html") >= least_bytes).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    shared = shared.filter("copies > 1").select("sha1", "first").checkpoint()
    make_dirs(spark, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        name, written = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for page_id, url, html, first in zip(*(batch.column(c) for c in ("page_id", "url", "html", "first")), strict=True):
                    payload, first = html.as_buffer(), first.as_py()
                    again = first is not None and first != page_id.as_py() and len(payload) >= least_bytes
                    digest = base32_sha1(hashlib.sha1(payload))
                    packer = zlib.compressobj(1, wbits=31)
                    parts = record("revisit" if again else "response", f"urn:page:{page_id.as_py()}", payload, digest, url.as_py(), f"urn:page:{first}" if again else None)
                    for part in parts:
                        out.write(packer.compress(part))
                    out.write(packer.flush())
                    written += 1
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([written])], ["file", "records"])

    return pages.join(shared, "sha1", "left").select("page_id", "url", "html", "first").mapInArrow(run, "file string, records long").checkpoint()


def _inflate(stream, size: int) -> Iterator[bytes]:
    """The plain bytes of a file of compressed records, piece by piece."""
    unpacker, data = zlib.decompressobj(wbits=31), b""
    while data or (data := stream.read(size)):
        yield unpacker.decompress(data, size)
        data = unpacker.unconsumed_tail
        if unpacker.eof:
            data, unpacker = unpacker.unused_data, zlib.decompressobj(wbits=31)


class _Plain:
    """Reads lines and sized pieces from a series of byte strings."""

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces, self.held = pieces, b""

    def more(self) -> bool:
        piece = next(self.pieces, None)
        self.held += piece or b""
        return piece is not None

    def head(self) -> dict[str, str] | None:
        """The fields up to the next empty line."""
        while b"\r\n\r\n" not in self.held:
            if not self.more():
                return None
        head, _, self.held = self.held.partition(b"\r\n\r\n")
        self.size = len(head) + 4
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)

    def take(self, size: int) -> bytes:
        while len(self.held) < size and self.more():
            pass
        out, self.held = self.held[:size], self.held[size:]
        return out


def chunks_of(stream, chunk_bytes: int) -> Iterator[tuple]:
    """(record_id, record_type, refers_to, chunk_no, data, bytes so far, digest so far, last) of every record of an archive."""
    plain = _Plain(_inflate(stream, 1 << 16))
    while (fields := plain.head()) is not None:
        plain.head()
        left, digest, seen, number = int(fields["Content-Length"]) - plain.size, hashlib.sha1(), 0, 0
        while left or not number:
            data = plain.take(min(left, chunk_bytes))
            digest.update(data)
            left, seen = left - len(data), seen + len(data)
            yield (fields["WARC-Record-ID"][1:-1], fields["WARC-Type"], fields.get("WARC-Refers-To", "<>")[1:-1] or None, number, data, seen, base32_sha1(digest), not left)
            number += 1
            if left and not data:
                raise EOFError("the archive ends within a record")
        plain.take(4)


def read_archives(files: DataFrame, folder: str, chunk_bytes: int = 1 << 20, with_data: bool = True) -> DataFrame:
    """A row for every chunk of the archives that ``files`` names; ``with_data=False`` leaves ``data`` null."""
    kinds = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
    names = [field.split()[0] for field in CHUNKS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for name in (name for batch in batches for name in batch.column("file").to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                for chunk in chunks_of(stream, chunk_bytes):
                    rows.append((name, *chunk[:4], chunk[4] if with_data else None, *chunk[5:]))
                    held += len(chunk[4]) * with_data + 200
                    if held > 4 * chunk_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return files.filter("records > 0").select("file").repartition(max(1, files.count())).mapInArrow(run, CHUNKS)  # a task for each archive


def pages_archived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its archive has it: payload size and digest, and whether it is a response or revisits another page's."""
    ensure_checkpoint_dir(spark)
    folder = qualify(spark, new_work_dir(spark, "archives"))
    files = write_archives(read_table(spark, data_dir, "pages"), folder)
    whole = read_archives(files, folder, with_data=False).filter("last").checkpoint()
    page = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1).try_cast("long")
    records = whole.select(page("record_id").alias("page_id"), "record_type", page("refers_to").alias("refers_to"), "bytes_so_far", "digest_so_far")
    responses = records.filter("record_type = 'response'").selectExpr("page_id AS refers_to", "bytes_so_far AS full_bytes", "digest_so_far AS full_digest")
    revisits = records.filter("record_type = 'revisit'").join(shuffled_apart(responses.dropDuplicates(["refers_to"])), "refers_to")
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    first = records.filter("record_type = 'response'").selectExpr("page_id", "bytes_so_far AS payload_bytes", "digest_so_far AS payload_digest", "record_type", "refers_to")
    return first.unionAll(revisits.selectExpr("page_id", "full_bytes AS payload_bytes", "full_digest AS payload_digest", "record_type", "refers_to")).select(*columns)
