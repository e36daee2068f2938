"""WARC archives of pages, and a normaliser for archives that were compressed as one whole.

An archive whose records share one gzip stream can only be read from its start. The normaliser
inflates such a stream once, writes every record as a gzip member of its own, and notes in an
index beside the archive where each record begins, so that single records can be read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zlib
from collections.abc import Iterator
from io import BufferedReader
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.storage import file_folder, opened, stored, task_each

CHUNK = 1 << 20
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _head(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def _address(url: str | None) -> str | None:
    """A URL that fits on a header line: control characters are percent-encoded."""
    return "".join(c if c > " " and c != "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url) if url else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """A response record, or a revisit record that has the response's headers but not its payload."""
    http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if revisit else http + payload
    return _head("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _address(url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }) + block + b"\r\n\r\n"


def archived(spark: SparkSession, pages: DataFrame, date: str, min_bytes: int = 0) -> DataFrame:
    """Writes every page as a record, one gzip stream per file; returns the files as (file).

    A NULL html is an empty payload. Of records with equal payloads of ``min_bytes`` or more, those
    with the smallest page_id are responses and the others revisit it. Only the payloads that occur
    more than once are joined to the pages.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    first = rows.where(F.octet_length("payload") >= min_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    marked = rows.join(stored(spark, first, "repeated"), "digest", "left").drop("digest")
    folder = file_folder(spark, "warc")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = opened(folder)
        name, out, packed = f"{uuid4().hex}.warc.gz", None, zlib.compressobj(1, wbits=31)
        for batch in batches:
            for row in zip(*batch.columns):
                page_id, url, payload, of = (x.as_py() for x in row)
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                out.write(packed.compress(record(page_id, url, payload, of, of is not None and of != page_id, date)))
        if out:
            out.write(packed.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"]})

    return stored(spark, marked.mapInArrow(run, "file string"), "archives")


def _records(stream: BufferedReader) -> Iterator[tuple[dict[str, str], bytes, int]]:
    """Of every record: its fields, its head as written, and the length of the block that is to be read next."""
    while line := stream.readline():
        if not line.strip():
            continue
        head, fields = [line], {}
        while (line := stream.readline()).strip():
            head.append(line)
            key, _, value = line.decode().partition(":")
            fields[key.strip()] = value.strip()
        yield fields, b"".join(head) + b"\r\n", int(fields["Content-Length"])


def normalised(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """Rewrites archives (file) with a gzip member per record and an index beside each; returns the new files."""
    folder = file_folder(spark, "warc-by-record")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (x.as_py() for batch in batches for x in batch.column(0)):
            source, source_path = opened(file)
            store, path = opened(folder)
            name, at = f"{uuid4().hex}.warc.gz", 0
            with (
                source.open_input_stream(source_path, compression=None) as packed,
                store.open_output_stream(f"{path}/{name}", compression=None) as out,
                store.open_output_stream(f"{path}/{name}.index", compression=None) as index,
                gzip.open(packed) as stream,
            ):
                for fields, head, length in _records(stream):
                    member = zlib.compressobj(6, wbits=31)
                    out.write(member.compress(head))
                    while length:
                        part = stream.read(min(length, CHUNK))
                        if not part:
                            raise EOFError(f"{file} ends within a record")
                        length -= len(part)
                        out.write(member.compress(part))
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
                    size = out.tell() - at
                    index.write(json.dumps([at, size, fields["WARC-Record-ID"]]).encode() + b"\n")
                    at += size
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"]})

    return stored(spark, task_each(archives).mapInArrow(run, "file string"), "archives_by_record")


def _page(address: str | None) -> int | None:
    number = (address or "").removeprefix("<urn:page:").rstrip(">")
    return int(number) if number else None


def read_record(member: bytes) -> tuple[int | None, int, str, str, int | None]:
    """page_id, payload length and digest, type and original of one gzip member. A response's payload is measured anew."""
    content = gzip.decompress(member)
    head, _, block = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    if fields["WARC-Type"] == "revisit":
        size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
        return _page(fields["WARC-Record-ID"]), size, fields["WARC-Payload-Digest"].removeprefix("sha1:"), "revisit", _page(fields["WARC-Refers-To"])
    return _page(fields["WARC-Record-ID"]), len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "response", None


def read(archives: DataFrame) -> DataFrame:
    """Every record of normalised archives, each read alone from where the index says it lies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in RECORDS.split(", ")]
        schema = pa.schema(list(zip(names, (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))))
        for file in (x.as_py() for batch in batches for x in batch.column(0)):
            store, path = opened(file)
            with store.open_input_file(path) as archive, store.open_input_stream(f"{path}.index", compression=None) as index, BufferedReader(index) as lines:
                rows = []
                for line in lines:
                    at, size, _ = json.loads(line)
                    rows.append(read_record(archive.read_at(size, at)))
                    if len(rows) == 5000:
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), schema.types)], schema=schema)

    return task_each(archives).mapInArrow(run, RECORDS)
