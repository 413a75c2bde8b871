"""Web archives whose records can each be read alone.

Crawlers often compress an archive as one gzip stream, which can only be read
from its start.  The normaliser inflates such a stream once, rewrites every
record as a gzip member of its own, and writes an index of offsets beside the
archive.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.common import table
from ..session import run_dir
from .common import stage
from .files import create, create_beside, open_file

GZIP = 31  # window bits of a gzip stream
CHUNK = 1 << 20
# Equal payloads from this size on are stored once.
SHARED_FROM = 1000
DATE = "2026-01-01T00:00:00Z"
RECORDS = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def with_references(pages: DataFrame, shared_from: int = SHARED_FROM) -> DataFrame:
    """Payload, its SHA-1, and ``refers_to``: the largest page id with an equal large payload, if it is another's."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = (
        rows.where(F.octet_length("payload") >= shared_from).groupBy(F.col("digest").alias("_digest"))
        .agg(F.max("page_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    )
    return rows.join(shared, F.col("digest") == F.col("_digest"), "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("_first") != F.col("page_id"), F.col("_first")).alias("refers_to"))


def record(page: dict) -> bytes:
    """One WARC record.  A revisit has the HTTP head of its page but not the payload."""
    payload, first = page["payload"], page["refers_to"]
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http if first is not None else http + payload
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or "about:blank")
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page['page_id']}>", f"WARC-Date: {DATE}", f"WARC-Target-URI: {url}",
            f"WARC-Payload-Digest: sha1:{page['digest']}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(body)}"]
    if first is not None:
        head += [f"WARC-Refers-To: <urn:page:{first}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_streams(pages: DataFrame, folder: str) -> DataFrame:
    """Write records as archives that are one gzip stream each; returns their ``path``s.  Extra columns are ignored."""

    def run(batches):
        path = out = squeeze = None
        for batch in batches:
            for page in batch.to_pylist():
                if out is None:
                    path, out = create(folder, ".warc.gz")
                    squeeze = zlib.compressobj(1, zlib.DEFLATED, GZIP)
                out.write(squeeze.compress(record(page)))
        if out is not None:
            out.write(squeeze.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(run, "path string")


def inflated(path: str):
    """The bytes of a gzip file, piece by piece, over all its members."""
    with open_file(path) as f:
        inflate = zlib.decompressobj(GZIP)
        while data := f.read(CHUNK):
            while data:
                yield inflate.decompress(data)
                data = inflate.unused_data
                if inflate.eof:
                    inflate = zlib.decompressobj(GZIP)


def parse_head(head: bytes) -> dict[str, str]:
    return {k.lower(): v for k, _, v in (x.partition(": ") for x in head.decode().split("\r\n")[1:])}


def records(stream):
    """``(headers, whole record)`` for each record of an inflated archive."""
    held = bytearray()
    for piece in stream:
        held += piece
        at = 0
        while (stop := held.find(b"\r\n\r\n", at)) >= 0:
            head = parse_head(bytes(held[at:stop]))
            end = stop + 4 + int(head["content-length"]) + 4
            if end > len(held):
                break
            yield head, bytes(held[at:end])
            at = end
        del held[:at]
    if held:
        raise ValueError(f"archive ends inside a record, {len(held)} bytes after the last whole one")


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive of ``archives`` (``path``) with one gzip member per record.

    Returns ``path`` and ``n_records`` of the new archives.  Beside each lies
    ``<path>.index``: a JSON line per record with offset, length, id and type.
    """

    def run(batches):
        for source in (p for b in batches for p in b.column(0).to_pylist()):
            path, out = create(folder, ".warc.gz")
            offset = n = 0
            with out, create_beside(path, ".index") as index:
                for head, whole in records(inflated(source)):
                    squeeze = zlib.compressobj(6, zlib.DEFLATED, GZIP)
                    member = squeeze.compress(whole) + squeeze.flush()
                    out.write(member)
                    index.write(json.dumps({"offset": offset, "length": len(member), "id": head["warc-record-id"],
                                            "type": head["warc-type"]}).encode() + b"\n")
                    offset, n = offset + len(member), n + 1
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]})

    return spread(archives).mapInArrow(run, "path string, n_records bigint")


def spread(files: DataFrame) -> DataFrame:
    """Each file's row in a task of its own, up to 10,000 tasks."""
    return files.select("path").repartition(max(1, min(files.count(), 10_000)), "path")


def describe(whole: bytes) -> dict:
    """What a record says about its page.  Stored payloads are measured, others known from the headers."""
    top, _, body = whole.partition(b"\r\n\r\n")
    head = parse_head(top)
    http, _, payload = body[: int(head["content-length"])].partition(b"\r\n\r\n")
    page = lambda name: int(head[name].removeprefix("<urn:page:").removesuffix(">")) if name in head else None
    if head["warc-type"] == "response":
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    else:
        size, digest = int(parse_head(http)["content-length"]), head["warc-payload-digest"].removeprefix("sha1:")
    return {"page_id": page("warc-record-id"), "payload_bytes": size, "payload_digest": digest,
            "record_type": head["warc-type"], "refers_to": page("warc-refers-to")}


def read_records(archives: DataFrame) -> DataFrame:
    """One row per record of normalised archives, each read alone at its indexed place."""
    shape = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("record_type", pa.string()), ("refers_to", pa.int64())])

    def run(batches):
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            with open_file(path + ".index") as f:
                places = [json.loads(line) for line in f.read().splitlines()]
            with open_file(path) as f:
                for i in range(0, len(places), 1000):
                    rows = [describe(zlib.decompress(f.read_at(p["length"], p["offset"]), GZIP))
                            for p in places[i: i + 1000]]
                    yield pa.RecordBatch.from_pylist(rows, shape)

    return spread(archives).mapInArrow(run, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives, and read every record back.

    Equal payloads of 1,000 bytes or more are stored with the largest page id
    and revisited by the others.  Null payloads are empty.
    """
    folder = run_dir(spark, "warc")
    streams = stage(write_streams(with_references(table(spark, data_dir, "pages")), f"{folder}/crawl"), "warc-crawl")
    return read_records(stage(normalise(streams, f"{folder}/archive"), "warc-archive"))
