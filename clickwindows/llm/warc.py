"""Writing pages to WARC archives and reading them back sequentially.

An archive holds one gzip member per record. Pages with equal payloads are
stored once: one of them as a response, the others as revisits that refer to
it. The reader decompresses member after member in small pieces, frames each
record by its Content-Length and checks the digests, so its memory is bounded
by one record.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwindows.llm.tables import read
from clickwindows.session import checkpoint_root, new_work_dir

PIECE = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "archive string, record_id string, record_type string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, valid boolean, payload binary"
)


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member: a response, or a revisit of page `refers_to`."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base32_sha1(payload)}",
        f"WARC-Block-Digest: sha1:{base32_sha1(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The gzip members of a stream, each as an iterator over its decompressed pieces."""
    rest = stream.read(PIECE)
    while rest:
        unpack = zlib.decompressobj(31)

        def pieces(unpack=unpack) -> Iterator[bytes]:
            nonlocal rest
            while not unpack.eof:
                if not rest:
                    raise EOFError("the archive ends inside a record")
                piece = unpack.decompress(rest, PIECE)
                rest = unpack.unused_data if unpack.eof else unpack.unconsumed_tail or stream.read(PIECE)
                yield piece

        member = pieces()
        yield member
        for _ in member:  # what the caller left
            pass
        rest = rest or stream.read(PIECE)


def read_record(pieces: Iterator[bytes]) -> dict:
    """Headers, payload and digest check of one record."""
    data = bytearray()
    for piece in pieces:
        data += piece
        if b"\r\n\r\n" in data:
            break
    head, _, start = bytes(data).partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    length = int(fields["content-length"])
    block = bytearray(start)
    for piece in pieces:
        block += piece
    framed = lines[0].startswith("WARC/") and bytes(block[length:]) == b"\r\n\r\n"
    block = bytes(block[:length])
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    revisit = fields.get("warc-type") == "revisit"
    sizes = [x.split(b":")[1] for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_bytes": int(sizes[0]) if revisit and sizes else len(payload),
        "payload_digest": stated,
        "valid": framed
        and fields.get("warc-block-digest") == f"sha1:{base32_sha1(block)}"
        and (revisit or stated == base32_sha1(payload)),
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Writes one archive per partition into `folder`; returns their paths and record counts.

    `pages` has page_id, url and html; the payload is the html in UTF-8 (null:
    empty). Among equal payloads of at least `min_bytes` the largest page_id is
    the response (repeated rows of it too) and the others are revisits; smaller
    payloads are always responses. A task that runs again writes a file of its
    own, and only the files of tasks that succeeded are in the result, which is
    checkpointed so that it never changes. `folder` must be storage that all
    executors share, as a path or a URI that pyarrow opens.
    """
    checkpoint_root(pages.sparkSession)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        "page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    shared = (
        rows.where(F.length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "original")
    )
    refers = F.when(
        (F.length("payload") >= min_bytes) & ~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")
    )
    planned = rows.join(shared, "digest", "left").select(
        F.col("page_id").cast("string").alias("page"), "url", "payload", refers.cast("string").alias("refers_to")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        store.create_dir(root, recursive=True)
        path, count = f"{root}/pages-{uuid4().hex}.warc.gz", 0
        with store.open_output_stream(path, compression=None) as out:
            while first is not None:
                for page, url, payload, refers_to in first.itertuples(index=False):
                    text = lambda x: x if isinstance(x, str) else None
                    out.write(record(text(page) or "", text(url), bytes(payload), text(refers_to), date))
                count += len(first)
                first = next(batches, None)
        yield pd.DataFrame({"archive": [path.removeprefix(root).lstrip("/")], "records": [count]})

    made = planned.mapInPandas(write, "archive string, records long")
    return made.withColumn("folder", F.lit(folder)).checkpoint()


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the listed archives (`folder`, `archive`).

    `valid` says whether framing and digests hold. A revisit has the size and
    digest of the full payload it stands for, but no payload.
    """

    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for folder, archive in zip(batch.folder, batch.archive, strict=True):
                store, root = pyarrow.fs.FileSystem.from_uri(folder)
                rows, size = [], 0
                with store.open_input_stream(f"{root}/{archive}", compression=None) as stream:
                    for member in members(stream):
                        row = read_record(member)
                        size += len(row["payload"] or b"") if payloads else 100
                        rows.append({"archive": archive} | row | ({} if payloads else {"payload": None}))
                        if size > 1 << 23:
                            yield pd.DataFrame(rows)
                            rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows)

    return archives.select("folder", "archive").mapInPandas(load, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page, reads the archives back and returns what they say of each page."""
    archives = write_archives(read(spark, folder, "pages"), new_work_dir(spark, "warc"))
    page = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return read_archives(archives, payloads=False).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "valid",
    )
