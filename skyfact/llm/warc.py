"""Web archives (WARC): writing pages as records and reading them back.

Every record is a gzip member of its own, so a reader can stream an archive
and a damaged record spoils no other. Pages with equal content are stored once;
the others are revisit records that name the stored one.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfact.llm.common import staged
from skyfact.session import fresh_work_path
from skyfact.sources.tables import read_table

# Payloads below this many bytes are always stored.
LEAST_SHARED = 100
# An archive is closed once it holds this many bytes.
ARCHIVE_BYTES = 32_000_000
READ_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _headers(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join([*lines, "", ""]).encode()


def _record_id(page_id: object) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def write_record(page_id: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """A response record, or a revisit record if ``refers_to`` is given, as one
    gzip member. A revisit keeps the HTTP headers but not the payload."""
    revisit = refers_to is not None
    block = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    if not revisit:
        block += payload
    head = _headers(
        "WARC/1.1",
        {
            "WARC-Type": "revisit" if revisit else "response",
            "WARC-Record-ID": _record_id(page_id),
            "WARC-Date": date,
            "WARC-Target-URI": None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%~"),
            "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
            "WARC-Refers-To": _record_id(refers_to) if revisit else None,
            "WARC-Profile": REVISIT_PROFILE if revisit else None,
            "Content-Type": "application/http;msgtype=response",
            "Content-Length": len(block),
        },
    )
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def _members(stream) -> Iterator[bytes]:
    """The content of each gzip member of a stream, read block by block."""
    rest = b""
    while rest := rest or stream.read(READ_BYTES):
        unpacker, parts = zlib.decompressobj(wbits=31), []
        while not unpacker.eof:
            if not rest and not (rest := stream.read(READ_BYTES)):
                raise ValueError("the archive ends inside a record")
            parts.append(unpacker.decompress(rest))
            rest = unpacker.unused_data
        yield b"".join(parts)


def _split(data: bytes, start: int = 0) -> tuple[dict[str, str], int]:
    """Header fields that begin at ``start``, and where the body begins."""
    end = data.index(b"\r\n\r\n", start)
    lines = data[start:end].decode().split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}, end + 4


def read_records(stream) -> Iterator[dict[str, object]]:
    """Records of an archive in order. Raises ValueError if a record's length
    or payload digest is wrong."""
    for record in _members(stream):
        head, start = _split(record)
        end = start + int(head["content-length"])
        if record[end:] != b"\r\n\r\n":
            raise ValueError(f"{head['warc-record-id']}: the content length is wrong")
        http, body = _split(record, start)
        payload, size = record[body:end], int(http["content-length"])
        digest = head["warc-payload-digest"].removeprefix("sha256:")
        stored = head["warc-type"] == "response"
        if stored and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
            raise ValueError(f"{head['warc-record-id']}: the payload is damaged")
        yield {
            "page_id": head["warc-record-id"][10:-1] or None,
            "url": head.get("warc-target-uri"),
            "payload_bytes": size,
            "payload_digest": digest,
            "record_type": head["warc-type"],
            "refers_to": head["warc-refers-to"][10:-1] if not stored else None,
            "payload": payload if stored else None,
        }


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write one record per row of ``pages`` to archives below ``folder``, a URI
    that all executors can write to. Returns the table of archives written:
    ``archive`` (URI) and ``records``.

    Of pages with equal content of at least 100 bytes in UTF-8, the one with
    the smallest id is stored and the others refer to it; rows that repeat the
    smallest id are stored too, as are pages without an id. A missing page
    counts as empty. A task that runs again writes new files; only those in the
    returned table count.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    shared = staged(
        rows.where(F.octet_length("payload") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n"),
        "repeated-pages",
    )
    decided = rows.join(shared, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("page_id") != F.col("first_id"), F.col("first_id")).alias("refers_to")
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out, name, records, size = None, "", 0, 0
        done = []
        for batch in batches:
            for page_id, url, page, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name, records, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                record = write_record(page_id, url, page, refers_to, date)
                out.write(record)
                records, size = records + 1, size + len(record)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    done.append((f"{folder}/{name}", records))
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", records))
        yield pa.RecordBatch.from_arrays(
            [pa.array([a for a, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], ["archive", "records"]
        )

    return staged(decided.mapInArrow(write, "archive string, records long"), "archives")


def read_archives(archives: DataFrame, id_type: str = "string") -> DataFrame:
    """Every record of the archives (URIs in column ``archive``): ``page_id``,
    ``url``, ``payload_bytes`` and ``payload_digest`` of the full payload,
    ``record_type``, ``refers_to`` and ``payload`` (null for revisits)."""
    layout = pa.schema(
        [(n, pa.string()) for n in ("page_id", "url")]
        + [("payload_bytes", pa.int64())]
        + [(n, pa.string()) for n in ("payload_digest", "record_type", "refers_to")]
        + [("payload", pa.binary())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("archive").to_pylist():
                store, path = fs.FileSystem.from_uri(uri)
                with store.open_input_stream(path, compression=None) as stream:
                    rows, held = [], 0
                    for record in read_records(stream):
                        rows.append(record)
                        held += len(record["payload"] or b"")
                        if held > 8 * READ_BYTES or len(rows) >= 10_000:
                            yield pa.RecordBatch.from_pylist(rows, layout)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, layout)

    kinds = ["string", "string", "long", "string", "string", "string", "binary"]
    schema = ", ".join(f"{n} {k}" for n, k in zip(layout.names, kinds))
    spread = archives.select("archive").repartition(max(1, archives.count()))
    return spread.mapInArrow(read, schema).withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records read back."""
    pages = read_table(spark, data_dir, "pages")
    archives = write_archives(pages, fresh_work_path(spark, "warc"))
    return read_archives(archives, "long").drop("url", "payload")


# Reference SQL (DuckDB): what the records of all pages must say.
PAGE_RECORDS_SQL = """
WITH p AS (SELECT page_id, coalesce(html, '') AS html FROM pages),
f AS (SELECT html, min(page_id) AS first_id FROM p WHERE strlen(html) >= 100 GROUP BY html)
SELECT page_id, strlen(html) AS payload_bytes, sha256(html) AS payload_digest,
  CASE WHEN page_id <> first_id THEN 'revisit' ELSE 'response' END AS record_type,
  CASE WHEN page_id <> first_id THEN first_id END AS refers_to
FROM p LEFT JOIN f USING (html)"""
