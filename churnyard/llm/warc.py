"""WARC archives of web pages: written by tasks, read back by an index of byte ranges.

Every record is a gzip member of its own, so it can be read alone. Writing gives an index with each
record's file, offset, length, URL and payload digest. Reading starts from any selection of index
rows: the byte ranges of a file are sorted, ranges close to each other are read at once, and the
records are cut from what was read.

Pages with equal payloads are stored once: the one with the smallest id is a ``response``, the
others are ``revisit`` records that refer to it and hold only the HTTP headers.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnyard.llm.shared_files import create, open_random, shared_address
from churnyard.llm.storage import RunFolder

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
JOIN_GAP = 1 << 16  # ranges with no more bytes between them are read together
READ_BYTES = 1 << 23  # but no more than this at once, unless one record is larger
_INDEX = "id long, url string, digest string, file string, offset long, length long"
_RECORD = "id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[str, bytes]:
    """The payload digest and the record, compressed."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        fields.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
        payload = b""
    fields.append(f"Content-Length: {len(http) + len(payload)}")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    head = "\r\n".join(fields).encode() + b"\r\n\r\n"
    return digest, packer.compress(head + http + payload + b"\r\n\r\n") + packer.flush()


def _write(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, offset = None, 0
        for batch in batches:
            if not len(batch):
                continue
            if stream is None:
                file, stream = create(folder, ".warc.gz")
            rows = []
            columns = [batch.column(name) for name in ("id", "url", "payload", "refers_to")]
            for page_id, url, payload, refers_to in zip(*columns):
                key, address = page_id.as_py(), url.as_py()
                digest, record = _record(key, address, payload.as_py(), refers_to.as_py(), date)
                stream.write(record)
                rows.append((key, address, digest, file, offset, len(record)))
                offset += len(record)
            types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
            names = [f.split()[0] for f in _INDEX.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        if stream is not None:
            stream.close()

    return write


def write_warc(
    pages: DataFrame,
    folder: RunFolder,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    least_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per page and return the index (id, url, digest, file, offset, length).

    Payloads are the pages in UTF-8; a null page is an empty payload. Of equal payloads with at
    least ``least_bytes`` bytes only the page of the smallest id is stored in full. Rows that repeat
    that id are all stored in full. Null ids and URLs are kept as missing. An empty table writes no file.
    """
    payload = F.encode(F.coalesce(F.col(html_column), F.lit("")), "UTF-8")
    source = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), payload.alias("payload"))
    source = source.withColumn("same", F.when(F.length("payload") >= least_bytes, F.sha1("payload")))
    # Only digests that occur more than once matter, and map tasks merge them before the shuffle.
    narrow = source.where("same is not null").select("id", "same")
    first = narrow.groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Which pages are revisits is told without their payloads, so a common payload does not fill one task.
    revisits = narrow.join(first, "same").where(~F.col("id").eqNullSafe(F.col("first"))).distinct()
    revisits = revisits.select(F.col("id").alias("known"), F.col("same").alias("digest"), F.col("first").alias("refers_to"))
    dealt = source.join(revisits, F.col("id").eqNullSafe(F.col("known")) & (F.col("same") == F.col("digest")), "left")
    address = shared_address(folder.spark, f"{folder.path}/warc")
    return folder.keep(dealt.select("id", "url", "payload", "refers_to").mapInArrow(_write(address, date), _INDEX))


def _page(urn: str | None) -> int | None:
    number = (urn or "")[len("<urn:page:") : -1]
    return int(number) if number else None


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:] if ": " in line)


def _parse(record: bytes) -> tuple:
    head, block = zlib.decompress(record, 31).split(b"\r\n\r\n", 1)
    fields = _fields(head)
    http, payload = block[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    size, digest = int(_fields(http)["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "revisit":
        payload = None
    elif len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (
        _page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), payload, size, digest, fields["WARC-Type"],
        _page(fields.get("WARC-Refers-To")),
    )


def joined_ranges(ranges: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Merge sorted (offset, length) ranges into reads: (start, end, the ranges within)."""
    start, end, inside = 0, 0, []
    for offset, length in ranges:
        if inside and (offset - end > JOIN_GAP or offset + length - start > READ_BYTES):
            yield start, end, inside
            inside = []
        if not inside:
            start = offset
        inside.append((offset, length))
        end = offset + length
    if inside:
        yield start, end, inside


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    names = [f.split()[0] for f in _RECORD.split(", ")]
    for batch in batches:
        for row in batch.to_pylist():
            with open_random(row["file"]) as file:
                for start, end, inside in joined_ranges([(r["offset"], r["length"]) for r in row["ranges"]]):
                    file.seek(start)
                    raw = file.read(end - start)
                    rows = [_parse(raw[offset - start : offset - start + length]) for offset, length in inside]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def read_warc(index: DataFrame) -> DataFrame:
    """Read the records that some rows of an index name, checking each payload against its digest.

    Returns id, url (percent-encoded), payload (null for revisits), payload_bytes and payload_digest (both of the full
    payload, also for revisits), record_type and refers_to (the id of the page with the payload).
    """
    # A task takes the records of 64 MB of a file, so large archives are read by many tasks.
    stretches = index.groupBy("file", F.floor(F.col("offset") / (1 << 26)).alias("stretch")).agg(
        F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("ranges")
    )
    # Rows are few but stand for much data, so they are dealt out in turn and not by their size.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stretches.repartition(tasks).mapInArrow(_read, _RECORD)
