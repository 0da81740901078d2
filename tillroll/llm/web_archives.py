"""Web archives packed in ZIP files: written by tasks, read in ranges without unpacking.

A package holds two stored (uncompressed) members: ``archive/pages.warc.gz`` with one gzip member per
record, and ``indexes/records.jsonl`` with the place and length of each record in it.  The reader finds
both through the ZIP's central directory, also in its ZIP64 form, and then reads only byte ranges.

Of pages with equal payloads, the one with the smallest id is a ``response`` record and the others are
``revisit`` records that name it; they keep the HTTP headers, and so the payload's length, but no payload.
Payloads below a given size are always written in full.  A null page counts as empty.  No record names a
page without an id.  Rows that agree in id and payload are all written in full.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import json
import struct
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.shared_files import file_system, new_folder, write_file
from tillroll.session import stored

ARCHIVE, INDEX = "archive/pages.warc.gz", "indexes/records.jsonl"
PACKAGE_BYTES = 32 << 20
READ_BYTES = 8 << 20
READ_TASKS = 10_000
PAGE = "urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id, url: str | None, payload: bytes, refers_to, revisit: bool, date: str) -> bytes:
    """One WARC record with an HTTP response as its block."""
    name = lambda value: f"<{PAGE}{'' if value is None else value}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        headers |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": REVISIT_PROFILE}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n").encode() + block + b"\r\n\r\n"


def _headers(text: bytes) -> dict[str, str]:
    lines = text.decode().split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def parse_record(record: bytes) -> dict:
    """Page id, payload size and digest, record type and the page referred to; checks the digest of a payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    digest = warc["warc-payload-digest"].removeprefix("sha1:")
    size = int(_headers(http)["content-length"])
    if warc["warc-type"] == "response" and (len(payload), payload_digest(payload)) != (size, digest):
        raise ValueError(f"damaged record {warc['warc-record-id']}")
    page = lambda value: value.strip("<>").removeprefix(PAGE) or None if value else None
    return {
        "page_id": page(warc["warc-record-id"]),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": warc["warc-type"],
        "refers_to": page(warc.get("warc-refers-to")),
    }


def package(records: list[bytes]) -> bytes:
    """A ZIP file of an archive and its index."""
    lines, at = [], 0
    for record in records:
        lines.append(json.dumps({"offset": at, "length": len(record)}))
        at += len(record)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
        z.writestr(ARCHIVE, b"".join(records))
        z.writestr(INDEX, "\n".join(lines))
    return out.getvalue()


def _range(source: pa.NativeFile, start: int, length: int) -> bytes:
    source.seek(start)
    content = source.read(length)
    if len(content) != length:
        raise ValueError("the archive ends too early")
    return content


def stored_members(source: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the content of each stored member of a ZIP file begins, and its length."""
    size = source.size()
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = _range(source, tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        locator = _range(source, tail_at + end - 20, 20)
        if locator[:4] != b"PK\x06\x07":
            raise ValueError("the ZIP64 directory is missing")
        record = _range(source, struct.unpack_from("<Q", locator, 8)[0], 56)
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory = _range(source, start, length)
    found, at = {}, 0
    for _ in range(count):
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values of the fields that are full, in this order
                values = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(values) if full == 0xFFFFFFFF else full
                packed = next(values) if packed == 0xFFFFFFFF else packed
                header = next(values) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        if method == 0 and not flags & 1:
            found[name] = (header, packed)
        at += 46 + n_name + n_extra + n_comment
    return found


def member_start(source: pa.NativeFile, header: int) -> int:
    n_name, n_extra = struct.unpack_from("<HH", _range(source, header, 30), 26)
    return header + 30 + n_name + n_extra


def read_package(source: pa.NativeFile) -> Iterator[dict]:
    """The records of a package, a few megabytes at a time."""
    members = stored_members(source)
    entries = [json.loads(x) for x in _range(source, member_start(source, members[INDEX][0]), members[INDEX][1]).split(b"\n") if x]
    start = member_start(source, members[ARCHIVE][0])
    at = 0
    while at < len(entries):
        first, stop = entries[at]["offset"], at + 1
        while stop < len(entries) and entries[stop]["offset"] + entries[stop]["length"] - first <= READ_BYTES:
            stop += 1
        last = entries[stop - 1]
        piece = _range(source, start + first, last["offset"] + last["length"] - first)
        for entry in entries[at:stop]:
            begin = entry["offset"] - first
            yield parse_record(zlib.decompress(piece[begin : begin + entry["length"]], wbits=31))
        at = stop


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write all pages (page_id, url, html) as packages; returns ``(path, n_records)`` of each package."""
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    texts = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    keyed = texts.withColumn("digest", F.sha1("html"))
    # stored, so that the join can split the rows of a payload that very many pages share
    firsts = stored(
        keyed.where(F.octet_length("html") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    revisit = F.col("refers_to").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("refers_to"))
    roles = keyed.join(firsts, "digest", "left").select("page_id", "url", "html", "refers_to", revisit.alias("revisit"))

    def write(batches):
        records, size = [], 0

        def flush():
            path = write_file(folder, "pages", [package(records)])
            return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(records)], pa.int64())], names=["path", "n_records"])

        for batch in batches:
            for page_id, url, page, refers_to, revisit in zip(*batch.columns):
                payload = page.as_buffer().to_pybytes()
                record = warc_record(page_id.as_py(), url.as_py(), payload, refers_to.as_py(), revisit.as_py(), date)
                press = zlib.compressobj(wbits=31)
                records.append(press.compress(record) + press.flush())
                size += len(records[-1])
                if size >= PACKAGE_BYTES:
                    yield flush()
                    records, size = [], 0
        if records:
            yield flush()

    return stored(roles.mapInArrow(write, "path string, n_records long"))


def read_archives(packages: DataFrame, id_type: str = "long") -> DataFrame:
    """What each record of the packages says about its page."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, inner = file_system(path)
                with store.open_input_file(inner) as source:
                    rows = list(read_package(source))
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, types)], names=names)

    tasks = max(1, min(READ_TASKS, packages.count()))
    read_back = packages.select("path").repartition(tasks).mapInArrow(
        read, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    )
    return read_back.withColumn("page_id", F.col("page_id").cast(id_type)).withColumn(
        "refers_to", F.col("refers_to").cast(id_type)
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages as web archives and returns what reads back."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return read_archives(write_archives(pages, new_folder(spark, "web-archives")))
