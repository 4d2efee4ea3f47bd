"""WARC records in ZIP packages, read by byte ranges without unpacking.

A package is a ZIP file with two stored (not deflated) members: ``archive/data.warc.gz``,
WARC records compressed one by one, and ``indexes/index.txt``, a line with the key,
offset and length of each record. A reader finds the members through the central
directory (ZIP64 included), reads the index, and then any record by its range.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duoscore.llm.storage import filesystem, short_text_batches, stored

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.txt"
STORED = 0
#: Bytes of records fetched at once.
READ_BYTES = 4 << 20
_END, _END64, _LOCATOR64, _ENTRY, _LOCAL = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4"


class Member(NamedTuple):
    """A file in a package: its compression method and where its bytes lie."""

    method: int
    offset: int
    size: int


def _at(file: BinaryIO, offset: int, size: int) -> bytes:
    file.seek(offset)
    return file.read(size)


def members(file: BinaryIO, size: int) -> dict[str, Member]:
    """The members of the ZIP file of ``size`` bytes, from its central directory."""
    tail_at = max(0, size - 22 - 0xFFFF)  # the end record and the longest comment
    tail = _at(file, tail_at, size - tail_at)
    end = tail.rfind(_END)
    if end < 0:
        raise ValueError("no ZIP directory found")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    locator = _at(file, tail_at + end - 20, 20) if tail_at + end >= 20 else b""
    if locator[:4] == _LOCATOR64:
        record = _at(file, struct.unpack_from("<Q", locator, 8)[0], 56)
        if record[:4] != _END64:
            raise ValueError("damaged ZIP64 directory")
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, at, found = _at(file, start, length), 0, {}
    for _ in range(count):
        if directory[at : at + 4] != _ENTRY:
            raise ValueError("damaged ZIP directory")
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + name_size].decode("utf-8")
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, present for those that did not fit, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        local = _at(file, header, 30)
        if local[:4] != _LOCAL:
            raise ValueError(f"damaged header of {name}")
        found[name] = Member(method, header + 30 + sum(struct.unpack_from("<HH", local, 26)), packed)
        at += 46 + name_size + extra_size + note_size
    return found


def records(file: BinaryIO, size: int) -> Iterator[tuple[str, dict[str, str], bytes]]:
    """(key, WARC headers, block) of each record in a package, in the order of its index."""
    found = members(file, size)
    archive, index = found[ARCHIVE], found[INDEX]
    if archive.method != STORED or index.method != STORED:
        raise ValueError("members must be stored, not compressed, to be read by ranges")
    held, held_at = b"", 0
    line_at, rest = 0, b""
    while line_at < index.size:
        part = rest + _at(file, index.offset + line_at, min(READ_BYTES, index.size - line_at))
        line_at += len(part) - len(rest)
        *lines, rest = part.split(b"\n")
        for key, offset, length in map(bytes.split, lines):
            start, length = int(offset), int(length)
            if not held_at <= start <= start + length <= held_at + len(held):
                held_at = start
                held = _at(file, archive.offset + start, min(max(length, READ_BYTES), archive.size - start))
            record = zlib.decompress(held[start - held_at : start - held_at + length], wbits=31)
            head, _, block = record.partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
            yield key.decode(), headers, block[: int(headers["Content-Length"])]


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record: a response, or a revisit that keeps the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """(page_id, refers_to) of pages whose payload is that of a page with a larger id."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    payloads = pages.select("page_id", F.sha1(html).alias("digest"), F.length(html).alias("size")).where(F.col("size") >= min_bytes)
    originals = payloads.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.max("size").alias("size"))
    # The size follows from the digest. As a second key it makes Spark deal out both sides
    # for the join, so that a payload with a large share of the pages can be split.
    return payloads.join(originals, on=["digest", "size"]).where(F.col("page_id") != F.col("refers_to")).select("page_id", "refers_to")


def write_packages(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Writes a record for every page and returns (package), the names of the valid packages.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with the
    largest ``page_id`` is a response and the others revisit it. A NULL ``html`` is an
    empty payload. ``folder`` is a path or URI that all executors reach. ``pages`` has
    ``page_id`` (unique), ``url`` and ``html``. An empty table gives no packages.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        batch = next(batches, None)
        if batch is None:
            return
        fs, root = filesystem(folder)
        fs.create_dir(root, recursive=True)
        name, index, offset = f"{uuid.uuid4().hex}.zip", [], 0
        with fs.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                while batch is not None:
                    columns = [batch["page_id"].to_pylist(), batch["url"].to_pylist(), batch["refers_to"].to_pylist()]
                    for page_id, url, refers_to, html in zip(*columns, batch["html"]):
                        packed = record(page_id, url, html.as_py() or b"", refers_to)
                        archive.write(packed)
                        index.append(b"%d %d %d\n" % (page_id, offset, len(packed)))
                        offset += len(packed)
                    batch = next(batches, None)
            package.writestr(INDEX, b"".join(index))
        yield pa.RecordBatch.from_arrays([pa.array([name])], names=["package"])

    short_text_batches(pages.sparkSession)
    rows = pages.select("page_id", "url", F.col("html").cast("binary").alias("html"))
    marked = rows.join(revisits(pages, min_revisit_bytes), on="page_id", how="left")
    return stored(marked.mapInArrow(run, "package string"), "warc-packages")


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every record.

    Size and digest are those of the full payload, which a revisit states in its
    headers; the digest of a response is checked against its payload.
    """

    def page(uri: str) -> int:
        return int(uri.strip("<>").rpartition(":")[2])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = filesystem(folder)
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for name in (n for batch in batches for n in batch["package"].to_pylist()):
            path, rows = f"{root}/{name}", []
            with fs.open_input_file(path) as file:
                for key, headers, block in records(file, fs.get_file_info(path).size):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(http.lower().partition(b"content-length: ")[2].split(b"\r\n")[0])
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    kind = headers["WARC-Type"]
                    if kind == "response" and (len(payload), payload_digest(payload)) != (size, digest):
                        raise ValueError(f"record {key} in {path} is damaged")
                    refers_to = headers.get("WARC-Refers-To")
                    rows.append((int(key), size, digest, kind, refers_to and page(refers_to)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    # A row stands for a whole package.
    spread = packages.repartition(int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )
