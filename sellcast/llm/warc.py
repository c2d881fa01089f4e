"""Web archives packed in ZIP files, written and read by Spark tasks.

A package is a ZIP file with stored members: ``archive/data.warc.gz`` holds the
records, each compressed by itself, and ``indexes/index.cdxj`` says where each
lies.  A reader finds the members from the end of the file and reads single
records by their range; nothing is extracted.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import re
import struct as binary
import uuid
import zipfile
import zlib

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellcast.llm.common import shuffle_partitions, struct, text_slices
from sellcast.session import materialize

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_ID = re.compile(r"<urn:page:(-?\d+)>")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: the payload as an HTTP response, or for a revisit its HTTP
    headers only.  Control characters and spaces in the address are escaped."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    record_id = f"urn:page:{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{record_id}>"),
            ("WARC-Date", date), ("WARC-Payload-Digest", "sha1:" + payload_digest(payload)),
            ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if url is not None:
        head.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is not None:
        head += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """(WARC headers, HTTP headers, payload); the payload of a revisit is empty."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, http, payload


class ZipRanges:
    """Places of the stored members of a ZIP file, from its central directory.

    ``f`` needs ``seek``, ``read`` and ``size``; only the directory and each
    member's local header are read.  ZIP64 sizes, offsets and counts are followed."""

    def __init__(self, f):
        self.f = f
        size = f.size()
        start = max(0, size - 65_557)  # the end record and the longest comment
        tail = self.range(start, size - start)
        at = tail.rfind(b"PK\x05\x06")
        if at < 0:
            raise ValueError("no end of central directory: not a ZIP file")
        length, offset = binary.unpack_from("<II", tail, at + 12)
        locator = start + at - 20
        if locator >= 0 and (found := self.range(locator, 20))[:4] == b"PK\x06\x07":
            end = self.range(binary.unpack_from("<Q", found, 8)[0], 56)
            length, offset = binary.unpack_from("<QQ", end, 40)
        self.members = dict(self._entries(self.range(offset, length)))

    def range(self, start: int, length: int) -> bytes:
        self.f.seek(start)
        return self.f.read(length)

    def _entries(self, directory: bytes):
        at = 0
        while directory[at:at + 4] == b"PK\x01\x02":
            method, = binary.unpack_from("<H", directory, at + 10)
            packed, full, name_len, extra_len, comment_len = binary.unpack_from("<IIHHH", directory, at + 20)
            header, = binary.unpack_from("<I", directory, at + 42)
            name = directory[at + 46:at + 46 + name_len].decode()
            extra = directory[at + 46 + name_len:at + 46 + name_len + extra_len]
            while len(extra) >= 4:
                kind, n = binary.unpack_from("<HH", extra)
                if kind == 1:  # holds only the values that do not fit above, in this order
                    wide = iter(binary.unpack_from(f"<{n // 8}Q", extra, 4))
                    full = next(wide) if full == 0xFFFFFFFF else full
                    packed = next(wide) if packed == 0xFFFFFFFF else packed
                    header = next(wide) if header == 0xFFFFFFFF else header
                extra = extra[4 + n:]
            if method == 0:
                yield name, (header, packed)
            at += 46 + name_len + extra_len + comment_len

    def member(self, name: str) -> tuple[int, int]:
        """(first byte, length) of a stored member's data."""
        header, length = self.members[name]
        name_len, extra_len = binary.unpack("<HH", self.range(header + 26, 4))
        return header + 30 + name_len + extra_len, length


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_revisit: int = 0, package_bytes: int = 32_000_000,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page into packages under ``folder`` and return
    their list (path, records, bytes).

    The payload is the html in UTF-8, empty for null.  Of pages with equal
    payloads of ``least_revisit`` bytes or more, the one with the largest id
    is written whole and the others as revisits of it; a page with a null id
    is always whole.  ``folder`` must be one that all executors reach: local,
    hdfs, s3 or gs.  Each attempt of a task writes files of its own, and only those
    of finished tasks are listed, so a lost executor leaves at most unlisted files."""
    html = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), html.alias("html"))
    digests = materialize(rows.where(F.octet_length("html") >= least_revisit).select("id", F.sha1("html").alias("digest")))
    copies = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = materialize(digests.join(copies, "digest").where("id <> refers_to").select("id", "digest", "refers_to").distinct())
    if revisits.isEmpty():
        decided = rows.withColumn("refers_to", F.lit(None).cast("long"))
    else:
        decided = rows.withColumn("digest", F.sha1("html")).join(revisits, ["id", "digest"], "left") \
            .select("id", "url", "html", "refers_to")

    def run(batches):
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        records, index, size = [], [], 0

        def package():
            path, data = f"{uuid.uuid4().hex}.wacz", io.BytesIO()
            with zipfile.ZipFile(data, "w", zipfile.ZIP_STORED) as z:
                z.writestr(ARCHIVE, b"".join(records))
                z.writestr(INDEX, "".join(index))
            with store.open_output_stream(f"{root}/{path}") as out:
                out.write(data.getbuffer())
            return pa.record_batch([pa.array([path]), pa.array([len(index)]), pa.array([data.tell()])],
                                   ["path", "records", "bytes"])

        for batch in batches:
            for b in text_slices(batch, 2):
                for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in b.columns)):
                    packer = zlib.compressobj(5, wbits=31)
                    record = packer.compress(warc_record(page_id, url, payload, refers_to, date)) + packer.flush()
                    index.append(json.dumps({"id": page_id, "offset": size, "length": len(record)}) + "\n")
                    records.append(record)
                    size += len(record)
                    if size >= package_bytes:
                        yield package()
                        records, index, size = [], [], 0
        if records:
            yield package()

    return materialize(decided.mapInArrow(run, struct(path="string", records="long", bytes="long")))


def read_archives(packages: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """Every record of the listed packages: page_id, url, payload_bytes,
    payload_digest, record_type, refers_to and, if wanted, the payload.

    Size and digest of a response are taken from what was read, and a digest
    that differs from the record's own raises an error.  Those of a revisit are
    the original's, as its headers give them; its payload is null."""
    fields = dict(page_id="long", url="string", payload_bytes="long", payload_digest="string", record_type="string",
                  refers_to="long")
    if payload:
        fields["payload"] = "binary"
    schema = struct(**fields)
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}

    def one(record: bytes):
        head, http, body = parse_record(record)
        kind, digest = head["WARC-Type"], head["WARC-Payload-Digest"].removeprefix("sha1:")
        size = len(body)
        if kind == "revisit":
            size, body = int(re.search(rb"(?i)content-length: (\d+)", http)[1]), None
        elif payload_digest(body) != digest:
            raise ValueError(f"record {head['WARC-Record-ID']} does not match its digest")
        page, refers = (RECORD_ID.fullmatch(head.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To"))
        return (page and int(page[1]), head.get("WARC-Target-URI"), size, digest, kind, refers and int(refers[1]), body)

    def run(batches):
        store, root = _open(folder)
        for b in batches:
            for path in b.column(0).to_pylist():
                with store.open_input_file(f"{root}/{path}") as f:
                    ranges = ZipRanges(f)
                    start, _ = ranges.member(ARCHIVE)
                    lines = ranges.range(*ranges.member(INDEX)).splitlines()
                    for i in range(0, len(lines), 1000):
                        rows = [one(zlib.decompress(ranges.range(start + x["offset"], x["length"]), 31))
                                for x in map(json.loads, lines[i:i + 1000])]
                        yield pa.record_batch([pa.array([r[k] for r in rows], kinds[kind])
                                               for k, kind in enumerate(fields.values())], list(fields))

    n = shuffle_partitions(packages.sparkSession)
    return packages.select("path").repartition(n, "path").mapInArrow(run, schema)
