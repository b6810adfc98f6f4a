"""Web pages in WARC records, packaged in ZIP archives that are read by byte ranges."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.session import settle

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Records of an archive are written and read in runs of about so many bytes.
ARCHIVE_BYTES, RANGE_BYTES = 1 << 28, 1 << 22
DATE = "2000-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """A file system and the path in it; works for every store that Arrow knows."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(key: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One gzipped WARC record: a response with the payload, or a revisit that names the response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind, block, more = "response", http + payload, ""
    if refers_to is not None:
        kind, block = "revisit", http
        more = f"WARC-Refers-To: <urn:page:{refers_to}>\r\nWARC-Profile: {PROFILE}\r\n"
    uri = re.sub(r"\s", "%20", url or "about:blank")
    head = (
        f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{key}>\r\nWARC-Date: {DATE}\r\nWARC-Target-URI: {uri}\r\n"
        f"WARC-Payload-Digest: sha1:{digest(payload)}\r\n{more}Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def parse(content: bytes) -> dict:
    """The fields of one gzipped record; the payload of a revisit is None, its size and digest are the full payload's."""
    head, _, block = gzip.decompress(content).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)^content-length: *(\d+)", http, re.M)[1])
    revisit = fields["WARC-Type"] == "revisit"
    claimed = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and (len(payload) != size or digest(payload) != claimed):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    key = lambda name: fields[name].removeprefix("<urn:page:").removesuffix(">") if name in fields else None
    return {
        "id": key("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "refers_to": key("WARC-Refers-To"),
        "payload_bytes": size, "payload_digest": claimed, "payload": None if revisit else payload,
    }


@dataclass
class Member:
    """A file in a ZIP archive: its packed size, its method, and where its header lies."""

    size: int
    method: int
    header: int


def _at(file: NativeFile, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def directory(file: NativeFile) -> dict[str, Member]:
    """The central directory of a ZIP archive, also one with 64-bit sizes."""
    total = file.size()
    tail_start = max(0, total - 65_557)  # the end record and the longest comment
    tail = _at(file, tail_start, total - tail_start)
    end = tail.rindex(b"PK\5\6")
    size, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\6\7":
        (wide,) = struct.unpack_from("<Q", tail, end - 12)
        size, start = struct.unpack_from("<QQ", _at(file, wide, 56), 40)
    found, data, at = {}, _at(file, start, size), 0
    while data[at : at + 4] == b"PK\1\2":
        (method,) = struct.unpack_from("<H", data, at + 10)
        packed, full, name, extra, comment = struct.unpack_from("<IIHHH", data, at + 20)
        (header,) = struct.unpack_from("<I", data, at + 42)
        more = data[at + 46 + name : at + 46 + name + extra]
        while len(more) >= 4:
            tag, length = struct.unpack_from("<HH", more)
            if tag == 1:  # holds, in this order, those of the three that don't fit 32 bits
                wide = iter(struct.unpack_from(f"<{length // 8}Q", more, 4))
                full, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, header))
            more = more[4 + length :]
        found[data[at + 46 : at + 46 + name].decode()] = Member(packed, method, header)
        at += 46 + name + extra + comment
    return found


def content_start(file: NativeFile, member: Member) -> int:
    """Where the bytes of a stored member begin."""
    if member.method != 0:
        raise ValueError("only members that are stored can be read by ranges")
    name, extra = struct.unpack("<HH", _at(file, member.header + 26, 4))
    return member.header + 30 + name + extra


def _write(folder: str, rows: Iterator[tuple]) -> Iterator[tuple[str, int]]:
    """Write records to archives of a bounded size, under names that no other attempt has."""
    row = next(rows, None)
    while row is not None:
        path = f"{folder}/{uuid.uuid4().hex}.zip"
        system, inner = _open(path)
        system.create_dir(inner.rpartition("/")[0], recursive=True)
        index, at = [], 0
        with system.open_output_stream(inner) as stream, zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as archive:
            with archive.open(RECORDS, "w", force_zip64=True) as out:
                while row is not None and at < ARCHIVE_BYTES:
                    content = record(*row)
                    out.write(content)
                    index.append(f"{re.sub(r'\s', '%20', row[1] or 'about:blank')} {json.dumps({'offset': at, 'length': len(content)})}")
                    at += len(content)
                    row = next(rows, None)
            archive.writestr(INDEX, "\n".join(index))
        yield path, len(index)


def write_archives(df: DataFrame, folder: str, id_col: str, url_col: str, html_col: str, least_bytes: int = 0) -> DataFrame:
    """Write one record per row to ZIP archives in ``folder``; returns the archives (path, records).

    Of rows with equal payloads of at least ``least_bytes`` bytes the one with
    the smallest id is a response, the others are revisits of it. A null payload
    counts as empty. Rows equal in id and payload are all responses.
    """
    payload = F.encode(F.coalesce(F.col(f"`{html_col}`"), F.lit("")), "UTF-8")
    pages = df.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("url"), payload.alias("payload"))
    pages = pages.withColumn("sha", F.sha2("payload", 256))
    known = pages.where(F.length("payload") >= least_bytes).groupBy("sha").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    known = settle(known.where("n > 1").select("sha", "first"), "repeated-payloads")
    linked = pages.join(known, "sha", "left").select(
        F.col("id").cast("string").alias("id"), "url", "payload", F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first")).cast("string").alias("refers_to")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = lambda x: None if x is None or x != x else x
        rows = ((none(i) or "", none(u), bytes(p), none(r)) for b in batches for i, u, p, r in zip(b["id"], b["url"], b["payload"], b["refers_to"]))
        for path, n in _write(folder, rows):
            yield pd.DataFrame({"path": [path], "records": [n]})

    return settle(linked.mapInPandas(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the ZIP archives in column ``path``, read in ranges without unpacking an archive.

    Returns (id, url, record_type, refers_to, payload_bytes, payload_digest, payload); ids are text, empty for a null.
    """

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            system, inner = _open(path)
            with system.open_input_file(inner) as file:
                members = directory(file)
                base = content_start(file, members[RECORDS])
                lines = _at(file, content_start(file, members[INDEX]), members[INDEX].size).decode().split("\n")
            found, lengths, start = [], [], base
            for line in lines:
                place = json.loads(line[line.rindex(' {"offset"') :])
                if sum(lengths) + place["length"] > RANGE_BYTES and lengths:
                    found.append((path, start, lengths))
                    start, lengths = base + place["offset"], []
                lengths.append(place["length"])
            yield pd.DataFrame([*found, (path, start, lengths)], columns=["path", "start", "lengths"])

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start, lengths in batch.itertuples(index=False):
                system, inner = _open(path)
                with system.open_input_file(inner) as file:
                    data, at, out = _at(file, start, int(sum(lengths))), 0, []
                for length in lengths:
                    out.append(parse(data[at : at + length]))
                    at += length
                yield pd.DataFrame(out)

    places = archives.select("path").mapInPandas(ranges, "path string, start long, lengths array<long>")
    return places.repartition("path", "start").mapInPandas(
        records, "id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    )
