"""Converting ARC web archives to WARC, and reading WARC archives.

An ARC file names its record fields in a version block; a record's header line has them
in that order and ends with the declared length of its content. The converter reads them
by that declaration and adds what WARC records need: identifiers, ISO timestamps, record
types and digests. Payloads met before are stored once, as revisits to one response.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from base64 import b32decode, b32encode
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.storage import written

_ID_SPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard namespace for URLs
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ARC = "url string, date string, mime string, http string, payload binary, digest string, record_id string"
_WARC = "record_type string, record_id string, url string, date string, http string, payload binary, digest string, refers_to string"


def arc_records(data: bytes) -> Iterator[dict[str, str | bytes]]:
    """The records of an ARC file of version 1 or 2, without its version block.

    A URL may contain blanks: the other fields are counted from the end of the line. A
    record cut short by the end of the file has the content that is there.
    """
    at, fields = 0, None
    while at < len(data):
        if data[at : at + 1] == b"\n":
            at += 1
            continue
        end = data.find(b"\n", at)
        line = data[at : end if end >= 0 else len(data)].rstrip(b"\r").decode("utf-8", "replace")
        length = int(line.rpartition(" ")[2])
        content = data[end + 1 : end + 1 + length]
        if fields is None:
            if not line.startswith("filedesc:"):
                raise ValueError("an ARC file must start with a version block")
            fields = content.split(b"\n")[1].decode("ascii").split()
        else:
            yield dict(zip(fields, line.rsplit(" ", len(fields) - 1), strict=True)) | {"content": content}
        at = end + 1 + length


def _http_parts(content: bytes) -> tuple[str | None, bytes]:
    """The HTTP header of a record's content, if it has one, and the payload."""
    if not content.startswith(b"HTTP/"):
        return None, content
    header, _, payload = content.partition(b"\r\n\r\n")
    return header.decode("latin-1"), payload


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """All records below `path`, one file at a time: url, date (ISO), mime, http (header or
    null), payload, digest (SHA-1 in hex) and record_id, which depends on the record alone."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                rows = []
                for r in arc_records(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    http, payload = _http_parts(r["content"])
                    d = r["Archive-date"].ljust(14, "0")
                    date = f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"
                    digest = hashlib.sha1(payload).hexdigest()
                    own = uuid.uuid5(_ID_SPACE, f"{r['URL']} {date} {digest} {http}")
                    rows.append((r["URL"], date, r["Content-type"], http, payload, digest, f"<urn:uuid:{own}>"))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in _ARC.split(", ")])

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, _ARC)


def _warc_record(kind: str, r: object) -> bytes:
    """One WARC record without the two line ends that close it."""
    if kind == "revisit":
        block = f"{r.http or ''}\r\n\r\n".encode("latin-1")
    else:
        block = r.payload if r.http is None else f"{r.http}\r\n\r\n".encode("latin-1") + r.payload
    http = "application/http; msgtype=response"
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {r.record_id}",
        f"WARC-Date: {r.date}",
        f"WARC-Target-URI: {r.url}",
        f"WARC-Payload-Digest: sha1:{b32encode(bytes.fromhex(r.digest)).decode()}",
        f"Content-Type: {http if r.http is not None else r.mime}",
        f"Content-Length: {len(block)}",
    ]
    if kind == "revisit":
        head += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: {r.refers_to}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block


def convert_arc(
    spark: SparkSession, arc_path: str, warc_path: str, folder: str, min_revisit_bytes: int = 1000, prefer: str = "WARC-Date"
) -> None:
    """Write the records of all ARC files below `arc_path` as gzipped WARC files.

    Of HTTP records with equal payloads of at least `min_revisit_bytes`, one is a response
    and the others revisit it: the one with the largest number in the HTTP header field
    `prefer`, or the latest if no record has that field. Content without an HTTP header
    becomes a resource record. Each task writes a file for the archives that it reads;
    only digests are shuffled. `folder` takes the table of repeated payloads.
    """
    records = read_arc(spark, arc_path)
    rank = F.regexp_extract("http", rf"(?im)^{prefer}:\s*(\d+)\s*$", 1).cast("long")
    large = records.where(F.col("http").isNotNull() & (F.length("payload") >= min_revisit_bytes))
    best = F.max(F.struct(F.coalesce(rank, F.lit(-1)), "date", "record_id"))["record_id"]
    repeated = large.groupBy("digest").agg(best.alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeated = written(repeated, f"{folder}/repeated-payloads")

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for r in batch.itertuples():
                again = r.http is not None and isinstance(r.refers_to, str) and r.refers_to != r.record_id
                out.append(_warc_record("resource" if r.http is None else "revisit" if again else "response", r))
            yield pd.DataFrame({"record": out})

    found = records.join(repeated, "digest", "left").mapInPandas(build, "record binary")
    # Spark keeps the bytes of a binary column cast to string, so any payload passes.
    found.select(F.col("record").cast("string")).write.options(
        lineSep="\r\n\r\n", compression="gzip", **{"zlib.compress.level": "BEST_SPEED"}
    ).text(warc_path)


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record, by declared length."""
    at = 0
    while (start := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", start)
        lines = data[start:end].decode("utf-8").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        at = end + 4 + int(fields["content-length"])
        yield fields, data[end + 4 : at]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records below `path`: record_type, record_id, url, date, http, payload, digest
    (SHA-1 in hex, computed from the payload; of a revisit, as declared) and refers_to."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                rows = []
                for f, block in warc_records(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    http, payload = _http_parts(block)
                    declared = b32decode(f.get("warc-payload-digest", "sha1:").partition(":")[2]).hex()
                    digest = declared if f["warc-type"] == "revisit" else hashlib.sha1(payload).hexdigest()
                    ids = f["warc-record-id"], f.get("warc-target-uri"), f["warc-date"]
                    rows.append((f["warc-type"], *ids, http, payload, digest, f.get("warc-refers-to")))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in _WARC.split(", ")])

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, _WARC)
