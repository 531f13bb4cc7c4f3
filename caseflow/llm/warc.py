"""Converting legacy ARC web archives to WARC.

An ARC file opens with a version block that says which fields the header line of each
record has; the record's body follows with the length that the line declares. Every record
becomes a WARC record with an identifier, a timestamp, a type and a digest derived from it.
Of records with the same payload only the first is kept whole, and the others refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fields of a record's header line, by the version that the archive's first block declares.
ARC_FIELDS = {
    1: ("url", "ip", "date", "mime", "length"),
    2: ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "file", "length"),
}
REVISIT_BYTES = 100  # smaller payloads are stored again each time
PART = re.compile(r"part-\d+")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(content: bytes) -> io.BufferedIOBase:
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and body of each record of an ARC file, without its version block."""
    file, fields, at = _open(content), ARC_FIELDS[1], 0
    while line := file.readline():
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").split()
        body = file.read(int(values[-1]))
        if line.startswith(b"filedesc:"):
            fields = ARC_FIELDS[int(body.split(None, 1)[0])]
            continue
        if len(values) > len(fields):  # old crawlers left blanks in addresses; all other fields have none
            extra = len(values) - len(fields) + 1
            values = [" ".join(values[:extra]), *values[extra:]]
        if len(values) != len(fields):
            raise ValueError(f"an ARC header line has {len(values)} fields instead of {len(fields)}: {line[:200]!r}")
        yield dict(zip(fields, values)) | {"place": str(at)}, body
        at += 1


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of a WARC file."""
    file = _open(content)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        head: dict[str, str] = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.lower()] = value.strip()
        yield head, file.read(int(head["content-length"]))


def http_parts(body: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """Header fields (names in lower case), raw head and payload of an HTTP response."""
    head, gap, payload = body.partition(b"\r\n\r\n")
    fields = dict(line.decode("utf-8", "replace").lower().partition(":")[::2] for line in head.split(b"\r\n")[1:])
    return {k: v.strip() for k, v in fields.items()}, head + gap, payload


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")


def read_arc(spark: SparkSession, path: str, id_header: str, whole: bool = True) -> DataFrame:
    """Records of all ARC files in a folder. ``key`` is the number that the HTTP header
    ``id_header`` gives, and ``place`` names the record within the folder. Without
    ``whole`` the payloads themselves are left out."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["key", "place", "url", "ip", "date", "digest", "bytes", "head", "payload"]
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows, size, part = [], 0, PART.search(name)[0]
                for arc, body in arc_records(content):
                    fields, head, payload = http_parts(body)
                    key = fields.get(id_header.lower(), "")
                    rows.append((int(key) if key else None, f"{part}:{int(arc['place']):09d}", arc["url"], arc["ip"],
                                 arc["date"], hashlib.sha256(payload).hexdigest(), len(payload),
                                 head if whole else None, payload if whole else None))
                    size += len(body)
                    if size > 1 << 23:
                        yield pd.DataFrame(rows, columns=names).astype({"key": "Int64"})
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names).astype({"key": "Int64"})

    return _files(spark, path).mapInPandas(parse, "key long, place string, url string, ip string, date string, "
                                                  "digest string, bytes long, head binary, payload binary")


def convert(spark: SparkSession, source: str, target: str, id_header: str) -> None:
    """Convert the ARC files in ``source`` to gzipped WARC files in the new folder ``target``.

    Of records with equal payloads of at least ``REVISIT_BYTES`` the one with the least key
    becomes a response and the others revisits of it; records without a key come last, and
    ties go to the first in the folder. Smaller payloads are all responses.
    """
    first = (read_arc(spark, source, id_header, whole=False).where(F.col("bytes") >= REVISIT_BYTES)
             .groupBy("digest").agg(F.min(F.struct(F.col("key").isNull().alias("last"), "key", "place")).alias("first"))
             .select("digest", F.col("first.place").alias("original")))
    records = (read_arc(spark, source, id_header).join(first, "digest", "left")
               .withColumn("revisit", F.col("original").isNotNull() & (F.col("original") != F.col("place"))))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    date = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    block = F.concat(F.col("head").cast("string"), F.when(F.col("revisit"), "").otherwise(F.col("payload").cast("string")))
    length = F.length("head") + F.when(F.col("revisit"), 0).otherwise(F.length("payload"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", _identifier("place")), line("WARC-Date", date),
        line("WARC-Target-URI", F.replace("url", F.lit(" "), F.lit("%20"))), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(F.col("revisit"), F.concat(line("WARC-Profile", F.lit(PROFILE)), line("WARC-Refers-To", _identifier("original"))))
        .otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", length.cast("string")), F.lit("\r\n"), block)
    records.select(record).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(target)


def _identifier(place: str):
    """A record's identifier, the same whenever the same folder is converted."""
    h = F.md5(F.col(place).cast("binary"))
    parts = [F.substring(h, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def read_warc(spark: SparkSession, path: str, id_header: str) -> DataFrame:
    """What the WARC files in a folder hold: ``key, record_id, record_type, payload_bytes,
    payload_digest, refers_to``. Length and digest of a revisit are those of the response it
    refers to, and ``refers_to`` is that response's key."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for warc, body in warc_records(content):
                    fields, _, payload = http_parts(body)
                    key, kind = fields.get(id_header.lower(), ""), warc["warc-type"]
                    own = kind == "response"
                    rows.append((int(key) if key else None, warc["warc-record-id"], kind, len(payload) if own else None,
                                 hashlib.sha256(payload).hexdigest() if own else None, warc.get("warc-refers-to")))
                yield pd.DataFrame(rows, columns=["key", "record_id", "record_type", "bytes", "digest", "original"]
                                   ).astype({"key": "Int64", "bytes": "Int64"})

    found = _files(spark, path).mapInPandas(parse, "key long, record_id string, record_type string, bytes long, "
                                                   "digest string, original string")
    wholes = found.where("record_type = 'response'").select(F.col("record_id").alias("original"), F.col("key").alias("first"),
                                                            F.col("bytes").alias("size"), F.col("digest").alias("sum"))
    return (found.join(wholes, "original", "left")
            .select("key", "record_id", "record_type", F.coalesce("bytes", "size").alias("payload_bytes"),
                    F.coalesce("digest", "sum").alias("payload_digest"), F.col("first").alias("refers_to")))
