"""Turn legacy ARC web archives into WARC archives, and read those.

An ARC file declares its version in a first record, and the version fixes which fields a record's
header line has; the last one is the length of what follows.  A WARC record needs more than ARC
knows: an identifier, a timestamp, a type and digests are made up from the header line and the
content, the same ones on every run.  Where several records hold the same payload, one keeps it and
the others become revisits that refer to it.

Archives are gzip files, each read by one task as a stream, so their size doesn't matter; a record
must fit into memory.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from base64 import b32encode
from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triagelake.operators.joins import sized_broadcast
from triagelake.workspace import write_and_read

#: Fields of a record's header line by version; the length comes last.
ARC_FIELDS = {1: ["url", "ip", "date", "content_type", "length"],
              2: ["url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "file_name", "length"]}
ARC_RECORD = ("record_id string, type string, url string, ip string, date string, content_type string, http binary, payload binary, "
              "payload_digest string, block_digest string, http_digest string")
WARC_RECORD = ("record_id string, type string, url string, date string, refers_to string, http binary, payload binary, "
               "payload_bytes long, payload_digest string")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Stream:
    """The bytes of one archive, which arrive in pieces."""

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces, self.held, self.at = pieces, b"", 0

    def _more(self) -> bool:
        piece = next(self.pieces, None)
        if piece is not None:
            self.held, self.at = self.held[self.at:] + piece, 0
        return piece is not None

    def line(self) -> bytes | None:
        """The next line without its end; None after the last one."""
        while (end := self.held.find(b"\n", self.at)) < 0:
            if not self._more():
                return None
        line, self.at = self.held[self.at:end], end + 1
        return line.removesuffix(b"\r")

    def take(self, length: int) -> bytes:
        """The next ``length`` bytes, or fewer if the archive was cut off."""
        parts = []
        while length > 0:
            part = self.held[self.at:self.at + length]
            parts.append(part)
            self.at += len(part)
            length -= len(part)
            if length and not self._more():
                break
        return b"".join(parts)


def digest(content: bytes) -> str:
    """SHA-1 in upper-case base32, as web archives write it."""
    return b32encode(hashlib.sha1(content).digest()).decode()


def timestamp(digits: str) -> str:
    """ISO 8601 for an ARC date of up to 14 digits; what is missing is the smallest value."""
    digits = re.sub("[^0-9]", "", digits)[:14]
    digits += "00010101000000"[len(digits):]
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:]}Z"


def _http(block: bytes) -> int:
    """Where the payload of a block starts: after the head of an HTTP response, if it has one."""
    end = block.find(b"\r\n\r\n") if block.startswith(b"HTTP/") else -1
    return end + 4 if end >= 0 else 0


def arc_records(stream: Stream) -> Iterator[tuple]:
    """The records of an ARC archive as rows of ``ARC_RECORD``.

    Lines between records that aren't header lines of the declared version are passed over.
    """
    version, source = 1, b""
    for place in range(1 << 62):
        while (line := stream.line()) is not None:
            declares = line.startswith(b"filedesc://")
            fields = line.split(b" ") if declares else line.rsplit(b" ", len(ARC_FIELDS[version]) - 1)
            if fields[-1].isdigit() and (declares or len(fields) == len(ARC_FIELDS[version])):
                break
        if line is None:
            return
        block = stream.take(int(fields[-1]))
        if declares:
            number = block.split(b" ", 1)[0]
            version, source = int(number) if number in (b"1", b"2") else 1, line
            known = {"url": fields[0], "ip": b"", "date": next((f for f in fields[1:-1] if re.fullmatch(b"[0-9]{8,14}", f)), b""),
                     "content_type": b"text/plain"}
        else:
            known = dict(zip(ARC_FIELDS[version], fields, strict=True))
        url, ip, date, kind = (known[k].decode("utf-8", "replace") for k in ("url", "ip", "date", "content_type"))
        head = _http(block)
        name = uuid.UUID(bytes=hashlib.sha1(b"%b\n%d\n%b" % (source, place, line)).digest()[:16], version=5)
        yield (name.urn, "warcinfo" if declares else "response" if head else "resource", url, ip, timestamp(date), kind, block[:head],
               block[head:], digest(block[head:]), digest(block), digest(block[:head]))


def warc_records(stream: Stream) -> Iterator[tuple]:
    """The records of a WARC archive as rows of ``WARC_RECORD``, but for ``warcinfo``."""
    while (line := stream.line()) is not None:
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while line := stream.line():
            name, _, value = line.partition(b":")
            fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
        block = stream.take(int(fields["content-length"]))
        if fields["warc-type"] == "warcinfo":
            continue
        head = _http(block)
        revisit = fields["warc-type"] == "revisit"
        size = int(fields["x-payload-length"]) if revisit and "x-payload-length" in fields else len(block) - head
        yield (fields["warc-record-id"].strip("<>"), fields["warc-type"], fields.get("warc-target-uri"), fields["warc-date"],
               fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None, block[:head], block[head:], size,
               fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else digest(block[head:]))


def _read(spark: SparkSession, folder: str, schema: str, records: Callable[[Stream], Iterator[tuple]]) -> DataFrame:
    """Rows of the archives in a folder; lines of a compressed file reach its task in order."""
    lines = spark.read.text(folder, lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("file"), (F.col("_metadata.file_block_length") < F.col("_metadata.file_size")).alias("cut"),
        F.col("value").cast("binary").alias("line"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
        for batch in batches:
            if batch.columns[1].true_count:
                raise ValueError("an archive was split over tasks: compress it with gzip")
            files = batch.columns[0].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(files)) + 1).tolist(), len(files)]
            for a, b in zip(edges, edges[1:]):
                if a < b:
                    yield files[a], b"\n".join([*batch.columns[2].slice(a, b - a).to_pylist(), b""])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, own in groupby(pieces(batches), itemgetter(0)):
            for rows in batched(records(Stream(map(itemgetter(1), own))), 100):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    from pyspark.sql.pandas.types import to_arrow_type
    fields = spark.createDataFrame([], schema).schema.fields
    names, types = [f.name for f in fields], [to_arrow_type(f.dataType) for f in fields]
    return lines.mapInArrow(run, schema)


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all ARC archives in a folder: see ``ARC_RECORD``."""
    return _read(spark, folder, ARC_RECORD, arc_records)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all WARC archives in a folder: see ``WARC_RECORD``.

    A revisit has no payload, but the size and digest of the one it refers to.
    """
    return _read(spark, folder, WARC_RECORD, warc_records)


def convert(spark: SparkSession, arcs: str, warcs: str, first: Column | None = None, least_bytes: int = 0) -> None:
    """Write the ARC archives of one folder as WARC archives into another, new one.

    Of the records with equal payloads of at least ``least_bytes`` that with the smallest ``first``
    keeps it, by default the oldest one; its record identifier settles ties.  ``first`` may use the
    columns of ``ARC_RECORD``.  An archive that was cut off gives what it still holds, perhaps with a
    line feed at its end.
    """
    records = read_arc(spark, arcs)
    order = F.struct((F.col("date") if first is None else first).alias("first"), F.col("record_id").alias("kept_id"), "date", "url")
    groups = (records.where((F.col("type") != "warcinfo") & (F.octet_length("payload") >= least_bytes))
                     .groupBy(F.col("payload_digest").alias("shared")).agg(F.count("*").alias("n"), F.min(order).alias("kept"))
                     .where("n > 1").select("shared", "kept.kept_id", F.col("kept.date").alias("kept_date"), F.col("kept.url").alias("kept_url")))
    groups = sized_broadcast(write_and_read(groups, "shared_payloads"))
    joined = records.join(groups, (F.col("payload_digest") == F.col("shared")) & (F.col("type") != "warcinfo")
                          & (F.octet_length("payload") >= least_bytes), "left")
    revisit = F.col("kept_id").isNotNull() & (F.col("kept_id") != F.col("record_id"))
    line = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))
    only = lambda condition, text: F.when(condition, text).otherwise("")
    angle = lambda c: (F.lit("<"), F.col(c), F.lit(">"))
    content = (F.when(F.col("type") == "warcinfo", "text/plain").when(F.length("http") > 0, "application/http;msgtype=response")
                .otherwise(F.col("content_type")))
    about = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("type"))),
        line("WARC-Record-ID", *angle("record_id")), line("WARC-Date", F.col("date")),
        only(F.col("type") != "warcinfo", line("WARC-Target-URI", F.col("url"))),
        only(F.col("ip") != "", line("WARC-IP-Address", F.col("ip"))),
        line("WARC-Block-Digest", F.lit("sha1:"), F.when(revisit, F.col("http_digest")).otherwise(F.col("block_digest"))),
        line("WARC-Payload-Digest", F.lit("sha1:"), F.col("payload_digest")),
        only(revisit, F.concat(line("WARC-Profile", F.lit(SAME_PAYLOAD)), line("WARC-Refers-To", *angle("kept_id")),
                               line("WARC-Refers-To-Target-URI", F.col("kept_url")), line("WARC-Refers-To-Date", F.col("kept_date")),
                               line("X-Payload-Length", F.octet_length("payload").cast("string")))),
        line("Content-Type", content),
        line("Content-Length", (F.octet_length("http") + F.when(revisit, 0).otherwise(F.octet_length("payload"))).cast("string")),
        F.lit("\r\n"))
    block = F.concat("http", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    # the writer ends each row with the last line feed of the two empty lines after a record
    (joined.select(F.concat(about.cast("binary"), block, F.lit(b"\r\n\r")).cast("string").alias("value"))
           .write.mode("errorifexists").options(**{"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}).text(warcs, lineSep="\n"))
