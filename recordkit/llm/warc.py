"""WARC archives: written by Spark, indexed first, read back by coalesced byte ranges.

Records are text lines to Spark's text writer, with the blank lines that end a record as
the line separator, so archives are written in parallel to any file system with the usual
commit of finished tasks. The index holds file, offset, length, URL and digest of every
record; a reader sorts the records it wants by place and fetches neighbours in one read.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.llm.storage import stored

END = "\r\n\r\n"
HEAD_BYTES = 8192
# Reads of neighbouring records are joined up to this size, over gaps up to the second.
READ_BYTES = 4 << 20
GAP_BYTES = 64 << 10

INDEX = ("file string, offset bigint, length bigint, record_id string, record_type string, url string, "
         "payload_digest string, refers_to string")


def base32_sha1(text: str) -> Column:
    """Upper-case base32 SHA-1 of a string column in UTF-8: five hex digits, four letters."""
    digest = F.sha1(F.col(text))
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_revisits(records: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Add payload_bytes, payload_digest and refers_to to [id, url, payload].

    Of equal payloads of at least ``min_revisit_bytes`` bytes the record with the smallest
    id is written in full and the others refer to it.
    """
    sized = records.withColumn("payload", F.coalesce(F.col("payload").cast("string"), F.lit(""))).withColumn(
        "payload_bytes", F.octet_length("payload").cast("bigint")).withColumn("payload_digest", base32_sha1("payload"))
    same = ["payload_digest", "payload_bytes"]
    # Stored, so that few repeated payloads are joined without moving the others.
    firsts = stored(sized.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy(*same).agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated_payloads")
    return sized.join(firsts, same, "left").withColumn(
        "refers_to", F.when(F.col("id") != F.col("first"), F.col("first"))).drop("first")


def write_archives(records: DataFrame, folder: str, date: str, records_per_file: int = 50_000) -> None:
    """Write [id, url, payload, payload_bytes, payload_digest, refers_to] to ``folder``.

    ``date`` is the capture time in ISO 8601 (UTC). A record that refers to another has
    the HTTP header of the full payload and no body.
    """
    def name(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))

    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(END))
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), F.coalesce(name("id"), F.lit("<urn:page:>"))), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", " ")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.concat(F.lit("WARC-Refers-To: "), name("refers_to")),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.octet_length("http") + F.octet_length("body")).cast("string")))
    parts = records.withColumn("http", http).withColumn("body", F.when(revisit, "").otherwise(F.col("payload")))
    parts.select(F.concat(head, F.lit(END), "http", "body").alias("value")).write.option("lineSep", END).option(
        "maxRecordsPerFile", records_per_file).text(folder)


def _open(path: str) -> pa.NativeFile:
    system, place = pafs.FileSystem.from_uri(path)
    return system.open_input_file(place)


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines if ": " in line)


def _head(file: pa.NativeFile, offset: int, size: int) -> bytes:
    """The record header at ``offset``."""
    want = HEAD_BYTES
    while True:
        head, end, _ = file.read_at(min(want, size - offset), offset).partition(END.encode())
        if end:
            return head
        if want >= size - offset:
            raise ValueError(f"no record header at {offset}")
        want *= 4


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk each archive from header to header; payloads are skipped."""
    for batch in batches:
        for path, size in zip(batch.column("path").to_pylist(), batch.column("length").to_pylist()):
            rows, offset = [], 0
            with _open(path) as file:
                while offset < size:
                    head = _head(file, offset, size)
                    fields = _headers(head)
                    length = len(head) + int(fields["Content-Length"]) + 2 * len(END)
                    rows.append((path, offset, length, fields["WARC-Record-ID"], fields["WARC-Type"],
                                 fields.get("WARC-Target-URI"), fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                                 fields.get("WARC-Refers-To")))
                    offset += length
                    if len(rows) == 10_000 or offset >= size:
                        yield _rows(rows)
                        rows = []


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split(" ")[0] for c in INDEX.split(", ")]
    kinds = [pa.int64() if "bigint" in c else pa.string() for c in INDEX.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The index of all archives in ``folder``: one row per record, see :data:`INDEX`."""
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    return files.repartition("path").mapInArrow(_index, INDEX)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fetch records whose index rows come sorted by file and offset."""
    path, file = None, None

    def fetch(group: list[tuple[int, int]]) -> pa.RecordBatch:
        start = group[0][0]
        data = file.read_at(group[-1][0] + group[-1][1] - start, start)
        rows = []
        for offset, length in group:
            record = data[offset - start:offset - start + length]
            head, _, block = record.partition(END.encode())
            fields = _headers(head)
            http, _, body = block[:int(fields["Content-Length"])].partition(END.encode())
            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(body).digest()).decode() != digest:
                raise ValueError(f"{path}: payload at {offset} doesn't have its digest")
            rows.append((fields["WARC-Record-ID"], fields["WARC-Type"], fields.get("WARC-Target-URI"), digest,
                         fields.get("WARC-Refers-To"), int(_headers(http)["Content-Length"]), body.decode("utf-8")))
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (
            *[pa.string()] * 5, pa.int64(), pa.string()))],
            ["record_id", "record_type", "url", "payload_digest", "refers_to", "payload_bytes", "payload"])

    for batch in batches:
        group: list[tuple[int, int]] = []
        for own, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
            if group and (own != path or offset + length - group[0][0] > READ_BYTES
                          or offset - sum(group[-1]) > GAP_BYTES):
                yield fetch(group)
                group = []
            if own != path:
                if file:
                    file.close()
                path, file = own, _open(own)
            group.append((offset, length))
        if group:
            yield fetch(group)
    if file:
        file.close()


def read_records(index: DataFrame) -> DataFrame:
    """[record_id, record_type, url, payload_digest, refers_to, payload_bytes, payload] of
    the records in ``index`` (all of an archive's index, or any selection of its rows).

    ``payload_bytes`` is the size of the full payload; a revisit's ``payload`` is empty.
    """
    places = index.select("file", "offset", "length").repartitionByRange("file", "offset")
    return places.sortWithinPartitions("file", "offset").mapInArrow(
        _read, "record_id string, record_type string, url string, payload_digest string, refers_to string, "
               "payload_bytes bigint, payload string")
