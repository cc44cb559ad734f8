"""Converts legacy ARC archives to WARC and reads WARC archives back.

An ARC file starts with a record that names the fields of its header lines (version 1 and 2 differ); every
header line ends with the length of its document. Each record becomes a WARC record with an identifier,
an ISO timestamp, a type and digests made from what the ARC record holds. Of records with equal payloads of
at least ``least_bytes`` one stays a response, the others revisit it.

Archives are written by Spark's text writer, gzip-compressed, so they can lie in any file system; a file is
as large as its task's input. Defined results: an archive cut short gives the records before the cut; an
empty payload is a response; addresses and content types may hold spaces; a record that can't be read is listed with the reason,
and reading goes on at the next header line; repeated records get identifiers of their own.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.sources.storage import new_run_dir, write_parquet

RECORD = "record_id string, uri string, date string, media_type string, address string, head binary, payload binary, digest string, priority long, unread struct<file:string,number:long,line:string,reason:string>"
BATCH_BYTES = 8 << 20
#: What a header line looks like, to find the next one after a record that can't be read.
_HEADER = re.compile(rb"[A-Za-z][A-Za-z0-9+.-]*:.* \S+ \d{14} .*\d\s*$")
_DATE = re.compile(r"\d{8,14}")


def opened(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def header_fields(values: list[str], names: list[str]) -> dict[str, str] | None:
    """The words of a header line by field name. With spaces in the address or content type, the date tells where each ends."""
    if len(values) == len(names) and _DATE.fullmatch(values[names.index("Archive-date")]):
        return dict(zip(names, values))
    after = len(names) - names.index("Content-type") - 1
    date = next((k for k in range(len(values) - after - 1, 1, -1) if _DATE.fullmatch(values[k])), None)
    if date is None:
        return None
    kind = " ".join(values[date + 1 : len(values) - after]) or "application/octet-stream"
    return {"URL": " ".join(values[: date - 1]), "IP-address": values[date - 1], "Archive-date": values[date], "Content-type": kind}


def arc_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields by name, and the document, of every record after the first; of one that can't be read, its line and the reason."""
    names: list[str] = []
    lost = False
    while line := file.readline():
        if not line.strip() or (lost and not _HEADER.match(line)):
            continue
        lost = False
        text = line.decode("utf-8", "replace")
        values = text.split()
        header = header_fields(values, names) if names else {}
        reason = "no length" if not re.fullmatch("[0-9]+", values[-1]) else "no date" if header is None else None
        document = b"" if reason == "no length" else file.read(int(values[-1]))
        if not reason and len(document) < int(values[-1]):
            reason, file = "cut short", io.BytesIO(document)
        if not names and not reason:  # "1 0 Origin" or "2 0 Origin", then the names of the fields
            names = (document.decode("utf-8", "replace").splitlines() + ["", ""])[1].split()
            reason = None if {"URL", "IP-address", "Archive-date", "Content-type"} <= set(names) else "no field names"
            if not reason:
                continue
        if reason:
            yield {"line": text.strip()[:1000], "reason": reason}, b""
            if not names or reason == "no field names":
                return
            lost = reason != "no date"
        else:
            yield header, document


def split_http(document: bytes) -> tuple[bytes, bytes]:
    """The HTTP head with its empty line, and the payload; a document without a head is all payload."""
    head, gap, payload = document.partition(b"\r\n\r\n")
    return (head + gap, payload) if document.startswith(b"HTTP/") and gap else (b"", document)


def http_field(head: bytes, name: str) -> str | None:
    for line in head.split(b"\r\n")[1:]:
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], weight: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches of bounded size; ``weight`` is the column whose length counts."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[weight] or b"") + 200
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def read_arc(spark: SparkSession, path: str, priority_field: str) -> DataFrame:
    """The records of all ARC files in a folder; ``unread`` is set for those that can't be read. ``priority_field`` is an HTTP header with a whole number."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for name, content in zip(*(batch.column(c) for c in ("path", "content"))):
                    for number, (header, document) in enumerate(arc_records(opened(content.as_py()))):
                        if "reason" in header:
                            yield (*[None] * 9, {"file": name.as_py(), "number": number, **header})
                            continue
                        head, payload = split_http(document)
                        digest, when = hashlib.sha1(payload).hexdigest(), header["Archive-date"].ljust(14, "0")
                        date = f"{when[:4]}-{when[4:6]}-{when[6:8]}T{when[8:10]}:{when[10:12]}:{when[12:14]}Z"
                        source = f"{name.as_py().rsplit('/', 1)[-1]} {number} {header['URL']} {when} {digest}"
                        record_id = f"urn:uuid:{uuid.UUID(bytes=hashlib.md5(source.encode()).digest(), version=5)}"
                        priority = http_field(head, priority_field) or ""
                        yield (record_id, header["URL"], date, header["Content-type"], header["IP-address"], head, payload, digest,
                               int(priority) if priority.lstrip("-").isdigit() else None, None)

        unread = pa.struct([("file", pa.string()), ("number", pa.int64()), ("line", pa.string()), ("reason", pa.string())])
        schema = [pa.string()] * 5 + [pa.binary()] * 2 + [pa.string(), pa.int64(), unread]
        yield from _batches(rows(), [c.split()[0] for c in RECORD.split(", ")], schema, 6)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parse, RECORD)


def warc_record(row: dict) -> bytes:
    """One record without its last line feed, which the text writer adds."""
    revisit = row["original"] is not None
    block = row["head"] + (b"" if revisit else row["payload"])
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": row["date"],
        "WARC-Target-URI": row["uri"], "WARC-IP-Address": row["address"], "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "WARC-Block-Digest": f"sha1:{hashlib.sha1(block).hexdigest()}",
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<{row['original']}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields |= {
        "Payload-Length": len(row["payload"]), "Content-Type": "application/http;msgtype=response" if row["head"] else row["media_type"],
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r"


def convert(spark: SparkSession, arc_path: str, warc_path: str, priority_field: str, least_bytes: int = 1000) -> DataFrame:
    """Write all records of the ARC files as WARC files. Of equal payloads, the record with the highest priority is the response.

    Returns file, number, line and reason of each record that can't be read.
    """
    records = read_arc(spark, arc_path, priority_field)
    found = records.where((F.length("payload") >= least_bytes) | F.col("unread").isNotNull()).groupBy("digest", "unread").agg(
        F.max(F.struct("priority", "record_id")).alias("best"), F.count("*").alias("n")
    )
    # written first, so that Spark knows its size and moves the payloads only if it is large
    found = found.where("n > 1 OR unread IS NOT NULL").select("digest", F.col("best.record_id").alias("original"), "unread")
    found = write_parquet(found, new_run_dir(spark, "warc_copies"))
    copies = found.where("unread IS NULL").drop("unread")
    typed = records.where("unread IS NULL").join(copies, "digest", "left").withColumn("original", F.expr("IF(original <> record_id, original, NULL)"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((warc_record(row),) for batch in batches for row in batch.to_pylist())
        yield from _batches(rows, ["record"], [pa.binary()], 0)

    lines = typed.mapInArrow(write, "record binary").select(F.col("record").cast("string"))
    lines.write.mode("errorifexists").option("compression", "gzip").option("lineSep", "\n").text(warc_path)
    return found.where("unread IS NOT NULL").select("unread.*")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """record_id, record_type, uri, head, payload, payload_bytes, payload_digest (both of the full payload) and refers_to of all records."""
    names = ["record_id", "record_type", "uri", "head", "payload", "payload_bytes", "payload_digest", "refers_to"]
    types = [pa.string()] * 3 + [pa.binary()] * 2 + [pa.int64()] + [pa.string()] * 2

    def records(file: io.BufferedIOBase) -> Iterator[tuple]:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                continue
            fields = {}
            while (line := file.readline().rstrip(b"\r\n")):
                key, _, value = line.decode().partition(": ")
                fields[key] = value
            head, payload = split_http(file.read(int(fields["Content-Length"])))
            yield (fields["WARC-Record-ID"][1:-1], fields["WARC-Type"], fields["WARC-Target-URI"], head, payload, int(fields["Payload-Length"]),
                   fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields.get("WARC-Refers-To", "")[1:-1] or None)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for content in batch.column("content") for row in records(opened(content.as_py())))
        yield from _batches(rows, names, types, 4)

    schema = "record_id string, record_type string, uri string, head binary, payload binary, payload_bytes long, payload_digest string, refers_to string"
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, schema)
