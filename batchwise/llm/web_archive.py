"""Writing pages to WARC files and reading them back in parallel.

A reader that starts in the middle of a file cannot tell a record from a page that
quotes one. So each task looks for record headers in its part of a file and reports
every find as a candidate, with the offset at which the next record would begin.
The records are the candidates that a chain of such steps reaches from the start
of the file. Pointer jumping finds them: the steps double in each round, so the
number of rounds is logarithmic in the number of records in a file.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.llm.shared_files import open_folder
from batchwise.session import cut_lineage

VERSION, BREAK, END = "WARC/1.1", "\r\n", "\r\n\r\n"
HTTP = f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{END}"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Bytes of a file that a task searches for headers, and those that it reads on at first for the end of the last one.
PART, HEADER = 16 << 20, 64 << 10


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of a payload in base 32: each letter stands for 5 of the 160 bits."""
    digest = F.sha1(payload)
    pair = lambda bit: F.conv(F.substring(digest, bit // 4 + 1, 2), 16, 10).cast("int")
    letter = lambda bit: F.substring(F.lit(BASE32), F.shiftright(pair(bit), 3 - bit % 4).bitwiseAND(31) + 1, F.lit(1))
    return F.concat(*[letter(bit) for bit in range(0, 160, 5)])


def write_archive(pages: DataFrame, folder: str, least: int = 0, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a record for every row of ``pages`` to new WARC files in ``folder``.

    Of the pages with equal payloads of ``least`` bytes or more, the one with the
    largest key is stored whole, and the others as revisits that refer to it. A
    null payload is empty. Rows without a key are stored whole.
    """
    spark = pages.sparkSession
    pages = pages.select(pages[key].alias("key"), pages[url].alias("url"), F.encode(F.coalesce(pages[html], F.lit("")), "UTF-8").alias("payload"))
    digests = pages.where("key is not null").select("key", sha1_base32(F.col("payload")).alias("digest"), F.length("payload").alias("bytes")).where(F.col("bytes") >= least)
    digests = cut_lineage(digests)
    stored = cut_lineage(digests.groupBy("digest", "bytes").agg(F.max("key").alias("first"), F.min("key").alias("least")).where("first != least"))
    revisits = digests.join(stored, ["digest", "bytes"]).where("key != first").select("key", "first").distinct()

    head = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(BREAK))
    page = lambda value: F.concat(F.lit("<urn:page:"), value.cast("string"), F.lit(">"))
    again, uri = F.col("first").isNotNull(), F.regexp_replace("url", "[\\r\\n]", "")
    body = F.when(again, "").otherwise(F.concat(F.lit(HTTP), F.decode("payload", "UTF-8")))
    record = F.concat(
        F.lit(f"{VERSION}{BREAK}"),
        head("WARC-Type", F.when(again, "revisit").otherwise("response")),
        F.coalesce(head("WARC-Record-ID", page(F.col("key"))), F.lit("")),
        F.coalesce(head("WARC-Target-URI", uri), F.lit("")),
        head("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        head("WARC-Payload-Digest", F.concat(F.lit("sha1:"), sha1_base32(F.col("payload")))),
        head("Payload-Length", F.length("payload")),
        F.coalesce(head("WARC-Refers-To", page(F.col("first"))), F.lit("")),
        F.when(again, f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{BREAK}").otherwise(""),
        F.when(again, "").otherwise(f"Content-Type: application/http;msgtype=response{BREAK}"),
        F.lit("Content-Length: "),
        F.octet_length(body).cast("string"),
        F.lit(END),
        body,
    )
    pages.join(revisits, "key", "left").select(record.alias("value")).write.option("lineSep", END).text(folder)


def _headers(data: bytes, start: int, end: int) -> tuple[dict[str, str], int] | None:
    """Named fields of the record header from ``start`` to ``end``, and where its block begins."""
    fields = dict(line.split(": ", 1) for line in data[start:end].decode("utf-8", "replace").split(BREAK)[1:] if ": " in line)
    return (fields, end + len(END)) if fields.get("Content-Length", "").isdigit() else None


def _candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    magic = f"{VERSION}{BREAK}".encode()
    for part in (r for b in batches for r in b.to_pylist()):
        files, path = open_folder(part["path"])
        with files.open_input_file(path) as f:
            f.seek(part["start"])
            data = f.read(PART + HEADER)
            last = data.rfind(magic, 0, PART + len(magic) - 1)
            while last >= 0 and data.find(END.encode(), last) < 0 and (more := f.read(len(data))):  # a header may be of any length
                data += more
        rows, at, end = [], data.find(magic), -1
        while 0 <= at < PART:
            end = data.find(END.encode(), at) if end < at else end
            if end < 0:
                break
            if found := _headers(data, at, end):
                fields, block = found
                rows.append((part["path"], part["start"] + at, part["start"] + block + int(fields["Content-Length"]) + len(END), part["start"] + block))
            at = data.find(magic, at + 1)
        if rows:
            yield pa.RecordBatch.from_pydict(dict(zip(("path", "offset", "next", "block"), zip(*rows, strict=True), strict=True)))


def chained(candidates: DataFrame) -> DataFrame:
    """Of candidates ``file, offset, next``, those that steps from offset 0 reach."""
    reached = candidates.where("offset = 0").select("file", "offset")
    jumps = candidates.select("file", "offset", "next")
    while True:
        ahead = jumps.select("file", F.col("offset").alias("next"), F.col("next").alias("after"))
        new = reached.join(jumps, ["file", "offset"]).select("file", F.col("next").alias("offset"))
        new = cut_lineage(new.join(candidates.select("file", "offset"), ["file", "offset"], "left_semi"))
        if new.isEmpty():
            return candidates.join(reached, ["file", "offset"], "left_semi")
        reached = cut_lineage(reached.union(new).distinct())
        jumps = cut_lineage(jumps.join(ahead, ["file", "next"]).select("file", "offset", F.col("after").alias("next")))


def _read_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    page = lambda value: int(value[10:-1]) if value else None
    for r in (r for b in batches for r in b.to_pylist()):
        files, path = open_folder(r["path"])
        with files.open_input_file(path) as f:
            f.seek(r["offset"])
            data = f.read(r["next"] - r["offset"] - len(END))
        fields, block = _headers(data, 0, data.index(END.encode()))
        kind, digest, payload = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
        if kind == "response":
            payload = data[data.index(END.encode(), block) + len(END) :]
            if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"the payload at {r['path']}:{r['offset']} doesn't match its digest")
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([page(fields.get("WARC-Record-ID"))], pa.int64()),
                pa.array([kind]),
                pa.array([page(fields.get("WARC-Refers-To"))], pa.int64()),
                pa.array([digest]),
                pa.array([int(fields["Payload-Length"])], pa.int64()),
                pa.array([payload], pa.binary()),
            ],
            ["key", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"],
        )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """``key, record_type, refers_to, payload_digest, payload_bytes, payload`` of
    every record of the WARC files in ``folder``; a revisit's payload is null.

    A file whose records don't end where it ends is an error.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "length")
    parts = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length"), F.lit(PART).cast("long"))).alias("start"))
    tasks = max(1, parts.count())
    candidates = cut_lineage(parts.repartition(tasks).mapInArrow(_candidates, "path string, offset long, next long, block long"))
    named = files.select("path", F.xxhash64("path").alias("file"))  # each step of a chain is stored, so without the path
    records = chained(candidates.select(F.xxhash64("path").alias("file"), "offset", "next")).join(named, "file")
    ends = files.where("length > 0").join(records.groupBy("path").agg(F.max("next").alias("end")), "path", "left")
    if broken := ends.where("end is null or end != length").first():
        raise ValueError(f"the records of {broken.path} end at {broken.end or 0}, but the file at {broken.length}")
    # as many tasks as there are parts to read: the places alone would fit into one
    records = records.repartitionByRange(tasks, "path", "offset").sortWithinPartitions("path", "offset")
    return records.select("path", "offset", "next").mapInArrow(
        _read_records, "key long, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
    )
