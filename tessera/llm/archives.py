"""Web archives: read ARC files, convert them to WARC, read WARC files back.

Archives are read as lines of bytes, so Spark decompresses and streams them and a
task holds one record at a time, whatever the size of its file.  In an ARC file, the
first record names the fields of all header lines; a record's last field declares its
length.  Conversion gives each record an identifier, a time stamp, a type and a digest,
and stores repeated payloads once: later copies refer to the record that holds the bytes.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.skew import join_salting_hot_keys
from tessera.session import work_dir

MAX_BROADCAST_ROWS = 500_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A record: ``head`` holds the HTTP header with its blank line, ``payload`` what follows; ``problem`` says what is wrong with it.
RECORD = ("record_id string, record_type string, target_uri string, date string, ip string, content_type string, "
          "head binary, payload binary, payload_digest string, refers_to string, problem string")
_NAMES = [field.split()[0] for field in RECORD.split(", ")]
_BINARY = {"head", "payload"}
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_TIME_FILL = "00000101000000"


class ByteStream:
    """Lines and runs of bytes from chunks that follow one another."""

    def __init__(self, chunks: Iterator[bytes]):
        self.chunks, self.chunk, self.at = chunks, b"", 0

    def _pieces(self, size_in_chunk: Callable[[], int | None]) -> bytes:
        """Bytes up to where ``size_in_chunk`` ends them; it returns None while they go on beyond the chunk."""
        pieces = []
        while True:
            if self.at == len(self.chunk):
                self.chunk, self.at = next(self.chunks, b""), 0
                if not self.chunk:
                    return b"".join(pieces)
            size = size_in_chunk()
            end = len(self.chunk) if size is None else self.at + size
            pieces.append(self.chunk[self.at:end])
            self.at = end
            if size is not None:
                return b"".join(pieces)

    def line(self) -> bytes:
        """The next line with its end; nothing after the last one."""
        def to_line_end() -> int | None:
            end = self.chunk.find(b"\n", self.at)
            return None if end < 0 else end + 1 - self.at
        return self._pieces(to_line_end)

    def take(self, size: int) -> bytes:
        """The next ``size`` bytes, fewer at the end."""
        left = size

        def what_is_left() -> int | None:
            nonlocal left
            here = len(self.chunk) - self.at
            if left <= here:
                return left
            left -= here
            return None
        return self._pieces(what_is_left) if size else b""


def digest(payload: bytes) -> str:
    """SHA-1 in base32, as web archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_head(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP message's header, with the blank line that ends it, and its body."""
    end = _HEAD_END.search(block)
    return (block[:end.end()], block[end.end():]) if end else (block, b"")


def warc_date(stamp: str) -> str | None:
    """``YYYYMMDDhhmmss``, or the start of it down to the year, as an ISO 8601 time; None if it is neither."""
    if not re.fullmatch(r"\d{4}(\d\d){0,5}", stamp):
        return None
    full = stamp + _TIME_FILL[len(stamp):]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def _arc_header(line: bytes, names: list[str]) -> dict[str, str] | None:
    """A header line's fields by name, or None for any other line.  Only the address may hold spaces."""
    fields = line.decode("utf-8", "replace").strip("\r\n").rsplit(" ", len(names) - 1)
    header = dict(zip(names, fields))
    return header if len(fields) == len(names) and header["archive-length"].isdigit() and warc_date(header.get("archive-date", "")) else None


def arc_records(stream: ByteStream, file_key: str) -> Iterator[dict]:
    """The records of one ARC file, of version 1 or 2.

    A record shorter than its declared length is ``truncated``.  Lines where a
    header should be form an ``unreadable`` record, and reading goes on at the next header.
    """
    first = stream.line()
    if not first:
        return
    size, names, stray = first.split()[-1], [], []
    opening = stream.take(int(size)) if first.startswith(b"filedesc:") and size.isdigit() else b""
    described = opening.split(b"\n")
    if len(described) > 1:
        names = described[1].decode("ascii", "replace").strip().lower().split(" ")
    if "archive-length" not in names:
        raise ValueError(f"archive starts with {first[:80]!r}, not with a description of its header lines")
    number = 0

    def record(header: dict[str, str], block: bytes, problem: str | None) -> dict:
        nonlocal number
        number += 1
        address, kind = header.get("url"), header.get("content-type")
        http = block.startswith(b"HTTP/")
        if http:
            record_type, kind = "response", "application/http; msgtype=response"
        elif problem == "unreadable":
            record_type, kind = "metadata", "application/octet-stream"
        else:
            record_type = "warcinfo" if address.startswith("filedesc:") else "resource"
        head, payload = split_head(block) if http else (b"", block)
        name = hashlib.sha1(f"{file_key} {number}".encode()).digest()[:16]
        return {"record_id": f"urn:uuid:{uuid.UUID(bytes=name, version=5)}", "record_type": record_type, "target_uri": address,
                "date": warc_date(header.get("archive-date", "")) or "1970-01-01T00:00:00Z", "ip": header.get("ip-address"), "content_type": kind,
                "head": head, "payload": payload, "payload_digest": digest(payload), "refers_to": None, "problem": problem}

    described_by = first.decode("utf-8", "replace").split(" ")
    yield record({"url": described_by[0], "archive-date": described_by[2] if len(described_by) > 2 else "", "content-type": "text/plain"}, opening, None)
    while line := stream.line():
        header = _arc_header(line, names)
        if header is None:
            if stray or line.strip():
                stray.append(line)
            continue
        if stray:
            yield record({}, b"".join(stray), "unreadable")
            stray = []
        block = stream.take(int(header["archive-length"]))
        yield record(header, block, "truncated" if len(block) < int(header["archive-length"]) else None)
    if stray:
        yield record({}, b"".join(stray), "unreadable")


def warc_records(stream: ByteStream, file_key: str) -> Iterator[dict]:
    """The records of one WARC file.  A payload that does not match its digest is ``damaged``."""
    while line := stream.line():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.line()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        size = int(fields.get("content-length", 0))
        block = stream.take(size)
        http = fields.get("content-type", "").startswith("application/http")
        head, payload = split_head(block) if http else (b"", block)
        declared, revisit = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, fields.get("warc-type") == "revisit"
        problem = "truncated" if len(block) < size else fields.get("warc-truncated") and "truncated"
        if not problem and declared and not revisit and digest(payload) != declared:
            problem = "damaged"
        yield {"record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": fields.get("warc-type"), "target_uri": fields.get("warc-target-uri"),
               "date": fields.get("warc-date"), "ip": fields.get("warc-ip-address"), "content_type": fields.get("content-type"), "head": head,
               "payload": None if revisit else payload, "payload_digest": declared,
               "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None, "problem": problem}


def _read(spark: SparkSession, path: str, parse: Callable[[ByteStream, str], Iterator[dict]]) -> DataFrame:
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").cast("binary"), F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
        for batch in batches:
            if batch.num_rows and batch.column(2)[0].as_py():
                raise ValueError("an archive is split over tasks: compress it, or set spark.sql.files.maxPartitionBytes above its size")
            files = batch.column(1).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(files)) + 1), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                if end > start:
                    yield files[start], b"\n".join(batch.column(0)[start:end].to_pylist()) + b"\n"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, parts in groupby(chunks(batches), key=lambda c: c[0]):
            waiting, size = [], 0
            for record in parse(ByteStream(chunk for _, chunk in parts), str(file)):
                waiting.append(record)
                size += len(record["payload"] or b"")
                if size > 1 << 23 or len(waiting) == 5000:
                    yield _batch(waiting)
                    waiting, size = [], 0
            if waiting:
                yield _batch(waiting)

    return lines.mapInArrow(read, RECORD)


def _batch(records: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in records], pa.binary() if n in _BINARY else pa.string()) for n in _NAMES], _NAMES)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of ARC files, plain or compressed, in the columns of ``RECORD``; an empty folder has none."""
    return _read(spark, path, arc_records)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files, plain or compressed, in the columns of ``RECORD``; a revisit has no payload."""
    return _read(spark, path, warc_records)


def mark_revisits(records: DataFrame, prefer: Column | None = None, min_bytes: int = 0) -> DataFrame:
    """Turn responses with equal payloads into revisits of one of them.

    The greatest ``prefer`` (by default the earliest date) stays a response, ties by
    record identifier.  Payloads under ``min_bytes`` all stay.  Only digests
    leave their task, and groups of copies are counted before any of them meet.
    """
    prefer = -F.unix_timestamp(F.to_timestamp("date")) if prefer is None else prefer
    shared = (F.col("record_type") == "response") & (F.length("payload") >= min_bytes) & F.col("problem").isNull()
    groups = (records.where(shared).groupBy("payload_digest").agg(F.count("*").alias("n"), F.max(F.struct(prefer.alias("order"), "record_id")).alias("first"))
              .where("n > 1").select(F.col("payload_digest").alias("digest"), F.col("first.record_id").alias("kept"), "n"))
    folder = work_dir(records.sparkSession, "revisits")
    groups.write.parquet(folder)
    groups = records.sparkSession.read.parquet(folder)
    size = groups.agg(F.count("*").alias("groups"), F.sum("n").alias("rows")).first()
    keyed = records.withColumn("digest_key", F.when(shared, F.col("payload_digest")))
    if size["groups"] <= MAX_BROADCAST_ROWS:
        joined = keyed.join(F.broadcast(groups), F.col("digest_key") == F.col("digest"), "left")
    else:
        hot = [r["digest"] for r in groups.where(F.col("n") * 100 >= size["rows"]).select("digest").collect()]  # at most 100
        # Records outside any group have keys of their own, so they don't meet in one task.
        keyed = keyed.withColumn("digest_key", F.coalesce("digest_key", "record_id"))
        joined = join_salting_hot_keys(keyed, groups, "digest_key", "digest", hot, "left")
    revisit = F.col("kept").isNotNull() & (F.col("kept") != F.col("record_id"))
    return joined.withColumns({"refers_to": F.when(revisit, F.col("kept")), "record_type": F.when(revisit, "revisit").otherwise(F.col("record_type"))}
                              ).select(*records.columns)


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as compressed WARC 1.1 files, one for each task; revisits without their payload."""

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                revisit = r["record_type"] == "revisit"
                block = (r["head"] or b"") + (b"" if revisit else r["payload"] or b"")
                fields = {"WARC-Type": r["record_type"], "WARC-Record-ID": f"<{r['record_id']}>", "WARC-Date": r["date"], "WARC-Target-URI": r["target_uri"],
                          "WARC-IP-Address": r["ip"], "WARC-Payload-Digest": r["payload_digest"] and f"sha1:{r['payload_digest']}",
                          "WARC-Refers-To": f"<{r['refers_to']}>" if revisit else None, "WARC-Profile": REVISIT_PROFILE if revisit else None,
                          "WARC-Truncated": "unspecified" if r["problem"] == "truncated" else None, "Content-Type": r["content_type"], "Content-Length": len(block)}
                lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
                out.append(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r")
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])

    # The text writer passes bytes through and ends each record with the missing line feed.
    text = records.mapInArrow(render, "value binary").select(F.col("value").cast("string").alias("value"))
    text.write.option("lineSep", "\n").option("compression", "gzip").text(path)


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, prefer: Column | None = None, min_bytes: int = 0) -> None:
    """Convert ARC files to WARC files, storing equal payloads once (see :func:`mark_revisits`)."""
    write_warc(mark_revisits(read_arc(spark, arc_path), prefer, min_bytes), warc_path)


def resolve_revisits(records: DataFrame, number: Column) -> DataFrame:
    """(number, payload_bytes, payload_digest, record_type, refers_to) for each response and revisit.

    ``number`` is any column over the records that names them for the caller;
    ``refers_to`` gives that of the response that holds a revisit's payload.
    """
    found = records.where(F.col("record_type").isin("response", "revisit")).select(
        number.alias("number"), "record_id", "record_type", "payload_digest", "refers_to", F.length("payload").cast("long").alias("payload_bytes"))
    folder = work_dir(records.sparkSession, "resolved")
    found.write.parquet(folder)
    found = records.sparkSession.read.parquet(folder)
    revisits = found.where("record_type = 'revisit'").drop("record_id", "payload_bytes")
    counts = revisits.groupBy("refers_to").agg(F.count("*").alias("n"))
    held = found.where("record_type = 'response'").select(F.col("record_id").alias("held_id"), F.col("number").alias("held_by"), "payload_bytes").join(
        counts.withColumnRenamed("refers_to", "held_id"), "held_id")
    total = revisits.count()
    hot = [r["held_id"] for r in held.where(F.col("n") * 100 >= total).select("held_id").collect()]
    resolved = join_salting_hot_keys(revisits, held.drop("n"), "refers_to", "held_id", hot, "left")
    columns = ["number", "payload_bytes", "payload_digest", "record_type"]
    return found.where("record_type = 'response'").select(*columns, F.lit(None).cast(found.schema["number"].dataType).alias("refers_to")).unionByName(
        resolved.select(*columns, F.col("held_by").alias("refers_to")))
