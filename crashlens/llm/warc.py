"""Web pages in WARC files: a writer, and a reader that can start anywhere in a file.

Every record is a gzip member of its own. A reading task gets a range of bytes,
looks for the gzip magic number in it, and takes a place for a record only if
the member there decodes to a WARC header. It owns the records that start in its
range and reads the last one to its end, so each record is read exactly once
however a file is cut. After a damaged record it looks for the next one.

Defined results: a NULL payload is empty; a NULL URL leaves its header out; a
page without an id has a record without one; a repeated row gets a record each
time; an empty table gives no records.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.shared import stored, table
from crashlens.session import work_path

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 8 << 20
MOST_TASKS = 100_000  # beyond it, a task reads several ranges
WINDOW_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
LEAST_REVISIT_BYTES = 100
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "record_id string, record_type string, refers_to string, target_uri string, payload binary"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit that names the response."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(page_id), "WARC-Date": date}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is None:
        fields["WARC-Payload-Digest"] = f"sha256:{hashlib.sha256(payload).hexdigest()}"
    else:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": name(refers_to)}
        payload = b""
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(HTTP_HEADER) + len(payload))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    gzip = zlib.compressobj(6, zlib.DEFLATED, 31)
    return gzip.compress(head.encode() + HTTP_HEADER + payload + b"\r\n\r\n") + gzip.flush()


def write_warc(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, payload, refers_to) and return the files: ``path`` and ``size``.

    A file gets a new name for each attempt of a task, and only the files of
    attempts that ended well are returned.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, size, date = f"{uuid.uuid4().hex}.warc.gz", 0, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        with store.open_output_stream(f"{root}/{name}", compression=None) as file:
            for batch in batches:
                for row in zip(*(batch[c] for c in ("page_id", "url", "payload", "refers_to"))):
                    page_id, url, payload, refers_to = (v.as_py() for v in row)
                    size += file.write(warc_record(page_id, url, payload or b"", refers_to, date))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": [size]})

    return stored(pages.select("page_id", "url", "payload", "refers_to").mapInArrow(write, "path string, size long"), "warc_files")


def _header_at(file: io.BufferedReader, at: int) -> bool:
    """Whether a gzip member that starts here decodes to a WARC header."""
    file.seek(at)
    try:
        return zlib.decompressobj(31).decompress(file.read(512), 5) == b"WARC/"
    except zlib.error:
        return False


def _next_record(file: io.BufferedReader, start: int, end: int) -> int | None:
    """Where the first record from ``start`` on begins, if before ``end``."""
    while start < end:
        file.seek(start)
        window = file.read(min(WINDOW_BYTES, end - start) + len(MAGIC) - 1)
        at = window.find(MAGIC)
        while at >= 0:
            if _header_at(file, start + at):
                return start + at
            at = window.find(MAGIC, at + 1)
        start += WINDOW_BYTES
    return None


def _member(file: io.BufferedReader, at: int) -> tuple[bytes, int]:
    """A gzip member's content and where the next one begins."""
    file.seek(at)
    gzip, content = zlib.decompressobj(31), []
    while not gzip.eof:
        data = file.read(1 << 14)
        if not data:
            raise zlib.error("the file ends inside a record")
        content.append(gzip.decompress(data))
        at += len(data)
    return b"".join(content), at - len(gzip.unused_data)


def header_fields(head: bytes) -> dict[str, str]:
    """Header values by lower-case name. A line that begins with white space goes on with the value before it."""
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def records_between(file: io.BufferedReader, start: int, end: int) -> Iterator[dict]:
    """The records that start in this range of bytes."""
    at = _next_record(file, start, end)
    while at is not None and at < end:
        try:
            content, after = _member(file, at)
        except zlib.error:
            at = _next_record(file, at + 1, end)
            continue
        head, _, block = content.partition(b"\r\n\r\n")
        fields = header_fields(head)
        block = block[:int(fields.get("content-length", len(block)))]
        is_http = fields.get("content-type", "").startswith("application/http")
        yield {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
               "refers_to": fields.get("warc-refers-to"), "target_uri": fields.get("warc-target-uri"),
               "payload": block.partition(b"\r\n\r\n")[2] if is_http else block}
        at = after if after >= end or _header_at(file, after) else _next_record(file, after, end)


def read_warc(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of ``files`` (path, size), read in ranges of ``split_bytes``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([(n, pa.binary() if n == "payload" else pa.string()) for n in
                          ("record_id", "record_type", "refers_to", "target_uri", "payload")])
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, path = fs.FileSystem.from_uri(row["path"])
            rows, size = [], 0
            with io.BufferedReader(store.open_input_file(path), WINDOW_BYTES) as file:
                for record in records_between(file, row["start"], min(row["start"] + split_bytes, row["size"])):
                    rows.append(record)
                    size += len(record["payload"])
                    if size > BATCH_BYTES or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=kind)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=kind)

    splits = files.where("size > 0").select("path", "size", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    return splits.repartition(max(1, min(splits.count(), MOST_TASKS))).mapInArrow(read, RECORDS)


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, payload) plus ``refers_to``: of equal payloads all but the smallest id are revisits."""
    hashed = pages.withColumn("digest", F.when(F.octet_length("payload") >= LEAST_REVISIT_BYTES, F.sha2("payload", 256)))
    first = (hashed.where("digest IS NOT NULL").groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies"))
    revisit = ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return hashed.join(first, "digest", "left").withColumn("refers_to", F.when(revisit, F.col("first_id"))).drop("digest", "first_id")


def run_warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC files and describe what reading them back gives.

    A revisit has no payload of its own; its size and digest are those of the response it names.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")
    pages = mark_revisits(table(spark, folder, "pages").select("page_id", "url", payload))
    records = read_warc(write_warc(pages, work_path(spark, "warc")))
    page = lambda c: F.regexp_extract(c, "page:(-?[0-9]+)", 1).try_cast("long")
    read = stored(records.select(page("record_id").alias("page_id"), "record_type", page("refers_to").alias("refers_to"),
                                 F.octet_length("payload").cast("long").alias("payload_bytes"),
                                 F.sha2("payload", 256).alias("payload_digest")), "warc_records")
    responses = read.where("record_type = 'response'")
    named = (responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
             .join(read.where("refers_to IS NOT NULL").select("refers_to").distinct(), "refers_to", "left_semi").distinct())
    revisits = read.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(named, "refers_to")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.select(columns).unionAll(revisits.select(columns))
