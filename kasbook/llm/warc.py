"""Write web pages to WARC archives and read archives back, damaged ones too.

The reader checks every record: its header, length, end mark and digests, or the checksum of
its gzip member.  Where a check fails, it looks for the next gzip member or version line at
which a whole valid record begins, goes on there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasbook.functions.frames import saved
from kasbook.session import run_folder
from kasbook.sources.tables import table_path

LINE, END = "\r\n", "\r\n\r\n"
LEAST_SHARED_BYTES = 1000
RECORD_ID = "urn:page:"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 20
HEADER_BYTES = 1 << 16
RECORDS = (
    "path string, start bigint, size bigint, valid boolean, problem string, record_id string, record_type string, "
    "target_uri string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"
)
_START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")


def write_archive(pages: DataFrame, folder: str, least_shared: int = LEAST_SHARED_BYTES) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) into archive files.

    Of the pages with equal payloads of at least ``least_shared`` bytes, that with the
    greatest id holds the payload and the others refer to it.  A null html is an empty
    payload.  Blanks and control characters of a url are percent-encoded.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"),
                         F.octet_length(html).alias("bytes"))
    large = pages.where(F.col("bytes") >= least_shared)
    shared = saved(large.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1"),
                   "shared_payloads").select("digest", "holder")
    rows = pages.join(shared, "digest", "left")
    revisit = F.coalesce(F.col("holder") != F.col("page_id"), F.lit(False))
    url = F.coalesce(F.col("url"), F.lit(""))
    for letter in range(33):
        url = F.replace(url, F.lit(chr(letter)), F.lit(f"%{letter:02X}"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    F.col("bytes"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    named = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(LINE))
    page = lambda c: F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    record = F.concat(
        F.lit(f"WARC/1.1{LINE}"), named("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        named("WARC-Record-ID", page("page_id")),
        named("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        named("WARC-Target-URI", url), named("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(named("WARC-Profile", F.lit(IDENTICAL_PAYLOAD)), named("WARC-Refers-To", page("holder")))
               ).otherwise(""),
        named("Content-Type", F.lit("application/http; msgtype=response")),
        F.lit("Content-Length: "), F.octet_length(block), F.lit(END), block)
    # Each record ends with two line ends, which the text writer puts after every row.
    rows.select(record.alias("value")).write.option("lineSep", END).text(folder)


class _Bytes:
    """Parts of a file, read in large pieces."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size, self.at, self.piece = file, file.size(), 0, b""

    def get(self, at: int, size: int) -> bytes:
        if not (self.at <= at and at + size <= self.at + len(self.piece)):
            self.at, self.piece = at, self.file.read_at(min(max(size, READ_BYTES), self.size - at), at)
        return self.piece[at - self.at:at - self.at + size]


def _same_digest(label: str, data: bytes) -> bool:
    """Whether a labelled digest (hexadecimal or base 32) is that of ``data``; others pass."""
    name, _, value = label.partition(":")
    if name.lower() not in ("sha1", "sha256", "md5"):
        return True
    digest = hashlib.new(name.lower(), data)
    return value.lower() in (digest.hexdigest(), base64.b32encode(digest.digest()).decode().lower())


def _record(data: _Bytes, at: int, doubtful: bool = False) -> tuple[dict, int]:
    """The plain record at ``at`` and where it ends; ValueError says which check failed.

    Among ``doubtful`` bytes only a record with a digest of its own content is valid.
    """
    head = data.get(at, HEADER_BYTES)
    end = head.find(END.encode())
    if end < 0:
        head = data.get(at, 256 * HEADER_BYTES)
        end = head.find(END.encode())
    if end < 0 or not re.match(rb"WARC/1\.[01]\r\n", head):
        raise ValueError("no record header")
    if re.search(rb"[\x00-\x08\x0e-\x1f]", head[:end]):  # a cut header that runs on into packed bytes
        raise ValueError("malformed header")
    fields = {}
    for line in head[:end].decode("utf-8", "replace").split(LINE)[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError("malformed header")
        fields[name.strip().lower()] = value.strip()
    if not re.fullmatch(r"\d{1,18}", fields.get("content-length", "")):
        raise ValueError("no record length")
    start = at + end + len(END)
    stop = start + int(fields["content-length"])
    if stop + len(END) > data.size:
        raise ValueError("truncated record")
    if data.get(stop, len(END)) != END.encode():
        raise ValueError("no end mark after the record")
    block = data.get(start, stop - start)
    if not _same_digest(fields.get("warc-block-digest", ""), block):
        raise ValueError("wrong block digest")
    payload, size = block, None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(END.encode())
        length = re.search(rb"(?im)^content-length: *(\d+)", http)
        size = int(length[1]) if length else None
    label = fields.get("warc-payload-digest", "")
    kind = fields.get("warc-type")
    digests = fields.get("warc-block-digest", "") + " " + (label if kind != "revisit" else "")
    if doubtful and not re.search(r"(?i)(^| )(sha1|sha256|md5):", digests):
        raise ValueError("no digest among damaged bytes")
    if kind == "revisit":
        payload, digest = None, label.partition(":")[2]
    elif not _same_digest(label, payload):
        raise ValueError("wrong payload digest")
    else:
        digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
    return {"record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": kind, "payload": payload,
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": digest, "payload_bytes": size}, stop + len(END)


def _unzip(data: _Bytes, at: int) -> tuple[bytes, int, str | None, bool]:
    """Content of the gzip member at ``at`` up to its end or fault, where a whole one ends, the fault, and whether bytes are wrong."""
    unzip, parts, to = zlib.decompressobj(31), [], at
    while not unzip.eof and to < data.size:
        piece, before = data.get(to, min(READ_BYTES, data.size - to)), unzip.copy()
        try:
            parts.append(unzip.decompress(piece))
        except zlib.error as error:
            try:
                for k in range(len(piece)):  # byte by byte, so that all before the fault is kept
                    parts.append(before.decompress(piece[k:k + 1]))
            except zlib.error:
                pass
            return b"".join(parts), to, f"broken gzip member: {error}", True
        to += len(piece)
    return b"".join(parts), to - len(unzip.unused_data), None if unzip.eof else "truncated gzip member", False


def _packed_end(data: _Bytes, at: int, size: int) -> int:
    """Where the first ``size`` unpacked bytes of the gzip member at ``at`` end in the file."""
    unzip = zlib.decompressobj(31)
    while size > 0:
        piece = data.get(at, min(READ_BYTES, data.size - at))
        size -= len(unzip.decompress(piece, size))
        at += len(piece) - len(unzip.unconsumed_tail)
    return at


def _member(data: _Bytes, at: int) -> tuple[list[dict], int]:
    """Valid records and gaps of the gzip member at ``at``, and where to read on.

    ValueError if no record is valid.  The place of a gap in the unpacked bytes is part of its problem.
    """
    content, end, fault, doubtful = _unzip(data, at)
    inner, rows, begin = _Bytes(pa.BufferReader(content)), [], 0
    gap, problem, kept = None, None, 0
    while begin < inner.size:
        try:
            record, stop = _record(inner, begin, doubtful)
        except ValueError as error:
            if gap is None:
                gap, problem = begin, str(error)
            begin = _next_start(inner, begin + 1)
            if begin < inner.size:
                continue
            record, stop = None, begin
        if gap is not None:
            rows.append({"valid": False, "problem": f"{problem} (unpacked bytes {gap} to {begin})"})
            gap = None
        if record:
            rows.append(record | {"valid": True})
            kept = stop
        begin = stop
    if (fault or rows) and not any(row["valid"] for row in rows):
        raise ValueError(fault or problem)
    if fault:  # it may have hidden the member's end, so the search starts after the last valid record
        rows.append({"valid": False, "problem": fault})
        end = _next_start(data, _packed_end(data, at, kept - 1))  # its last byte may meet the fault
    return rows, end


def read_records(file: pa.NativeFile) -> Iterator[dict]:
    """Valid records of an archive file in order, and the gaps between them."""
    data = _Bytes(file)
    at, gap, problem = 0, None, None
    while at < data.size:
        try:
            if data.get(at, 2) == b"\x1f\x8b":
                records, end = _member(data, at)
            else:
                record, end = _record(data, at)
                records = [record | {"valid": True}]
        except ValueError as error:
            if gap is None:
                gap, problem = at, str(error)
            at = _next_start(data, at + 1)
            continue
        if gap is not None:
            yield {"start": gap, "size": at - gap, "valid": False, "problem": problem}
            gap = None
        for record in records:
            yield record | {"start": at, "size": end - at}
        at = end
    if gap is not None:
        yield {"start": gap, "size": data.size - gap, "valid": False, "problem": problem}


def _next_start(data: _Bytes, at: int) -> int:
    """The next place from ``at`` on that looks like the start of a record or member."""
    while at < data.size:
        piece = data.get(at, min(READ_BYTES, data.size - at))
        if found := _START.search(piece):
            return at + found.start()
        at += max(len(piece) - 16, 1) if at + len(piece) < data.size else len(piece)
    return at


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archive files in ``folder`` (columns ``RECORDS``).

    Each task reads whole files, piece by piece, and holds one record at a time.  Empty
    files have no rows.  ``payloads`` False leaves the payloads out after their checks.
    """
    schema = pa.schema([(n, {"string": pa.string(), "bigint": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}[t])
                        for n, t in (column.split() for column in RECORDS.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
                rows, held = [], 0
                with store.open_input_file(name) as file:
                    for row in read_records(file):
                        row["path"] = path
                        if not payloads:
                            row.pop("payload", None)
                        rows.append(row)
                        held += len(row.get("payload") or b"") + 500
                        if held > 8 * READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path")
    return files.repartition(max(files.count(), 1), "path").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Archive all pages and list them as the archive holds them."""
    archive = archive or run_folder(spark, "page_archive")
    write_archive(spark.read.parquet(table_path(folder, "pages")), archive)
    number = lambda c: F.substring_index(c, ":", -1).try_cast("bigint")
    return read_archive(spark, archive, payloads=False).where("valid").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))
