"""Web archives: deterministic, sharded WARC files and their reader.

Pages are cut into ranges of neighbouring ids that hold a bounded amount of
payload.  One task sorts a range and writes its records, each a gzip member
of its own, rolling to a new file whenever the compressed size is reached, so
the same pages always give the same files.  Equal payloads are stored once;
the other pages get revisit records.  Files are written under temporary names
and renamed when complete, and a manifest follows last.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdscope.operators.joins import measured_broadcast
from holdscope.session import ensure_checkpoint_dir, ship_package
from holdscope.sources.publish import publish_files

LEAST_SHARED_BYTES = 1000
FILE_BYTES = 16 << 20
RANGE_BYTES = 32 << 20
_BUCKETS = 4096
_READ_BYTES = 8192
_EMPTY_MEMBER = b"\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\xff\x03\x00\x00\x00\x00\x00\x00\x00\x00\x00"
ARCHIVE_DATE = "1970-01-01T00:00:00Z"


def _starts(sizes: DataFrame, limit: int) -> list[int]:
    """First ids of ranges with about ``limit`` bytes each: one number per range, whatever the page count.

    Ids are counted in equal intervals; an interval that alone exceeds the
    limit is cut finer in the next pass.
    """
    row = sizes.agg(F.min("page_id"), F.max("page_id")).first()
    if row[0] is None:
        return []
    todo, cells = [(row[0], row[1])], []
    while todo:
        wide = []
        for low, high in todo:
            width = max(1, -(-(high - low + 1) // _BUCKETS))
            inside = sizes.where(F.col("page_id").between(low, high))
            cell = F.floor((F.col("page_id").cast("decimal(20,0)") - low) / width).cast("long")
            for r in inside.groupBy(cell.alias("cell")).agg(F.sum("payload_bytes").alias("size")).collect():
                first = low + r["cell"] * width
                if r["size"] > limit and width > 1:
                    wide.append((first, min(high, first + width - 1)))
                else:
                    cells.append((first, r["size"]))
        todo = wide
    starts, size = [], limit + 1
    for first, more in sorted(cells):
        if size + more > limit:
            starts.append(first)
            size = 0
        size += more
    return starts


def _member(content: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    member = packer.compress(content) + packer.flush()
    # Every member ends in a zero byte: its size stays below 16 MB, or an empty member follows.
    return member if member[-1] == 0 else member + _EMPTY_MEMBER


def _record(page_id: int, url: str | None, html: bytes, digest: str, refers_to: int | None) -> bytes:
    sha1 = lambda hexa: "sha1:" + base64.b32encode(bytes.fromhex(hexa)).decode()
    target = "".join((url or f"urn:page:{page_id}").split())
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + html
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {ARCHIVE_DATE}", f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: {sha1(digest)}", f"WARC-Block-Digest: {sha1(hashlib.sha1(block).hexdigest())}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _pack(file_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, number, size = None, 0, 0
        for batch in batches:
            names, members, held = [], [], 0
            for part, page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                member = _member(_record(page_id, url, html, digest, refers_to))
                if part != current:
                    current, number, size = part, 0, 0
                elif size + len(member) > file_bytes:
                    number, size = number + 1, 0
                size += len(member)
                names.append(f"pages-{part:06d}-{number:04d}")
                # The writer's separator is the member's last byte.
                members.append(member[:-1])
                held += len(member)
                if held > 4 << 20:
                    yield pa.RecordBatch.from_pydict({"file": names, "record": members})
                    names, members, held = [], [], 0
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(members, pa.binary())],
                                             ["file", "record"])
    return run


def write_archives(pages: DataFrame, path: str, file_bytes: int = FILE_BYTES, range_bytes: int = RANGE_BYTES) -> None:
    """Write one record per page (page_id, url, html) as ``*.warc.gz`` under ``path``, then ``manifest``.

    Of equal payloads of at least 1000 bytes the page with the largest id is
    stored, the others refer to it.  A null html is an empty payload, a null
    url is replaced by the record's own name.  ``path`` must be new.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"),
                        F.sha1(html).alias("digest"))
    sizes = rows.select("page_id", "digest", F.octet_length("html").cast("long").alias("payload_bytes")).checkpoint()
    shared = sizes.where(F.col("payload_bytes") >= LEAST_SHARED_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    starts = _starts(sizes, range_bytes)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = [bisect_right(starts, i) - 1 for i in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), *batch.columns],
                                             ["part", *batch.schema.names])

    placed = rows.mapInArrow(place, "part long, page_id long, url string, html binary, digest string")
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    marked = placed.join(measured_broadcast(shared)[0], "digest", "left").select(
        "part", "page_id", "url", "html", "digest", refers_to.alias("refers_to"))
    records = marked.repartitionById(max(1, len(starts)), F.col("part").cast("int")).sortWithinPartitions(
        "part", "page_id").mapInArrow(_pack(file_bytes), "file string, record binary")
    staged = f"{path.rstrip('/')}/_staged"
    records.select("file", F.col("record").cast("string").alias("value")).write.partitionBy("file").option(
        "lineSep", "\0").text(staged)
    names = publish_files(spark, staged, path, lambda part: part.split("/")[0].removeprefix("file=") + ".warc.gz")
    spark.createDataFrame([(n,) for n in names], "file string").coalesce(1).write.json(f"{path.rstrip('/')}/manifest")


def _members(content: memoryview) -> Iterator[bytes]:
    at = 0
    while at < len(content):
        unpacker, pieces = zlib.decompressobj(31), []
        # Small steps, as what follows a member is copied each time.
        while not unpacker.eof and at < len(content):
            step = content[at:at + _READ_BYTES]
            pieces.append(unpacker.decompress(step))
            at += len(step) - len(unpacker.unused_data)
        yield b"".join(pieces)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda name: int(name.strip("<>").rsplit(":", 1)[1])
    for batch in batches:
        for content in batch.column(0):
            rows = []
            for record in _members(memoryview(content.as_buffer())):
                head, _, rest = record.partition(b"\r\n\r\n")
                if not head:
                    continue
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
                whole = fields["WARC-Type"] == "response"
                digest = hashlib.sha1(payload).hexdigest() if whole else base64.b32decode(
                    fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                length = len(payload) if whole else int(http.rsplit(b": ", 1)[1])
                rows.append((number(fields["WARC-Record-ID"]), length, digest, fields["WARC-Type"],
                             None if whole else number(fields["WARC-Refers-To"])))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], [
                "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: page_id, payload_bytes, payload_digest (hex SHA-1), record_type, refers_to."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path).select("content")
    return files.mapInArrow(_parse, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                    "refers_to long")
