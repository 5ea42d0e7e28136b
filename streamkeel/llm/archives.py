"""Web pages written to WARC archives and read back.

The same pages always give the same files: records are sorted by page, and a new file begins as soon
as the compressed records of the last one would exceed its size.  Every record is a gzip member of its
own, so readers can start at any record.  Files appear under their names only once all are written,
and count only once the manifest names them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkeel.llm.storage import join_small, saved

#: Compressed bytes in one file, at most, unless a single record is larger.
FILE_BYTES = 32 << 20
#: Pages are cut into ranges of about this many bytes, each written by one task, and into this many at least.
RANGE_BYTES, LEAST_RANGES = 512 << 20, 16
#: Page ids drawn for each range to find where it ends.
DRAWN = 64
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A gzip member without content; like any of less than 16 MB it ends with a zero byte.
NOTHING = gzip.compress(b"", mtime=0)


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, date: str, payload_digest: str, size: int, payload: bytes = b"",
           refers_to: int | None = None) -> bytes:
    """One compressed record: a response with its payload, or a revisit that names the page that has it."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block)}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def revisits(pages: DataFrame, smallest: int) -> DataFrame:
    """Pages whose payload another page with a larger id has too: page_id and ``refers_to``, the largest such id."""
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.filter(F.octet_length(payload) >= smallest).select("page_id", F.sha1(payload).alias("digest"))
    shared = saved(hashed.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).filter(
        "least < refers_to").drop("least"), "shared-payloads")
    return join_small(hashed, shared, "digest", "inner").filter("page_id < refers_to").select("page_id", "refers_to").distinct()


def range_ends(pages: DataFrame) -> np.ndarray:
    """Page ids at which ranges of about equal size end, the same for the same pages."""
    size = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    ranges = max(LEAST_RANGES, -(-size // RANGE_BYTES))
    drawn = pages.filter("page_id IS NOT NULL").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(ranges * DRAWN)
    ids = np.sort(np.array([row["page_id"] for row in drawn.collect()], np.int64))
    return ids[np.arange(1, ranges) * len(ids) // ranges] if len(ids) else ids


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", smallest_revisit: int = 0,
                   file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record for every page under the new ``folder``; returns the manifest.

    ``pages`` has page_id, url and html; other columns are ignored.  A null html is an empty payload, a
    null url becomes ``about:blank``.  Of pages with equal payloads of at least ``smallest_revisit``
    bytes, only the one with the largest id holds the payload and the others refer to it; pages that
    share that id hold it each.  Pages without an id are written with an empty one and hold their
    payload.  ``date`` is the capture date that records carry.

    The manifest has a row per file: name, records and bytes.  It is written last, so archives without
    one are incomplete: start again in another folder.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    ends = range_ends(pages)
    count = len(ends) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page_id, url, html in zip(*batch.columns, strict=True):
                payload = (html.as_py() or "").encode()
                page_id, url, own = page_id.as_py(), url.as_py(), digest(payload)
                place = 0 if page_id is None else int(np.searchsorted(ends, page_id, side="right"))
                rows.append((place, page_id, None, url, own, len(payload), record(page_id, url, date, own, len(payload), payload)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                    zip(*rows, strict=True), (pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()),
                    strict=True)], names)

    names = ["place", "page_id", "refers_to", "url", "digest", "size", "record"]
    packed = pages.mapInArrow(pack, "place int, page_id long, refers_to long, url string, digest string, size long, record binary")

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.searchsorted(ends, batch.column("page_id").to_numpy(), side="right").astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(found), *batch.columns], names[:3])

    # References come right before the record of their page, so records are shuffled only once.
    references = revisits(pages, smallest_revisit).mapInArrow(locate, "place int, page_id long, refers_to long")

    def roll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, number, parts, size, refers = None, 0, [], 0, (None, None)

        def closed() -> pa.RecordBatch:
            content = b"".join([*parts, b"" if parts[-1].endswith(b"\0") else NOTHING])
            # The text writer ends each value with the last byte.
            return pa.RecordBatch.from_arrays([pa.array([f"pages-{now:06d}-{number:04d}"]), pa.array([len(parts)]),
                                               pa.array([content[:-1]], pa.binary())], ["name", "records", "content"])

        for batch in batches:
            for row in batch.to_pylist():
                if row["record"] is None:
                    refers = row["page_id"], row["refers_to"]
                    continue
                data = row["record"]
                if row["page_id"] is not None and row["page_id"] == refers[0]:
                    data = record(row["page_id"], row["url"], date, row["digest"], row["size"], refers_to=refers[1])
                if parts and (row["place"] != now or size + len(data) > file_bytes):
                    yield closed()
                    number, parts, size = number + 1 if row["place"] == now else 0, [], 0
                now = row["place"]
                parts.append(data)
                size += len(data)
        if parts:
            yield closed()

    ordered = packed.unionByName(references, allowMissingColumns=True).repartition(count, "place").sortWithinPartitions(
        "place", "page_id", F.col("record").isNotNull(), "digest", "url")
    files = ordered.mapInArrow(roll, "name string, records long, content binary")
    return publish(spark, files, folder)


def publish(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """Write each row's content to a file under a temporary name, then give all their names and list them."""
    staging = f"{folder}/_staging-{uuid.uuid4().hex}"
    # A string column takes any bytes, and the text writer writes them as they are.
    files.select(F.col("content").cast("string"), "name", "records").write.partitionBy("name", "records").option(
        "lineSep", "\0").text(staging)
    path = spark._jvm.org.apache.hadoop.fs.Path
    storage = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    listed = []
    for status in storage.globStatus(path(f"{staging}/name=*/records=*/part-*")) or []:
        source = status.getPath()
        records = int(source.getParent().getName().removeprefix("records="))
        name = source.getParent().getParent().getName().removeprefix("name=") + ".warc.gz"
        if not storage.rename(source, path(f"{folder}/{name}")):
            raise FileExistsError(f"{folder}/{name}")
        listed.append((name, records, status.getLen()))
    storage.delete(path(staging), True)
    manifest = spark.createDataFrame(listed, "name string, records long, bytes long")
    manifest.coalesce(1).write.json(f"{folder}/manifest")
    return manifest


def records_of(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record in an archive."""
    with gzip.open(io.BytesIO(content)) as archive:
        while archive.readline():
            fields = {}
            while (line := archive.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                fields[name] = value
            yield fields, archive.read(int(fields["Content-Length"]))
            archive.read(4)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives that the manifest of ``folder`` names.

    Returns page_id, url, payload (null for revisits), payload_bytes, payload_digest, record_type and
    refers_to.  A payload or block that does not match its digest is an error.
    """
    schema = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
              "record_type string, refers_to long")
    names = [row["name"] for row in spark.read.schema("name string").json(f"{folder}/manifest").collect()]
    if not names:
        return spark.createDataFrame([], schema)

    def number(field: str | None) -> int | None:
        return int(field[10:-1]) if field and field[10:-1] else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64())

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*rows, strict=True), types, strict=True)], [field.split()[0] for field in schema.split(", ")])

        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for fields, block in records_of(content.as_py()):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    response = fields["WARC-Type"] == "response"
                    own = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if fields["WARC-Block-Digest"] != f"sha1:{digest(block)}" or response and own != digest(payload):
                        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
                    rows.append((number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], payload if response else None,
                                 int(head.rpartition(b": ")[2]), own, fields["WARC-Type"], number(fields.get("WARC-Refers-To"))))
                    size += len(block)
                    if size > FILE_BYTES:
                        yield table(rows)
                        rows, size = [], 0
                if rows:
                    yield table(rows)

    content = spark.read.format("binaryFile").load([f"{folder}/{name}" for name in names]).select("content")
    return content.mapInArrow(parse, schema)
