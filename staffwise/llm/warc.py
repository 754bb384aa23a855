"""Web archives in WARC format with a two-level capture index.

Records are gzip members one behind another, so each can be read by itself. The index
lists them by address with the host's labels reversed (``com,example)/path``), in
compressed blocks of lines; a directory with one row for each block tells which one
can hold an address. A look-up searches the directory, reads one block and searches
it, and reads one record.

Archives and blocks are written through Spark's text writer, whose "lines" are the
members: so they land wherever Spark can write, and a failed task leaves nothing.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.storage import ship_package

#: Payloads from this size on are stored once.
LEAST_REVISIT_BYTES = 0
#: Records are written in bundles of about so many bytes, or one record if that is larger, so many to a file.
BUNDLE_BYTES, BUNDLES_PER_FILE = 1 << 22, 8
#: Lines in one index block.
LINES_PER_BLOCK = 1000

#: What the writer puts behind each member. Members end with the high byte of their content's
#: length, which is zero below 16 MB: that byte is left to the writer. Behind a larger member the
#: zero is padding, which gzip readers skip.
PADDING = b"\0"

INDEX_SCHEMA = ("key string, page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
                "refers_to long, file string, offset long, length long")
INDEX_COLUMNS = [field.split()[0] for field in INDEX_SCHEMA.split(", ")]


def sort_key(url: str) -> str:
    """The address with its host's labels reversed, as the index sorts it."""
    rest = url.partition("://")[2] or url
    cut = min((at for at in map(rest.find, "/?#") if at >= 0), default=len(rest))
    return ",".join(reversed(rest[:cut].lower().split("."))) + ")" + rest[cut:]


def member(content: bytes) -> bytes:
    """``content`` as a gzip member without its last byte, if that is the padding."""
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return (squeeze.compress(content) + squeeze.flush()).removesuffix(PADDING)


def members(data: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each gzip member in ``data``."""
    at = 0
    while at < len(data):
        if data[at:at + 1] == PADDING:
            at += 1
            continue
        start, parts, reader = at, [], zlib.decompressobj(31)
        while not reader.eof:
            piece = data[at:at + 65536]
            if not piece:
                raise ValueError("the archive ends inside a record")
            parts.append(reader.decompress(piece))
            at += len(piece) - len(reader.unused_data)
        yield start, at - start, b"".join(parts)


def record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record that names the page holding the same payload."""
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
              ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Target-URI", "".join(url.splitlines())),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("X-Payload-Length", len(payload))]
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
        payload = b""
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(http) + len(payload))]
    return b"WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields).encode() + b"\r\n" + http + payload + b"\r\n\r\n"


def read_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of a record."""
    head, _, body = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = body[:int(fields["Content-Length"])]
    return fields, body.partition(b"\r\n\r\n")[2]


def one_row(content: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], names=["member"])


def write_members(rows: DataFrame, folder: str, most: int = 0) -> None:
    """Write the binary column ``member`` of ``rows`` to files in the new ``folder``."""
    (rows.select(F.col("member").cast("string").alias("value")).write.option("lineSep", PADDING.decode())
     .option("maxRecordsPerFile", most).text(folder))


def payload_digest(html: Column) -> Column:
    return F.unhex(F.sha1(F.coalesce(html, F.lit("")).cast("binary")))


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html; null html is empty) to the new ``folder``.

    Of pages with equal payloads of ``least_revisit_bytes`` or more, the one with the
    smallest id is stored in full and the others refer to it. Pages without an id are
    stored in full. A null address is written as an empty one.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
                        F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", payload_digest(F.col("html")))
    shared = (rows.filter(F.octet_length("html") >= least_revisit_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).filter("pages > 1"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bundle, size = [], 0
            for row in zip(*batch.columns):
                page, url, html, digest, first = (value.as_py() for value in row)
                packed = member(record(page, url, html.encode(), base64.b32encode(digest).decode(),
                                       None if page is None or page == first else first))
                if bundle and size + len(packed) > BUNDLE_BYTES:
                    yield one_row(PADDING.join(bundle))
                    bundle, size = [], 0
                bundle.append(packed)
                size += len(packed)
            if bundle:
                yield one_row(PADDING.join(bundle))

    write_members(rows.join(shared, "digest", "left").select("page_id", "url", "html", "digest", "first")
                  .mapInArrow(write, "member binary"), folder, BUNDLES_PER_FILE)


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return None if number in ("", "None") else int(number)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """An index row for each record, from reading every archive; lengths and digests of stored payloads are taken anew."""
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(*(column.to_pylist() for column in batch.columns)):
                out = []
                for offset, length, content in members(data):
                    fields, payload = read_record(content)
                    size, digest = int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if fields["WARC-Type"] == "response":
                        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    url = fields["WARC-Target-URI"]
                    out.append((sort_key(url), _page(fields["WARC-Record-ID"]), url, fields["WARC-Type"], size, digest,
                                _page(fields.get("WARC-Refers-To")), file, offset, length))
                yield index_batch(out)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(read, INDEX_SCHEMA)


def index_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64() if field.endswith(" long") else pa.string() for field in INDEX_SCHEMA.split(", ")]
    columns = list(zip(*rows)) or [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names=INDEX_COLUMNS)


def write_index(records: DataFrame, folder: str) -> None:
    """Sort the index rows and write them to the new ``folder``: ``blocks`` and their ``directory``."""
    spark = records.sparkSession

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: list[str] = []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                lines.append("\t".join("" if value is None else str(value).replace("\t", "%09") for value in row))
                if len(lines) == LINES_PER_BLOCK:
                    yield pa.RecordBatch.from_arrays([pa.array([member("\n".join(lines).encode())], pa.binary())], names=["member"])
                    lines = []
        if lines:
            yield pa.RecordBatch.from_arrays([pa.array([member("\n".join(lines).encode())], pa.binary())], names=["member"])

    def list_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(*(column.to_pylist() for column in batch.columns)):
                found = [(rows[0][0], rows[-1][0], file, offset, length)
                         for offset, length, content in members(data) for rows in [block_rows(content)]]
                columns = list(zip(*found)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, [pa.string()] * 3 + [pa.int64()] * 2)],
                                                 names=["first_key", "last_key", "file", "offset", "length"])

    # The id breaks ties, so that one address with very many captures spreads over tasks.
    order = ["key", "page_id"]
    write_members(records.repartitionByRange(*order).sortWithinPartitions(*order).select(*INDEX_COLUMNS)
                  .mapInArrow(block, "member binary"), f"{folder}/blocks")
    (spark.read.format("binaryFile").load(f"{folder}/blocks").select("path", "content")
     .mapInArrow(list_blocks, "first_key string, last_key string, file string, offset long, length long")
     .write.parquet(f"{folder}/directory"))


def block_rows(content: bytes) -> list[tuple]:
    """The index rows of a block."""
    numbers = [field.endswith(" long") for field in INDEX_SCHEMA.split(", ")]
    return [tuple((int(x) if x else None) if number else x for x, number in zip(line.split("\t"), numbers))
            for line in content.decode().split("\n")]


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the index."""
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0).to_pylist():
                for _, _, content in members(data):
                    yield index_batch(block_rows(content))

    return spark.read.format("binaryFile").load(f"{folder}/blocks").select("content").mapInArrow(read, INDEX_SCHEMA)


def read_range(spark: SparkSession, file: str, offset: int, length: int) -> bytes:
    """A part of a file, from any storage that Spark reaches."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        stream.seek(offset)
        return bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, length))
    finally:
        stream.close()


def find_captures(spark: SparkSession, folder: str, url: str) -> list[tuple[dict[str, str], bytes]]:
    """Header fields and payload of each record of ``url``, by reading index blocks and records of that address only."""
    key = sort_key(url)
    blocks = spark.read.parquet(f"{folder}/directory").filter((F.col("first_key") <= key) & (F.col("last_key") >= key)).collect()
    found = []
    for block in blocks:
        rows = block_rows(next(members(read_range(spark, block.file, block.offset, block.length)))[2])
        at = bisect_left(rows, key, key=lambda row: row[0])
        while at < len(rows) and rows[at][0] == key:
            place = dict(zip(INDEX_COLUMNS, rows[at]))
            found.append(read_record(next(members(read_range(spark, place["file"], place["offset"], place["length"])))[2]))
            at += 1
    return found
