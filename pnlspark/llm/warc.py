"""WARC archives compressed with Zstandard, written and read by Spark.

An archive begins with a skippable frame that holds a compression dictionary; every
record follows as one frame of its own. The writer is Spark's text writer: a row is a
frame, and the line separator is an empty skippable frame, which readers pass over. So
archives can go to any store that Spark writes to, and a task that is lost writes its
archive anew.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlspark.config import new_run_dir

DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = "P*M\x18\x00\x00\x00\x00"  # a skippable frame of length 0
MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 16 << 20
DICTIONARY_BYTES = 64 << 10
SAMPLE_PAGES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_FIELDS = (
    "record_id string, record_type string, target_uri string, payload_bytes bigint, payload_digest string, "
    "refers_to string, payload binary"
)


class ArchiveError(ValueError):
    """An archive that breaks the format: a wrong header, length or digest."""


def train_dictionary(pages: DataFrame, html_col: str = "html", sample_pages: int = SAMPLE_PAGES) -> bytes:
    """A compression dictionary from at most ``sample_pages`` pages' first 16,000 characters.

    Empty when there are too few pages to learn from. The sample only affects how small
    the archives get.
    """
    sample = pages.filter(F.length(html_col) > 0).select(F.substring(html_col, 1, 16_000).alias("html")).limit(sample_pages)
    texts = [row.html.encode() for row in sample.collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def sha1_base32(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    record_id: str, uri: str | None, payload: bytes, refers_to: str | None = None, date: str = "1970-01-01T00:00:00Z"
) -> bytes:
    """One WARC 1.1 record: a response, or a revisit of the record ``refers_to``.

    Both hold the HTTP header with the payload's length; a revisit leaves out the payload.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", uri) if uri else None,
        "WARC-Payload-Digest": sha1_base32(payload),
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Profile": PROFILE if refers_to else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + header.encode() + b"\r\n" + block + b"\r\n\r\n"


def _header_fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> dict:
    """The fields of one record, after checking its version, lengths and digest."""
    head, found, rest = record.partition(b"\r\n\r\n")
    if not found or not re.match(rb"WARC/1\.[01]\r\n", record):
        raise ArchiveError("not a WARC record")
    fields = _header_fields(head)
    length = int(fields.get("content-length", -1))
    if length < 0 or rest[length:] != b"\r\n\r\n":
        raise ArchiveError(f"wrong length of record {fields.get('warc-record-id')}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    payload_bytes = int(_header_fields(http).get("content-length", len(payload)))
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "")
    if kind == "response" and (payload_bytes != len(payload) or digest and digest != sha1_base32(payload)):
        raise ArchiveError(f"wrong payload of record {fields.get('warc-record-id')}")
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "record_type": kind,
        "target_uri": fields.get("warc-target-uri"),
        "payload_bytes": payload_bytes,
        "payload_digest": base64.b32decode(digest.removeprefix("sha1:")).hex(),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload": None if kind == "revisit" else payload,
    }


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The content of every frame of an archive, by the dictionary in its first frame."""
    at, view, reader = 0, memoryview(archive), zstandard.ZstdDecompressor()
    while at < len(archive):
        if len(archive) - at < 8:
            raise ArchiveError("the archive ends within a frame")
        magic, size = struct.unpack_from("<II", archive, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == DICTIONARY_MAGIC and at == 0:
                dictionary = archive[8 : 8 + size]
                if dictionary[:4] == b"\x28\xb5\x2f\xfd":  # dictionaries may be compressed themselves
                    dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
            at += 8 + size
            continue
        frame = reader.decompressobj()
        out, start = [], at
        while not frame.eof:
            if at >= len(archive):
                raise ArchiveError("the archive ends within a frame")
            out.append(frame.decompress(view[at : at + (64 << 10)]))
            at += 64 << 10
        at = min(at, len(archive)) - len(frame.unused_data)
        if at <= start:
            raise ArchiveError("an empty frame")
        yield b"".join(out)


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one record per page to archives in the folder ``path``.

    The payload is the html in UTF-8; a null counts as empty. Of equal payloads of at
    least ``min_revisit_bytes`` bytes, the page with the largest id is a response and the
    others revisit it; smaller ones, and rows without an id, are responses. Records are
    named ``urn:page:<id>``. Archives hold about 16 MB of html each.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).cast("string").alias("url"),
        html.alias("html"),
        F.when(F.octet_length(html) >= min_revisit_bytes, F.sha2(html, 256)).otherwise("").alias("key"),
    )
    large = rows.filter("key <> '' and id is not null").select("id", "key")
    copied = large.groupBy("key").agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    revisits = large.join(copied, "key").filter("id < first").select("id", "key", "first").distinct()
    total = pages.agg(F.sum(F.octet_length(html))).first()[0] or 0
    marked = (
        rows.repartition(total // ARCHIVE_BYTES + 1, "id", "key")
        .join(revisits, ["id", "key"], "left")
        .select(F.col("id").cast("string").alias("id"), "url", "html", F.col("first").cast("string").alias("refers_to"))
    )
    dictionary = pages.sparkSession.sparkContext.broadcast(train_dictionary(pages, html_col))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = zstandard.ZstdCompressionDict(dictionary.value) if dictionary.value else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=learned, write_checksum=True)
        leading = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary.value)) + dictionary.value] if learned else []
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                for row in batch.slice(at, 200).to_pylist():
                    refers_to = row["refers_to"] and f"urn:page:{row['refers_to']}"
                    record = format_record(f"urn:page:{row['id'] or ''}", row["url"], row["html"].encode(), refers_to)
                    leading.append(packer.compress(record))
                yield pa.RecordBatch.from_pydict({"frame": pa.array(leading, pa.binary())})
                leading = []

    archives = marked.mapInArrow(frames, "frame binary")
    archives.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``: the columns of ``RECORD_FIELDS``.

    A revisit has the length and digest of the full payload but no payload. A record with
    a wrong header, length or digest, or an archive that ends early, raises ArchiveError.
    """
    names = [x.split(" ")[0] for x in RECORD_FIELDS.split(", ")]
    kinds = [pa.int64() if "bigint" in x else pa.binary() if "binary" in x else pa.string() for x in RECORD_FIELDS.split(", ")]
    schema = pa.schema(list(zip(names, kinds)))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows: list[dict] = []
                for frame in read_frames(archive.as_py()):
                    rows.append(parse_record(frame))
                    if len(rows) == 100:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(records, RECORD_FIELDS)


def archive_round_trip(pages: DataFrame, path: str | None = None, **columns: str) -> DataFrame:
    """Write ``pages`` to archives in the shared folder, or ``path``, and read them back."""
    spark = pages.sparkSession
    path = path or new_run_dir(spark, "warc")
    write_archives(pages, path, **columns)
    return read_archives(spark, path)
