"""WARC archives of web pages, compressed record by record with a shared dictionary.

An archive begins with a skippable Zstandard frame that holds the dictionary, built from a sample
of the records; each record follows as a frame of its own, so any record can be read alone. This
is the layout of ``.warc.zst`` files. Spark's own text writer puts the frames into the files: its
line separator is a skippable frame, which readers of Zstandard ignore, with a random text that no
page can know. Archives therefore reach any store that Spark can write to, and a lost task leaves
no half-written file.
"""

from __future__ import annotations

import hashlib
import re
import secrets
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keycell.llm.shared import saved
from keycell.tables.storage import read_text, write_text

DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"  # skippable frame that holds a dictionary
SEPARATOR = "\x50\x2a\x4d\x18\x20\x00\x00\x00"  # head of a skippable frame with 32 characters
SEPARATOR_FILE = "_separator"  # holds those of a folder of archives; readers of data skip it
DICTIONARY_BYTES = 64 << 10
SAMPLED_RECORDS = 2_000  # records that the dictionary is built from, at most
SAMPLED_BYTES = 16 << 10  # of each of them
LEAST_REVISIT_BYTES = 1000
LEVEL = 3
DATE = "1970-01-01T00:00:00Z"


def with_revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``payload_bytes``, ``payload_digest``, ``refers_to``.

    Of rows with equal payloads of at least ``least_bytes`` the one with the largest page_id keeps
    its payload; for the others ``refers_to`` is that page_id and the payload is NULL. Repeated
    rows with the largest page_id all keep it. A NULL html is an empty payload.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.octet_length("payload").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")
    )
    firsts = (
        rows.filter(F.col("payload_bytes") >= least_bytes)
        .groupBy("payload_digest").agg(F.max("page_id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1").drop("copies")
    )
    revisits = (F.col("payload_bytes") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    refers_to = F.when(revisits, F.col("first_id"))
    return rows.join(firsts, "payload_digest", "left").select(
        "page_id", "url", F.when(refers_to.isNull(), F.col("payload")).alias("payload"),
        "payload_bytes", "payload_digest", refers_to.alias("refers_to"),
    )


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None) -> bytes:
    """One WARC record: an HTTP response, or a revisit that has only the headers of one."""
    revisit = refers_to is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    block += b"" if revisit else payload or b""
    target = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_name(page_id)}",
        f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: {_name(refers_to)}")
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[int | None, str, int, str, str, int | None]:
    """Page id, URL, payload size, payload SHA-1, record type and referred page of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: None if (x := fields[name][10:-1]) == "none" else int(x)
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest, refers_to = fields["WARC-Payload-Digest"].removeprefix("sha1:"), number("WARC-Refers-To")
    else:
        size, digest, refers_to = len(payload), hashlib.sha1(payload).hexdigest(), None
    return number("WARC-Record-ID"), fields["WARC-Target-URI"], size, digest, fields["WARC-Type"], refers_to


def build_dictionary(rows: DataFrame) -> bytes:
    """Zstandard dictionary of a bounded sample of records; empty if they are too few for one."""
    whole = rows.filter("payload IS NOT NULL")
    # A share of the hash range, so that tasks send no more than what the sample needs.
    share = int(1_000_000_000 * min(1.0, SAMPLED_RECORDS / max(whole.count(), 1)))
    chance = F.pmod(F.xxhash64("payload_digest", "page_id"), F.lit(1_000_000_000))
    sample = (
        whole.filter(chance < share).limit(SAMPLED_RECORDS)
        .withColumn("payload", F.expr(f"substring(payload, 1, {SAMPLED_BYTES})")).toPandas()
    )
    records = [
        record(None, r.url, r.payload, int(r.payload_bytes), r.payload_digest, None) for r in sample.itertuples()
    ]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) to archives in a new folder.

    Each partition of at least one row becomes one archive; no rows give no archive. Other columns
    are not archived.
    """
    rows, _ = saved(with_revisits(pages), "archive-rows")
    dictionary = build_dictionary(rows)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        pack = zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_checksum=True)
        first = [DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary]
        for batch in batches:
            if batch.num_rows:
                columns = [batch.column(i) for i in range(6)]
                for start in range(0, batch.num_rows, 200):
                    part = [c.slice(start, 200).to_pylist() for c in columns]
                    out = first + [pack.compress(record(*row)) for row in zip(*part, strict=True)]
                    first = []
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["frame"])

    framed = rows.mapInArrow(frames, "frame binary")
    name = secrets.token_hex(16)
    framed.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", SEPARATOR + name).text(folder)
    write_text(pages.sparkSession, f"{folder}/{SEPARATOR_FILE}", name)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of a folder of archives that one call of ``write_archives`` made.

    Returns ``page_id``, ``url``, ``payload_bytes``, ``payload_digest`` (SHA-1, computed anew from
    the payload of responses), ``record_type`` and ``refers_to``. Large archives are split between
    tasks at the frames.
    """
    name = read_text(spark, f"{folder}/{SEPARATOR_FILE}")
    if name is None:
        raise ValueError(f"{folder} holds no complete archives")
    frames = (
        spark.read.schema("value string").option("lineSep", SEPARATOR + name).text(folder)
        .select(F.col("value").cast("binary").alias("frame"))
    )
    is_dictionary = F.expr("substring(frame, 1, 4)") == F.lit(DICTIONARY_MAGIC)
    first = frames.filter(is_dictionary).head()  # each archive begins with the same one
    dictionary = bytes(first["frame"][8:]) if first else b""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        unpack = zstandard.ZstdDecompressor(dict_data=known)
        for batch in batches:
            rows = [parse(unpack.decompress(frame.as_py())) for frame in batch.column(0)]
            columns = list(zip(*rows, strict=True)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, KINDS, strict=True)], names=NAMES
            )

    schema = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    return frames.filter(~is_dictionary).mapInArrow(records, schema)


NAMES = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
KINDS = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
