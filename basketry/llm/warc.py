"""Web archive (WARC) files with one Zstandard frame per record and a shared dictionary.

Records of one crawl resemble each other, but compressed one by one they can't refer to each other. Every
archive file therefore begins with a dictionary built from its own records, in a skippable frame that
readers without need of it pass over, and each record is compressed with it on its own, so any record can be
read without its neighbours. Spark's text writer commits the files: a record is one line, and the line
separator is an empty skippable frame, which is valid between any two frames. A file is closed after so many
lines; an archive that reaches its size limit earlier is filled up with empty lines.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from itertools import chain, islice, repeat

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .near_duplicates import stored

DICTIONARY_MAGIC = bytes.fromhex("5d2a4d18")
#: A skippable frame of length zero.
SEPARATOR = bytes.fromhex("502a4d18") + bytes(4)
DICTIONARY_BYTES = 1 << 16
SAMPLE_BYTES = 1 << 21
LEVEL = 3
#: An archive file holds at most this many frames and ends with the frame that reaches this many bytes.
FILE_FRAMES = 10_000
FILE_BYTES = 1 << 26
RECORD_FIELDS = "record_id long, uri string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(record_id: int, uri: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One uncompressed record: a ``response`` with its payload, or a ``revisit`` that names the record with the
    same payload. The HTTP header of both tells the payload's full length."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri or "about:blank")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {address}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
        payload = b""
    body = http + payload
    return "\r\n".join([*head, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of ``RECORD_FIELDS`` from one uncompressed record; a revisit has no payload. A payload that doesn't
    fit its digest is an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and payload_digest(payload) != digest:
        raise ValueError(f"damaged archive: the payload of {fields['WARC-Record-ID']} doesn't fit its digest")
    number = lambda name: int(fields[name].removeprefix("<urn:page:").removesuffix(">")) if name in fields else None
    return {
        "record_id": number("WARC-Record-ID"),
        "uri": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": digest,
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def build_dictionary(records: list[bytes]) -> bytes:
    """A dictionary for records like these; the records' own ends where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=512, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-DICTIONARY_BYTES:]


def archive_frames(records: Iterator[bytes], file_frames: int = FILE_FRAMES, file_bytes: int = FILE_BYTES) -> Iterator[bytes]:
    """The frames of one archive after another, each ``file_frames`` long but for the last: the dictionary, then one
    frame per record, then empty frames if the archive reached ``file_bytes`` before. The dictionary is built from
    the archive's first ``SAMPLE_BYTES`` of records, the most that waits in memory."""
    while True:
        sample, size = [], 0
        for record in islice(records, file_frames - 1):
            sample.append(record)
            size += len(record)
            if size >= SAMPLE_BYTES:
                break
        if not sample:
            return
        content = build_dictionary(sample)
        yield DICTIONARY_MAGIC + len(content).to_bytes(4, "little") + content
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(content))
        frames, written = 1, 0
        # Records of the sample are in memory already and always go into the archive that they began.
        for record in chain(sample, islice(records, file_frames - 1 - len(sample))):
            frame = packer.compress(record)
            yield frame
            frames, written = frames + 1, written + len(frame)
            if written >= file_bytes and frames > len(sample):
                break
        if frames < file_frames and written >= file_bytes:
            yield from repeat(b"", file_frames - frames)


def frame_end(data: memoryview, at: int) -> int:
    """Where the Zstandard frame that begins at ``at`` ends, from its block headers."""
    checksum = zstandard.get_frame_parameters(data[at : at + 18]).has_checksum
    at += zstandard.frame_header_size(data[at : at + 18])
    last = False
    while not last:
        header = int.from_bytes(data[at : at + 3], "little")
        last, kind, size = header & 1, header >> 1 & 3, header >> 3
        at += 3 + (1 if kind == 1 else size)
    return at + 4 * checksum


def read_frames(data: memoryview) -> Iterator[bytes]:
    """The uncompressed records of one archive file."""
    unpacker, at = zstandard.ZstdDecompressor(), 0
    while at < len(data):
        if data[at + 1 : at + 4] == DICTIONARY_MAGIC[1:] and data[at] >> 4 == 5:
            end = at + 8 + int.from_bytes(data[at + 4 : at + 8], "little")
            if data[at : at + 4] == DICTIONARY_MAGIC:
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(data[at + 8 : end])))
        else:
            end = frame_end(data, at)
            yield unpacker.decompress(data[at:end])
        at = end


def mark_revisits(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", min_bytes: int = 0) -> DataFrame:
    """``(record_id, uri, payload, refers_to)``: of pages with equal payloads of at least ``min_bytes`` bytes, all but
    the one with the largest id refer to that one. A null page is an empty payload. Rows without an id are left out.

    Only digests that occur more than once are joined back to the pages, so where they are few the pages
    stay where they were read."""
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    rows = pages.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("record_id"), F.col(url_column).alias("uri"), payload.alias("payload"), F.sha1(payload).alias("_digest")
    )
    ids = rows.where(F.length("payload") >= min_bytes).groupBy("_digest")
    last = stored(ids.agg(F.max("record_id").alias("_last"), F.count("*").alias("_n")).where("_n > 1").drop("_n"), "repeated-payloads")
    refers_to = F.when(F.col("_last") != F.col("record_id"), F.col("_last"))
    return rows.join(last, "_digest", "left").select("record_id", "uri", "payload", refers_to.alias("refers_to"))


def write_archives(
    records: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", file_frames: int = FILE_FRAMES, file_bytes: int = FILE_BYTES
) -> None:
    """Write ``(record_id, uri, payload, refers_to)`` rows into archive files of limited size under the new folder
    ``path``. ``date`` is the capture date noted in the records."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(x.as_py() for x in row) for batch in batches for row in zip(*batch.columns))
        for frame in archive_frames((format_record(*row, date) for row in rows), file_frames, file_bytes):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], ["frame"])

    frames = records.select("record_id", "uri", "payload", "refers_to").mapInArrow(run, "frame binary")
    lines = frames.select(F.col("frame").cast("string"))
    lines.write.option("lineSep", SEPARATOR.decode("ascii")).option("maxRecordsPerFile", file_frames).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archive files in ``path`` (columns: ``RECORD_FIELDS``). A file is read whole;
    :func:`write_archives` limits their size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.int64()), ("uri", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in read_frames(memoryview(content.as_buffer())):
                    rows.append(parse_record(record))
                    size += len(record)
                    if size >= SAMPLE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD_FIELDS)
