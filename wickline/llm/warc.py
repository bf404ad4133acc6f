"""Read and write directories of Zstandard-compressed WARC files.

All I/O goes through Spark, so any file system it supports works, and its commit protocol discards
the output of failed tasks.
"""

from __future__ import annotations

import base64
import itertools
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.llm.tables import lookup_table
from wickline.llm.warc_format import (
    DICTIONARY_FRAME,
    SKIPPABLE_FRAME,
    format_record,
    read_archive,
    build_skippable_frame,
)
from wickline.workspace import Folder

SUFFIX = ".warc.zst"
# A page's WARC record ID is this prefix followed by its page id.
PAGE_URN = "urn:page:"
RECORD_SCHEMA = (
    "archive string, offset bigint, record_id string, record_type string, target_uri string, "
    "date string, refers_to string, payload_bytes bigint, payload_digest string, payload binary, "
    "error string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_DICTIONARY_BYTES = 32 << 10
_TRAINING_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20


def read_warc(
    spark: SparkSession, path: str, strict: bool = True, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read the ``.warc.zst`` files under ``path`` into one ``RECORD_SCHEMA`` row per record.

    ``payload`` is the block without its HTTP header, and ``payload_digest`` is its SHA-1 in hex. A
    revisit record has no payload but reports the size and digest of the original. Frame checksums,
    required fields, lengths and digests are validated. A corrupt record fails the job if
    ``strict``; otherwise it yields a row with only its location and ``error``. Empty files yield no
    records. Each task holds one compressed file at a time, which Spark limits to 2 GB.
    """
    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    decode = partial(_decode_archives, arrow_schema, strict, max_record_bytes)
    return files.select("path", "content").mapInArrow(decode, RECORD_SCHEMA)


def write_warc(
    pages: DataFrame,
    path: str,
    date: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 32 << 20,
) -> None:
    """Atomically write one WARC record per page to the new directory ``path``.

    The payload is ``html`` in UTF-8, or empty if null. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the highest id becomes a response record and the rest become
    revisit records. ``date`` is the capture time, e.g. ``2024-01-31T12:00:00Z``. Files roll over
    once they reach ``archive_bytes``.

    Duplicate rows produce duplicate records. A page without an id is always a response, identified
    by its digest. If ``url`` is missing, the record ID is used as the target URI. A task with too
    few pages to train a compression dictionary writes files without one.
    """
    target_dir = Folder(pages.sparkSession, path)
    if target_dir.exists():
        raise FileExistsError(path)
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select("page_id", "url", payload.alias("payload")).selectExpr(
        "*", "length(payload) AS size", "unhex(sha1(payload)) AS digest"
    )
    originals = (
        captures.where(col("size") >= min_revisit_bytes)
        .groupBy("digest", "size")
        .agg(F.max("page_id").alias("original"), F.min("page_id").alias("first"))
        .where("first < original")
    )
    records = (
        captures.join(lookup_table(originals.drop("first")), ["digest", "size"], "left")
        .withColumn("original", expr("IF(page_id < original, original, NULL)"))
        .withColumn("payload", expr("IF(original IS NULL, payload, X'')"))
        .select("page_id", "url", "payload", "size", "digest", "original")
    )
    archives = records.mapInArrow(
        partial(_encode_archives, date, archive_bytes), "archive binary"
    )
    staging_dir = target_dir.parent.draft()
    lines = archives.select(col("archive").cast("string"))
    lines.write.option("maxRecordsPerFile", 1).text(
        staging_dir.path, compression="none", lineSep="\n"
    )
    for name in staging_dir.names("part-"):
        (staging_dir / name).move_to(staging_dir / (name.removesuffix(".txt") + SUFFIX))
    staging_dir.move_to(target_dir)


def _decode_archives(
    layout: pa.Schema,
    strict: bool,
    max_record_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for offset, record in read_archive(
                memoryview(content.as_buffer()), max_record_bytes
            ):
                if strict and record.error:
                    raise ValueError(f"{path}, at byte {offset}: {record.error}")
                rows.append((path, offset, *record))
                buffered_bytes += len(record.payload or b"") + 1000
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=layout)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=layout)


def _encode_archives(
    date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per file. A trailing skippable frame absorbs the newline Spark appends."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    records = (_format_page_record(date, *row) for row in rows)
    samples = list(_take_bytes(records, _TRAINING_BYTES))
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=512, d=8)
        header = build_skippable_frame(
            DICTIONARY_FRAME, zstandard.compress(dictionary.as_bytes())
        )
    except zstandard.ZstdError:
        dictionary, header = None, b""
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    trailer = build_skippable_frame(SKIPPABLE_FRAME, b"\n")[:-1]
    frames = map(compressor.compress, itertools.chain(samples, records))
    while archive_frames := list(_take_bytes(frames, archive_bytes)):
        yield pa.record_batch(
            {"archive": [b"".join([header, *archive_frames, trailer])]}
        )


def _take_bytes(chunks: Iterator[bytes], byte_budget: int) -> Iterator[bytes]:
    """Yield chunks until their combined size reaches or exceeds ``byte_budget``."""
    for chunk in chunks:
        yield chunk
        byte_budget -= len(chunk)
        if byte_budget <= 0:
            return


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    size: int,
    digest: bytes,
    original_id: int | None,
) -> bytes:
    sha1 = f"sha1:{base64.b32encode(digest).decode()}"
    record_id = f"urn:{sha1}" if page_id is None else f"{PAGE_URN}{page_id}"
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URI_PUNCTUATION) if url else record_id,
        "WARC-Payload-Digest": sha1,
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id is not None:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{PAGE_URN}{original_id}>",
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}"
    return format_record(fields, http_header.encode() + b"\r\n\r\n" + payload)
