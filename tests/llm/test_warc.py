"""Tests for reading and writing WARC archives. Invalid archives are corrupted intentionally."""

import hashlib
from collections import Counter

import pytest
import zstandard
from pyspark.errors import PythonException

from tests.llm.support import TextGenerator, table, with_conflicting_columns
from wickline.llm.warc import read_warc, write_warc
from wickline.llm.warc_format import read_archive

DATE = "2024-01-31T12:00:00Z"
DICTIONARY_MAGIC = bytes.fromhex("5d2a4d18")


def make_warc_record(block=b"hello", extra=b""):
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x>\r\nWARC-Date: 2024\r\n"
    return (
        header + extra + b"Content-Length: %d\r\n\r\n%b\r\n\r\n" % (len(block), block)
    )


def make_skippable_frame(magic, content):
    return magic + len(content).to_bytes(4, "little") + content


def read(archive, limit=1 << 22):
    return [entry for _, entry in read_archive(memoryview(archive), limit)]


def test_pages_round_trip_across_multiple_files(spark, tmp_path, at_scale):
    generator = TextGenerator(0)
    pages = [
        (n, f"http://a.example/{n}", f"<p>{generator.text(200)}</p>")
        for n in range(10, 300)
    ]
    pages += [(page_id, "u", "é" * 500) for page_id in (1, -2, 3, None)]
    pages += [
        (4, "u", "x" * 999),
        (5, "u", "x" * 999),
        (6, None, None),
        (6, None, None),
    ]
    pages += [
        (7, "http://a/\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\0"),
        (8, "", "long " * 10**6),
    ]
    output_dir = tmp_path / "crawl"
    pages_df = with_conflicting_columns(table(spark, "pages", pages)).repartition(2)
    write_warc(pages_df, str(output_dir), DATE, archive_bytes=50_000)

    files = list(output_dir.glob("*.warc.zst"))
    assert len(files) > 3
    assert all(file.read_bytes().startswith(DICTIONARY_MAGIC) for file in files)
    records = read_warc(spark, str(output_dir)).collect()
    payloads = [(html or "").encode() for *_, html in pages]
    assert Counter(
        (row.payload_bytes, row.payload_digest) for row in records
    ) == Counter(
        (len(payload), hashlib.sha1(payload).hexdigest()) for payload in payloads
    )
    records_by_id = {row.record_id: row for row in records}
    revisits = {
        row.record_id: row.refers_to for row in records if row.record_type == "revisit"
    }
    assert revisits == {"urn:page:1": "urn:page:3", "urn:page:-2": "urn:page:3"}
    for (page_id, *_), payload in zip(pages, payloads):
        assert (
            page_id in (None, 1, -2)
            or records_by_id[f"urn:page:{page_id}"].payload == payload
        )
    assert records_by_id["urn:page:7"].target_uri == "http://a/%0D%0AWARC-Type:%20x"
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(output_dir), DATE)


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_reads_third_party_archive_with_embedded_dictionary(pack):
    generator = TextGenerator(1)
    blocks = [generator.text(80).encode() for _ in range(200)] + [b"", b"\0" * 400_000]
    dictionary = zstandard.train_dictionary(
        4096, [make_warc_record(block) for block in blocks[:200]]
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    extension_frame = make_skippable_frame(bytes.fromhex("512a4d18"), b"ignored")
    frames = extension_frame.join(
        compressor.compress(make_warc_record(block)) for block in blocks
    )
    dictionary_frame = make_skippable_frame(
        DICTIONARY_MAGIC, pack(dictionary.as_bytes())
    )
    assert [entry.payload for entry in read(dictionary_frame + frames)] == blocks
    assert all(entry.error for entry in read(frames))


@pytest.mark.parametrize(
    ("broken", "error"),
    [
        (make_warc_record().replace(b"Length: 5", b"Length: 4"), "Content-Length is 4"),
        (make_warc_record().replace(b"Length: 5", b"Length: 6"), "Content-Length is 6"),
        (
            make_warc_record().replace(b"Length: 5", b"Length: -5"),
            "malformed content-length",
        ),
        (make_warc_record() * 2, "Content-Length is 5"),
        (make_warc_record()[:-1], "Content-Length is 5"),
        (make_warc_record().replace(b"WARC/1.0", b"HTTP/1.0"), "not a WARC record"),
        (make_warc_record().replace(b"warc-type: resource\r\n", b""), "no warc-type"),
        (make_warc_record().replace(b"2024", b"today"), "malformed warc-date"),
        (make_warc_record(extra=b"no colon\r\n"), "not a header field"),
        (
            make_warc_record(extra=b"WARC-Block-Digest: sha1:" + b"A" * 32 + b"\r\n"),
            "does not match",
        ),
        (
            make_warc_record(extra=b"WARC-Payload-Digest: md5:" + b"0" * 32 + b"\r\n"),
            "does not match",
        ),
        (make_warc_record(b"x" * 2000), "more than 1000 bytes"),
    ],
)
def test_reports_corrupt_record_and_continues_reading(broken, error):
    first, second = read(
        zstandard.compress(broken) + zstandard.compress(make_warc_record()), limit=1000
    )
    assert error in first.error
    assert (second.record_id, second.payload, second.error) == ("urn:x", b"hello", None)


def test_detects_truncation_and_corruption_at_every_offset():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(make_warc_record())
    for offset in range(1, len(frame)):
        assert [bool(entry.error) for entry in read(frame + frame[:offset])] == [
            False,
            True,
        ]
        assert read(
            frame[:offset] + bytes([frame[offset] ^ 0xFF]) + frame[offset + 1 :]
        )[0].error
    assert (
        "not at the start"
        in read(frame + make_skippable_frame(DICTIONARY_MAGIC, b""))[1].error
    )
    assert read(make_skippable_frame(DICTIONARY_MAGIC, b"no dictionary") + frame)[
        0
    ].error
    assert read(b"") == []


def test_strict_read_raises_and_lenient_read_reports_error_offset(spark, tmp_path):
    frame = zstandard.compress(make_warc_record())
    (tmp_path / "cut.warc.zst").write_bytes(frame + frame[:-1])
    lenient_df = read_warc(spark, str(tmp_path), strict=False).select("offset", "error")
    assert lenient_df.collect() == [
        (0, None),
        (len(frame), "the file ends inside a frame"),
    ]
    with pytest.raises(PythonException, match="ends inside a frame"):
        read_warc(spark, str(tmp_path)).collect()
