"""Binary format of WARC records (ISO 28500) and Zstandard-compressed WARC files (IIPC, RFC 8878).

A file starts with an optional skippable frame containing the dictionary, followed by one Zstandard
frame per record. Other skippable frames may appear in between and are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import zstandard

# Magic numbers identifying each frame type.
DATA_FRAME = 0xFD2FB528
SKIPPABLE_FRAME = 0x184D2A50
DICTIONARY_FRAME = 0x184D2A5D

_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_HTTP_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*([0-9]{1,18})\b", re.IGNORECASE
)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A parsed WARC record or its parse ``error``. Revisits describe the original payload."""

    record_id: str | None = None
    record_type: str | None = None
    target_uri: str | None = None
    date: str | None = None
    refers_to: str | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    payload: bytes | None = None
    error: str | None = None


def build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return b"".join([header, _BLANK_LINE, block, _BLANK_LINE])


def read_archive(
    archive: memoryview, max_record_bytes: int
) -> Iterator[tuple[int, Record]]:
    """Yield the frame offset and parsed record for each record in an archive.

    Corrupt records are yielded as errors and reading continues. If the framing or the dictionary
    is corrupt, a final error is yielded and reading stops.
    """
    offset = 0
    decompressor = zstandard.ZstdDecompressor()
    while offset < len(archive):
        try:
            magic, frame = _read_frame(archive[offset:])
            if magic == DICTIONARY_FRAME:
                if offset:
                    raise ValueError(
                        "a dictionary that is not at the start of the file"
                    )
                decompressor = _create_decompressor(frame[8:], max_record_bytes)
        except (ValueError, zstandard.ZstdError) as error:
            yield offset, Record(error=str(error))
            return
        if magic == DATA_FRAME:
            try:
                record = parse_record(
                    _decompress(decompressor, frame, max_record_bytes)
                )
            except (ValueError, zstandard.ZstdError) as error:
                record = Record(error=str(error))
            yield offset, record
        offset += len(frame)


def parse_record(data: bytes) -> Record:
    """Parse exactly one record. Raises ``ValueError`` if a header, length or digest is invalid."""
    header, _, rest = data.partition(_BLANK_LINE)
    fields = _fields(header)
    length = int(fields["content-length"])
    if rest[length:] != _BLANK_LINE:
        raise ValueError(
            f"Content-Length is {length}, but the block has {len(rest) - 4} bytes"
        )
    block = payload = rest[:length]
    _verify_digest(fields, "warc-block-digest", block)
    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)

    if fields["warc-type"] == "revisit":
        length_match = _HTTP_LENGTH_PATTERN.search(http_header)
        algorithm, value = _parse_digest(fields, "warc-payload-digest")
        size = int(length_match[1]) if length_match else None
        digest = value.hex() if algorithm == "sha1" else None
        payload = None
    else:
        if "warc-truncated" not in fields and "warc-segment-number" not in fields:
            _verify_digest(fields, "warc-payload-digest", payload)
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return Record(
        record_id=fields["warc-record-id"].strip("<>"),
        record_type=fields["warc-type"],
        target_uri=fields.get("warc-target-uri", "").strip("<>") or None,
        date=fields["warc-date"],
        refers_to=fields.get("warc-refers-to", "").strip("<>") or None,
        payload_bytes=size,
        payload_digest=digest,
        payload=payload,
    )


def _read_frame(data: memoryview) -> tuple[int, memoryview]:
    """Return the magic number and bytes of the first frame in ``data``, parsing only headers."""
    magic = int.from_bytes(data[:4], "little")
    if magic & ~0xF == SKIPPABLE_FRAME:
        end = 8 + int.from_bytes(data[4:8], "little")
    elif magic == DATA_FRAME:
        end = zstandard.frame_header_size(data)
        is_last_block = False
        while not is_last_block and end <= len(data):
            header = int.from_bytes(data[end : end + 3], "little")
            is_last_block = header & 1
            is_rle_block = header >> 1 & 3 == 1
            end += 3 + (1 if is_rle_block else header >> 3)
        end += 4 * zstandard.get_frame_parameters(data).has_checksum
    else:
        raise ValueError("not a Zstandard frame")
    if end > len(data):
        raise ValueError("the file ends inside a frame")
    return magic, data[:end]


def _create_decompressor(
    dict_data: memoryview, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if int.from_bytes(dict_data[:4], "little") == DATA_FRAME:
        dict_data = _decompress(zstandard.ZstdDecompressor(), dict_data, max_bytes)
    dictionary = zstandard.ZstdCompressionDict(
        bytes(dict_data), zstandard.DICT_TYPE_FULLDICT
    )
    return zstandard.ZstdDecompressor(dictionary)


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: memoryview, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise ValueError(f"a frame holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _fields(header: bytes) -> dict[str, str]:
    """Parse and validate header fields, returning them keyed by lowercase name."""
    unfolded = header.decode().replace("\r\n ", " ").replace("\r\n\t", " ")
    version, *lines = unfolded.split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError(f"not a WARC record: {version[:20]!r}")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not (name and colon):
            raise ValueError(f"not a header field: {line[:40]!r}")
        fields[name.lower()] = value.strip(" \t")
    for name in _REQUIRED_FIELDS:
        if not fields.get(name):
            raise ValueError(f"no {name} field")
    for name, pattern in (
        ("content-length", _LENGTH_PATTERN),
        ("warc-date", _DATE_PATTERN),
    ):
        if not pattern.fullmatch(fields[name]):
            raise ValueError(f"malformed {name}: {fields[name][:40]!r}")
    return fields


def _parse_digest(fields: Mapping[str, str], name: str) -> tuple[str | None, bytes]:
    """Parse a hex or Base32 digest into (algorithm, value). The algorithm is None if unknown."""
    algorithm, _, value = fields.get(name, "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None, b""
    value = value.rstrip("=")
    if len(value) == 2 * hashlib.new(algorithm).digest_size:
        return algorithm, bytes.fromhex(value)
    return algorithm, base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)


def _verify_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, expected = _parse_digest(fields, name)
    if algorithm and hashlib.new(algorithm, content).digest() != expected:
        raise ValueError(f"{name} does not match")
