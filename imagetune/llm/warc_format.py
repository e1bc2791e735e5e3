"""Parsing and serialization of WARC records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

RECORD_END = b"\r\n\r\n"
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[^\n]*\n")
_LINE_BREAK_ESCAPES = {ord("\r"): "%0D", ord("\n"): "%0A"}


class Message(NamedTuple):
    """A WARC record or HTTP response, consisting of a start line, ordered header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    def get(self, name: str) -> str | None:
        """Return the value of the first header matching ``name`` (case-insensitive), or None if there is none."""
        lower_name = name.lower()
        return next(
            (
                value
                for field_name, value in self.fields
                if field_name.lower() == lower_name
            ),
            None,
        )


def parse_message(content: bytes) -> Message:
    header, *body = _HEADER_END_PATTERN.split(content, maxsplit=1)
    first_line, *lines = _HEADER_FOLD_PATTERN.sub(
        " ", header.decode("utf-8", "replace")
    ).split("\n")
    fields = [
        (name.strip(), value.strip())
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    ]
    return Message(first_line.strip(), fields, b"".join(body))


def parse_record(content: bytes) -> Message:
    """Parse a WARC record, trimming its body to Content-Length. Raises ValueError if it is invalid or truncated."""
    record = parse_message(content)
    length = _block_length(record)
    if length > len(record.body):
        raise ValueError("The record is cut off")
    return record._replace(body=record.body[:length])


def _block_length(record: Message) -> int:
    length = record.get("Content-Length") or ""
    if not record.first_line.startswith("WARC/") or not length.isdecimal():
        raise ValueError("Not a WARC record")
    return int(length)


def serialize_record(fields: Sequence[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, adding block digest and length headers and omitting fields whose value is None."""
    headers = [
        *fields,
        ("WARC-Block-Digest", digest(block)),
        ("Content-Length", str(len(block))),
    ]
    lines = (
        f"{name}: {value.translate(_LINE_BREAK_ESCAPES)}\r\n"
        for name, value in headers
        if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{''.join(lines)}\r\n".encode(), block, RECORD_END])


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield each record in an archive. Malformed data between records is also yielded so that it can be reported."""
    header_lines: list[bytes] = []
    for line in stream:
        if header_lines and line.startswith(b"WARC/1."):
            yield b"".join(header_lines)
            header_lines = []
        if line.strip():
            header_lines.append(line)
        elif header_lines and header_lines[0].startswith(b"WARC/"):
            header = b"".join([*header_lines, line])
            header_lines = []
            length = parse_message(header).get("Content-Length") or ""
            expected_length = int(length) if length.isdecimal() else 0
            block = stream.read(min(expected_length, 1 << 31))
            yield header + block + (
                RECORD_END if len(block) == expected_length else b""
            )
    if header_lines:
        yield b"".join(header_lines)


def digest(content: bytes) -> str:
    """Return the content's digest in the ``sha1:<base32>`` format used by web archives."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def digest_matches(labelled_digest: str | None, *contents: bytes) -> bool | None:
    """Check whether a base16, base32 or base64 digest matches any of ``contents``.

    Returns None if the digest is missing or its algorithm is unsupported.
    """
    algorithm, _, expected = (labelled_digest or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    hashes = (hashlib.new(algorithm, content).digest() for content in contents)
    candidates = (
        encode(raw)
        for raw in hashes
        for encode in (base64.b32encode, base64.b16encode, base64.b64encode)
    )
    return any(
        candidate.decode().rstrip("=").lower() == expected.rstrip("=").lower()
        for candidate in candidates
    )


def decode_chunked_body(response: Message) -> bytes:
    """Decode chunked transfer encoding, if present. Some crawlers decode the body but keep the header."""
    if "chunked" not in (response.get("Transfer-Encoding") or "").lower():
        return response.body
    chunks, offset = [], 0
    while (size_match := _CHUNK_SIZE_PATTERN.match(response.body, offset)) and (
        length := int(size_match[1], 16)
    ):
        offset = size_match.end() + length
        chunks.append(response.body[size_match.end() : offset])
    return b"".join(chunks) if size_match or chunks else response.body


def decompress(payload: bytes, content_encoding: str | None, max_bytes: int) -> bytes:
    """Decompress a payload according to its Content-Encoding.

    Raises ValueError if the encoding is unsupported, the data is corrupt or the output exceeds ``max_bytes``.
    """
    for encoding in reversed(
        (content_encoding or "").lower().replace(",", " ").split()
    ):
        try:
            if encoding in ("gzip", "x-gzip", "deflate"):
                has_header = (
                    payload[:2] == b"\x1f\x8b" or int.from_bytes(payload[:2]) % 31 == 0
                )
                payload = zlib.decompressobj(47 if has_header else -15).decompress(
                    payload, max_bytes + 1
                )
            elif encoding == "zstd":
                payload = (
                    zstandard.ZstdDecompressor()
                    .stream_reader(io.BytesIO(payload))
                    .read(max_bytes + 1)
                )
            elif encoding != "identity":
                raise ValueError(f"Unknown content coding {encoding}")
        except (zlib.error, zstandard.ZstdError) as error:
            raise ValueError(f"Damaged {encoding} content") from error
        if len(payload) > max_bytes:
            raise ValueError(f"The content unpacks to more than {max_bytes} bytes")
    return payload
