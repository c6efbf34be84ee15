"""Encode and decode individual WARC records (ISO 28500), stored as separate gzip members or uncompressed."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from io import SEEK_END, BufferedReader
from typing import NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f"
_BLANK_LINE = b"\r\n\r\n"
_HEADER_FIELD_PATTERN = re.compile(r"^([^\s:]+):(.*(?:\n[ \t].*)*)", re.MULTILINE)
_HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_RECORD_START_PATTERN = re.compile(rb"\x1f\x8b\x08|(?<=\r\n\r\n)WARC/")
_SEARCH_BYTES = 64 << 10
# A larger Content-Length is validated against the file before the block is read.
_MAX_TRUSTED_LENGTH = 8 << 20


class WarcError(ValueError):
    """Raised when the input is not a single complete, valid WARC record."""


class WarcRecord(NamedTuple):
    """A parsed record: header `fields` keyed by lowercase name, and the content `block`."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The raw HTTP message body, or the entire block for non-HTTP records."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return (
            self.block[_HTTP_HEADER_END_PATTERN.search(self.block).end() :]
            if is_http
            else self.block
        )

    @property
    def digest(self) -> str | None:
        """The header's payload digest as ``algorithm:hex``, falling back to a computed SHA-256 (None for revisits)."""
        algorithm, _, value = self.fields.get("warc-payload-digest", "").partition(":")
        if not value:
            is_revisit = self.fields.get("warc-type") == "revisit"
            return (
                None
                if is_revisit
                else f"sha256:{hashlib.sha256(self.payload).hexdigest()}"
            )
        algorithm = algorithm.lower().replace("-", "")
        bits = (
            8 * hashlib.new(algorithm).digest_size
            if algorithm in hashlib.algorithms_guaranteed
            else 0
        )
        if base32_match := re.fullmatch(
            rf"([A-Za-z2-7]{{{math.ceil(bits / 5)}}})=*", value
        ):
            value = base64.b32decode(
                base32_match[1] + "=" * (-len(base32_match[1]) % 8), casefold=True
            ).hex()
        return f"{algorithm}:{value.lower()}"


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a gzip-compressed record, omitting fields set to None. Field values must not contain line breaks."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]), wbits=_GZIP_WBITS
    )


def _parse_header(header: bytes) -> tuple[dict[str, str], int]:
    """Return the header fields and the length of the content block."""
    matches = _HEADER_FIELD_PATTERN.findall(header.decode(errors="replace"))
    fields = {
        name.lower(): re.sub(r"\r\n[ \t]+", " ", value).strip(" \t\r")
        for name, value in matches
    }
    if not header.startswith(b"WARC/") or not re.fullmatch(
        r"[0-9]{1,30}", fields.get("content-length", "")
    ):
        raise WarcError("no WARC header with a Content-Length")
    return fields, int(fields["content-length"])


def decode_record(data: bytes) -> WarcRecord:
    """Parse bytes containing exactly one record."""
    try:
        decompressed = (
            zlib.decompress(data, _GZIP_WBITS) if data.startswith(_GZIP_MAGIC) else data
        )
    except zlib.error as error:
        raise WarcError(f"damaged gzip member ({error})") from error
    header, _, rest = decompressed.partition(_BLANK_LINE)
    fields, length = _parse_header(header)
    if rest[length:] != _BLANK_LINE:
        raise WarcError("the record doesn't end where its Content-Length says")
    return WarcRecord(fields, rest[:length])


def _read_gzip_member(stream: BufferedReader) -> bytes:
    """Inflate one gzip member, but stop where it goes on after one record, as a file compressed whole does."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    decompressed = bytearray()
    record_end = None
    while not decompressor.eof:
        if not (chunk := stream.peek()):
            raise WarcError("the file ends within a gzip member")
        try:
            decompressed += decompressor.decompress(chunk)
        except zlib.error as error:
            raise WarcError(f"damaged gzip member ({error})") from error
        stream.read(len(chunk) - len(decompressor.unused_data))
        if not b"WARC/".startswith(decompressed[: len(b"WARC/")]):
            raise WarcError("no WARC header in a gzip member")
        if record_end is None and (header_end := decompressed.find(_BLANK_LINE)) >= 0:
            record_end = (
                header_end
                + _parse_header(decompressed[:header_end])[1]
                + 2 * len(_BLANK_LINE)
            )
        if record_end is not None and len(decompressed) > record_end:
            raise WarcError(
                "a gzip member holds more than one record, so they can't be read by offset"
            )
    return bytes(decompressed)


def _read_uncompressed_record(stream: BufferedReader) -> bytes:
    header = stream.read(len(b"WARC/"))
    while (
        header.startswith(b"WARC/")
        and not header.endswith(_BLANK_LINE)
        and (line := stream.readline())
    ):
        header += line
    if (length := _parse_header(header)[1]) > _MAX_TRUSTED_LENGTH:
        block_start = stream.tell()
        stream.seek(min(block_start + length, stream.seek(0, SEEK_END)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise WarcError("the record doesn't end where its Content-Length says")
        stream.seek(block_start)
    return header + stream.read(length + len(_BLANK_LINE))


def scan_records(
    stream: BufferedReader, end: float = math.inf
) -> Iterator[tuple[int, int, WarcRecord]]:
    """Scan from the current position, yielding (offset, stored length, record) for records starting before `end`."""
    while (offset := stream.tell()) < end and (lookahead := stream.peek()):
        try:
            record = decode_record(
                _read_gzip_member(stream)
                if lookahead.startswith(_GZIP_MAGIC)
                else _read_uncompressed_record(stream)
            )
        except WarcError as error:
            raise WarcError(f"at byte {offset}: {error}") from error
        yield offset, stream.tell() - offset, record


def _find_candidate_offsets(
    stream: BufferedReader, start: int, end: int
) -> Iterator[int]:
    """Yield the offsets in a file split that match a record start signature."""
    for chunk_start in range(start, end, _SEARCH_BYTES):
        read_start, chunk_end = stream.seek(
            max(0, chunk_start - len(_BLANK_LINE))
        ), min(chunk_start + _SEARCH_BYTES, end)
        offsets = (
            read_start + match.start()
            for match in _RECORD_START_PATTERN.finditer(
                stream.read(chunk_end - read_start + len(b"WARC/"))
            )
        )
        yield from (offset for offset in offsets if chunk_start <= offset < chunk_end)


def guess_records(
    stream: BufferedReader, start: int, end: int
) -> Iterator[tuple[int, int, WarcRecord]]:
    """Speculatively run `scan_records` from the first parseable record in a file split, stopping at any parse error.

    A record nested in another record's payload is indistinguishable from a top-level one, so the caller must verify
    that the records from all splits cover the file with no gaps or overlaps.
    """
    for offset in _find_candidate_offsets(stream, start, end) if start else [0]:
        stream.seek(offset)
        entry = None
        with suppress(WarcError):
            for entry in scan_records(stream, end):
                yield entry
        if entry:
            return
