"""Parsing and serialization of individual WARC records (ISO 28500), uncompressed or gzipped per record."""

import io
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

from wattledger.sources.task_files import locate

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_BUFFER_BYTES = 1 << 18
_INFLATE_BYTES = 1 << 13


class _Header(NamedTuple):
    """A parsed header: its fields (None if malformed), the offset of Content-Length, and where parsing stopped."""

    fields: dict[str, str] | None
    length_field: int
    end: int


def open_archive(path: str) -> BinaryIO:
    """Open an archive for random-access reads."""
    filesystem, fs_path = locate(path)
    return io.BufferedReader(filesystem.open_input_file(fs_path), _BUFFER_BYTES)


def format_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([_VERSION_LINES[-1], header, _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, 1, _GZIP_WBITS) if compress else record


def iter_record_bounds(
    archive: BinaryIO, offsets: Iterable[int], archive_length: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` for each of the ascending ``offsets`` at which a well-formed record starts.

    Candidates that start inside the same header share its end offset and last Content-Length field, so the header is
    parsed only once, however many times it contains the magic bytes.
    """
    header = _Header(None, 0, 0)
    for offset in offsets:
        if _is_compressed(archive, offset):
            if _is_gzip_record(archive):
                yield offset, archive.tell()
        elif _is_header_start(archive):
            fields_start = archive.tell()
            header = header if fields_start < header.end else _read_header(archive)
            if header.fields and fields_start <= header.length_field:
                archive.seek(
                    min(
                        header.end + int(header.fields["content-length"]),
                        archive_length,
                    )
                )
                if archive.read(len(_BLANK_LINE)) == _BLANK_LINE:
                    yield offset, archive.tell()


def read_record(archive: BinaryIO, offset: int) -> tuple[dict[str, str], bytes]:
    """Return the header fields, keyed by lowercase name, and the content block of the record at ``offset``.

    Leaves the archive positioned just after the record.
    """
    is_compressed = _is_compressed(archive, offset)
    stream = io.BytesIO(b"".join(_inflate(archive))) if is_compressed else archive
    fields = _read_header(stream).fields if _is_header_start(stream) else None
    block = stream.read(int(fields["content-length"])) if fields else b""
    if not fields or stream.read(len(_BLANK_LINE) + is_compressed) != _BLANK_LINE:
        raise ValueError(
            f"Expected exactly one record at offset {offset}; archives must be compressed per record"
        )
    return fields, block


def parse_http_message(block: bytes) -> tuple[dict[str, str], bytes]:
    """Split an HTTP message into its headers, keyed by lowercase name, and its raw, undecoded body."""
    head, _, body = block.partition(_BLANK_LINE)
    headers = (line.partition(":") for line in head.decode("latin-1").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in headers}, body


def parse_int64(text: str | None) -> int | None:
    """Parse a signed 64-bit integer, returning None if the value is missing, invalid or out of range."""
    digits = (text or "").removeprefix("-")
    is_number = digits.isascii() and digits.isdigit() and len(digits) < 20
    return int(text) if is_number and -(2**63) <= int(text) < 2**63 else None


def _is_compressed(archive: BinaryIO, offset: int) -> bool:
    archive.seek(offset)
    magic = archive.read(len(GZIP_MAGIC))
    archive.seek(offset)
    return magic == GZIP_MAGIC


def _inflate(archive: BinaryIO) -> Iterator[bytes]:
    """Decompress one gzip member in chunks, leaving the archive positioned just after it."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        compressed = archive.read(_INFLATE_BYTES)
        if not compressed:
            raise zlib.error("The archive ends within a member")
        yield decompressor.decompress(compressed)
    archive.seek(-len(decompressor.unused_data), io.SEEK_CUR)


def _is_gzip_record(archive: BinaryIO) -> bool:
    prefix = b""
    try:
        for chunk in _inflate(archive):
            prefix += chunk[: len(PLAIN_MAGIC) - len(prefix)]
            if not PLAIN_MAGIC.startswith(prefix):
                return False
    except zlib.error:
        return False
    return prefix == PLAIN_MAGIC


def _is_header_start(stream: BinaryIO) -> bool:
    """Return whether the stream is at a WARC version line followed by a line that is not a continuation line.

    On a match, leaves the stream positioned just after the version line.
    """
    start = stream.tell()
    size = len(_VERSION_LINES[0])
    prefix = stream.read(size + 1)
    stream.seek(start + len(prefix[:size]))
    return prefix[:size] in _VERSION_LINES and prefix[size:] not in b" \t"


def _read_header(stream: BinaryIO) -> _Header:
    field_parts, parts, length_field_offset, end = {}, [], 0, stream.tell()
    while (line := stream.readline()) != b"\r\n":
        name, colon, value = line.decode(errors="replace").partition(":")
        if line.startswith((b" ", b"\t")):
            parts.append((name + colon + value).strip())
        elif colon:
            parts = field_parts[name.lower()] = [value.strip(" \t\r\n")]
            length_field_offset = (
                end if name.lower() == "content-length" else length_field_offset
            )
        else:
            return _Header(None, 0, end + len(line))
        end += len(line)
    fields = {name: " ".join(parts) for name, parts in field_parts.items()}
    content_length = parse_int64(fields.get("content-length"))
    return _Header(
        fields if content_length is not None and content_length >= 0 else None,
        length_field_offset,
        end + len(line),
    )
