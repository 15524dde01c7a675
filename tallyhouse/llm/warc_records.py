"""Serialize and parse WARC records (ISO 28500), in uncompressed files or with one gzip member per record."""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

GZIP_MAGIC, GZIP_WINDOW = b"\x1f\x8b", 31
RECORD_END = b"\r\n\r\n"
READ_BYTES = 2**14

# Gzip header with one extra field, "sl", holding the member's compressed and uncompressed lengths, as the standard suggests.
SKIPPABLE_HEADER = GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
NUMBER_PAIR, PAIR_BYTES = "<II", 8


class DamagedArchiveError(ValueError):
    """Raised when an archive is truncated or contains data that is not a valid WARC record."""


@dataclass
class Record:
    """A WARC record with parsed ``headers``, keyed by lowercase name, and a lazily read content block."""

    offset: int
    headers: dict[str, str]
    _stream: BinaryIO

    @property
    def length(self) -> int:
        return int(self.headers["content-length"])

    def read_block(self) -> bytes:
        """Read the content block. Call at most once, and only before advancing to the next record."""
        block = self._stream.read(self.length)
        if len(block) < self.length:
            raise DamagedArchiveError(f"The record at byte {self.offset} is cut short")
        return block


def pack_record(
    headers: Mapping[str, str], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a gzip member that readers can skip without decompressing it."""
    fields = [
        f"{name}: {value}"
        for name, value in {**headers, "Content-Length": len(block)}.items()
    ]
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *[field.replace("\r", "%0D").replace("\n", "%0A") for field in fields],
        ]
    )
    uncompressed = b"".join([header_text.encode(), RECORD_END, block, RECORD_END])
    compressed = zlib.compress(uncompressed, compression_level)[2:-4]
    lengths = struct.pack(
        NUMBER_PAIR,
        len(SKIPPABLE_HEADER) + 2 * PAIR_BYTES + len(compressed),
        len(uncompressed),
    )
    return b"".join(
        [
            SKIPPABLE_HEADER,
            lengths,
            compressed,
            struct.pack(NUMBER_PAIR, zlib.crc32(uncompressed), len(uncompressed)),
        ]
    )


def scan_records(file: io.BufferedReader, start: int, end: int) -> Iterator[Record]:
    """Yield the records that begin in the byte range ``[start, end)``. ``start`` must be a record boundary."""
    while start < end:
        file.seek(start)
        prefix = file.read(len(SKIPPABLE_HEADER) + PAIR_BYTES)
        file.seek(start)
        if not prefix.startswith(GZIP_MAGIC):
            if not (record := _read_next_record(file, start)):
                return
            start = file.tell() + record.length + len(RECORD_END)
            yield record
            continue

        member = _GzipMember(file)
        member_reader = io.BufferedReader(member, 1024)
        if prefix[:-PAIR_BYTES] == SKIPPABLE_HEADER:
            record = _read_next_record(member_reader, start)
            block_start = member_reader.tell()
            yield record
            if member_reader.tell() > block_start:
                # Read to the end of the member to verify its checksum.
                member_reader.read()
            start += struct.unpack(NUMBER_PAIR, prefix[-PAIR_BYTES:])[0]
            continue
        while record := _read_next_record(member_reader, start):
            block_end = member_reader.tell() + record.length
            yield record
            while member_reader.read(min(READ_BYTES, block_end - member_reader.tell())):
                pass
        start = member.end


def _read_next_record(stream: BinaryIO, offset: int) -> Record | None:
    while (line := stream.readline(READ_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise DamagedArchiveError(f"No record begins at byte {offset}")
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise DamagedArchiveError(f"The record at byte {offset} has no length")
    return Record(offset, headers, stream)


class _GzipMember(io.RawIOBase):
    """A stream that lazily decompresses the gzip member at the file's current position."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(GZIP_WINDOW)
        self._position = 0

    @property
    def end(self) -> int:
        """Byte offset of the next member. Only valid once this member has been fully read."""
        return self._file.tell() - len(self._inflater.unused_data)

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(READ_BYTES)
            if uncompressed := self._inflater.decompress(compressed, len(buffer)):
                buffer[: len(uncompressed)] = uncompressed
                self._position += len(uncompressed)
                return len(uncompressed)
            if not compressed:
                raise DamagedArchiveError("The last gzip member is cut short")
        return 0
