"""The bytes of WARC records, and a reader that salvages damaged archives.

The reader accepts plain archives and archives of gzip members. Where a record
fails a check (broken compression, no version line, a wrong length or digest),
it looks for the next member or version line from which a record can be read,
goes on there, and reports the bytes in between as a gap. A damaged member is
unpacked as far as it goes, and its sound records are read all the same.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

VERSION = b"WARC/1.1\r\n"
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
MEMBER = b"\x1f\x8b\x08"
END = b"\r\n\r\n"
CHUNK = 1 << 16


@dataclass(frozen=True)
class Record:
    start: int
    end: int
    headers: dict[str, str]
    block: bytes


@dataclass(frozen=True)
class Gap:
    start: int
    end: int
    reason: str


class Broken(Exception):
    """A record or member that fails a check."""


def compress_member(data: bytes, level: int = 3) -> bytes:
    """One gzip member, the same for the same data."""
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """A whole record; its length and the SHA-256 of its block are added to the headers."""
    headers = headers | {"WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
                         "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return VERSION + lines.encode() + b"\r\n" + block + END


def read_headers(data: bytes | memoryview) -> dict[str, str]:
    """Header lines by lower-case name."""
    lines = bytes(data).decode("utf-8", "replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_record(data: bytes, at: int) -> Record:
    """The record that begins at a place of uncompressed data."""
    if not VERSION_LINE.match(data, at):
        raise Broken("no version line")
    start = data.find(END, at)
    if start < 0:
        raise Broken("headers without an end")
    headers = read_headers(data[at + len(VERSION):start])
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        raise Broken("no length")
    start += len(END)
    end = start + int(length)
    if data[end:end + len(END)] != END:
        raise Broken("wrong length")
    block = data[start:end]
    kind, _, digest = headers.get("warc-block-digest", "").partition(":")
    if kind == "sha256" and digest != hashlib.sha256(block).hexdigest():
        raise Broken("wrong digest")
    return Record(at, end + len(END), headers, block)


def read_member(data: bytes, start: int) -> tuple[bytes, int, str | None]:
    """Content of the gzip member that begins at a place, where reading ended, and what is wrong with the member."""
    unpacker, parts, view = zlib.decompressobj(31), [], memoryview(data)
    at, step = start, CHUNK
    while not unpacker.eof:
        if at >= len(data):
            return b"".join(parts), at, "compression without an end"
        try:
            parts.append(unpacker.decompress(view[at:at + step]))
        except zlib.error:
            if step == 1:
                return b"".join(parts), at, "broken compression"
            # Unpack the sound part again, then go on byte by byte to get all that stands before the fault.
            unpacker, step = zlib.decompressobj(31), 1
            parts = [unpacker.decompress(view[start:at])]
            continue
        at = min(at + step, len(data)) - len(unpacker.unused_data)
    return b"".join(parts), at, None


def read_content(content: bytes) -> tuple[list[Record], str | None]:
    """The sound records of a member's content, and the first fault between them."""
    found, at, fault = [], 0, None
    while at < len(content):
        try:
            found.append(read_record(content, at))
            at = found[-1].end
        except Broken as error:
            fault = fault or str(error)
            line = VERSION_LINE.search(content, at + 1)
            at = line.start() if line else len(content)
    return found, fault


def read_archive(data: bytes) -> Iterator[Record | Gap]:
    """All records that can be read, and the gaps between them, in order.

    Records out of a damaged member come before the gap that covers the member.
    """
    at, lost, reason = 0, None, ""
    while at < len(data):
        packed = data.startswith(MEMBER, at)
        if packed:
            # A member may hold several records, or none.
            content, end, broken = read_member(data, at)
            found, fault = read_content(content)
            found = [Record(at, end, record.headers, record.block) for record in found]
            fault = broken or fault
        else:
            try:
                found, broken, fault = [read_record(data, at)], None, None
                end = found[0].end
            except Broken as error:
                found, end, broken = [], at + 1, str(error)
                fault = broken
        if lost is not None and fault is None:
            yield Gap(lost, at, reason)
            lost = None
        yield from found
        if fault is not None and lost is None:
            lost, reason = at, fault
        if broken is not None:
            # Another member may begin within what was unpacked, but plain records there have been read.
            line = VERSION_LINE.search(data, end)
            places = [place for place in (data.find(MEMBER, at + 1), line.start() if line else -1) if place >= 0]
            end = min(places, default=len(data))
        at = end
    if lost is not None:
        yield Gap(lost, len(data), reason)
