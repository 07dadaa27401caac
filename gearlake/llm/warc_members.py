"""Encode WARC records (ISO 28500) as gzip members, and read them from a byte range of a file."""

import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_MAGIC = b"\x1f\x8b\x08"
_GZIP = 31
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_HEADERS = {"warc-type", "warc-record-id", "warc-date", "content-length"}

# Maximum size of a stored (uncompressed) DEFLATE block, after which a new block header is required.
_STORED_BYTES = 2**16 - 1

_READ_BYTES, _INFLATED_AT_ONCE = 2**22, 2**14


class Member(NamedTuple):
    """A WARC record at byte range ``[offset, end)`` of a file. Header names are lowercased."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers stripped."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


class CorruptArchiveError(ValueError):
    """Raised when an archive contains bytes that are not part of a valid record."""


def encode_member(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(header_bytes + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP)


class ArchiveReader:
    """Reads gzip members from an open file, buffering a few megabytes at a time."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._window, self._window_start = b"", 0

    def members(
        self, start: int, end: int, skip_damage: bool = False
    ) -> Iterator[Member]:
        """Yield the members that start in ``[start, end)``, reading past ``end`` if necessary.

        Corruption is reported by the range that owns the preceding member, or by the first range
        if there is no such member.
        """
        pos = self._sure_boundary(start, end)
        in_range = start == 0
        while pos < self._size and (pos < end or in_range):
            member = self._member_at(pos)
            if member is None and in_range and not skip_damage:
                raise CorruptArchiveError(f"no valid record at byte {pos}")
            if (member := member or self._next_member(pos, end)) is None:
                return
            pos = member.end
            in_range = start <= member.offset < end
            if in_range:
                yield member

    def _sure_boundary(self, start: int, end: int) -> int:
        """Return a verified boundary at or before the range's first member, or ``end`` if none.

        A payload may itself be an archive that DEFLATE stored uncompressed. Its nested members
        decode like top-level ones, but cannot be contiguous for more than one stored block. If the
        chain of members from the first candidate breaks sooner, the search restarts further back.
        """
        lookback = 0
        while start - lookback > 0:
            if (first := self._next_member(start - lookback, end)) is None:
                return end
            last = first
            while (
                last
                and last.end < self._size
                and last.end - first.offset <= _STORED_BYTES
            ):
                last = self._member_at(last.end)
            if last:
                return first.offset
            lookback = 2 * max(lookback, _STORED_BYTES)
        return 0

    def _next_member(self, start: int, end: int) -> Member | None:
        """Scan the range for the gzip magic bytes and return the first valid member, if any."""
        for pos in range(start, end, _STORED_BYTES):
            chunk = self._read(pos, min(_STORED_BYTES, end - pos) + len(_MAGIC) - 1)
            magic_index = -1
            while (magic_index := chunk.find(_MAGIC, magic_index + 1)) >= 0:
                if member := self._member_at(pos + magic_index):
                    return member
        return None

    def _member_at(self, offset: int) -> Member | None:
        """Return the member at ``offset``, or None if its headers, length or checksum are invalid."""
        decompressor = zlib.decompressobj(_GZIP)
        record = bytearray()
        pos = offset
        while not decompressor.eof:
            chunk = self._read(pos, _INFLATED_AT_ONCE)
            try:
                record += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not b"WARC/".startswith(record[:5]):
                return None
            pos += len(chunk)
        header_bytes, _, rest = bytes(record).partition(_BLANK_LINE)
        headers = _parse_headers(header_bytes)
        block = rest.removesuffix(_BLANK_LINE)
        length = headers.get("content-length", "")
        if (
            _REQUIRED_HEADERS <= headers.keys()
            and length.isdecimal()
            and int(length) == len(block)
        ):
            return Member(offset, pos - len(decompressor.unused_data), headers, block)
        return None

    def _read(self, offset: int, num_bytes: int) -> bytes:
        stop = min(offset + num_bytes, self._size)
        if offset < self._window_start or stop > self._window_start + len(self._window):
            self._window_start = offset
            self._window = self._file.read_at(
                min(_READ_BYTES, self._size - offset), offset
            )
        return self._window[offset - self._window_start : stop - self._window_start]


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    """Parse WARC headers, unfolding continuation lines and joining repeated fields with commas."""
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    headers = {}
    for line in unfolded.split("\r\n")[1:]:
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers
