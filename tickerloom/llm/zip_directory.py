"""Locate the members of a ZIP or ZIP64 file from its central directory using small range reads."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_FIELD = 0x0001
_ENCRYPTED = 0x0001
_UTF8_NAME = 0x0800


class Member(NamedTuple):
    """A file in the archive, occupying `stored_bytes` bytes starting at `data_offset`."""

    name: str
    method: int
    data_offset: int
    stored_bytes: int


class _Record(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return len(self.signature) + struct.calcsize(self.layout)

    def unpack(self, data: bytes) -> tuple[int, ...]:
        if not data.startswith(self.signature) or len(data) < self.size:
            raise ValueError(
                f"The ZIP record {self.signature!r} is not where the directory says."
            )
        return struct.unpack_from(self.layout, data, len(self.signature))

    def read(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.unpack(file.read_at(self.size, offset))


# ZIP record layouts needed to locate a member's data; `x` pad bytes skip unused fields.
_END = _Record(b"PK\x05\x06", "<6xHLLH")
_LOCATOR_64 = _Record(b"PK\x06\x07", "<4xQ4x")
_END_64 = _Record(b"PK\x06\x06", "<28xQQQ")
_ENTRY = _Record(b"PK\x01\x02", "<4xHH8xLLHHH8xL")
_LOCAL_HEADER = _Record(b"PK\x03\x04", "<22xHH")


def _find_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's entry count, length and offset."""
    length = min(file.size(), _LOCATOR_64.size + _END.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(length, file.size() - length)
    # The signature can also appear inside a comment, so accept only the record whose comment ends at EOF.
    pos = max(length - _END.size + 1, 0)
    while (pos := tail.rfind(_END.signature, 0, pos + len(_END.signature) - 1)) >= 0:
        *directory, comment_bytes = _END.unpack(tail[pos : pos + _END.size])
        if pos + _END.size + comment_bytes == length:
            locator = tail[max(pos - _LOCATOR_64.size, 0) : pos]
            is_zip64 = locator.startswith(_LOCATOR_64.signature)
            return (
                _END_64.read(file, *_LOCATOR_64.unpack(locator))
                if is_zip64
                else tuple(directory)
            )
    raise ValueError(
        "There is no ZIP directory; the file is cut off or of another kind."
    )


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels in `values`, in order, with the values from the ZIP64 extra field."""
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_FIELD:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + length :]
    return values


def zip_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield members in central directory order. Raises `ValueError` if the archive is corrupt or encrypted."""
    n_entries, length, offset = _find_directory(file)
    directory = pa.BufferReader(file.read_at(length, offset))
    for _ in range(n_entries):
        flags, method, stored_bytes, uncompressed_bytes, *lengths, header_offset = (
            _ENTRY.unpack(directory.read(_ENTRY.size))
        )
        name, extra, _ = map(directory.read, lengths)
        if flags & _ENCRYPTED:
            raise ValueError(f"The member {name!r} is encrypted.")
        _, stored_bytes, header_offset = _apply_zip64_extra(
            [uncompressed_bytes, stored_bytes, header_offset], extra
        )
        data_offset = (
            header_offset
            + _LOCAL_HEADER.size
            + sum(_LOCAL_HEADER.read(file, header_offset))
        )
        yield Member(
            name.decode("utf-8" if flags & _UTF8_NAME else "cp437"),
            method,
            data_offset,
            stored_bytes,
        )
