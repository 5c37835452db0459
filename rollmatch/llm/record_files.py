"""Binary file format for token sequences. All numbers are little-endian.

A ``.rec`` file is a sequence of frames::

    uint64 length | uint32 masked CRC-32 of the length | payload | uint32 masked CRC-32 of the payload

Each payload has the layout::

    int64 doc_id | uint8 1 if doc_id is not null | uint8 bytes per token id, 2 or 4 | unsigned token ids

The accompanying ``.idx`` file has one entry per frame, which allows random access to records::

    uint64 byte offset of the frame | uint64 number of token ids in the file's preceding frames
"""

import os
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

INDEX_ENTRY = np.dtype([("offset", "<u8"), ("ids_before", "<u8")])

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEAD = struct.Struct("<q?B")
_BUFFER_BYTES = 1 << 20


class CorruptRecordError(OSError):
    """Raised when a record or index file fails an integrity check."""


class Record(NamedTuple):
    doc_id: int | None
    ids: np.ndarray


def frame(record: Record) -> bytes:
    width = 2 if record.ids.max(initial=0) < 1 << 16 else 4
    header = _PAYLOAD_HEAD.pack(record.doc_id or 0, record.doc_id is not None, width)
    payload = header + record.ids.astype(f"<u{width}").tobytes()
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def read_frame(stream: BinaryIO | pa.NativeFile) -> Record:
    """Read and verify the frame at the stream's current position."""
    (length,) = _LENGTH.unpack(_read_checked(stream, _LENGTH.size))
    payload = _read_checked(stream, length)
    doc_id, has_id, width = _PAYLOAD_HEAD.unpack_from(payload)
    return Record(
        doc_id if has_id else None,
        np.frombuffer(payload, f"<u{width}", offset=_PAYLOAD_HEAD.size),
    )


def write_shard(
    path: str, records: Iterator[Record], max_bytes: int
) -> tuple[int, int]:
    """Write a shard and its index, stopping once it reaches ``max_bytes`` or ``records`` is exhausted.

    Return the number of records and the number of token ids written.
    """
    file_system, resolved_path = _resolve_filesystem(path)
    file_system.create_dir(resolved_path.rpartition("/")[0])
    index, n_bytes, n_ids = bytearray(), 0, 0
    with file_system.open_output_stream(
        f"{resolved_path}.rec", buffer_size=_BUFFER_BYTES
    ) as stream:
        for record in records:
            index += _LENGTH.pack(n_bytes) + _LENGTH.pack(n_ids)
            n_bytes += stream.write(frame(record))
            n_ids += len(record.ids)
            if n_bytes >= max_bytes:
                break
    with file_system.open_output_stream(f"{resolved_path}.idx") as stream:
        stream.write(index)
    return len(index) // INDEX_ENTRY.itemsize, n_ids


def scan_shard(path: str, n_records: int) -> Iterator[Record]:
    """Yield a shard's records in order. The shard must contain exactly ``n_records`` records."""
    file_system, resolved_path = _resolve_filesystem(path)
    with file_system.open_input_stream(
        f"{resolved_path}.rec", buffer_size=_BUFFER_BYTES
    ) as stream:
        for _ in range(n_records):
            yield read_frame(stream)
        if stream.read(1):
            raise CorruptRecordError(
                f"{path}.rec goes on after its {n_records} records"
            )


def read_records_at_offsets(path: str, offsets: list[int]) -> Iterator[Record]:
    """Yield the records whose frames start at the given byte offsets."""
    file_system, resolved_path = _resolve_filesystem(path)
    with file_system.open_input_file(f"{resolved_path}.rec") as stream:
        for offset in offsets:
            stream.seek(offset)
            yield read_frame(stream)


def read_index(path: str, n_records: int) -> np.ndarray:
    file_system, resolved_path = _resolve_filesystem(path)
    with file_system.open_input_stream(f"{resolved_path}.idx") as stream:
        entries = stream.read()
    if len(entries) != n_records * INDEX_ENTRY.itemsize:
        raise CorruptRecordError(f"{path}.idx does not list {n_records} records")
    return np.frombuffer(entries, INDEX_ENTRY)


def _masked_checksum(data: bytes) -> bytes:
    """Compute a CRC-32 with the standard rotate-and-add mask, which keeps it reliable on data with embedded CRCs."""
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)


def _read_checked(stream: BinaryIO | pa.NativeFile, length: int) -> bytes:
    buffer = stream.read(length + _CHECKSUM.size)
    data, checksum = buffer[:length], buffer[length:]
    if checksum != _masked_checksum(data):
        raise CorruptRecordError("A frame is cut off or does not match its checksum")
    return data


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(path)
