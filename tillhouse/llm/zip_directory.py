"""List and read the members of a ZIP file by byte range, without extracting it."""

import io
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs

STORED, DEFLATED = 0, 8


class _ZipStruct(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes) -> tuple[int, ...]:
        if len(data) < self.size or not data.startswith(self.signature):
            raise ValueError("the ZIP directory is damaged")
        return struct.unpack_from(self.layout, data)

    def read(self, package: pa.NativeFile, start: int) -> tuple[int, ...]:
        return self.unpack(package.read_at(self.size, start))


# Signatures and struct layouts of ZIP records; unused fields are skipped.
_END = _ZipStruct(b"PK\x05\x06", "<12xIIH")
_ZIP64_LOCATOR = _ZipStruct(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END = _ZipStruct(b"PK\x06\x06", "<40xQQ")
_DIRECTORY_ENTRY = _ZipStruct(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _ZipStruct(b"PK\x03\x04", "<26xHH")
_ZIP64_FIELD, _IN_ZIP64_FIELD = 0x0001, 0xFFFFFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF

_READ_BYTES = 1 << 20


class ZipMember(NamedTuple):
    """A file in a ZIP package, with its data offset (``start``) and compressed ``size`` in bytes."""

    name: str
    method: int
    start: int
    size: int


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a file system and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, fs_path = resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


def read_directory(package: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members listed in the central directory. Raise ``ValueError`` on a corrupt file."""
    size, start = _find_directory(package)
    directory = io.BytesIO(package.read_at(size, start))
    while entry := directory.read(_DIRECTORY_ENTRY.size):
        flags, method, compressed_size, file_size, *lengths, header_offset = (
            _DIRECTORY_ENTRY.unpack(entry)
        )
        name, extra, _ = (directory.read(length) for length in lengths)
        if flags & _ENCRYPTED_FLAG:
            raise ValueError("encrypted ZIP members cannot be read")
        _, compressed_size, header_offset = _resolve_zip64_values(
            [file_size, compressed_size, header_offset], extra
        )
        header_size = _LOCAL_HEADER.size + sum(
            _LOCAL_HEADER.read(package, header_offset)
        )
        encoding = "utf-8" if flags & _UTF8_FLAG else "cp437"
        yield ZipMember(
            name.decode(encoding), method, header_offset + header_size, compressed_size
        )


def open_range(
    package: pa.NativeFile, start: int, size: int, method: int = STORED
) -> BinaryIO:
    """Open a byte range of the package as a stream, decompressing it if it is a deflated member."""
    if method == STORED and size <= _READ_BYTES:
        return io.BytesIO(package.read_at(size, start))
    if method not in (STORED, DEFLATED):
        raise ValueError(f"ZIP compression method {method} is not supported")
    end = start + size
    chunks = (
        package.read_at(min(_READ_BYTES, end - i), i)
        for i in range(start, end, _READ_BYTES)
    )
    return io.BufferedReader(
        _ChunkStream(_inflate(chunks) if method == DEFLATED else chunks)
    )


def _find_directory(package: pa.NativeFile) -> tuple[int, ...]:
    """Read the directory's size and offset from the end of central directory (EOCD) records."""
    eocd_size = _END.size
    locator_size = _ZIP64_LOCATOR.size
    tail_size = min(package.size(), locator_size + eocd_size + _MAX_COMMENT_BYTES)
    tail = package.read_at(tail_size, package.size() - tail_size)
    # The signature may also appear in a comment; only the real record's comment ends at EOF.
    offset = len(tail)
    while (offset := tail.rfind(_END.signature, 0, offset)) >= 0:
        comment_size = len(tail) - offset - eocd_size
        if (
            comment_size >= 0
            and (eocd := _END.unpack(tail[offset:]))[2] == comment_size
        ):
            locator = tail[max(offset - locator_size, 0) : offset]
            if not locator.startswith(_ZIP64_LOCATOR[0]):
                return eocd[:2]
            (zip64_eocd_offset,) = _ZIP64_LOCATOR.unpack(locator)
            return _ZIP64_END.read(package, zip64_eocd_offset)
    raise ValueError("not a ZIP file, or one that was cut short")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the values from the entry's ZIP64 extra field."""
    while len(extra) >= 4:
        field_id, size = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_FIELD:
            zip64_values = list(struct.unpack_from(f"<{size // 8}Q", extra, 4))
            return [
                zip64_values.pop(0) if value == _IN_ZIP64_FIELD else value
                for value in values
            ]
        extra = extra[4 + size :]
    return values


def _inflate(chunks: Iterator[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk, _READ_BYTES)
            chunk = decompressor.unconsumed_tail
    yield decompressor.flush()


class _ChunkStream(io.RawIOBase):
    """A readable stream backed by an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]):
        self._chunks = filter(None, chunks)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        if bytes_read := self._current.readinto(buffer):
            return bytes_read
        self._current = io.BytesIO(next(self._chunks, b""))
        return self._current.readinto(buffer)
