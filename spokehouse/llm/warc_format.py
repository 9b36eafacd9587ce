"""The WARC record format and its Zstandard container: a dictionary frame, then one per record."""

import base64
import hashlib
import math
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO

import zstandard

# Magic numbers for Zstandard frames, including the skippable frame WARC uses for a dictionary.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")
REQUIRED_HEADERS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
    "conversion": ("warc-target-uri",),
}

LEVEL = 3
DICTIONARY_BYTES = 32 << 10
TRAINING_BYTES = 2 << 20
MAX_DICTIONARY_BYTES = 8 << 20
MAX_RECORD_BYTES = 1 << 30

_BLANK_LINE = b"\r\n\r\n"
_HEADER_PATTERN = re.compile(r"([\w!#$%&'*+.^`|~-]+):[ \t]*(.*)")
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_RUN_LENGTH_BLOCK = 1
_FRAME_START_PATTERN = re.compile(re.escape(struct.pack("<I", FRAME_MAGIC)))
_SEARCH_BYTES = 1 << 18


class WarcError(ValueError):
    """Raised when an archive or record is malformed."""


@dataclass(frozen=True)
class Record:
    """A parsed WARC record. ``headers`` has lowercase keys."""

    headers: Mapping[str, str]
    block: bytes

    @property
    def payload(self) -> bytes | None:
        """The content block without its HTTP header, or None for a revisit record."""
        if self.headers["warc-type"] == "revisit":
            return None
        if self.headers.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """A record with the headers that have a value, and its ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join([VERSIONS[-1], *lines, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(content: bytes) -> Record:
    """Parse exactly one record and validate its headers, length and digests."""
    header_bytes, separator, body = content.partition(_BLANK_LINE)
    version, *lines = _LINE_FOLD_PATTERN.sub(
        " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if version not in VERSIONS or not separator:
        raise WarcError("The frame does not begin with a WARC header")
    fields = [_HEADER_PATTERN.fullmatch(line) for line in lines]
    if not all(fields):
        raise WarcError("A header line is malformed")
    headers = {field[1].lower(): field[2].rstrip(" \t") for field in fields}
    for name in REQUIRED_HEADERS + REQUIRED_HEADERS_BY_TYPE.get(
        headers.get("warc-type"), ()
    ):
        if not headers.get(name):
            raise WarcError(f"The header {name} is missing")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise WarcError("The date is malformed")
    record = Record(headers, body[: -len(_BLANK_LINE)])
    declared_length = headers["content-length"].lstrip("0") or "0"
    if declared_length != str(len(record.block)) or not body.endswith(_BLANK_LINE):
        raise WarcError("The record does not end where its Content-Length says")
    _check_digest(headers.get("warc-block-digest"), record.block)
    if not headers.keys() & {"warc-truncated", "warc-segment-number"}:
        _check_digest(headers.get("warc-payload-digest"), record.payload)
    return record


def _check_digest(digest_header: str | None, content: bytes | None) -> None:
    algorithm, _, expected = (
        (digest_header or "").lower().replace("-", "").partition(":")
    )
    if content is not None and algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        encoded_digests = digest.hex(), base64.b32encode(
            digest
        ).decode().lower().rstrip("=")
        if expected.rstrip("=") not in encoded_digests:
            raise WarcError("The content does not match its digest")


def write_archive(stream: BinaryIO, records: Iterable[bytes]) -> int:
    """Write compressed records to ``stream`` and return the record count.

    The compression dictionary is trained on the leading records. If there are too few to train
    on, the dictionary is omitted, which the format allows.
    """
    records, samples, n_bytes = iter(records), [], 0
    while n_bytes < TRAINING_BYTES and (record := next(records, None)):
        samples.append(record)
        n_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=200, d=8, level=LEVEL
        )
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        stream.write(
            struct.pack("<II", DICTIONARY_MAGIC, len(compressed_dict)) + compressed_dict
        )
    compressor = zstandard.ZstdCompressor(LEVEL, dictionary, write_checksum=True)
    n_records = 0
    for record in chain(samples, records):
        stream.write(compressor.compress(record))
        n_records += 1
    return n_records


def read_archive(
    stream: BinaryIO,
    start: int = 0,
    end: float = math.inf,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> Iterator[tuple[int, Record | WarcError]]:
    """Yield ``(offset, record)`` for each record frame, or ``(offset, error)`` if it is invalid.

    ``start`` must be a frame boundary, and all frames starting before ``end`` are read. Reading
    continues past a corrupt frame and stops when the next frame cannot be located.
    """
    offset = start
    try:
        decompressor = _load_decompressor(stream)
        stream.seek(start)
        while offset < end and (frame := _next_frame(stream, max_record_bytes)):
            if _magic(frame) == FRAME_MAGIC:
                try:
                    yield offset, parse_record(
                        _decompress(decompressor, frame, max_record_bytes)
                    )
                except WarcError as error:
                    yield offset, error
            elif _magic(frame) == DICTIONARY_MAGIC and offset:
                raise WarcError("A dictionary frame must come first")
            offset += len(frame)
    except (WarcError, zstandard.ZstdError) as error:
        yield offset, WarcError(str(error))


def find_record(stream: BinaryIO, start: int, end: int) -> int | None:
    """Return the offset of the first valid record in a byte range, or None if there is none.

    This is only a candidate frame boundary, since a payload may contain a nested archive.
    """
    for chunk_start in range(start, end, _SEARCH_BYTES):
        stream.seek(chunk_start)
        for match in _FRAME_START_PATTERN.finditer(
            stream.read(min(_SEARCH_BYTES, end - chunk_start) + 3)
        ):
            offset, record = next(read_archive(stream, chunk_start + match.start()))
            if isinstance(record, Record):
                return offset
    return None


def skip_frames(stream: BinaryIO, start: int, end: int) -> int | None:
    """Return the offset where ``read_archive`` would stop, without decompressing any frames.

    Returns None if the framing is truncated or corrupt.
    """
    offset = stream.seek(start)
    try:
        while offset < end and (frame := _next_frame(stream)):
            offset += len(frame)
    except (WarcError, zstandard.ZstdError):
        return None
    return offset


def _magic(frame: bytes) -> int:
    return int.from_bytes(frame[:4], "little")


def _next_frame(stream: BinaryIO, max_bytes: int = MAX_RECORD_BYTES) -> bytes:
    """Read the next regular or skippable frame in full. Returns empty bytes at EOF."""
    magic = stream.read(4)
    if _magic(magic) == FRAME_MAGIC:
        return _read_frame(stream, magic, max_bytes)
    if _magic(magic) in SKIPPABLE_MAGICS:
        header = magic + _read(stream, 4)
        size = int.from_bytes(header[4:], "little")
        if size > MAX_DICTIONARY_BYTES:
            raise WarcError("A skippable frame is too large")
        return header + _read(stream, size)
    if magic:
        raise WarcError("No Zstandard frame begins here")
    return b""


def _read(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise WarcError("The archive ends within a frame")
    return data


def _read_frame(stream: BinaryIO, magic: bytes, max_bytes: int) -> bytes:
    """Read a frame without decompressing it, using its block headers to find the end."""
    frame = bytearray(magic + _read(stream, 1))
    frame += _read(stream, zstandard.frame_header_size(frame) - len(frame))
    has_checksum = zstandard.get_frame_parameters(frame).has_checksum
    is_last = False
    while not is_last:
        frame += _read(stream, 3)
        header = int.from_bytes(frame[-3:], "little")
        is_last = header & 1
        block_type = header >> 1 & 3
        block_size = header >> 3
        frame += _read(stream, 1 if block_type == _RUN_LENGTH_BLOCK else block_size)
        if len(frame) > 2 * max_bytes:
            raise WarcError(f"The frame holds more than {max_bytes} bytes")
    return bytes(frame + _read(stream, 4 * has_checksum))


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    try:
        if zstandard.frame_content_size(frame) > max_bytes:
            raise WarcError(f"The frame holds more than {max_bytes} bytes")
        return decompressor.decompress(frame, max_output_size=max_bytes)
    except zstandard.ZstdError as error:
        raise WarcError(f"The frame cannot be decoded: {error}") from None


def _load_decompressor(stream: BinaryIO) -> zstandard.ZstdDecompressor:
    """Create a decompressor, using the raw or compressed dictionary in the first frame, if any."""
    stream.seek(0)
    if _magic(stream.read(4)) != DICTIONARY_MAGIC:
        return zstandard.ZstdDecompressor()
    stream.seek(0)
    dictionary = _next_frame(stream)[8:]
    if _magic(dictionary) == FRAME_MAGIC:
        dictionary = _decompress(
            zstandard.ZstdDecompressor(), dictionary, MAX_DICTIONARY_BYTES
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
