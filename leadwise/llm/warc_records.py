"""Encode and decode WARC 1.1 (ISO 28500) records, each stored as one gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import BinaryIO

GZIP_WBITS = 16 + zlib.MAX_WBITS
GZIP_MAGIC = b"\x1f\x8b\x08"
HEADER_TERMINATOR = b"\r\n\r\n"
READ_BYTES = 1 << 14
MAX_HEADER_BYTES = 1 << 20


def sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(
    headers: Mapping[str, str | None], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a gzip member, omitting headers whose value is None."""
    headers = {
        **headers,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    raw_header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        raw_header + HEADER_TERMINATOR + block + HEADER_TERMINATOR,
        compression_level,
        GZIP_WBITS,
    )


def _find_next_member(archive: BinaryIO, position: int) -> int:
    """Return the offset of the first gzip header at or after `position`, or of EOF if none."""
    archive.seek(position)
    window = b""
    while chunk := archive.read(READ_BYTES):
        window = window[1 - len(GZIP_MAGIC) :] + chunk
        position += len(chunk)
        if (match_index := window.find(GZIP_MAGIC)) >= 0:
            return position - len(window) + match_index
    return position


def _iter_gzip_members(
    archive: BinaryIO, most_bytes: int
) -> Iterator[tuple[int, int, bytes, str | None]]:
    """Decompress each gzip member in chunks and yield (offset, compressed size, content, error)."""
    offset, pending = 0, b""
    while pending := pending or archive.read(READ_BYTES):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        parts = []
        size = 0
        end = offset
        try:
            while pending and not decompressor.eof:
                part = decompressor.decompress(pending)
                size, end = size + len(part), end + len(pending) - len(
                    decompressor.unused_data
                )
                if size <= most_bytes:
                    parts.append(part)
                pending = decompressor.unused_data or archive.read(READ_BYTES)
            error = (
                "truncated"
                if not decompressor.eof
                else "too_large" if size > most_bytes else None
            )
        except zlib.error:
            error = "bad_gzip"
        if not decompressor.eof:
            end = _find_next_member(archive, offset + 1)
            pending = b""
            archive.seek(end)
        yield offset, end - offset, b"".join(parts), error
        offset = end


def _decompress_member(archive: BinaryIO, offset: int) -> Iterator[bytes]:
    """Yield the decompressed content of the gzip member at `offset` in chunks."""
    archive.seek(offset)
    decompressor = zlib.decompressobj(GZIP_WBITS)
    while not decompressor.eof and (chunk := archive.read(READ_BYTES)):
        yield decompressor.decompress(chunk)


class _DigestVerifier:
    """Incrementally verifies an `algorithm:value` digest encoded in base32 or hex.

    Verification passes if the digest is missing or its algorithm is unsupported.
    """

    def __init__(self, expected_digest: str | None):
        algorithm, _, self.value = (expected_digest or "").lower().partition(":")
        algorithm = algorithm.replace("-", "")
        is_supported = algorithm in ("md5", "sha1", "sha256", "sha512")
        self.state = hashlib.new(algorithm) if is_supported else None

    def update(self, part: bytes) -> None:
        if self.state:
            self.state.update(part)

    def holds(self) -> bool:
        if not self.state:
            return True
        digest = self.state.digest()
        base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
        return self.value.rstrip("=") in (base32_digest, digest.hex())


def _split_header(
    parts: Iterator[bytes], most_bytes: int
) -> tuple[bytes | None, Iterator[bytes]]:
    """Split a stream at the first blank line into the header and the remaining chunks.

    The header is None if it exceeds `most_bytes`.
    """
    header_parts, size, tail = [], 0, b""
    for part in parts:
        before, separator, after = (tail + part).partition(HEADER_TERMINATOR)
        if not separator:
            before, tail = (
                before[: 1 - len(HEADER_TERMINATOR)],
                before[1 - len(HEADER_TERMINATOR) :],
            )
        if (size := size + len(before)) <= most_bytes:
            header_parts.append(before)
        if separator:
            parts, tail = chain([after], parts), b""
            break
    return b"".join(header_parts) + tail if size <= most_bytes else None, parts


def _parse_header_fields(raw_header: bytes) -> dict[str, str]:
    """Parse the fields after the version line, lowercasing names and unfolding continued lines."""
    text = (
        raw_header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in text.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}


def _decode_record(
    parts: Iterator[bytes], max_header_bytes: int, keeps_payload: bool
) -> dict:
    """Parse and verify a record from a stream of chunks. Only its headers need to fit in memory."""
    raw_header, remaining_parts = _split_header(parts, max_header_bytes)
    if not raw_header or not raw_header.startswith(b"WARC/"):
        return {"status": "bad_header"}
    headers = _parse_header_fields(raw_header)
    content_length = headers.get("content-length", "")
    if not content_length.isdecimal() or len(content_length) > 18:
        return {"status": "bad_header"}
    # A revisit's payload digest belongs to the referenced record, so it can't be verified here.
    is_revisit = headers.get("warc-type") == "revisit"
    payload_verifier = _DigestVerifier(
        None if is_revisit else headers.get("warc-payload-digest")
    )
    block_verifier = _DigestVerifier(headers.get("warc-block-digest"))
    trailer = bytearray()

    def iter_block(bytes_left: int) -> Iterator[bytes]:
        for part in remaining_parts:
            trailer.extend(
                part[
                    bytes_left : bytes_left + len(HEADER_TERMINATOR) + 1 - len(trailer)
                ]
            )
            block_verifier.update(block_part := part[:bytes_left])
            bytes_left -= len(block_part)
            yield block_part

    http_header = None
    payload = iter_block(int(content_length))
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_header, payload = _split_header(payload, max_header_bytes)
    payload_parts, payload_bytes = [], 0
    for part in payload:
        payload_verifier.update(part)
        payload_bytes += len(part)
        if keeps_payload:
            payload_parts.append(part)

    record = {"headers": list(headers.items())}
    if trailer != HEADER_TERMINATOR:
        return record | {"status": "bad_length"}
    if http_header is not None:
        record["http_head"] = http_header.decode("latin-1")
    if keeps_payload:
        record["payload"] = b"".join(payload_parts)
    status = "ok" if keeps_payload else "too_large"
    if not block_verifier.holds():
        status = "bad_block_digest"
    elif not payload_verifier.holds():
        status = "bad_payload_digest"
    return record | {"status": status, "payload_bytes": payload_bytes}


def read_records(archive: BinaryIO, most_bytes: int) -> Iterator[dict]:
    """Yield an archive's records in order, with only a byte range and `status` for corrupt data.

    Records larger than `most_bytes` are decompressed a second time and verified without buffering
    the payload.
    """
    max_header_bytes = max(most_bytes, MAX_HEADER_BYTES)
    for offset, stored_bytes, content, error in _iter_gzip_members(archive, most_bytes):
        if error == "too_large":
            position = archive.tell()
            record = _decode_record(
                _decompress_member(archive, offset),
                max_header_bytes,
                keeps_payload=False,
            )
            archive.seek(position)
        elif error:
            record = {"status": error}
        else:
            record = _decode_record(
                iter([content]), max_header_bytes, keeps_payload=True
            )
        yield {"offset": offset, "stored_bytes": stored_bytes, **record}
