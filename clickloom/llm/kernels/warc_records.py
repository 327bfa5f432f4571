"""Serialise WARC 1.1 records into archives and recover records from corrupt archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER_TERMINATOR = b"\r\n\r\n"
_VERSION_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_PATTERN.pattern
)
_HEADER_FIELD_PATTERN = re.compile(r"([!-9;-~]+):(.*)")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_HEADER_BYTES = 2**20
_MAX_MEMBER_BYTES = 2**30
_BATCH_BYTES = 4 * 2**20


class CorruptRecordError(Exception):
    """Raised for an invalid record. ``remains`` holds any bytes decompressed from a truncated gzip member."""

    def __init__(self, reason: str, partial_content: bytes = b"") -> None:
        super().__init__(reason)
        self.remains = partial_content


def build_archives(
    batches: Iterator[pa.RecordBatch], date: str, target_size: int
) -> Iterator[bytes]:
    """Yield archives of about ``target_size`` bytes: a warcinfo record, then one gzip member per page."""
    archive = bytearray()
    for batch in batches:
        for start in range(0, len(batch), 256):
            for page in batch.slice(start, 256).to_pylist():
                if not archive:
                    archive += _compress_record(_build_warcinfo_record(page, date))
                archive += _compress_record(_build_page_record(page, date))
                if len(archive) >= target_size:
                    yield _ensure_trailing_zero_byte(archive)
                    archive.clear()
    if archive:
        yield _ensure_trailing_zero_byte(archive)


def recover_records(data: bytes, nested: bool = False) -> Iterator[dict]:
    """Yield an archive's valid records and gaps (corrupt byte ranges), which together cover all its bytes.

    After a validation failure, scanning resumes at the next gzip header or version line. All entries
    within a gzip member are reported with that member's offset and length.

    A truncated member is a gap, but it can hold many records if the archive was compressed as a
    whole. Those with a verified block digest are also reported, using the gap's byte range.
    """
    offset, gap, recovered, recovered_ids = 0, None, [], set()
    while offset < len(data):
        try:
            if data.startswith(_GZIP_MAGIC, offset) and not nested:
                content, end = _decompress_member(data, offset)
                entries = recover_records(content, nested=True)
            else:
                record, end = _parse_record(data, offset)
                # Skip duplicates: the scan finds recovered records again if their member was stored uncompressed.
                if record["headers"]["warc-record-id"] in recovered_ids:
                    raise CorruptRecordError("repeated_record")
                entries = [record]
        except CorruptRecordError as error:
            gap = gap or {"offset": offset, "damage": str(error)}
            for record in filter(
                _has_digest, recover_records(error.remains, nested=True)
            ):
                recovered.append(record)
                recovered_ids.add(record["headers"]["warc-record-id"])
            next_match = _RECORD_START_PATTERN.search(data, offset + 1)
            offset = next_match.start() if next_match else len(data)
            continue
        if gap:
            yield from _build_gap_entries(gap, recovered, data, offset)
        yield from (
            entry | {"offset": offset, "length": end - offset} for entry in entries
        )
        offset, gap, recovered = end, None, []
    if gap:
        yield from _build_gap_entries(gap, recovered, data, offset)


def salvage_files(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for entry in recover_records(content.as_py()):
                rows.append(entry | {"archive": path})
                buffered_bytes += len(entry["payload"]) + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _compress_record(record: bytes) -> bytes:
    return gzip.compress(record, compresslevel=6, mtime=0)


def _ensure_trailing_zero_byte(archive: bytearray) -> bytes:
    """Pad with an empty gzip member if the last byte is nonzero, as when the last record is 16 MiB or more."""
    return bytes(archive) + (_compress_record(b"") if archive[-1] else b"")


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else "about:blank"


def _record(fields: Mapping[str, object], block: bytes) -> bytes:
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(
        ("\r\n".join(lines).encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR)
    )


def _build_warcinfo_record(first_page: dict, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(
            "warcinfo", first_page["page_id"], first_page["digest"], date
        ),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _record(fields, b"software: clickloom\r\nformat: WARC File Format 1.1\r\n")


def _build_page_record(page: dict, date: str) -> bytes:
    """Build a response record or, for a duplicate, a header-only revisit record that references the original."""
    payload = page["payload"]
    original = page["original"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(
            page["page_id"], page["url"], page["digest"], date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _record(fields, http_header.encode() + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], page["digest"], date
        ),
        "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _record(fields | revisit_fields, http_header.encode())


def _build_gap_entries(
    gap: dict, recovered: list[dict], data: bytes, end: int
) -> list[dict]:
    """Return the records recovered from a gap, followed by the gap entry with its raw bytes."""
    byte_range = {"offset": gap["offset"], "length": end - gap["offset"]}
    return [
        entry | byte_range
        for entry in (*recovered, gap | {"payload": data[gap["offset"] : end]})
    ]


def _has_digest(entry: dict) -> bool:
    return (
        entry.get("headers", {}).get("warc-block-digest", "").lower().partition(":")[0]
        in _DIGEST_ALGORITHMS
    )


def _decompress_member(data: bytes, offset: int) -> tuple[bytes, int]:
    """Decompress the gzip member at ``offset`` and return its content and end offset."""
    decompressor = zlib.decompressobj(wbits=31)
    content = bytearray()
    while not decompressor.eof:
        chunk = data[offset : offset + 2**14]
        if not chunk:
            raise CorruptRecordError("truncated_member", bytes(content))
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise CorruptRecordError("corrupt_member") from error
        if len(content) > _MAX_MEMBER_BYTES:
            raise CorruptRecordError("oversized_member")
        offset += len(chunk)
    return bytes(content), offset - len(decompressor.unused_data)


def _parse_record(data: bytes, offset: int) -> tuple[dict, int]:
    """Parse the uncompressed record at ``offset`` and return it with its end offset."""
    version = _VERSION_PATTERN.match(data, offset)
    if not version:
        raise CorruptRecordError("no_version_line")
    header_end = data.find(_HEADER_TERMINATOR, offset, offset + _MAX_HEADER_BYTES)
    headers = _parse_headers(data[version.end() : max(header_end, 0)])
    start = header_end + len(_HEADER_TERMINATOR)
    end = start + int(headers["content-length"])
    if not data.startswith(_HEADER_TERMINATOR, end):
        raise CorruptRecordError("wrong_length")
    block = data[start:end]
    if not _matches_digest(block, headers.get("warc-block-digest", "")):
        raise CorruptRecordError("wrong_digest")
    record = {"headers": headers, "payload": block}
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_HEADER_TERMINATOR)
        record |= {"http_header": http_header.decode("latin-1"), "payload": payload}
    return record, end + len(_HEADER_TERMINATOR)


def _parse_headers(header: bytes) -> dict[str, str]:
    """Parse fields into a dict keyed by lowercase name, unfolding lines and joining repeated fields' values."""
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    ):
        field = _HEADER_FIELD_PATTERN.fullmatch(line)
        name = field and field[1].lower()
        if not field or name in fields and name in _REQUIRED_HEADERS:
            raise CorruptRecordError("bad_header")
        fields[name] = (
            f"{fields[name]}, {field[2].strip()}"
            if name in fields
            else field[2].strip()
        )
    if not all(map(fields.get, _REQUIRED_HEADERS)) or not re.fullmatch(
        "[0-9]{1,15}", fields["content-length"]
    ):
        raise CorruptRecordError("bad_header")
    return fields


def _matches_digest(block: bytes, digest_header: str) -> bool:
    """Check a block against its ``algorithm:value`` digest. A missing digest or unknown algorithm passes."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
