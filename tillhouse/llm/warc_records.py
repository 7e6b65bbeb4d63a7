"""Serialise and parse WARC 1.1 response records and identical-payload revisit records."""

import base64
import hashlib
import io
import string
import uuid
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


class Page(NamedTuple):
    """The id and URL of a captured page."""

    id: int | None
    url: str | None

    @property
    def target_uri(self) -> str:
        """The URL with header-unsafe characters percent-encoded, or a URN if there is no URL."""
        return (
            quote(self.url, safe=string.punctuation)
            if self.url
            else f"urn:page:{self.id}"
        )

    def record_id(self, digest: str, captured_at: datetime) -> str:
        """Return a deterministic id, so a revisit can reference the record without reading it."""
        name = f"{self.target_uri} {self.id} {digest} {captured_at}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


class Record(NamedTuple):
    """A parsed WARC record. Revisit records have a digest but no payload."""

    record_id: str | None
    record_type: str | None
    page_id: int | None
    url: str | None
    date: str | None
    refers_to_record: str | None
    payload_digest: str | None
    payload_bytes: int | None
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    page: Page,
    payload: bytes,
    digest: str,
    captured_at: datetime,
    original: Page | None,
) -> bytes:
    """Serialise a response record, or a revisit record referencing ``original`` if given."""
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    block = _HTTP_HEAD % len(payload) + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest, captured_at),
        "WARC-Date": date,
        "WARC-Target-URI": page.target_uri,
        "WARC-Page-ID": page.id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = original.record_id(digest, captured_at)
        fields["WARC-Refers-To-Target-URI"] = original.target_uri
        fields["WARC-Refers-To-Date"] = date
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield all records in a stream. Raises ``ValueError`` on truncation or a digest mismatch."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("no WARC record starts here")
        fields = _read_header_fields(stream)
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError("a WARC record is cut short")
        yield _build_record(fields, block)


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Read header fields up to the next blank line, keyed by lowercase name."""
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields


def _build_record(fields: dict[str, str], block: bytes) -> Record:
    algorithm, _, expected_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    digest = (
        expected_digest if algorithm == "SHA1" and len(expected_digest) == 32 else None
    )
    payload = None
    if fields.get("warc-type") != "revisit":
        body = io.BytesIO(block)
        if fields.get("content-type", "").startswith("application/http"):
            _read_header_fields(body)
        payload, expected_digest = body.read(), digest
        digest = payload_digest(payload)
        if expected_digest not in (None, digest) and "warc-truncated" not in fields:
            raise ValueError("a payload does not match its digest")
    page_id = fields.get("warc-page-id", "")
    return Record(
        record_id=fields.get("warc-record-id"),
        record_type=fields.get("warc-type"),
        page_id=int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        url=fields.get("warc-target-uri"),
        date=fields.get("warc-date"),
        refers_to_record=fields.get("warc-refers-to"),
        payload_digest=digest,
        payload_bytes=None if payload is None else len(payload),
        payload=payload,
    )
