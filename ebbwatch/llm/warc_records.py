"""Serialization and parsing of WARC 1.1 response and revisit records."""

from __future__ import annotations

from base64 import b32decode, b32encode
from collections.abc import Iterator
from hashlib import sha1
from string import punctuation
from urllib.parse import quote

from ebbwatch.errors import InputError

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, captured_at string, payload binary,"
    " payload_bytes long, payload_digest string, refers_to_record string, refers_to long"
)

WARC_VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_header(data: bytes, start: int) -> tuple[dict[str, str], int]:
    end = data.index(_BLANK_LINE, start)
    return dict(
        line.split(": ", 1) for line in data[start:end].decode().split("\r\n")[1:]
    ), end + len(_BLANK_LINE)


def format_record(page: dict, captured_at: str) -> bytes:
    """Serialize a page as a response record, or as a revisit (HTTP header, no payload) if it has an ``original``."""
    payload = page["payload"]
    original = page["original"]
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_header if original else http_header + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(page["url"] or NO_URL, safe=punctuation),
        "WARC-Payload-Digest": "sha1:" + b32encode(sha1(payload).digest()).decode(),
        "Page-ID": page["page_id"],
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{original['record_id']}>"
        fields["Refers-To-Page-ID"] = original["page_id"]
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header(WARC_VERSION, fields) + block + _BLANK_LINE


def parse_record(data: bytes, start: int) -> tuple[dict, int]:
    """Parse the record at ``start``. Return a dict matching ``RECORD_SCHEMA`` and the offset of the next record."""
    if not data.startswith(WARC_VERSION.encode(), start):
        raise InputError(f"no record begins at byte {start} of the frame")
    fields, block_start = _parse_header(data, start)
    http_header, payload_start = _parse_header(data, block_start)
    end = block_start + int(fields["Content-Length"])
    if not data.startswith(_BLANK_LINE, end):
        raise InputError(f"record {fields['WARC-Record-ID']} is not as long as it says")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    is_revisit = fields["WARC-Type"] == "revisit"
    record = {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "captured_at": fields["WARC-Date"],
        "payload": None if is_revisit else data[payload_start:end],
        "payload_bytes": int(http_header["Content-Length"]),
        "payload_digest": b32decode(
            fields["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
        "refers_to_record": (
            fields["WARC-Refers-To"].strip("<>") if is_revisit else None
        ),
        "refers_to": refers_to,
    }
    return record, end + len(_BLANK_LINE)


def parse_records(data: bytes) -> Iterator[dict]:
    start = 0
    while start < len(data):
        record, start = parse_record(data, start)
        yield record
