"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 * 1024
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def _label(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def _target(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters so the URL is safe to use in a header."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _record_id(
    page_id: int | None, url: str | None, sha1: bytes, duplicate_index: int
) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {sha1.hex()} {duplicate_index} {url}')}>"


def serialize_record(page: dict, duplicate_index: int, date: str, level: int) -> bytes:
    """Serialize a page as a compressed WARC record. The output does not depend on when or where it is written.

    `page` has `page_id`, `url`, `payload`, `payload_bytes`, `sha1` and, for a revisit, its `original`.
    `duplicate_index` is the number of identical pages that precede it.
    """
    original = page["original"]
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    block = http_headers.encode() + _BLANK_LINE + (b"" if original else page["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(
            page["page_id"], page["url"], page["sha1"], duplicate_index
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _target(page["url"]),
        "WARC-Payload-Digest": _label(page["sha1"]),
        "WARC-Block-Digest": _label(hashlib.sha1(block).digest()),
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Truncated": "length",
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], page["sha1"], 0
            ),
            "WARC-Refers-To-Target-URI": _target(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WBITS
    )


def members(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield the byte offset and decompressed content of each gzip member in a stream."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        start = offset
        while not decompressor.eof:
            if not (pending := pending or stream.read(_READ_BYTES)):
                raise ValueError(f"the record at byte {start} is cut off")
            chunks.append(decompressor.decompress(pending))
            offset += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield start, b"".join(chunks)


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}, body


def parse_record(record: bytes) -> dict:
    """Parse a decompressed record written by `serialize_record`. Raises ValueError on a digest mismatch."""
    fields, body = _split_headers_and_body(record)
    block = body[: int(fields["content-length"])]
    http_headers, payload = _split_headers_and_body(block)
    is_revisit = fields["warc-type"] == "revisit"
    sha1 = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
    block_digest_matches = (
        _label(hashlib.sha1(block).digest()) == fields["warc-block-digest"]
    )
    if not block_digest_matches or not (
        is_revisit or hashlib.sha1(payload).digest() == sha1
    ):
        raise ValueError(f"record {fields['warc-record-id']} doesn't match its digest")
    return {
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields["warc-target-uri"],
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "refers_to": int(fields["refers-to-page-id"]) if is_revisit else None,
        "payload_bytes": (
            int(http_headers["content-length"]) if is_revisit else len(payload)
        ),
        "payload_digest": sha1.hex(),
        "payload": None if is_revisit else payload,
    }
