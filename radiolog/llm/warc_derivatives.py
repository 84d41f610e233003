"""Metadata and plain-text records derived from archived web responses (WARC 1.1).

Every response record gives a ``metadata`` record, with the headers of the source and what
was found out about it, and a ``conversion`` record with the page's text. Both refer to the
response by its record id and carry digests of their own.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

_HIDDEN = re.compile(r"<(?:(script|style|noscript|template|head)\b|!--)", re.I)
_TITLE = re.compile(r"<(title)\b", re.I)
_LANGUAGE = re.compile(r"""<html\b[^<>]*?\blang\s*=\s*["']?([\w-]+)""", re.I)
_BREAK = re.compile(r"</?(?:p|div|br|h[1-6]|li|ul|ol|tr|table|section|article|header|footer|nav|pre|blockquote)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-z!][^>]*>", re.I)
SCHEMA = (
    "source_id string, record_type string, record_id string, refers_to string, target_uri string, date string, "
    "payload_digest string, block_digest string, content string, error string, record binary"
)
_ARROW = pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.string()) for c in SCHEMA.split(", ")])


def digest(block: bytes) -> str:
    """SHA-1 in the notation of WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def write_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """One WARC record; headers without a value are left out."""
    lines = [f"{k}: {v}" for k, v in headers.items() if v is not None] + [f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def _header_lines(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first, {k.strip().lower(): v.strip() for k, _, v in pairs if k.strip()}


def read_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers, their names in lower case, and block of a WARC record."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, headers = _header_lines(head)
    if not found or not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    size = headers.get("content-length", "")
    if not size.isdigit() or int(size) > len(rest):
        raise ValueError("block shorter than its Content-Length")
    return headers, rest[: int(size)]


def _unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while at < len(body):
        line, _, _ = body[at : at + 64].partition(b"\r\n")
        size = int(line.split(b";")[0], 16)
        at += len(line) + 2
        if not size:
            break
        parts.append(body[at : at + size])
        at += size + 2
    return b"".join(parts)


def _decompressed(body: bytes) -> tuple[bytes, str | None]:
    """All members of a compressed body, as far as they go, and what is wrong with it."""
    parts: list[bytes] = []
    while body.strip(b"\0"):
        member = zlib.decompressobj(zlib.MAX_WBITS | 32)
        try:
            parts.append(member.decompress(body))
        except zlib.error:
            if not parts:
                raise
            return b"".join(parts), "compressed body is followed by other bytes"
        if not member.eof:
            return b"".join(parts), "compressed body ends early"
        body = member.unused_data
    return b"".join(parts), None


def http_response(block: bytes) -> tuple[str, dict[str, str], bytes, str | None, str | None]:
    """Status line, headers, payload as sent, and decoded text of an HTTP response, and what
    is wrong with its body. A body in an unknown encoding has no text."""
    head, found, payload = block.partition(b"\r\n\r\n")
    status, headers = _header_lines(head)
    if not found or not status.startswith("HTTP/"):
        raise ValueError("not an HTTP response")
    body = _unchunked(payload) if headers.get("transfer-encoding", "").lower() == "chunked" else payload
    problem = None
    for encoding in reversed(headers.get("content-encoding", "").lower().split(",")):
        if encoding.strip() in ("gzip", "x-gzip", "deflate"):
            body, wrong = _decompressed(body)
            problem = problem or wrong
        elif encoding.strip() not in ("", "identity"):
            return status, headers, payload, None, f"unknown content encoding {encoding.strip()}"
    charset = re.search(r"charset=\"?([\w-]+)", headers.get("content-type", ""), re.I)
    try:
        return status, headers, payload, body.decode(charset[1] if charset else "utf-8", "replace"), problem
    except LookupError:
        return status, headers, payload, body.decode("utf-8", "replace"), problem


def _elements(page: str, opening: re.Pattern) -> Iterator[tuple[int, int, int, int]]:
    """Elements that begin as given, and comments: where each starts, and where its content
    starts and ends, and its end. Elements inside others are passed over, and so are those
    without an end: once an end is missing, it is not looked for again, so damaged pages take
    no longer than others."""
    at, endless = 0, set()
    while found := opening.search(page, at):
        name = (found[1] or "").lower()
        at = found.end()
        start = page.find(">", at) + 1 if name else at
        if not start:
            return
        if name not in endless:
            end = re.compile(rf"</{name}\s*>" if name else "-->", re.I).search(page, start)
            if end:
                yield found.start(), start, end.start(), end.end()
                at = end.end()
            else:
                endless.add(name)


def _replaced(pattern: re.Pattern, new: str, page: str) -> str:
    """``page`` with all tags of a pattern replaced. No tag ends after the last bracket, so the
    text behind it is not searched."""
    last = page.rfind(">") + 1
    return pattern.sub(new, page[:last]) + page[last:]


def page_text(page: str) -> str:
    """Visible text of an HTML page: one line for each block, entities resolved."""
    shown, at = [], 0
    for start, _, _, end in _elements(page, _HIDDEN):
        shown += page[at:start], " "
        at = end
    text = html.unescape(_replaced(_TAG, "", _replaced(_BREAK, "\n", "".join(shown) + page[at:])))
    return "\n".join(filter(None, (" ".join(line.split()) for line in text.split("\n"))))


def derive(record: bytes | None) -> list[dict]:
    """The rows of one source record. Records other than responses give none; one that
    cannot be read gives a row that only says why."""
    try:
        headers, block = read_record(record or b"")
        if headers.get("warc-type") != "response":
            return []
        status, sent, payload, page, problem = http_response(block)
    except (ValueError, zlib.error) as error:
        return [{"record_type": "unreadable", "error": str(error)}]
    source = headers.get("warc-record-id") or f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, digest(record))}>"
    is_page = "html" in sent.get("content-type", "html").lower()
    text = page_text(page) if is_page and page is not None else page
    title = next((page[a:b] for _, a, b, _ in _elements(page or "", _TITLE)), None)
    language = _LANGUAGE.search(page or "")
    facts = {
        "source-status": status,
        **{f"source-{k}": v for k, v in sent.items()},
        "title": " ".join(html.unescape(title).split()) if title is not None else None,
        "language": language[1] if language else None,
        "text-length": None if text is None else str(len(text)),
    }
    payload_digest = headers.get("warc-payload-digest") or digest(payload)
    about = "".join(f"{k}: {v}\r\n" for k, v in facts.items() if v is not None)
    rows = []
    for kind, media, content in (("metadata", "application/warc-fields", about), ("conversion", "text/plain; charset=utf-8", text)):
        if content is None:
            continue
        body = content.encode("utf-8", "replace")
        own = {
            "WARC-Type": kind,
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, source + kind)}>",
            "WARC-Refers-To": source,
            "WARC-Target-URI": headers.get("warc-target-uri"),
            "WARC-Date": headers.get("warc-date"),
            "WARC-Block-Digest": digest(body),
            "Content-Type": media,
        }
        rows.append(
            {
                "source_id": source,
                "record_type": kind,
                "record_id": own["WARC-Record-ID"],
                "refers_to": source,
                "target_uri": own["WARC-Target-URI"],
                "date": own["WARC-Date"],
                "payload_digest": payload_digest,
                "block_digest": own["WARC-Block-Digest"],
                "content": body.decode(),
                "error": problem,
                "record": write_record(own, body),
            }
        )
    return rows


def derived_records(records: DataFrame) -> DataFrame:
    """Metadata and conversion records for all responses in ``records`` (``record``, one
    whole WARC record a row), as columns and as ready ``record`` bytes.

    ``payload_digest`` is the source's. Repeated rows give equal records, as record ids
    follow from the source's. Null or damaged records give a row of type ``unreadable``
    with the ``error``. It also tells of compressed bodies that are damaged behind their
    beginning, whose text goes as far as they can be read, and of unknown content encodings,
    which give no conversion record. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = [row for record in batch.column(0).slice(start, 500) for row in derive(record.as_py())]
                yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    return records.select("record").mapInArrow(run, SCHEMA)
