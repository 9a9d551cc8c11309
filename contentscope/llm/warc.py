"""Metadata and plain-text records derived from WARC responses.

Each response gives two records that name it in WARC-Refers-To: ``metadata``
with the response's HTTP headers and digests, and ``conversion`` with the
page's text. Records come as bytes; written one after another they are a WARC
file.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentscope.llm.html_text import page_lines

SCHEMA = ("record_id string, record_type string, refers_to string, target_uri string, warc_date string, "
          "content_type string, block_digest string, record binary")
_CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
_CHUNK = re.compile(rb"([0-9a-f]+)[ \t]*(?:;[^\r\n]*)?\r\n", re.I)


def digest(data: bytes) -> str:
    """``sha1:`` and the hash in base 32, as WARC files write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of an HTTP response; a block without an empty line is all headers."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = re.sub(rb"\r\n[ \t]+", b" ", head).decode("latin-1").split("\r\n")
    headers = [(name.strip(), value.strip()) for name, colon, value in (line.partition(":") for line in lines) if colon]
    return status, headers, body


def _joined(body: bytes) -> bytes:
    """A chunked body in one piece; one without chunk sizes stays as it is."""
    parts, at = [], 0
    while size := _CHUNK.match(body, at):
        length = int(size[1], 16)
        parts.append(body[size.end():size.end() + length])
        at = size.end() + length + 2
        if not length:
            break
    return b"".join(parts) if parts else body


def _inflated(body: bytes) -> bytes:
    """A gzip or deflate body unpacked, as far as it goes if it is cut off; one that isn't packed stays as it is."""
    parts, rest = [], body
    try:
        while rest:
            member = zlib.decompressobj(zlib.MAX_WBITS + 32)  # either header
            parts.append(member.decompress(rest))
            rest = member.unused_data
    except zlib.error:
        pass  # what follows the last member is padding
    return b"".join(parts) if parts else body


def plain_body(headers: list[tuple[str, str]], body: bytes) -> bytes:
    """The body without its chunked, gzip and deflate encodings. Archives often undo these but keep the headers."""
    codings = " ".join(value.lower() for name, value in headers
                       if name.lower() in ("transfer-encoding", "content-encoding"))
    if "chunked" in codings:
        body = _joined(body)
    return _inflated(body) if "gzip" in codings or "deflate" in codings else body


def body_text(headers: list[tuple[str, str]], body: bytes) -> str:
    """The text of a page, all of it: one line for each block, title and menus included. Other kinds of text stay as they are."""
    body = plain_body(headers, body)
    kind = next((value for name, value in headers if name.lower() == "content-type"), "text/html")
    charset = _CHARSET.search(kind.encode("latin-1", "replace")) or _CHARSET.search(body[:1024])
    try:
        text = body.decode(charset[1].decode() if charset else "utf-8", "replace")
    except LookupError:
        text = body.decode("utf-8", "replace")
    if "html" in kind.lower():
        return "\n".join(page_lines(text, furniture=True)[0])
    return text if kind.lower().startswith("text/") else ""


def write_record(headers: list[tuple[str, str | None]], block: bytes) -> bytes:
    """A WARC 1.1 record; headers without a value are left out."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers if value is not None),
             f"Content-Length: {len(block)}"]
    return re.sub(r"[\r\n]+(?!\Z)", "\r\n", "\r\n".join(lines)).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _derive(record_id: str | None, uri: str | None, date: str | None, block: bytes) -> list[tuple]:
    status, headers, body = split_response(block)
    fields = [("http-status", status), ("source-block-digest", digest(block)), ("source-payload-digest", digest(body)),
              *((f"http-header-{name.lower()}", value) for name, value in headers)]
    metadata = "".join(f"{name}: {value}\r\n" for name, value in fields).encode()
    text = body_text(headers, body).encode()
    source = record_id or f"{uri} {date} {digest(block)}"
    rows = []
    for kind, content_type, data in (("metadata", "application/warc-fields", metadata), ("conversion", "text/plain; charset=UTF-8", text)):
        own_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>"
        record = write_record([("WARC-Type", kind), ("WARC-Record-ID", own_id), ("WARC-Refers-To", record_id),
                               ("WARC-Target-URI", uri), ("WARC-Date", date), ("WARC-Block-Digest", digest(data)),
                               ("Content-Type", content_type)], data)
        rows.append((own_id, kind, record_id, uri, date, content_type, digest(data), record))
    return rows


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for each WARC response: ``metadata`` and ``conversion``.

    ``responses`` has ``record_id``, ``target_uri``, ``warc_date`` (strings, as
    in the record's headers) and ``block`` (the HTTP response as bytes). The new
    ids follow from the response's, so a rerun gives the same ones. A null
    ``record_id``, ``target_uri`` or ``warc_date`` is left out of the records; a
    null block is an empty one. Repeated responses give repeated records. Bodies
    that are no text have an empty conversion. Further columns are not carried.
    """
    from pyspark.sql.types import _parse_datatype_string

    kind = "array<struct<" + SCHEMA.replace(" string", ":string").replace(" binary", ":binary") + ">>"
    names = [f.name for f in _parse_datatype_string(SCHEMA).fields]

    def derive(ids: pa.Array, uris: pa.Array, dates: pa.Array, blocks: pa.Array) -> pa.Array:
        rows = [[dict(zip(names, r)) for r in _derive(i.as_py(), u.as_py(), d.as_py(), b.as_py() or b"")]
                for i, u, d, b in zip(ids, uris, dates, blocks)]
        item = pa.struct([(n, pa.binary() if n == "record" else pa.string()) for n in names])
        return pa.array(rows, pa.list_(item))

    records = F.arrow_udf(derive, kind)("record_id", "target_uri", "warc_date", "block")
    return responses.select(F.explode(records).alias("r")).select("r.*")
