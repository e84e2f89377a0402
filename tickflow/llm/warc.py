"""Derivatives of WARC response records: metadata and plain-text conversion records."""

from __future__ import annotations

import json
import re
import uuid
import zlib
from base64 import b32encode
from hashlib import sha1
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.html_blocks import text_blocks

LINK = re.compile(r"<(a|area|img|link|script|iframe|source)\b[^<>]*?\s(href|src)\s*=\s*(\"[^\"<>]*\"|'[^'<>]*'|[^\s\"'<>]+)", re.IGNORECASE)
TITLE = re.compile(r"<title[^<>]*>(.*?)</title", re.IGNORECASE | re.DOTALL)
CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.IGNORECASE)
#: Headers that a derivative keeps from its source.
KEPT = ("WARC-Target-URI", "WARC-Date", "WARC-Warcinfo-ID")
COLUMNS = "record_id string, warc_type string, refers_to string, target_uri string, payload_digest string, block_digest string, record binary, problem string"


def header_list(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, all headers in their order and the rest of a record or an HTTP message."""
    head, found, rest = block.partition(b"\r\n\r\n")
    if not found:
        raise ValueError("headers do not end")
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first, [(name.strip(), value.strip()) for name, _, value in pairs], rest


def read_headers(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """Like `header_list`, with the last header of each name; names are in lower case."""
    first, headers, rest = header_list(block)
    return first, {name.lower(): value for name, value in headers}, rest


def codings(headers: list[tuple[str, str]], name: str) -> list[str]:
    """Codings that all headers called `name` list, in the order in which they were applied."""
    return [one.strip().lower() for key, value in headers if key.lower() == name for one in value.split(",") if one.strip()]


def join_chunks(body: bytes) -> bytes:
    """A chunked body in one piece; one without chunks stays, as archives may store it joined."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = body[at:end].partition(b";")[0].strip()
        if not re.fullmatch(rb"[0-9a-fA-F]{1,16}", size):
            return body
        if not int(size, 16):
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + int(size, 16)])
        at = end + 4 + int(size, 16)
    return b"".join(parts) if parts else body


def inflate(body: bytes, window: int) -> bytes:
    """All members of compressed content, as far as they go."""
    parts = []
    while body:
        member = zlib.decompressobj(window)
        try:
            parts.append(member.decompress(body))
        except zlib.error:
            if not parts:
                raise
            break  # padding after the last member
        body = member.unused_data
    return b"".join(parts)


def decompress(body: bytes, coding: str) -> bytes:
    """`body` without one content coding; a body that is not in gzip stays, as archives may store it decoded."""
    try:
        if coding in ("gzip", "x-gzip"):
            return inflate(body, 31) if body[:2] == b"\x1f\x8b" else body
        if coding == "deflate":
            try:
                return inflate(body, 15)
            except zlib.error:
                return inflate(body, -15)
        if coding in ("br", "zstd"):
            return pa.CompressedInputStream(pa.BufferReader(body), {"br": "brotli"}.get(coding, coding)).read()
    except (zlib.error, OSError) as problem:
        raise ValueError(f"content coding {coding} is broken") from problem
    if coding == "identity":
        return body
    raise ValueError(f"content coding {coding} is unknown")


def digest(content: bytes) -> str:
    """A digest as WARC headers write it."""
    return "sha1:" + b32encode(sha1(content).digest()).decode()


def write_record(headers: dict[str, str], content: bytes) -> bytes:
    """A WARC/1.0 record with its length."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.0\r\n{lines}Content-Length: {len(content)}\r\n\r\n".encode() + content + b"\r\n\r\n"


def derive(record: bytes) -> list[dict]:
    """The metadata and the conversion record of one response record; they refer to it and to each other."""
    version, source, rest = read_headers(record)
    if not version.startswith("WARC/") or source.get("warc-type") != "response":
        raise ValueError("not a response record")
    if "warc-record-id" not in source or not source.get("content-length", "").isdigit():
        raise ValueError("no record id or length")
    length = int(source["content-length"])
    if len(rest) < length:
        raise ValueError("content is shorter than its length")
    status, http_list, body = header_list(rest[:length])
    http = {name.lower(): value for name, value in http_list}
    transfer = codings(http_list, "transfer-encoding")
    if "chunked" in transfer:
        body = join_chunks(body)
    content, undecoded = body, None
    try:
        for coding in reversed(codings(http_list, "content-encoding") + [one for one in transfer if one != "chunked"]):
            content = decompress(content, coding)
    except ValueError as problem:
        content, undecoded = b"", str(problem)
    charset = CHARSET.search(http.get("content-type", ""))
    try:
        page = content.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = content.decode("utf-8", "replace")
    uri, payload = source.get("warc-target-uri", ""), source.get("warc-payload-digest") or digest(body)
    links = []
    for tag, _, value in LINK.findall(page):
        address = unescape(value.strip("\"' "))
        try:
            address = urljoin(uri, address)
        except ValueError:
            pass  # kept as the page writes it
        links.append({"element": tag.lower(), "url": address})
    title = TITLE.search(page)
    facts = {
        "status": status, "headers": http, "http_headers": http_list, "warc_headers": header_list(record)[1], "payload_digest": payload, "payload_length": len(body),
        "title": " ".join(unescape(title[1]).split()) if title else None, "links": links,
    }
    text = "\n".join(block.text for block in text_blocks(page))
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, source['warc-record-id'] + kind)}>" for kind in ("metadata", "conversion")}
    made = []
    for kind, other, media, content in (
        ("metadata", "conversion", "application/json", json.dumps(facts, ensure_ascii=False).encode()),
        ("conversion", "metadata", "text/plain; charset=utf-8", text.encode()),
    ):
        headers = {"WARC-Type": kind, "WARC-Record-ID": ids[kind], "WARC-Refers-To": source["warc-record-id"], "WARC-Concurrent-To": ids[other]}
        headers |= {name: source[name.lower()] for name in KEPT if name.lower() in source}
        headers |= {"WARC-Source-Payload-Digest": payload, "WARC-Block-Digest": digest(content), "Content-Type": media}
        made.append({"record_id": ids[kind], "warc_type": kind, "refers_to": source["warc-record-id"], "target_uri": uri, "payload_digest": payload,
                     "block_digest": headers["WARC-Block-Digest"], "record": write_record(headers, content), "problem": undecoded if kind == "conversion" else None})
    return made


def build_derivatives(responses: DataFrame, keep: list[str], record: str = "record") -> DataFrame:
    """Two rows for each response record, its metadata and its plain text, each with the bytes of a WARC record.

    Record ids follow from the source's, so a repeated run writes the same records.
    A row that holds no complete response record, or null, gives one row that names
    the `problem`. Where a body can't be decoded, the plain text is empty and its row
    names the problem. The metadata hold all headers of the source. `keep` are columns carried along; others are dropped.
    """
    picked = responses.select(*keep, F.col(record).alias("_record"))
    made = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in picked.schema.fields[:-1])

    def run(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, 200):
                batch = whole.slice(start, 200)
                rows, source = [], []
                for at, content in enumerate(batch.column(len(keep)).to_pylist()):
                    try:
                        found = derive(content or b"")
                    except ValueError as problem:
                        found = [{"problem": str(problem)}]
                    rows += found
                    source += [at] * len(found)
                types = {"record": pa.binary()}
                names = [part.split()[0] for part in COLUMNS.split(", ")]
                columns = [pa.array([row.get(name) for row in rows], types.get(name, pa.string())) for name in names]
                kept = [batch.column(k).take(pa.array(source)) for k in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*kept, *columns], names=[*keep, *names])

    return picked.mapInArrow(run, f"{made}, {COLUMNS}" if made else COLUMNS)
