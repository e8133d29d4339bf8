"""Metadata and plain-text records derived from WARC response records.

Each derived record names the response it comes from, and the metadata record
keeps the response's own headers and digests.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = "record_id string, warc_type string, refers_to string, target_uri string, warc_date string, block_digest string, record binary"
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
TEXT_TYPE = re.compile(r"^\s*(text/|application/([\w.-]+\+)?(xml|json|javascript|xhtml))|html", re.I)
UNSEEN = re.compile(r"<!--|<(script|style|noscript|template)\b", re.I)
UNSEEN_END = {"": re.compile("-->")} | {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template")}
LINE_BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|fieldset|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>", re.I)
TAG = re.compile(r"<[/!?a-z][^>]*>", re.I)


def split_head(data: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, headers in order and what follows the blank line; lines may end in LF alone."""
    parts = re.split(rb"\r?\n\r?\n", data, maxsplit=1)
    first, *lines = re.split(r"\r?\n", parts[0].decode("utf-8", "replace"))
    headers = [(name.strip(), value.strip()) for name, colon, value in (line.partition(":") for line in lines) if colon]
    return first, headers, parts[1] if len(parts) > 1 else b""


def header(headers: list[tuple[str, str]], name: str, default: str = "") -> str:
    """The first header of that name, whatever its case."""
    return next((v for n, v in headers if n.lower() == name.lower()), default)


def without_unseen(page: str) -> str:
    """The page without comments, scripts and the like; what is never closed stays."""
    kept, at, start, open_ended = [], 0, 0, set()
    while found := UNSEEN.search(page, at):
        kind, at = (found[1] or "").lower(), found.end()
        end = None if kind in open_ended else UNSEEN_END[kind].search(page, at)
        if end:
            kept.append(page[start : found.start()])
            start = at = end.end()
        else:
            open_ended.add(kind)
    return " ".join([*kept, page[start:]])


def page_text(page: str) -> str:
    """The visible text of an HTML page, a line for each block. Each character is read a few times at most."""
    page = without_unseen(page)
    last = page.rfind(">") + 1  # no tag ends behind it, so none is looked for there
    tagged = TAG.sub("", LINE_BREAK.sub("\n", page[:last]))
    lines = (" ".join(line.split()) for line in html.unescape(tagged + page[last:]).split("\n"))
    return "\n".join(line for line in lines if line)


def joined_chunks(body: bytes) -> bytes:
    """A chunked body without its chunk sizes; one that was stored without them stays as it is."""
    parts, at = [], 0
    while at < len(body):
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at : end if end >= 0 else len(body)].split(b";")[0], 16)
        except ValueError:
            return body if not parts else b"".join(parts)
        if size <= 0 or end < 0:
            break
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size
    return b"".join(parts)


def unpacked(body: bytes, encoding: str) -> bytes | None:
    """The body without its content encoding; ``None`` for an encoding other than gzip and deflate."""
    for name in reversed([e.strip() for e in encoding.lower().split(",")]):
        if name in ("gzip", "x-gzip", "deflate"):
            for kind in (47, -15):  # with a gzip or zlib header, and without
                with suppress(zlib.error):
                    body = zlib.decompressobj(kind).decompress(body)
                    break
        elif name not in ("", "identity"):
            return None
    return body


def body_text(headers: list[tuple[str, str]], body: bytes) -> str | None:
    """The plain text of a response's body; ``None`` if it holds no text."""
    kind = header(headers, "Content-Type", "text/html")
    if "chunked" in header(headers, "Transfer-Encoding").lower():
        body = joined_chunks(body)
    body = unpacked(body, header(headers, "Content-Encoding"))
    if body is None or not TEXT_TYPE.search(kind):
        return None
    charset = CHARSET.search(kind)
    try:
        page = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = body.decode("utf-8", "replace")
    return page_text(page) if "html" in kind.lower() else page


def sha1_digest(block: bytes) -> str:
    """A digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def derived_record(kind: str, source: list[tuple[str, str]], content_type: str, block: bytes) -> dict:
    """One record about the response with the WARC headers ``source``; its id depends on that response alone."""
    refers_to, uri, date = (header(source, f"WARC-{n}") for n in ("Record-ID", "Target-URI", "Date"))
    record_id, digest = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {uri} {date} {kind}').urn}>", sha1_digest(block)
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": refers_to, "WARC-Target-URI": uri, "WARC-Date": date,
        "WARC-Block-Digest": digest, "Content-Type": content_type, "Content-Length": str(len(block)),
    }
    head = "WARC/1.0\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value) + "\r\n"
    return {"record_id": record_id, "warc_type": kind, "refers_to": refers_to, "target_uri": uri, "warc_date": date, "block_digest": digest, "record": head.encode() + block + b"\r\n\r\n"}


def derivatives(record: bytes | None) -> list[dict]:
    """The metadata record of one response, and the conversion record if it holds text; none for anything else."""
    version, source, rest = split_head(record or b"")
    if not version.startswith("WARC/") or header(source, "WARC-Type").lower() != "response":
        return []
    length = header(source, "Content-Length")
    block = rest[: int(length)] if length.isdigit() else rest
    status, headers, body = split_head(block)
    text = body_text(headers, body)
    kept = [("http-status", status), *((f"http-{n.lower()}", v) for n, v in headers)]
    kept += [(f"source-{n.lower()}", v) for n, v in source if n.lower().endswith("-digest")]
    fields = "".join(f"{name}: {value}\r\n" for name, value in kept)
    derived = [derived_record("metadata", source, "application/warc-fields", fields.encode())]
    if text is not None:
        derived.append(derived_record("conversion", source, "text/plain", text.encode("utf-8", "replace")))
    return derived


def build_derivatives(records: DataFrame) -> DataFrame:
    """The derivatives of each response in ``record`` (binary, one whole WARC record each).

    Every response has a metadata record. Those whose body is a text, after
    chunks and compression are undone, also have a conversion record.

    Returns the new records with their id, type, ``refers_to``, target, date
    and block digest as columns. Null, empty and malformed records and records
    of other types have no derivatives; a repeated response has its
    derivatives as often, under the same ids. Headers that a response lacks
    are left out of its derivatives and empty in the columns. Other input
    columns are not read.
    """

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = [x for record in batch["record"][start : start + 500] for x in derivatives(record.as_py())]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    return records.select("record").mapInArrow(derive, SCHEMA)
