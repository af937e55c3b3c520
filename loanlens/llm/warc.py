"""Derive WARC metadata and conversion records from stored responses.

Every response gives two records that refer to it by its id: ``metadata`` with its
links and source headers, and ``conversion`` with its plain text.  Each record has
its own id, block digest and complete bytes, so that a file of records is their
concatenation.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import batched
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

RECORD = pa.schema([*((c, pa.string()) for c in ("warc_type", "record_id", "refers_to", "target_uri", "content_type", "block_digest",
                                                 "payload_digest", "source_headers", "content")), ("record", pa.binary())])
#: Responses that are derived at once.
BLOCK = 256

#: Starts of parts without visible text, each with the end that closes it.
_HIDDEN = re.compile(r"<!--|<(script|style|noscript|template|head)\b[^>]*>", re.I)
_ENDS = {None: re.compile("-->")} | {k: re.compile(rf"</{k}\s*>", re.I) for k in ("script", "style", "noscript", "template", "head")}
_BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>", re.I)
_TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
_ANCHOR = re.compile(r"<a\b[^>]*>", re.I)
_HREF = re.compile(r"""\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
#: Paths that only need the page's host in front: no dots, queries or empty parts.
_PLAIN_PATH = re.compile(r"(?:/[\w-]+)+")
_HOST = re.compile(r"https?://[\w.:-]+(?=/|$)")
_TITLE, _TITLE_END = re.compile(r"<title\b[^>]*>", re.I), re.compile(r"</title\s*>", re.I)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(*parts: str) -> str:
    """A stable id: the same response always gives the same records."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, '\x1f'.join(parts))}>"


def _replace(tag: re.Pattern, by: str, page: str) -> str:
    """Replace tags.  None starts after the last ``>``, so the search ends there: it would
    read the rest of the page again for every tag that isn't closed."""
    end = page.rfind(">") + 1
    return tag.sub(by, page[:end]) + page[end:]


def _visible(page: str) -> str:
    """The page without comments, scripts, styles and head.  A part that is never closed
    stays; its kind isn't looked for again."""
    kept, at, look, end, unclosed = [], 0, 0, page.rfind(">") + 1, set()
    while start := _HIDDEN.search(page, look, end):
        kind = start[1] and start[1].lower()
        close = None if kind in unclosed else _ENDS[kind].search(page, start.end())
        if close:
            kept += [page[at:start.start()], " "]
            at = look = close.end()
        else:
            unclosed.add(kind)
            look = start.end()
    return "".join([*kept, page[at:]])


def plain_text(page: str) -> str:
    """Visible text, one block a line, with entities resolved."""
    return _lines(_visible(page))


def _lines(body: str) -> str:
    text = html.unescape(_replace(_TAG, "", _replace(_BREAK, "\n", body)))
    return "\n".join([" ".join(words) for words in map(str.split, text.split("\n")) if words])


def _title(page: str) -> str:
    start = _TITLE.search(page, 0, page.rfind(">") + 1)
    end = start and _TITLE_END.search(page, start.end())
    return " ".join(html.unescape(page[start.end():end.start()]).split()) if end else ""


def links(page: str, base: str) -> list[str]:
    """Distinct link targets in order of appearance, made absolute where they can be."""
    return _targets(_visible(page), base)


def _targets(body: str, base: str) -> list[str]:
    found, host = {}, _HOST.match(base)
    for anchor in _ANCHOR.finditer(body, 0, body.rfind(">") + 1):
        match = _HREF.search(anchor[0])
        if not match:
            continue
        target = html.unescape(match[match.lastindex]).strip()
        if target.startswith(("http://", "https://")):  # absolute as it stands
            found[target] = None
            continue
        if host and _PLAIN_PATH.fullmatch(target):
            found[host[0] + target] = None
            continue
        try:
            found[urljoin(base, target)] = None
        except ValueError:  # not a URL, kept as it stands
            found[target] = None
    return list(found)


def serialize(fields: dict[str, str], block: bytes) -> bytes:
    """One gzip member that holds a WARC 1.1 record, compressed at the fastest level."""
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return gzip.compress(f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n", 1, mtime=0)


def derive(response_id: str, uri: str, date: str, headers: str, body: str) -> list[dict]:
    """The metadata and the conversion record of one response."""
    visible = _visible(body)
    facts = [("title", _title(body)), *(("outlink", x) for x in _targets(visible, uri))]
    facts += [("source-header", line) for line in headers.splitlines() if line.strip()]
    payload, out = digest(body.encode()), []
    for kind, content_type, content in (
        ("metadata", "application/warc-fields", "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in facts if v)),
        ("conversion", "text/plain; charset=utf-8", _lines(visible)),
    ):
        block = content.encode()
        row = {"warc_type": kind, "record_id": record_id(response_id, kind), "refers_to": response_id, "target_uri": uri,
               "content_type": content_type, "block_digest": digest(block), "payload_digest": payload, "source_headers": headers, "content": content}
        row["record"] = serialize({
            "WARC-Type": kind, "WARC-Record-ID": row["record_id"], "WARC-Refers-To": response_id, "WARC-Target-URI": " ".join(uri.split()),
            "WARC-Date": date, "WARC-Block-Digest": row["block_digest"], "WARC-Refers-To-Payload-Digest": payload, "Content-Type": content_type}, block)
        out.append(row)
    return out


def derive_records(responses: DataFrame, date: str | None = None) -> DataFrame:
    """Two rows, ``metadata`` and ``conversion``, for every response.

    ``responses`` has ``uri`` and ``body``; ``response_id``, ``date`` (ISO 8601) and
    ``headers`` (lines of the source's HTTP headers) are used where they exist.
    Responses without a date get ``date``, by default the time of this call.  A
    response without an id gets one from its URI and body, so repeated responses
    give repeated records.  Nulls count as empty.  Other columns are passed on, but
    for those that carry the name of a record field.
    """
    given = {c: F.coalesce(F.col(c).cast("string"), F.lit("")) if c in responses.columns else F.lit("")
             for c in ("response_id", "uri", "date", "headers", "body")}
    made_at = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    given["date"] = F.coalesce(F.nullif(F.trim(given["date"]), F.lit("")), F.lit(made_at))
    passed = responses.select(*(c for c in responses.columns if c.lower() not in {*given, *RECORD.names}))
    names, width = [*passed.columns, *RECORD.names], len(passed.columns)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batched(range(batch.num_rows), BLOCK):
                block = batch.slice(rows[0], len(rows))
                made = []
                for i, uri, date, headers, body in zip(*(c.to_pylist() for c in block.columns[width:])):
                    made += derive(i or record_id(uri, digest(body.encode())), uri, date, headers, body)
                twice = [i // 2 for i in range(len(made))]
                kept = [c.take(pa.array(twice)) for c in block.columns[:width]]
                fields = [pa.array([r[f.name] for r in made], f.type) for f in RECORD]
                yield pa.RecordBatch.from_arrays(kept + fields, names=names)

    source = responses.select(*passed.columns, *(value.alias(c) for c, value in given.items()))
    return source.mapInArrow(records, StructType(passed.schema.fields + from_arrow_schema(RECORD).fields))
