"""Derived WARC records: the metadata and the plain text of web responses.

Every response gives two records that refer to it. The metadata record keeps the source's HTTP status
and headers, its digest, its title and its links; the conversion record keeps the readable text. Their
identifiers follow from the source's, so a repeated run writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The rest of a tag. A > in a quoted value does not end it.
_REST = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+>?"""
_HIDDEN = re.compile(rf"(?is)<!--.*?(?:-->|\Z)|<(script|style)(?=[\s/>]){_REST}.*?(?:</\1\s*>|\Z)")
_BLOCKS = (
    "address|article|aside|blockquote|body|br|caption|center|dd|details|dialog|dir|div|dl|dt|fieldset|figcaption|figure|"
    "footer|form|h[1-6]|head|header|hgroup|hr|html|legend|li|main|menu|nav|ol|p|pre|search|section|summary|table|"
    "tbody|td|tfoot|th|thead|title|tr|ul"
)
_BLOCK = re.compile(rf"(?i)</?(?:{_BLOCKS})(?=[\s/>]){_REST}")
_TAG = re.compile(rf"<[/!?a-zA-Z]{_REST}")
_TITLE = re.compile(rf"(?is)<title(?=[\s/>]){_REST}(.*?)</title\s*>")
_ANCHOR = re.compile(rf"(?i)<a(?=[\s/])({_REST})")
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_REFERENCE = re.compile(r"&#?\w+;")
_BLANKS = re.compile(r"[ \t\r\n\f]+")
_CHARSET = re.compile(r"(?i)charset\s*=\s*[\"']?([\w.:-]+)")
_META = re.compile(rb"(?i)<meta\s[^>]*?charset\s*=\s*[\"']?\s*([\w.:-]+)")
#: How far into a page its own charset is looked for, in bytes.
_META_WITHIN = 4096
#: Browsers read pages that name these as windows-1252.
_WESTERN = {"iso-8859-1", "iso8859-1", "latin-1", "latin1", "us-ascii", "ascii"}
_SCHEMA = (
    "record_id string, warc_type string, refers_to string, target_uri string, date string, content_type string, "
    "content_length long, block_digest string, source_digest string, record binary, title string, links array<string>, text string"
)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _plain(value: str) -> str:
    """Text with its character references resolved and each run of blanks as one."""
    return _BLANKS.sub(" ", html.unescape(value)).strip(" ")


def read_page(page: str) -> tuple[str | None, list[str], list[str]]:
    """The title, the links as written, and the text of each block outside the title."""
    shown = _HIDDEN.sub("", page)
    title = _TITLE.search(shown)
    body = shown[: title.start()] + "<br>" + shown[title.end() :] if title else shown
    links = []
    for tag in _ANCHOR.findall(shown):
        found = next((m for m in _ATTRIBUTE.finditer(tag) if m[1].lower() == "href"), None)
        if found:
            # In a link, "&copy=1" is a parameter and no reference.
            links.append(_REFERENCE.sub(lambda r: html.unescape(r[0]), found[2] or found[3] or found[4] or ""))
    blocks = [_plain(_TAG.sub("", part)) for part in _BLOCK.split(body)]
    return _plain(title[1]) if title else None, links, [b for b in blocks if b]


def _one_line(value: str) -> str:
    return " ".join(value.split())


def _http(message: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body; without a status line everything is body."""
    if not message.startswith(b"HTTP/"):
        return "", [], message
    head, _, body = message.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(k.strip(), v.strip()) for k, s, v in (line.partition(":") for line in lines) if s], body


def _joined_chunks(body: bytes) -> bytes:
    """A body that was sent in chunks, each after its size; what does not follow that form stays as it is."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            break
        if size <= 0:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2
    return b"".join(parts) if parts and at >= len(body) else b"".join(parts) + body[at:]


def _unpacked(body: bytes, window: int) -> bytes:
    """Decompressed content, as far as it is whole."""
    out = []
    try:
        while body:  # compressed pieces may follow one another
            unpacker = zlib.decompressobj(window)
            out.append(unpacker.decompress(body))
            body = unpacker.unused_data
    except zlib.error:
        pass
    return b"".join(out)


def _decoded(body: bytes, headers: list[tuple[str, str]]) -> str:
    """The page as text, after undoing how it was sent, compressed and encoded.

    Archives often keep the headers of compressed responses whose bodies they have decompressed, so
    a body that does not look compressed is taken as it is.
    """
    named = {k.lower(): v for k, v in headers}
    if "chunked" in named.get("transfer-encoding", "").lower():
        body = _joined_chunks(body)
    for coding in reversed(named.get("content-encoding", "").lower().split(",")):
        if coding.strip() in ("gzip", "x-gzip") and body.startswith(b"\x1f\x8b"):
            body = _unpacked(body, 31)
        elif coding.strip() == "deflate":
            body = _unpacked(body, 15) or _unpacked(body, -15) or body
    for mark, charset in ((b"\xef\xbb\xbf", "utf-8-sig"), (b"\xff\xfe", "utf-16"), (b"\xfe\xff", "utf-16")):
        if body.startswith(mark):
            return body.decode(charset, "replace")
    charset = "utf-8"
    if found := _CHARSET.search(named.get("content-type", "")):
        charset = found[1].lower()
    elif found := _META.search(body[:_META_WITHIN]):
        charset = found[1].decode("ascii").lower()
        # A page whose own charset can be read as ASCII is not in UTF-16.
        charset = "utf-8" if charset.startswith("utf-16") else charset
    try:
        return body.decode("cp1252" if charset in _WESTERN else charset, "replace")
    except (LookupError, ValueError):
        return body.decode("utf-8", "replace")


def derive(record_id: str | None, uri: str | None, date: str | None, message: bytes | None) -> list[dict]:
    """The metadata and the conversion record of one response."""
    status, headers, body = _http(message or b"")
    page, source = _decoded(body, headers), digest(body)
    fields = [("http-status", status)] * bool(status) + [("http-header", f"{k}: {v}") for k, v in headers]
    title, links, blocks = read_page(page)
    if title is not None:
        fields.append(("title", title))
    for link in dict.fromkeys(links):
        try:
            fields.append(("outlink", urljoin(uri or "", link.strip())))
        except ValueError:  # not a link that can be followed
            continue
    metadata = "".join(f"{k}: {_one_line(v)}\r\n" for k, v in fields)
    out = []
    lines = "\n".join([title] * bool(title) + blocks)
    for kind, content, block, read in (
        ("metadata", "application/warc-fields", metadata.encode("utf-8", "replace"), {"title": title, "links": links}),
        ("conversion", "text/plain; charset=utf-8", lines.encode("utf-8", "replace"), {"text": " ".join(blocks)}),
    ):
        own_digest = digest(block)
        own = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {record_id or source} {uri}').urn}>"
        head = {
            "WARC-Type": kind,
            "WARC-Record-ID": own,
            "WARC-Refers-To": record_id,
            "WARC-Target-URI": uri and _one_line(uri),
            "WARC-Date": date,
            "WARC-Refers-To-Payload-Digest": source,
            "WARC-Block-Digest": own_digest,
            "Content-Type": content,
            "Content-Length": len(block),
        }
        named = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
        out.append(
            {
                "record_id": own,
                "warc_type": kind,
                "refers_to": record_id,
                "target_uri": uri,
                "date": date,
                "content_type": content,
                "content_length": len(block),
                "block_digest": own_digest,
                "source_digest": source,
                "record": f"WARC/1.1\r\n{named}\r\n".encode() + block + b"\r\n\r\n",
                "title": None,
                "links": None,
                "text": None,
                **read,
            }
        )
    return out


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for each row of ``responses``: record_id, target_uri, date and message, the HTTP response.

    ``record`` is the whole derived record as bytes; joined, the records of a partition are a WARC file.
    NULL messages count as empty, and a header without a value is left out. Repeated responses give
    repeated records. Metadata records also have their title and the links as the page has them in columns, and
    conversion records the text without the title, in one line.
    """
    names = [f.split()[0] for f in _SCHEMA.split(", ")]
    other = {"content_length": pa.int64(), "record": pa.binary(), "links": pa.list_(pa.string())}
    kinds = [other.get(n, pa.string()) for n in names]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(i, 512) for b in batches for i in range(0, b.num_rows, 512)):
            rows = [r for source in zip(*(c.to_pylist() for c in part.columns), strict=True) for r in derive(*source)]
            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, kinds, strict=True)], names)

    return responses.select("record_id", "target_uri", "date", "message").mapInArrow(convert, _SCHEMA)


def page_contents(records: DataFrame) -> DataFrame:
    """One row for each response that ``records``, made by ``derive_records``, refer to: refers_to, target_uri,
    title, links and text. Repeated responses of one identifier give one row."""
    read = [F.first(c, ignorenulls=True).alias(c) for c in ("target_uri", "title", "links", "text")]
    return records.where(F.col("refers_to").isNotNull()).groupBy("refers_to").agg(*read)
