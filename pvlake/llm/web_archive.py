"""Derivatives of web-archive responses: linked metadata and plain-text conversion records.

Every response record gives a ``metadata`` record (a JSON description of the
page: source headers, digests, title and links) and a ``conversion`` record
(the page's text). Both name the response they derive from and keep its
address, date and payload digest.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD = "struct<type:string,headers:map<string,string>,block:binary>"

# Parts of a page that are not shown: how they start, and by that how they end.
_HIDDEN = re.compile(r"<!--|<!doctype|<(?:script|style|noscript|template)\b", re.I)
_ENDS = {
    "<!--": re.compile("-->"), "<!doctype": re.compile(">"),
    **{f"<{name}": re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template")},
}
_BREAKS = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|section|article|header|footer|nav|title|pre)\b[^>]*>", re.I)
_TAG = re.compile(r"<[a-z/!?][^>]*>", re.I)
_TITLE, _TITLE_END = re.compile("<title", re.I), re.compile("</title", re.I)
# What matters for links: where an anchor starts, where a tag ends, and an address.
_LINK = re.compile(r"<a\b|>|\bhref\s*=\s*", re.I)
_BARE = re.compile(r"[^\s>]+")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.I)
_CHUNK = re.compile(rb"([0-9a-f]+)[ \t]*(?:;[^\r\n]*)?\r\n", re.I)

# Content codings and the names of their codecs.
CODECS = {"gzip": "gzip", "x-gzip": "gzip", "deflate": "gzip", "br": "brotli", "zstd": "zstd"}


def digest(data: bytes) -> str:
    """A record digest: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


class Finder:
    """Searches a page forward, and remembers what does not come any more, so that broken pages take linear time."""

    def __init__(self, page: str) -> None:
        self.page, self.gone = page, set()

    def after(self, at: int, wanted: re.Pattern) -> re.Match | None:
        found = None if wanted in self.gone else wanted.search(self.page, at)
        if found is None:
            self.gone.add(wanted)
        return found


def shown_part(page: str) -> str:
    """A page with a space for each comment, script and the like; ones that never end stay."""
    finder, parts, at, start = Finder(page), [], 0, 0
    while opening := _HIDDEN.search(page, start):
        end = finder.after(opening.end(), _ENDS[opening[0].lower()])
        start = opening.end()
        if end:
            parts += [page[at : opening.start()], " "]
            at = start = end.end()
    return "".join([*parts, page[at:]])


def page_title(page: str) -> str | None:
    """What stands in the first title element."""
    start = _TITLE.search(page)
    inside = page.find(">", start.end()) + 1 if start else 0
    end = _TITLE_END.search(page, inside) if inside else None
    return " ".join(html.unescape(page[inside : end.start()]).split()) if end else None


def page_links(shown: str) -> list[str]:
    """The address of each anchor that has one."""
    quotes = {quote: re.compile(quote) for quote in "\"'"}
    finder, links, at, inside = Finder(shown), [], 0, False
    while mark := _LINK.search(shown, at):
        at = mark.end()
        if mark[0][0] in "<>":
            inside = mark[0] != ">"
        elif inside:
            quote = quotes.get(shown[at : at + 1])
            end = finder.after(at + 1, quote) if quote else None
            value = _BARE.match(shown, at)
            if end or value:
                links.append(html.unescape((shown[at + 1 : end.start()] if end else value[0]).strip("\"'")))
                at, inside = end.end() if end else value.end(), False
    return links


def _replaced(tag: re.Pattern, by: str, text: str) -> str:
    """Replace tags. After the last '>' there are none, only starts to look in vain for their end."""
    last = text.rfind(">") + 1
    return tag.sub(by, text[:last]) + text[last:]


def plain_text(shown: str) -> str:
    """The text of a page without its hidden parts, one line for each block of it."""
    text = html.unescape(_replaced(_TAG, "", _replaced(_BREAKS, "\n", shown)))
    return "\n".join(line for line in (" ".join(part.split()) for part in text.split("\n")) if line)


def _http(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in their order, repeated ones too, and body of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(k.strip(), v.strip()) for k, _, v in (line.partition(":") for line in lines)], body


def _values(http: list[tuple[str, str]], name: str) -> list[str]:
    """The items of a header that holds a list, in lower case."""
    return [item.strip().lower() for k, v in http if k.lower() == name for item in v.split(",")]


def _joined(body: bytes) -> bytes:
    """A chunked body in one piece. Crawlers may have joined it already; then it stays as it is."""
    parts, at = [], 0
    while size := _CHUNK.match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end() : size.end() + length])
        at = size.end() + length + 2
    return b"".join(parts) + body[at:]


def _unpacked(body: bytes, codec: str) -> bytes:
    """A compressed body's content, as far as it is whole. A body that is not compressed stays as it is."""
    parts = []
    try:
        with pa.CompressedInputStream(pa.BufferReader(body), codec) as stream:
            while part := stream.read(1024):
                parts.append(part)
    except OSError:
        pass
    return b"".join(parts) or body


def _decoded(body: bytes, content_type: str) -> str:
    named = _CHARSET.search(content_type) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def derive(headers: dict[str, str], block: bytes) -> list[dict]:
    """The metadata and the conversion record of one response."""
    status, http, body = _http(block)
    if "chunked" in _values(http, "transfer-encoding"):
        body = _joined(body)
    content = body
    for coding in reversed(_values(http, "content-encoding")):
        content = _unpacked(content, CODECS[coding]) if coding in CODECS else content
    page = _decoded(content, next((v for k, v in http if k.lower() == "content-type"), ""))
    shown = shown_part(page)
    source, address = headers.get("WARC-Record-ID", ""), headers.get("WARC-Target-URI", "")
    payload = headers.get("WARC-Payload-Digest") or digest(body)
    about = {
        "source": headers, "status": status, "http_headers": http, "payload_digest": payload,
        "payload_length": len(body), "title": page_title(page),
        "links": [_absolute(address, link) for link in page_links(shown)],
    }
    kept = {k: headers[k] for k in ("WARC-Target-URI", "WARC-Date", "WARC-IP-Address") if k in headers}
    out = []
    for kind, content, data in (
        ("metadata", "application/json", json.dumps(about, ensure_ascii=False)),
        ("conversion", "text/plain; charset=utf-8", plain_text(shown)),
    ):
        data = data.encode("utf-8", "replace")
        own = {
            "WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>",
            "WARC-Refers-To": source, **kept, "WARC-Payload-Digest": payload,
            "WARC-Block-Digest": digest(data), "Content-Type": content, "Content-Length": str(len(data)),
        }
        out.append({"type": kind, "headers": list(own.items()), "block": data})
    return out


def _absolute(address: str, link: str) -> str:
    try:
        return urljoin(address, link)
    except ValueError:  # not an address at all
        return link


def derivatives(responses: DataFrame) -> DataFrame:
    """Two derived records for each response record.

    ``responses`` has ``headers`` (the record's named fields) and ``block``
    (the HTTP response, binary). Returns its other columns with the derived
    record's type, headers and block. A null or empty block is an empty page;
    null headers are none; repeated responses give repeated records with the
    same identifiers.
    """

    @F.arrow_udf(f"array<{RECORD}>")
    def convert(headers: pa.Array, blocks: pa.Array) -> pa.Array:
        record = pa.struct([("type", pa.string()), ("headers", pa.map_(pa.string(), pa.string())), ("block", pa.binary())])
        rows = zip(headers, blocks)
        return pa.array([derive(dict(h.as_py() or []), b.as_py() or b"") for h, b in rows], pa.list_(record))

    others = [c for c in responses.columns if c not in ("type", "headers", "block")]
    derived = responses.select(*others, F.explode(convert("headers", "block")).alias("_record"))
    return derived.select(*others, "_record.type", "_record.headers", "_record.block")


def as_record(headers: str = "headers", block: str = "block"):
    """A record in archive format: version, header lines, an empty line, the block."""
    lines = F.transform(F.map_entries(headers), lambda e: F.concat(e["key"], F.lit(": "), e["value"], F.lit("\r\n")))
    head = F.concat(F.lit("WARC/1.1\r\n"), F.array_join(lines, ""), F.lit("\r\n"))
    return F.concat(head.cast("binary"), F.col(block), F.lit("\r\n\r\n").cast("binary"))
