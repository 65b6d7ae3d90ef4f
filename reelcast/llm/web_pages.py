"""Parse archived HTTP responses into headers and body, and extract page text, titles and links."""

import codecs
import html
import re
import zlib
from dataclasses import dataclass, field
from itertools import batched

from reelcast.llm.warc import Headers, get_header_value, parse_headers

# Elements whose content is not rendered, and elements that start a new line.
HIDDEN_ELEMENTS = "script style template noscript title".split()
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol option p pre section table td th tr ul".split()
)
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "iframe": "src",
    "img": "src",
    "script": "src",
}
# A body that decompresses beyond this limit raises an error instead of being held in memory.
MAX_BODY_BYTES = 256 * 2**20

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|({'|'.join(HIDDEN_ELEMENTS)})(?![^\s/>])({_ATTRIBUTES})>?(.*?)(?:</\1\s*>|\Z)"
    rf"|/?([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNK_HEADER = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


@dataclass(frozen=True)
class Response:
    """An HTTP response. ``payload`` is the dechunked body, with its ``Content-Encoding`` still applied."""

    status_line: str | None
    headers: Headers
    payload: bytes

    @classmethod
    def parse(cls, block: bytes) -> "Response":
        """Parse a WARC record's block. A non-HTTP block is treated entirely as payload."""
        if not block.startswith(b"HTTP/"):
            return cls(None, [], block)
        head, body = (*_BLANK_LINE.split(block, 1), b"")[:2]
        status_line, _, raw_headers = head.partition(b"\n")
        headers = parse_headers(raw_headers)
        is_chunked = (
            "chunked" in (get_header_value(headers, "Transfer-Encoding") or "").lower()
        )
        payload = _dechunk_body(body) if is_chunked else body
        return cls(status_line.strip().decode(errors="replace"), headers, payload)

    def page(self) -> "Page":
        """Extract the page from an HTML or plain-text response. Raise ``ValueError`` for unsupported content."""
        content_type = (get_header_value(self.headers, "Content-Type") or "").lower()
        if "html" not in content_type and not content_type.startswith("text/plain"):
            raise ValueError(f"content of type {content_type or 'unknown'} has no text")
        source = _decode_body(self._body(), content_type)
        return Page.of_html(source) if "html" in content_type else Page(source)

    def _body(self) -> bytes:
        encoding = (
            get_header_value(self.headers, "Content-Encoding") or "identity"
        ).lower()
        if encoding == "identity":
            return self.payload
        if encoding in ("gzip", "x-gzip", "deflate"):
            for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
                try:
                    body = zlib.decompressobj(wbits).decompress(
                        self.payload, MAX_BODY_BYTES + 1
                    )
                except zlib.error:
                    continue
                if len(body) > MAX_BODY_BYTES:
                    raise ValueError(
                        f"the body expands to more than {MAX_BODY_BYTES} bytes"
                    )
                return body
        raise ValueError(f"the body cannot be decoded as {encoding}")


@dataclass
class Page:
    """A page's visible text (one line per block element), title, meta tags and links."""

    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)

    @classmethod
    def of_html(cls, source: str) -> "Page":
        """Parse HTML in a single pass, tolerating malformed nesting."""
        page, parts = cls(), iter(_MARKUP.split(source))
        lines, line = [], next(parts)
        for (
            hidden_tag,
            hidden_attributes,
            content,
            visible_tag,
            attributes,
            text,
        ) in batched(parts, _MARKUP.groups + 1):
            tag = (visible_tag or hidden_tag or "").lower()
            if tag in BLOCK_ELEMENTS:
                if line:
                    lines.append(_normalize_whitespace(line))
                line = text
                continue
            line += text
            if tag == "title" and hidden_tag and page.title is None:
                page.title = _normalize_whitespace(content)
            elif (attributes or hidden_attributes) and (
                tag in LINK_ATTRIBUTES or tag == "meta"
            ):
                page._note(tag, attributes or hidden_attributes)
        page.text = "\n".join(filter(None, [*lines, _normalize_whitespace(line)]))
        return page

    def _note(self, tag: str, raw_attrs: str) -> None:
        attributes = {
            name.lower(): html.unescape("".join(values))
            for name, *values in _ATTRIBUTE.findall(raw_attrs)
        }
        if tag == "meta":
            self.metas.append(attributes)
        elif LINK_ATTRIBUTES[tag] in attributes:
            self.links.append({"element": tag, "url": attributes[LINK_ATTRIBUTES[tag]]})


def _normalize_whitespace(text: str) -> str:
    text = html.unescape(text)
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _dechunk_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers dechunk the body but keep the header, so a body with no chunks is returned unchanged.
    """
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEADER.match(body, offset):
        offset = min(chunk_header.end() + int(chunk_header[1], 16), len(body))
        if offset == chunk_header.end():
            break
        chunks.append(body[chunk_header.end() : offset])
    return b"".join(chunks) if offset else body


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode using the first usable charset from the BOM, ``Content-Type`` or page markup, falling back to UTF-8."""
    bom_charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    declared_charsets = [
        charset.decode()
        for charset in _CHARSET.findall(content_type.encode() + b" " + body[:1024])
    ]
    for charset in bom_charsets + declared_charsets:
        try:
            return body.decode(charset, "replace")
        except (LookupError, UnicodeError):
            continue
    return body.decode(errors="replace")
