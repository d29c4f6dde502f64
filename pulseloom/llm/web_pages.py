"""Parse archived HTTP responses and extract page text and links."""

import html
import re
import zlib
from typing import NamedTuple

# Guard against decompression bombs: a few kilobytes can expand beyond a task's memory.
MAX_DECOMPRESSED_BYTES = 256 << 20

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,8})(?:;[^\r\n]*)?\r?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)

# Once a branch starts matching it always succeeds, at end of input if necessary, so matching takes linear time.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"?+|=\s*+'[^']*+'?+|=)*+"""
_MARKUP = re.compile(
    rf"<(?:(?i:(script|style|template|title))(?![^\s/>]){_ATTRIBUTES}>?+(.*?)(?:</(?i:\1)\s*+>|\Z)"
    rf"|(/?[A-Za-z][^\s/>]*+)({_ATTRIBUTES})>?+|!--.*?(?:-->|\Z)|[!?/][^>]*+>?+)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)

# Elements that delimit a line of text, and the URL attribute of each linking element.
_BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol option p pre section table td th tr ul".split()
)
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
    "form": "action",
}


class HttpResponse(NamedTuple):
    """A parsed HTTP response. ``payload`` is the raw body, or the entire block if there is no status line."""

    status: int | None
    fields: list[tuple[str, str]]
    payload: bytes


class Page(NamedTuple):
    text: str
    title: str | None = None
    links: tuple[dict[str, str], ...] = ()
    metas: tuple[dict[str, str], ...] = ()


def parse_fields(header_text: str) -> list[tuple[str, str]]:
    """Parse the headers after the start line into (name, value) pairs, preserving order and duplicates."""
    lines = (
        line.partition(":")
        for line in _HEADER_FOLD.sub(" ", header_text).split("\n")[1:]
    )
    return [(name.strip(), value.strip()) for name, colon, value in lines if colon]


def parse_response(block: bytes) -> HttpResponse:
    status_match = _STATUS_LINE.match(block)
    if not status_match:
        return HttpResponse(None, [], block)
    header_bytes, *body = _BLANK_LINE.split(block, maxsplit=1)
    return HttpResponse(
        int(status_match[1]),
        parse_fields(header_bytes.decode("latin-1")),
        b"".join(body),
    )


def read_page(
    response: HttpResponse, max_decompressed_bytes: int = MAX_DECOMPRESSED_BYTES
) -> Page:
    """Decode a response body into a page, or raise ValueError with a reason code as its message."""
    if response.status is None:
        raise ValueError("not_http")
    headers = {name.lower(): value.lower() for name, value in response.fields}
    content_type = headers.get("content-type", "text/html")
    if not content_type.startswith(("text/", "application/xhtml")):
        raise ValueError("not_text")
    body = (
        _decode_chunked_body(response.payload)
        if "chunked" in headers.get("transfer-encoding", "")
        else response.payload
    )
    source = _decode(
        _unpack(
            body, headers.get("content-encoding") or "identity", max_decompressed_bytes
        ),
        content_type,
    )
    return parse_html(source) if "html" in content_type else Page(source)


def parse_html(source: str) -> Page:
    """Extract the title, visible text (one line per block element), unresolved links and meta elements."""
    parts = _MARKUP.split(source)
    lines = [[parts[0]]]
    title = None
    links = []
    metas = []
    for raw_tag, raw_text, tag, attributes, tail_text in zip(
        *(parts[group::5] for group in range(1, 6)), strict=True
    ):
        if tag:
            tag = tag.lower()
            if tag.lstrip("/") in _BLOCK_ELEMENTS:
                lines.append([])
            elif tag == "meta":
                metas.append(_parse_attributes(attributes))
            elif tag in _LINK_ATTRIBUTES and (
                url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag])
            ):
                links.append(
                    {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
                )
        elif raw_tag and title is None and raw_tag.lower() == "title":
            title = _plain(raw_text)
        lines[-1].append(tail_text)
    text = "\n".join(filter(None, [title, *(_plain("".join(line)) for line in lines)]))
    return Page(text, title, tuple(links), tuple(metas))


def _plain(text: str) -> str:
    return " ".join(_unescape(text).split())


def _unescape(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Raised for a numeric character reference with thousands of digits.
        return text


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): _unescape("".join(values))
        for name, *values in reversed(_ATTRIBUTE.findall(source))
    }


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    A body without chunks is returned unchanged, because some crawlers dechunk it but keep the header.
    """
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        offset = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : offset])
    return b"".join(chunks) if chunks else body


def _unpack(body: bytes, encoding: str, max_bytes: int) -> bytes:
    if encoding == "identity":
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError("unknown_encoding")
    # Try a gzip or zlib header first, then fall back to raw deflate.
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(window_bits)
        try:
            decompressed = decompressor.decompress(body, max_bytes)
        except zlib.error:
            continue
        if decompressor.eof:
            return decompressed
        if len(decompressed) == max_bytes:
            raise ValueError("compression_bomb")
    raise ValueError("broken_encoding")


def _decode(body: bytes, content_type: str) -> str:
    """Decode with the first supported charset declared in Content-Type or early in the body, defaulting to UTF-8."""
    for charset in [
        *_CHARSET.findall(f"{content_type} {body[:1024].decode('latin-1')}"),
        "utf-8",
    ]:
        try:
            return (
                body.decode(charset, errors="replace")
                .encode(errors="replace")
                .decode()
                .removeprefix("\ufeff")
            )
        except (LookupError, ValueError):
            continue
