"""Extract the visible text, title and links of a web page in linear time, even from malformed HTML."""

from __future__ import annotations

import codecs
import html
import re
from typing import NamedTuple

# Elements that start a new line, and the URL attribute of each link element.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul".split()
)
_LINK_ATTRIBUTE_BY_TAG = dict(
    a="href",
    area="href",
    base="href",
    link="href",
    img="src",
    iframe="src",
    form="action",
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        | (?P<hidden>script|style|template|title)(?=[\s/>])[^>]*+>?(?P<content>.*?)(?:</(?P=hidden)[^>]*+>?|\Z)
        | (?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?
        | [!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_CHARSET_PATTERN = re.compile(r"""charset\s*+=\s*+["']?([\w.:-]+)""", re.IGNORECASE)
_ENCODING_BY_BOM = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# The HTML standard requires a page to declare its encoding within this many bytes.
_CHARSET_SNIFF_BYTES = 1024


class Page(NamedTuple):
    text: str
    title: str | None
    links: list[dict[str, str]]
    metas: list[dict[str, str]]


def decode(payload: bytes, content_type: str) -> str:
    """Decode the payload, trying the byte order mark, the response charset, the page's declared charset, then UTF-8."""
    bom_encodings = [
        encoding
        for bom, encoding in _ENCODING_BY_BOM.items()
        if payload.startswith(bom)
    ]
    for encoding in [
        *bom_encodings,
        *_CHARSET_PATTERN.findall(
            f"{content_type} {payload[:_CHARSET_SNIFF_BYTES].decode('latin-1')}"
        ),
    ]:
        try:
            return payload.decode(encoding, "replace").encode(errors="replace").decode()
        except (LookupError, UnicodeError):
            continue
    return payload.decode("utf-8", "replace")


def parse_html(markup: str) -> Page:
    """Parse a page into one line of text per block, omitting scripts, styles and comments. URLs are not resolved."""
    lines = [[]]
    title = None
    links = []
    metas = []
    position = 0
    for tag in _MARKUP_PATTERN.finditer(markup):
        lines[-1].append(markup[position : tag.start()])
        position = tag.end()
        name = (tag["name"] or tag["hidden"] or "").lower()
        if name in _BLOCK_TAGS:
            lines.append([])
        elif name == "title" and title is None and tag["hidden"]:
            title = _normalize_text(tag["content"])
        elif name == "meta" and not tag["closing"]:
            metas.append(_parse_attributes(tag["attributes"]))
        elif name in _LINK_ATTRIBUTE_BY_TAG and (
            url := _parse_attributes(tag["attributes"]).get(
                _LINK_ATTRIBUTE_BY_TAG[name]
            )
        ):
            links.append(
                {"path": f"{name.upper()}@/{_LINK_ATTRIBUTE_BY_TAG[name]}", "url": url}
            )
    lines[-1].append(markup[position:])
    return Page(
        "\n".join(filter(None, (_normalize_text("".join(line)) for line in lines))),
        title,
        links,
        metas,
    )


def _normalize_text(text: str) -> str:
    return " ".join(_unescape(text).split())


def _unescape(text: str) -> str:
    """Unescape HTML entities, first truncating overlong decimal character references.

    Python refuses to parse integers with thousands of digits, and no valid code point has more than seven.
    """
    return html.unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): _unescape("".join(value))
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(source))
    }
