"""A lenient, single-pass HTML parser that extracts a page's text, title and links."""

import re
from dataclasses import dataclass, field
from html import unescape

# Elements whose opening and closing tags produce a line break.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br dd details div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td "
    "th tr ul".split()
)

# Maps each linking element to the attribute that holds its URL.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "base": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
    "script": "src",
}

# Unterminated markup extends to the end of the page, as in a browser, which avoids backtracking.
_TAG_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|template)(?![\w:-])({_TAG_ATTRIBUTES_PATTERN})>?(.*?)(?:</\1\s*+>|\Z)
        |(/?)([a-z][^\s/>]*+)({_TAG_ATTRIBUTES_PATTERN})>?
        |[!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)


@dataclass
class Page:
    """A parsed page: its visible text (one line per block), title, meta tags and links."""

    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse a page, decoding entities. The text omits scripts, styles, templates and comments."""
    page = Page()
    fragments = []
    open_anchor = None
    offset = 0
    html = html.replace("\0", "")
    for match in _MARKUP_PATTERN.finditer(html):
        fragments.append(html[offset : match.start()])
        offset = match.end()
        hidden_tag, hidden_attributes, content, closing_slash, tag, attributes = (
            match.groups("")
        )
        tag = (tag or hidden_tag).lower()
        if tag in BLOCK_TAGS:
            fragments.append("\0")
        elif closing_slash:
            if tag == "a" and open_anchor:
                link, text_start = open_anchor
                link["text"] = _normalize_text(
                    "".join(fragments[text_start:]).replace("\0", " ")
                )
                open_anchor = None
        elif tag in LINK_ATTRIBUTES:
            if url := _parse_attributes(attributes or hidden_attributes).get(
                LINK_ATTRIBUTES[tag]
            ):
                page.links.append(
                    {"path": f"{tag.upper()}@/{LINK_ATTRIBUTES[tag]}", "url": url}
                )
                open_anchor = (
                    (page.links[-1], len(fragments)) if tag == "a" else open_anchor
                )
        elif tag == "meta":
            page.metas.append(_parse_attributes(attributes))
        elif tag == "title" and page.title is None:
            page.title = _normalize_text(content)
    lines = "".join([*fragments, html[offset:]]).split("\0")
    page.text = "\n".join(filter(None, map(_normalize_text, filter(None, lines))))
    return page


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    attributes: dict[str, str] = {}
    for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attributes):
        attributes.setdefault(name.lower(), unescape("".join(values)))
    return attributes


def _normalize_text(text: str) -> str:
    return " ".join(unescape(text).split())
