"""Extract the title, meta tags, links and visible text from HTML in one linear pass, tolerating malformed markup."""

import re
from html import unescape
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|template|title)(?=[\s/>])[^>]*+>?(.*?)(?:</\1\s*+>|\Z)
           | (/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
           | [!?][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)

# Block tags start a new line of text; cell tags only insert a space.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br dd details div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table tr ul".split()
)
_CELL_TAGS = frozenset(["td", "th"])
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
}


class ParsedPage(NamedTuple):
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]
    text: str


def parse_html(html: str) -> ParsedPage:
    """Parse an HTML page. The text has one line per block element, with entities decoded and whitespace collapsed."""
    title, metas, links = None, [], []
    leading_text, *parts = _MARKUP_PATTERN.split(html)
    lines = [[leading_text]]
    for hidden_tag, content, tag, attributes, text in zip(*[iter(parts)] * 5):
        if tag:
            tag = tag.lower()
            if tag.lstrip("/") in _BLOCK_TAGS:
                lines.append([])
            elif tag in _CELL_TAGS:
                lines[-1].append(" ")
            elif tag == "meta":
                metas.append(_parse_attributes(attributes))
            elif (url_attribute := _LINK_ATTRIBUTES.get(tag)) and (
                url := _parse_attributes(attributes).get(url_attribute)
            ):
                links.append({"path": f"{tag.upper()}@/{url_attribute}", "url": url})
        elif hidden_tag and title is None and hidden_tag.lower() == "title":
            title = _normalize_text(content)
        if text:
            lines[-1].append(text)
    return ParsedPage(
        title,
        metas,
        links,
        "\n".join(
            filter(None, (_normalize_text("".join(line)) for line in lines if line))
        ),
    )


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): unescape(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE_PATTERN.findall(
            text
        )
    }


def _normalize_text(text: str) -> str:
    return " ".join(unescape(text).split())
