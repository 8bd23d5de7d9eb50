"""Extract the visible text, title and links from HTML in a single lenient, linear-time pass."""

import re
from html import unescape
from typing import NamedTuple

# Elements that start a new line.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th title "
    "tr ul".split()
)

# Elements that link to another resource, mapped to the attribute that holds the URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
}

_MARKUP = re.compile(
    r"""<(?: (script|style|template)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?[a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >?
           | !-- .*? (?:-->|\Z)
           | [!?] [^>]*+ >? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Page(NamedTuple):
    """A parsed page. ``text`` has one line per block; ``links`` has each link's element and URL."""

    text: str
    title: str | None
    links: list[dict[str, str]]
    metas: list[dict[str, str]]


def parse_html(html: str) -> Page:
    """Parse HTML, skipping scripts, styles and comments. Tags may be unclosed or misnested."""
    parts = _MARKUP.split(_OVERLONG_REFERENCE.sub("\ufffd", html))
    lines = [[parts[0]]]
    title = None
    links = []
    metas = []
    for tag, attributes, text_after in zip(parts[2::4], parts[3::4], parts[4::4]):
        tag = (tag or "").lower()
        if tag.lstrip("/") in _BLOCK_TAGS:
            lines.append([])
            if tag == "title" and title is None:
                title = _normalise_text(text_after)
        elif tag == "meta":
            metas.append(_parse_attributes(attributes))
        elif tag in _LINK_ATTRIBUTES and (
            url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag])
        ):
            anchor_fields = {"text": _normalise_text(text_after)} if tag == "a" else {}
            links.append(
                {
                    "path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}",
                    "url": url,
                    **anchor_fields,
                }
            )
        if text_after:
            lines[-1].append(text_after)
    texts = (_normalise_text("".join(line)) for line in lines if line)
    return Page("\n".join(filter(None, texts)), title, links, metas)


def _normalise_text(fragment: str) -> str:
    return " ".join(unescape(fragment).split())


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): unescape("".join(value))
        for name, *value in _ATTRIBUTE.findall(source)
    }
