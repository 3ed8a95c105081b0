"""Tokenize HTML, including malformed markup, into block start, block end and text tokens.

A token's key includes its path of ancestor elements, so the same tag or text under a different path is a
different token.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

TEXT, CLOSE, OPEN, OPEN_REGION, OPEN_ARTICLE = range(5)

# HTML elements, grouped by parsing behavior.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_REGIONS = frozenset("body center div main section td".split())
_BLOCKS = _REGIONS | frozenset(
    "address article aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
)
_CLOSES_SIBLING = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Tags, and words in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies modal newsletter notice pagination popup promo related replies share social sponsored".split()
)
# Weaker boilerplate signals, since sites also use these on wrappers around the whole page.
_LAYOUT_TAGS = frozenset(("form", "header"))
_LAYOUT_WORDS = frozenset(
    "banner footer header masthead menu nav navbar navigation search sidebar widget".split()
)
_CONTENT, _FRAME, _FURNITURE = range(3)

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*>|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")


class Token(NamedTuple):
    """An HTML token. For text tokens, ``text`` is the content and ``prose`` is the number of non-link characters."""

    key: int
    kind: int
    prose: int = 0
    text: str = ""


class _Element(NamedTuple):
    tag: str
    path: int
    standing: int


def tokenize_html(html: str) -> list[Token]:
    """Tokenize a page, closing any unclosed blocks and dropping text that the markup identifies as boilerplate."""
    tokenizer = _HtmlTokenizer()
    parts = _MARKUP.split(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", html))
    tokenizer.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag and (tag := tag.lower()) not in ("html", "head", "body"):
            if slash:
                tokenizer.close(tag)
            else:
                tokenizer.open(tag, attributes)
        if text:
            tokenizer.add_text(text)
    tokenizer.close("body")
    return tokenizer.tokens


class _HtmlTokenizer:
    def __init__(self):
        self.tokens = [Token(0, OPEN_REGION)]
        self._stack = [_Element("body", 0, _CONTENT)]
        self._open = {"body": 1}
        self._pieces, self._linked = [], 0

    def add_text(self, text: str) -> None:
        if self._stack[-1].standing == _CONTENT:
            self._pieces.append(unescape(text))
            self._linked += len(text) if self._open.get("a") else 0

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCKS
        if is_block:
            self._end_text()
            self._close_implied(tag)
        if tag in _VOID or (not is_block and attributes.endswith("/") and tag != "a"):
            self.add_text(" " if tag == "br" else "")
            return
        label, category = (
            _read_attributes(tag, attributes) if attributes else ("", _CONTENT)
        )
        if tag in _BOILERPLATE_TAGS:
            category = _FURNITURE
        elif tag in _LAYOUT_TAGS:
            category = max(category, _FRAME)
        _, path, parent_category = self._stack[-1]
        is_main_content = tag in ("main", "article") or (
            tag == "h1" and self._open.get("article")
        )
        if is_block:
            path = _token_key(f"<{tag} {label}", path)
            kind = (
                OPEN_ARTICLE
                if tag == "article"
                else OPEN_REGION if tag in _REGIONS else OPEN
            )
            self.tokens.append(Token(path, kind))
        if not (is_main_content and parent_category == _FRAME):
            category = max(category, parent_category)
        self._stack.append(_Element(tag, path, category))
        self._open[tag] = self._open.get(tag, 0) + 1

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and its descendants. An inline end tag does not close a block."""
        if tag in _BLOCKS:
            self._end_text()
        while self._open.get(tag) and (
            tag in _BLOCKS
            or tag in _BOILERPLATE_TAGS
            or self._stack[-1].tag not in _BLOCKS
        ):
            element = self._stack.pop()
            self._open[element.tag] -= 1
            if element.tag in _BLOCKS:
                self.tokens.append(Token(~element.path, CLOSE))
            if element.tag == tag:
                break

    def _close_implied(self, tag: str) -> None:
        if self._open.get("p"):
            self.close("p")
        for sibling in _CLOSES_SIBLING.get(tag, "").split():
            if (
                next(
                    element.tag
                    for element in reversed(self._stack)
                    if element.tag in _BLOCKS
                )
                == sibling
            ):
                self.close(sibling)

    def _end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                key = _token_key(text, self._stack[-1].path)
                self.tokens.append(
                    Token(key, TEXT, max(len(text) - self._linked, 0), text)
                )
            self._pieces, self._linked = [], 0


def _token_key(name: str, path: int) -> int:
    return xxh3_64_intdigest(name.encode(), path) >> 1


def _read_attributes(tag: str, attributes: str) -> tuple[str, int]:
    """Return the element's label (its id, class and role words) and category (content, layout or boilerplate)."""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        return "", _FURNITURE
    names = " ".join(values[name] for name in ("id", "class", "role") if name in values)
    words = re.findall("[a-z]+", _MODIFIER_CLASS.sub("", names)) if names else []
    if not _BOILERPLATE_WORDS.isdisjoint(words):
        return " ".join(words), _FURNITURE
    return " ".join(words), (
        _CONTENT
        if tag in ("main", "article") or _LAYOUT_WORDS.isdisjoint(words)
        else _FRAME
    )
