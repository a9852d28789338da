"""Parse a web page into text runs and the elements that span them. Runs inside Spark tasks."""

import re
from collections.abc import Iterable
from html import unescape
from itertools import accumulate

import xxhash

_VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK = set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_CONTAINERS = set("article body div form html main section td".split())
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_ENDED_BY = {
    "p": _BLOCK - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Boilerplate tags and ARIA roles that never contain article text.
_FURNITURE_TAGS = set(
    "aside audio button canvas dialog footer iframe menu nav noscript object select svg template "
    "video".split()
)
_FURNITURE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
# Class and id tokens that commonly indicate boilerplate.
_FURNITURE_NAMES = set(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb "
    "breadcrumbs comment comments consent cookie cookies copyright disqus foot footer gdpr login "
    "masthead menu modal nav navbar navigation newsletter notice overlay pager pagination paywall "
    "popup promo recommended related replies reply respond share sharing side sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar trending widget".split()
)
# Classes that describe an element's surroundings or topic, e.g. 'has-sidebar' and 'tag-cookies'.
_QUALIFIER = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python refuses to parse integers with thousands of digits; none that long is a valid code point.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_LANGUAGE = re.compile(
    r"""<html[^<>]*?[\s:]lang\s*+=\s*+["']?([\w-]++)""", re.IGNORECASE
)
_TELLING_ATTRIBUTE = re.compile("class|id|role|style", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
# Unterminated markup extends to the end of the page, as in a browser, so nothing is scanned twice.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?:[!?]|/(?![a-z]))[^>]*+>?
           | (script|style|textarea|title)(?=[\s/>])(?![^>]*/>).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
           | (/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)


class Element:
    """An HTML element that spans the text runs in ``[start, end)``."""

    chars = own_chars = link_chars = links = end = digest = 0
    # Boilerplate flags: declared by role, suspected by name or style, or a header (which only
    # counts outside the main content).
    declared = suspected = is_header = False

    def __init__(self, tag: str, attributes: str, parent: "Element | None", start: int):
        self.tag = tag
        self.attributes = attributes
        self.start = start
        self.is_main = tag == "main"
        class_token = self._read(attributes) if attributes else ""
        self.in_content = (
            self.is_main or tag == "article" or bool(parent and parent.in_content)
        )
        self.block_tag = tag if tag in _BLOCK else parent.block_tag
        self.holds_main = self.is_main
        self.holds_title = tag == "h1"
        # Seed the digest with the path so the same line hashes differently in footer and article.
        self.path = xxhash.xxh64_intdigest(
            f"{tag}.{class_token}".encode(), parent.path if parent else 0
        )
        self.hasher = xxhash.xxh64(seed=self.path)

    def _read(self, attributes: str) -> str:
        """Set the element's flags from its attributes and return its first class token."""
        get_attr = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes)
        }.get
        self.is_main |= get_attr("role") == "main"
        if self.tag in ("html", "body"):
            return ""
        class_tokens = _NAME.findall(_QUALIFIER.sub("", get_attr("class", "")))
        tokens = {
            token.lower() for token in class_tokens + _NAME.findall(get_attr("id", ""))
        }
        is_hidden = get_attr("hidden") is not None or _HIDDEN.search(
            get_attr("style", "")
        )
        self.declared = get_attr("role") in _FURNITURE_ROLES
        self.suspected = bool(is_hidden or tokens & _FURNITURE_NAMES)
        self.is_header = "header" in tokens
        return class_tokens[0] if class_tokens else ""

    def is_furniture(self, page_chars: int) -> bool:
        """Return whether the markup alone identifies this element as boilerplate."""
        if self.holds_main:
            return False
        if self.declared or self.tag in _FURNITURE_TAGS:
            return True
        if (self.holds_title and 2 * self.chars > page_chars) or self.tag in (
            "html",
            "body",
        ):
            return False
        if self.suspected or self.tag == "form":
            return True
        is_menu = (
            self.links > 1
            and self.link_chars > 0.8 * self.chars
            and not self.holds_title
        )
        return (
            is_menu or self.is_header or self.tag == "header"
        ) and not self.in_content


class _OutlineParser:
    """Collects text runs, with None at block boundaries, and hashes each element as it closes."""

    def __init__(self, html: str):
        self.runs: list[str | None] = []
        self.elements: list[Element] = []
        self._open = [Element("html", "", None, 0)]
        self._open_tags = {}
        self._in_link = False
        parts = _MARKUP.split(html)
        self._add_text(parts[0])
        for tag, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
            if tag and tag[0] == "/":
                self._end(tag[1:].lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while self._open:
            self._close_innermost()

    def _start(self, tag: str, attributes: str) -> None:
        while tag in _ENDED_BY.get(self._open[-1].block_tag, ()):
            self._end(self._open[-1].block_tag)
        if tag in _BLOCK:
            self.runs.append(None)
        if tag == "a":
            self._in_link = True
            self._open[-1].links += 1
        elif tag in _VOID or attributes.endswith("/"):
            return
        if attributes and not _TELLING_ATTRIBUTE.search(attributes):
            attributes = ""
        # Plain inline markup affects neither the text nor block boundaries, so it needs no Element.
        if (
            attributes
            or tag in _BLOCK
            or tag in _FURNITURE_TAGS
            or self._open_tags.get(tag)
        ):
            self._open.append(Element(tag, attributes, self._open[-1], len(self.runs)))
            self._open_tags[tag] = self._open_tags.get(tag, 0) + 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if not self._open_tags.get(tag) and tag in _BLOCK:
            self.runs.append(None)
        while self._open_tags.get(tag) and self._close_innermost().tag != tag:
            pass

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        self.runs.append(text)
        element, stripped = self._open[-1], text.strip()
        element.hasher.update(stripped.encode())
        element.chars += len(stripped)
        element.own_chars += len(stripped)
        if self._in_link:
            element.link_chars += len(stripped)

    def _close_innermost(self) -> Element:
        element = self._open.pop()
        element.end = len(self.runs)
        element.digest = element.hasher.intdigest() >> 1
        self.elements.append(element)
        if element.tag in _BLOCK:
            self.runs.append(None)
            self._in_link &= not element.links
        if self._open:
            self._open_tags[element.tag] -= 1
        if self._open and element.chars:
            parent = self._open[-1]
            parent.hasher.update(element.hasher.digest())
            parent.chars += element.chars
            parent.own_chars += 0 if element.tag in _CONTAINERS else element.own_chars
            parent.links += element.links
            parent.link_chars += element.link_chars
            parent.holds_main |= element.holds_main
            parent.holds_title |= element.holds_title
        return element


class Outline:
    """A parsed page. Tolerates malformed markup and supports any nesting depth."""

    def __init__(self, html: str | None):
        parser = _OutlineParser(
            (html or "").removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        )
        self._html = html or ""
        self._runs = parser.runs
        self._elements = parser.elements
        page_chars = self._elements[-1].chars
        self._furniture = [
            elem for elem in self._elements if elem.is_furniture(page_chars)
        ]
        runs = zip(self._runs, self._covered(self._furniture))
        lengths = (
            0 if excluded or not run else len(run.strip()) for run, excluded in runs
        )
        self._chars_before = [0, *accumulate(lengths)]
        self._marked = self._marked_article()
        self._article = self._marked or self._titled_article()

    def _covered(self, elements: Iterable[Element]) -> list[int]:
        """Count how many of ``elements`` span each text run."""
        deltas = [0] * (len(self._runs) + 1)
        for element in elements:
            deltas[element.start] += 1
            deltas[element.end] -= 1
        return list(accumulate(deltas))

    def _shown(self, element: Element) -> int:
        return self._chars_before[element.end] - self._chars_before[element.start]

    def _marked_article(self) -> list[Element]:
        """Return the ``article`` elements unless they are only teasers, else any ``main`` ones."""
        articles = [
            elem
            for elem in self._elements
            if elem.tag == "article" and self._shown(elem)
        ]
        titled_articles = [elem for elem in articles if elem.holds_title]
        if (
            titled_articles
            or 2 * sum(map(self._shown, articles)) > self._chars_before[-1]
        ):
            return titled_articles or articles
        return [elem for elem in self._elements if elem.is_main and self._shown(elem)]

    def _titled_article(self) -> list[Element]:
        """Return the innermost container with a title and most of the text.

        Containers with the same path and attributes are also included.
        """
        containers = [elem for elem in self._elements if elem.tag in _CONTAINERS]
        for container in containers:
            if (
                container.holds_title
                and 2 * self._shown(container) > self._chars_before[-1]
            ):
                signature = (container.path, container.attributes)
                return [
                    elem
                    for elem in containers
                    if (elem.path, elem.attributes) == signature
                ]
        return []

    def subtrees(self) -> list[Element]:
        """Return the block elements that contain text."""
        return [elem for elem in self._elements if elem.chars and elem.tag in _BLOCK]

    def layout(self) -> int:
        """Hash the declared language and the DOM paths of the article elements."""
        language_match = _LANGUAGE.search(self._html)
        signature = (
            language_match and language_match[1].lower(),
            sorted({elem.path for elem in self._article}),
        )
        return xxhash.xxh64_intdigest(repr(signature).encode()) >> 1

    def touching_article(self) -> set[Element]:
        """Return subtrees overlapping the marked article, or else the container with most text."""
        containers = (elem for elem in self._elements if elem.tag in _CONTAINERS)
        largest_container = max(
            containers, key=lambda elem: min(elem.own_chars, self._shown(elem))
        )
        prefix_sums = [
            0,
            *accumulate(self._covered(self._marked or [largest_container])),
        ]
        return {
            elem
            for elem in self.subtrees()
            if prefix_sums[elem.end] > prefix_sums[elem.start]
        }

    def _article_runs(self, without: Iterable[Element]) -> str:
        exclude_mask = self._covered([*self._furniture, *without])
        article_mask = self._covered(self._article or self._elements[-1:])
        return "".join(
            "\n" if run is None else run.replace("\n", " ")
            for run, excluded, in_article in zip(self._runs, exclude_mask, article_mask)
            if run is None or (in_article and not excluded)
        )

    def article_digest(self) -> int:
        """Hash only the article text, so duplicates match regardless of surrounding boilerplate."""
        return (
            xxhash.xxh64_intdigest(self._article_runs(()).replace("\n", "").encode())
            >> 1
        )

    def text(self, without: Iterable[Element] = ()) -> str:
        """Return the article text, one block per line, excluding boilerplate and ``without``."""
        blocks = filter(None, self._article_runs(without).split("\n"))
        return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))
