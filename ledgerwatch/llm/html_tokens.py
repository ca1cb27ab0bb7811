"""Tokenize a web page into block element start tokens, block element end tokens and text runs.

Each token is hashed with its *role* (its DOM path), so the same tag or text at two paths yields two distinct tokens.
Malformed or truncated markup is tolerated: missing end tags are implied, and unmatched ones only end the text run.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tags, grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
_LAYOUT_TAGS = frozenset("div table td tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg video".split()
)
_BLOCK_TAGS = (
    PROSE_TAGS
    | _LAYOUT_TAGS
    | frozenset(
        """address article aside caption center details dialog fieldset footer form header hgroup legend main menu nav
    section summary tbody tfoot th thead""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or ARIA role that mark an element as boilerplate.
_COMMENT_WORDS = frozenset("comment comments disqus replies".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    """ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related share sharing sidebar social sponsor sponsored subscribe widget""".split()
)
# Generic words that accompany boilerplate keywords without indicating a topic, and keywords that mark a byline.
_FILLER_WORDS = frozenset(
    """area articles bar block bottom box container content left links list main page post posts reader right section
    site stories top user wrap wrapper""".split()
)
_BYLINE_WORDS = frozenset("author byline date dateline meta published time".split())
# A class such as ``category-social`` describes the page's topic, not the element's purpose.
_TOPIC_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|tag|topic)[-_]\S*")

_MARKUP_PATTERN = re.compile(
    r"""<(?: (script|style|title|textarea|noscript|template|iframe) (?=[\s/>]) .*? (?: </\1\s*> | \Z )
          | (/?) ([a-z][^\s/>]*+) ((?: =\s*"[^"]*" | =\s*'[^']*' | [^>=]+ | = )*+) (?: > | \Z )
          | !--.*? (?: --> | \Z )
          | [!?][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Layout elements with no class, role or id are distinguished by sibling index, capped at this value.
_MAX_SIBLING_INDEX = 8


def _hash_token(path_hash: int, name: str) -> int:
    """Hash a token to an even integer below 2**63. An element's end token is its start token plus one."""
    return xxh3_64_intdigest(name.encode(errors="replace"), path_hash) >> 2 << 1


@dataclass(slots=True, eq=False)
class Element:
    """A block element. ``is_furniture`` marks boilerplate, and ``is_suspect`` a boilerplate candidate by name only.

    ``is_plain`` is set if the path from an ``<article>`` contains only sections and prose tags with no class, role or id.
    """

    tag: str
    role: int = 0
    parent: Element | None = None
    words: tuple[str, ...] = ()
    is_plain: bool = False
    is_furniture: bool = False
    is_suspect: bool = False
    is_header: bool = False
    children: list[Element] = field(default_factory=list)
    n_nameless: int = 0

    @property
    def is_byline(self) -> bool:
        """Whether the element's class, role or id marks it as author or date metadata."""
        return not _BYLINE_WORDS.isdisjoint(self.words)


class Run(NamedTuple):
    """The text between two block tags, with the number of its characters that are link text."""

    token: int
    element: Element
    text: str
    link_chars: int


class Page:
    """A parsed page: its ``elements`` (parents before children), its text ``runs`` and its token ``sequence``.

    ``template_tokens`` holds the tokens of the page's template, if known.
    """

    def __init__(self, html: str, template_tokens: Container[int] = ()):
        self.elements = [Element("")]
        self.runs: list[Run] = []
        self.sequence: list[int] = []
        self._current = self.elements[0]
        self._open = Counter()
        self._parts = []
        self._link_chars = 0
        self._in_link = False
        self._skipped_tag = ""
        self._skipped_depth = 0
        self._skipped_in = None

        parts = _MARKUP_PATTERN.split(html.removeprefix("\ufeff"))
        for i in range(0, len(parts), 5):
            if parts[i] and not self._skipped_depth:
                self._parts.append(text := unescape(parts[i]))
                self._link_chars += len(text) * self._in_link
            if i + 3 < len(parts) and parts[i + 3]:
                self._tag(parts[i + 3].lower(), bool(parts[i + 2]), parts[i + 4])
        self._end_run()
        while self._current.parent:
            self._close()
        self._settle_furniture(
            [run for run in self.runs if run.token not in template_tokens]
        )

    def _tag(self, tag: str, is_end: bool, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_run()
            if not is_end:
                self._start(tag, attributes)
            elif self._open[tag]:
                while self._close() != tag:
                    pass
        elif tag in ("br", "hr"):
            self._end_run()
        elif self._skipped_depth:
            self._skipped_depth += (tag == self._skipped_tag) * (-1 if is_end else 1)
        elif tag == "a":
            self._in_link = not is_end and "href" in attributes.lower()
        elif (
            is_end or tag in _VOID_TAGS or tag in ("html", "body") or self._open["pre"]
        ):
            pass
        elif attributes or tag in _BOILERPLATE_TAGS:
            _, is_hidden, has_boilerplate_name = _classify_attributes(tag, attributes)
            if (
                tag in _BOILERPLATE_TAGS or is_hidden or has_boilerplate_name
            ) and attributes[-1:] != "/":
                self._skipped_tag, self._skipped_depth, self._skipped_in = (
                    tag,
                    1,
                    self._current,
                )

    def _start(self, tag: str, attributes: str) -> None:
        while self._current.tag == "p" or self._current.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        parent = self._current
        words, is_hidden, has_boilerplate_name = (
            _classify_attributes(tag, attributes) if attributes else ((), False, False)
        )
        name = " ".join([tag, *words])
        if not words and tag in _LAYOUT_TAGS:
            parent.n_nameless = min(parent.n_nameless + 1, _MAX_SIBLING_INDEX)
            name = f"{tag} {parent.n_nameless}"
        element = Element(
            tag,
            _hash_token(parent.role, f"<{name}"),
            parent,
            words,
            is_plain=tag == "article"
            or (
                parent.is_plain
                and (tag == "section" or (tag in PROSE_TAGS and not words))
            ),
            is_furniture=is_hidden or tag in _BOILERPLATE_TAGS or parent.is_furniture,
            is_suspect=tag == "form" or has_boilerplate_name,
            is_header=tag == "header" or "header" in words,
        )
        parent.children.append(element)
        self.elements.append(element)
        self.sequence.append(element.role)
        self._open[tag] += 1
        self._current = element

    def _close(self) -> str:
        closed, self._current = self._current, self._current.parent
        self.sequence.append(closed.role + 1)
        self._open[closed.tag] -= 1
        self._in_link = False
        if self._skipped_depth and self._skipped_in is closed:
            self._skipped_depth = 0
        return closed.tag

    def _end_run(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.sequence.append(_hash_token(self._current.role, f" {text}"))
                self.runs.append(
                    Run(
                        self.sequence[-1],
                        self._current,
                        text,
                        min(self._link_chars, len(text)),
                    )
                )
            self._parts, self._link_chars = [], 0

    def totals(self, counts: Counter) -> Counter:
        """Sum per-element ``counts`` over each element's subtree."""
        totals = Counter(counts)
        for element in reversed(self.elements[1:]):
            if element in totals:
                totals[element.parent] += totals[element]
        return totals

    def _settle_furniture(self, non_template_runs: list[Run]) -> None:
        """Finalize the boilerplate and header flags, and propagate them to descendants.

        Wrappers of the main content are exempt even if named like boilerplate, e.g. ``has-sidebar``. The main content
        holds the title and most of the prose, counting only text that is not part of the template.
        """
        prose_chars, headings = Counter(), []
        for run in (run for run in non_template_runs if not run.element.is_furniture):
            if run.element.tag in HEADING_TAGS:
                headings.append(run.element)
            else:
                prose_chars[run.element] += len(run.text) - run.link_chars
        prose_chars = self.totals(prose_chars)
        top_heading_counts = self.totals(
            Counter(sorted(headings, key=lambda e: e.tag)[:1])
        )
        h1_counts, main_counts = (
            self.totals(Counter(e for e in self.elements if e.tag == tag))
            for tag in ("h1", "main")
        )
        article_counts = self.totals(
            Counter(e for e in h1_counts if e.tag == "article")
        )
        for element in self.elements[1:]:
            if element.is_suspect or element.is_header:
                has_title = element in h1_counts or (
                    element in top_heading_counts
                    and _COMMENT_WORDS.isdisjoint(element.words)
                )
                min_prose_ratio = (
                    0.5 if element in h1_counts or element.tag == "article" else 0.9
                )
                has_main_content = (
                    has_title
                    and prose_chars[element]
                    > min_prose_ratio * prose_chars[self.elements[0]]
                )
                is_wrapper = (
                    has_main_content
                    or element in main_counts
                    or element in article_counts
                )
                is_site_header = (
                    element.is_header
                    and element.parent is self.elements[0]
                    and element.tag != "h1"
                )
                element.is_furniture |= (
                    element.is_suspect or is_site_header
                ) and not is_wrapper
                element.is_header &= not is_wrapper
            element.is_furniture |= element.parent.is_furniture
            element.is_header |= element.parent.is_header


def _classify_attributes(
    tag: str, attributes: str
) -> tuple[tuple[str, ...], bool, bool]:
    """Return an element's class, role and id words, whether it is hidden, and whether the words indicate boilerplate.

    The id of a section or heading is usually an anchor derived from its topic, e.g. ``related-work``, so it indicates
    boilerplate only if it consists entirely of boilerplate and filler words.
    """
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    class_words = re.findall(
        "[a-z]+",
        f"{_TOPIC_CLASS_PATTERN.sub('', attrs.get('class', ''))} {attrs.get('role', '')}",
    )
    id_words = re.findall("[a-z]+", attrs.get("id", ""))
    is_anchor = (tag == "section" or tag in HEADING_TAGS) and bool(
        set(id_words) - _BOILERPLATE_WORDS - _FILLER_WORDS
    )
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    return (
        (*class_words, *id_words),
        bool(is_hidden),
        not _BOILERPLATE_WORDS.isdisjoint(
            class_words if is_anchor else class_words + id_words
        ),
    )
