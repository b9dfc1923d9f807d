"""Split a web page into leaf text blocks and extract each block's features for the labeller.

A block is the text between two block-level tags. Its features are the hashed tokens of its tag path, its hashed
words, and a few numeric features of its text and position in the page. This module does not classify blocks.
"""

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import chain
from typing import NamedTuple

import numpy as np

from loadbay.functions.buffers import sizes_to_offsets
from loadbay.llm.recurrent import FeatureSequence

# On training pages this attribute marks main text ("1") and everything else ("0"). It is never a feature.
LABEL_ATTRIBUTE = "data-main-text"

# Block-level elements, void elements, and elements whose content is never rendered as text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr label legend li main menu nav ol p pre section select "
    "summary table tbody td textarea tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript script style svg template title video".split()
)
# The open elements that each start tag implicitly closes, because their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Tags, and keywords in class names, ids and roles, that sites commonly use for boilerplate and for main content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select textarea".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert advertisement advertising adsense alert announcement banner bio breadcrumb breadcrumbs byline "
    "comment comments complementary consent contentinfo cookie cookies copyright cta dialog disclaimer discussion "
    "disqus foot footer gdpr header legal login masthead menu meta modal nav navbar navigation newsletter notice "
    "overlay pager pagination popular popup promo promotion rail recommended related replies reply respond responses "
    "search share sharing side sidebar signup skip social sponsor sponsored subscribe tags teaser toolbar topbar "
    "trending widget".split()
)
_MAIN_CONTENT_NAMES = frozenset(
    "article body content entry main post prose story text".split()
)

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as "has-sidebar" or "comments-open" describe page state, not the element's role.
_STATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|without|no)[-_]\S+|(?<![a-z])[a-z]++-(?:open|closed|enabled)\b"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAMES_PER_PATH = 12


@dataclass(slots=True)
class Element:
    """An HTML element, its inherited context, and the range of blocks it contains (``first`` up to ``stop``)."""

    tag: str
    parent: "Element | None" = None
    depth: int = 0
    tags: frozenset[str] = frozenset()
    names: tuple[str, ...] = ()
    furniture: "Element | None" = None
    hint: str = "none"
    first: int = 0
    stop: int = 0
    child_chars: int = 0


class TextBlock(NamedTuple):
    """A leaf text block. ``shared_depth`` is the depth of its lowest common ancestor with the previous block."""

    text: str
    link_chars: int
    element: Element
    shared_depth: int
    label: str | None


class _OpenTag(NamedTuple):
    """A parser stack entry. Plain inline tags create no element, so ``element`` may belong to an enclosing tag."""

    name: str
    element: Element
    label: str | None


class Page(HTMLParser):
    """Parses a page into its ``title`` and ``blocks``. Accepts any input, including unclosed and unmatched tags."""

    def __init__(self, html: str):
        super().__init__()
        self.title, self.blocks = "", []
        root = Element("root")
        self._stack = [_OpenTag("", root, None)]
        self._open = Counter()
        self._pieces = []
        self._link_chars = 0
        self._holder = None
        self._label = None
        self._unseen = 0
        self._shared_depth = 0
        self._after_break = False
        # Browsers treat a marked section as a comment, whereas some versions of HTMLParser reject unknown ones.
        self.feed(html.replace("<![", "<!-["))
        self.close()
        self._end_block()
        while len(self._stack) > 1:
            self._pop()
        root.stop = len(self.blocks)

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which is not needed."""
        return end

    def _end_block(self) -> None:
        if self._holder:
            text = " ".join("".join(self._pieces).split())
            link_chars = min(self._link_chars, len(text))
            shared_depth = min(self._shared_depth, self._holder.depth)
            self.blocks.append(
                TextBlock(text, link_chars, self._holder, shared_depth, self._label)
            )
            (self._holder.parent or self._holder).child_chars += len(text) - link_chars
            self._shared_depth = self._holder.depth
        self._pieces, self._link_chars, self._holder = [], 0, None

    def _pop(self) -> str:
        if self._stack[-1].name in _BLOCK_TAGS and not self._unseen:
            self._end_block()
        tag, element, _ = self._stack.pop()
        element.stop = len(self.blocks) + bool(self._holder)
        self._open[tag] -= 1
        self._unseen -= tag in _INVISIBLE_TAGS
        self._shared_depth = min(self._shared_depth, self._stack[-1].element.depth)
        return tag

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self._stack[-1].element
        raw_names = (
            " ".join(
                attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
            )
            if attributes
            else ""
        )
        names = (
            tuple(
                word.lower()
                for word in _NAME_WORD_PATTERN.findall(
                    _STATE_NAME_PATTERN.sub(" ", raw_names)
                )
            )
            if raw_names
            else ()
        )
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        is_boilerplate = (
            is_hidden
            or tag in _BOILERPLATE_TAGS
            or not _BOILERPLATE_NAMES.isdisjoint(names)
        )
        if tag in ("html", "body") or not (tag in _BLOCK_TAGS or is_boilerplate):
            return parent
        tag = tag if tag in _BLOCK_TAGS else "span"
        element = Element(
            tag,
            parent,
            parent.depth + 1,
            parent.tags | {tag},
            (names + parent.names)[:_NAMES_PER_PATH],
        )
        is_main_content = tag in (
            "article",
            "main",
        ) or not _MAIN_CONTENT_NAMES.isdisjoint(names)
        element.furniture = element if is_boilerplate else parent.furniture
        element.hint = (
            "furniture"
            if is_boilerplate
            else "main" if is_main_content else parent.hint
        )
        element.first = len(self.blocks)
        return element

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if not self._unseen:
            if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
                self._end_block()
            if tag == "br":
                self._pieces.append(" ")
                self._after_break = True
            elif tag == "a":
                self._close("a")
            elif tag in _BLOCK_TAGS and tag not in (
                "button",
                "label",
                "select",
                "textarea",
            ):
                self._close("p")
                while self._stack[-1].element.tag in _IMPLIED_END_TAGS.get(tag, ()):
                    self._pop()
        attributes = dict(attributes)
        is_named_anchor = (
            tag == "a" and "name" in attributes and "href" not in attributes
        )
        if tag not in _VOID_TAGS and not is_named_anchor:
            label = attributes.get(LABEL_ATTRIBUTE, self._stack[-1].label)
            self._stack.append(_OpenTag(tag, self._enter(tag, attributes), label))
            self._open[tag] += 1
            self._unseen += tag in _INVISIBLE_TAGS

    def _close(self, tag: str) -> None:
        while self._open[tag] and self._pop() != tag:
            continue

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._unseen:
            if self._stack[-1].name == "title" and not self._open["svg"]:
                self.title = self.title or " ".join(data.split())
            return
        self._pieces.append(data)
        if data and not data.isspace():
            element, self._after_break = self._stack[-1].element, False
            if not self._holder or element.depth < self._holder.depth:
                self._holder, self._label = element, self._stack[-1].label
            self._link_chars += len(data) * bool(self._open["a"])


def _path_tokens(element: Element) -> list[bytes]:
    parent = element.parent or element
    tokens = [f"leaf {element.tag}", f"parent {parent.tag}", f"hint {element.hint}"]
    return [
        token.encode()
        for token in (
            *tokens,
            *sorted(element.tags),
            *(f".{name}" for name in element.names),
        )
    ]


def _hash_tokens(token_lists: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.fromiter(map(zlib.crc32, chain.from_iterable(token_lists)), np.uint32)
    return hashes, np.fromiter(map(len, token_lists), np.int64)


def _extract_numeric_features(page: Page) -> np.ndarray:
    texts, link_chars, elements, shared_depths, _ = zip(*page.blocks)
    parents = [element.parent or element for element in elements]
    lengths = np.array([*map(len, texts)])
    link_lengths = np.array(link_chars)
    depths = np.array([element.depth for element in elements])
    shared_depths = np.array(shared_depths)
    positions = np.arange(len(texts))
    plain_offsets = sizes_to_offsets(lengths - link_lengths)
    char_offsets = sizes_to_offsets(lengths)
    total_plain_chars = max(1, plain_offsets[-1])

    # The headline is the heading that best matches the page title; other blocks get features relative to it.
    heading_weights = np.array(
        [{"h1": 2, "h2": 1}.get(element.tag, 0) for element in elements]
    )
    matches_title = np.array(
        [
            bool(page.title) and (text in page.title or text.startswith(page.title))
            for text in texts
        ]
    )
    is_boilerplate = np.array([element.furniture is not None for element in elements])
    scores = (
        heading_weights
        + 2 * matches_title
        + (heading_weights > 0) * (0.6 * ~is_boilerplate + 0.5 * (link_lengths == 0))
    )
    headline = (
        scores.argmax()
        if scores.max() > 2.5
        else ((lengths - link_lengths) * (1 - 0.9 * is_boilerplate)).argmax()
    )
    before = np.minimum.accumulate(shared_depths[headline:0:-1])[::-1]
    after = np.minimum.accumulate(shared_depths[headline + 1 :])
    ancestor_depths = np.concatenate([before, [depths[headline]], after])

    def compute_container_features(
        containers: list[Element | None],
    ) -> list[np.ndarray]:
        """Return each container's share of the page's non-link text, link density, and whether it has the headline."""
        first, stop = np.array(
            [
                (element.first, element.stop) if element else (0, 0)
                for element in containers
            ]
        ).T
        plain_chars = plain_offsets[stop] - plain_offsets[first]
        chars = char_offsets[stop] - char_offsets[first]
        return [
            plain_chars / total_plain_chars,
            (chars - plain_chars) / np.maximum(chars, 1),
            (first <= headline) & (headline < stop),
        ]

    boilerplate_features = compute_container_features(
        [element.furniture for element in elements]
    )
    sibling_chars = np.array([parent.child_chars for parent in parents])
    depth_deltas = (
        depths - shared_depths,
        depths - np.append(shared_depths[1:], 0),
        depths - ancestor_depths,
        depths[headline] - ancestor_depths,
    )
    features = [
        np.minimum(np.log(lengths), 7) / 3 - 1,
        link_lengths / lengths,
        [text[-1] in '.!?…。"”' for text in texts],
        ["©" in text for text in texts],
        positions == 0,
        positions == len(texts) - 1,
        matches_title,
        positions == headline,
        positions > headline,
        sibling_chars / max(1, sibling_chars.max()),
        2 * (is_boilerplate & ~boilerplate_features[2]),
        *boilerplate_features,
        *compute_container_features(parents),
        *compute_container_features([parent.parent for parent in parents]),
        *(delta > threshold for delta in depth_deltas for threshold in range(3)),
    ]
    return np.array(features, np.float32).T


def describe(page: Page) -> FeatureSequence:
    """Build the labeller's input features for a page, which must have at least one block."""
    paths = _hash_tokens([_path_tokens(block.element) for block in page.blocks])
    words = [
        np.fromiter(map(zlib.crc32, block.text.encode().lower().split()), np.uint32)
        for block in page.blocks
    ]
    return FeatureSequence(
        _extract_numeric_features(page),
        (paths, (np.concatenate(words), np.array([*map(len, words)]))),
    )
