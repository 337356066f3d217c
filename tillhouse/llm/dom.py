"""Parse HTML pages into a forest of block elements and text blocks, stored in flat arrays."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets

TEXT, PAGE = "#text", "#page"

# Block-level elements and form controls. All other elements are treated as inline.
BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol
    p pre section select summary table tbody td tfoot th thead tr ul""".split()
)
INLINE_WRAPPERS = frozenset(("a", "ins", "small", "span"))
LINE_BREAKS = frozenset(("br", "hr"))
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_ENDS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Matches non-rendered markup with its content, or a tag (capturing slash, name and attributes).
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z)) | [!?][^>]*+>?
        | (script|style|title|textarea|noscript|iframe|template|svg)(?=[\s>])[^>]*+(?<!/)
          (?:[^<]++|<(?!/\1[\s>]))*+[^>]*+>?
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Python rejects integer strings with thousands of digits. Truncating to eight is safe because an
# eight-digit character reference is already invalid.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Forest:
    """DOM nodes of a batch of pages in document order. Node i's subtree is ``[i, ends[i])``.

    Each page has a root, which is its own parent. Text is stored in one leaf per block, with
    entities decoded and whitespace collapsed. A block entirely inside inline elements inherits
    their attributes.
    """

    def __init__(self, pages: Iterable[str | None]):
        builder = _Builder()
        for page in pages:
            builder.read(page or "")
        self.tags, self.attributes, self.texts, *int_columns = zip(*builder.nodes)
        self.link_chars, self.parents, self.ends = (
            np.array(column) for column in int_columns
        )
        self.numbers = np.arange(len(self.tags))
        self.chars = np.array([len(text) for text in self.texts])
        self.roots = np.flatnonzero(self.parents == self.numbers)
        self.root_of = np.repeat(self.roots, self.ends[self.roots] - self.roots)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values)[:-1])

    def among_siblings(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its siblings."""
        return np.bincount(self.parents, values * (self.parents != self.numbers))[
            self.parents
        ]


class _Builder:
    """HTML parser that, like a browser, tolerates missing or stray end tags and truncated input."""

    def __init__(self):
        self.nodes: list[list] = []
        self._open: list[int] = []
        self._open_tags: Counter[str] = Counter()
        self._start_block()

    def read(self, page: str) -> None:
        self._start(PAGE, "")
        parts = [*_MARKUP.split(page), None, "/", PAGE, ""]
        in_link = False
        for text, slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                if "&" in text:
                    text = html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text))
                self._pieces.append(text)
                self._link_chars += in_link * len(text)
                self._is_bare |= not (self._wrapping or text.isspace())
            if not tag:
                continue
            tag = tag.lower()
            if tag in INLINE_WRAPPERS:
                self._wrappers += [] if self._wrapping else [attributes]
                self._wrapping = max(self._wrapping + (-1 if slash else 1), 0)
                in_link = "href" in attributes.lower() if tag == "a" else in_link
            elif tag in LINE_BREAKS:
                self._end_block()
            elif tag in BLOCK_TAGS or tag == PAGE:
                self._end_block()
                if not slash:
                    while self.nodes[self._open[-1]][0] in (
                        "p",
                        *IMPLIED_ENDS.get(tag, ()),
                    ):
                        self._end()
                    self._start(tag, attributes)
                elif self._open_tags[tag]:
                    in_link = False
                    while self._end() != tag:
                        pass

    def _start(self, tag: str, attributes: str) -> None:
        index = len(self.nodes)
        self.nodes.append(
            [tag, attributes, "", 0, self._open[-1] if self._open else index, None]
        )
        self._open.append(index)
        self._open_tags[tag] += 1

    def _end(self) -> str:
        node = self.nodes[self._open.pop()]
        node[-1] = len(self.nodes)
        self._open_tags[node[0]] -= 1
        return node[0]

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            attributes = "" if self._is_bare else " ".join(self._wrappers)
            self.nodes.append(
                [
                    TEXT,
                    attributes,
                    text,
                    link_chars,
                    self._open[-1],
                    len(self.nodes) + 1,
                ]
            )
        self._start_block()

    def _start_block(self) -> None:
        self._pieces, self._link_chars = [], 0
        self._wrappers, self._wrapping, self._is_bare = [], 0, False
