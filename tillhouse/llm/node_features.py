"""DOM node features for main content extraction: tags, attribute keywords and text density."""

from __future__ import annotations

import re
from enum import IntFlag, auto

import numpy as np

from tillhouse.llm.dom import TEXT, Forest


class Cue(IntFlag):
    TEXT = auto()
    PROSE = auto()
    HEADLINE = auto()
    HEADING = auto()
    ITEMS = auto()
    ARTICLE = auto()
    CONTENT = auto()
    HEADER = auto()
    FORM = auto()
    FURNITURE = auto()


# Cues implied by an element's tag name.
TAG_CUES = {
    Cue.TEXT: TEXT,
    Cue.PROSE: "blockquote figcaption figure p pre",
    Cue.HEADLINE: "h1",
    Cue.HEADING: "h1 h2 h3 h4 h5 h6",
    Cue.ITEMS: "caption dd dl dt li ol table tbody td tfoot th thead tr ul",
    Cue.ARTICLE: "article",
    Cue.CONTENT: "article main",
    Cue.HEADER: "header",
    Cue.FORM: "form",
    Cue.FURNITURE: "aside button dialog fieldset footer label menu nav select",
}
# Cues implied by keywords in an element's class, id or role. Keywords are listed in singular form.
WORD_CUES = {
    Cue.CONTENT: "article blog body content entry main post prose story text",
    Cue.HEADER: "head header masthead topbar",
    Cue.FURNITURE: """ad adsbygoogle adsense advert advertisement advertising alert aside banner
        breadcrumb byline comment complementary consent contentinfo cookie copyright dialog
        disclaimer discussion disqus feedback foot footer gdpr legal login logo menu modal nav
        navbar navigation newsletter notice overlay pager pagination paywall popular popup promo
        rail recommended related replies reply respond response search share sharing side sidebar
        signup skip social sponsor sponsored subscribe tag teaser toolbar trending widget""",
}

_NAMING = re.compile(
    r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*|'[^']*|\S*)""", re.IGNORECASE
)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING = re.compile(
    r"""(?<![\w-])hidden(?![\w-])|aria-hidden=["']?true|display:\s*none"""
)


def _build_cue_masks(cues: dict[Cue, str]) -> dict[str, int]:
    words = " ".join(cues.values()).split()
    return {
        word: sum(cue for cue, keywords in cues.items() if word in keywords.split())
        for word in words
    }


_BY_TAG = _build_cue_masks(TAG_CUES)
_BY_WORD = _build_cue_masks(WORD_CUES)


def detect_node_cues(forest: Forest) -> dict[Cue, np.ndarray]:
    """Return a boolean mask per cue, marking the nodes whose own tag or attributes match it."""
    attribute_flags = {
        attributes: _attribute_cues(attributes) for attributes in set(forest.attributes)
    }
    nodes = zip(forest.tags, forest.attributes)
    flags = np.array(
        [_BY_TAG.get(tag, 0) | attribute_flags[attributes] for tag, attributes in nodes]
    )
    return {cue: flags & cue.value > 0 for cue in Cue}


def _attribute_cues(attributes: str) -> int:
    flags = Cue.FURNITURE.value if _HIDING.search(attributes) else 0
    for word in map(str.lower, _WORD.findall(" ".join(_NAMING.findall(attributes)))):
        flags |= _BY_WORD.get(word, 0) | _BY_WORD.get(word.removesuffix("s"), 0)
    return flags


def node_features(forest: Forest) -> np.ndarray:
    """Return the feature matrix, with shape (n_features, n_nodes)."""
    cues = detect_node_cues(forest)
    parent = forest.parents
    root = forest.root_of
    chars = forest.below(forest.chars)
    link_chars = forest.below(forest.link_chars)
    block_counts = forest.below(cues[Cue.TEXT])
    subtree_sizes = forest.ends - forest.numbers
    depth = forest.above(np.ones(len(chars)))

    # Wrappers are often named after boilerplate they contain, as in "has-sidebar", so a node only
    # counts as boilerplate if it does not contain the headline (the longest non-link h1).
    h1_chars = cues[Cue.HEADLINE] * (chars - link_chars)
    is_headline = (h1_chars > 0) & (h1_chars == _page_maximum(forest, h1_chars))
    has_headline = forest.below(is_headline) > 0
    is_boilerplate = (
        cues[Cue.FURNITURE] | cues[Cue.FORM] | cues[Cue.HEADER]
    ) & ~has_headline
    in_boilerplate = forest.above(is_boilerplate) > 0
    own_content_chars = (forest.chars - forest.link_chars) * ~in_boilerplate
    content_chars = forest.below(own_content_chars)

    # The top candidate has the most non-link, non-boilerplate text in its own paragraphs.
    container = np.where(
        cues[Cue.PROSE][parent] | (block_counts[parent] == 1), parent[parent], parent
    )
    container_chars = np.bincount(container, own_content_chars, len(chars))
    is_top_candidate = container_chars == _page_maximum(forest, container_chars)
    has_top_candidate = forest.below(is_top_candidate) > 0

    # Multi-part articles span siblings with the same tag and attributes as the top candidate.
    _, sibling_groups = np.unique(
        _markup_codes(forest) * len(chars) + parent, return_inverse=True
    )
    matches_top_candidate = (
        np.bincount(sibling_groups, is_top_candidate)[sibling_groups] > 0
    )

    # Find the lowest common ancestor (LCA) of the headline and the top candidate.
    is_common_ancestor = has_top_candidate & has_headline
    is_lca = is_common_ancestor & (forest.below(is_common_ancestor) == 1)

    subtree_features = [
        chars,
        block_counts,
        link_chars / chars.clip(1),
        chars / subtree_sizes,
        chars / chars[root].clip(1),
        content_chars / content_chars[root].clip(1),
        has_headline,
        has_top_candidate,
    ]
    sibling_counts = forest.among_siblings(chars > 0).clip(1)
    position_features = [
        depth,
        forest.above(is_top_candidate[parent] & cues[Cue.PROSE]) * ~in_boilerplate,
        forest.numbers >= _page_maximum(forest, is_headline * forest.numbers),
        forest.numbers >= _page_maximum(forest, is_top_candidate * forest.ends),
        depth - forest.above(has_headline),
        depth - forest.above(has_top_candidate),
        has_headline[root],
    ]
    context_features = [
        in_boilerplate,
        forest.above(is_top_candidate) * ~in_boilerplate,
        forest.above(matches_top_candidate) * ~in_boilerplate,
        forest.above(is_lca) * ~in_boilerplate,
        forest.above(cues[Cue.CONTENT] & has_headline),
        forest.above(cues[Cue.ARTICLE] & has_top_candidate),
        forest.above(2 * link_chars > chars),
        forest.below(cues[Cue.ARTICLE])[root],
        forest.below(is_boilerplate & ~in_boilerplate[parent])[root],
        forest.below(cues[Cue.CONTENT]),
        sibling_counts,
        chars / chars[parent].clip(1),
        forest.among_siblings(cues[Cue.PROSE]) / sibling_counts,
        forest.among_siblings(link_chars / chars.clip(1)) / sibling_counts,
    ]
    own_features = [*subtree_features, *cues.values()]
    ancestor_features = [
        forest.above(mask) for cue, mask in cues.items() if cue != Cue.TEXT
    ]
    features = [
        *own_features,
        *(values[parent] for values in own_features),
        *ancestor_features,
        *position_features,
        *context_features,
    ]
    return np.array(features, np.float32)


def _markup_codes(forest: Forest) -> np.ndarray:
    """Dictionary-encode each node's (tag, attributes) pair as an integer."""
    codes: dict[tuple[str, str], int] = {}
    start_tags = zip(forest.tags, forest.attributes)
    return np.array(
        [codes.setdefault(start_tag, len(codes)) for start_tag in start_tags]
    )


def _page_maximum(forest: Forest, values: np.ndarray) -> np.ndarray:
    page_sizes = forest.ends[forest.roots] - forest.roots
    return np.repeat(np.maximum.reduceat(values, forest.roots), page_sizes)
