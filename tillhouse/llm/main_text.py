"""Extract the main text of web pages with boosted trees over DOM nodes.

The model predicts each node's log-odds of containing main text. Nodes are then selected jointly
for the whole page, so that no text is kept inside an element that was dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import chunk_by_cost, from_binary_array, get_lengths
from tillhouse.llm.boosting import BoostedTrees, fit_trees
from tillhouse.llm.dom import Forest
from tillhouse.llm.frames import CHUNK_SIZE, with_computed_columns
from tillhouse.llm.layouts import MAIN_TEXT_ATTRIBUTE, generate_synthetic_page
from tillhouse.llm.node_features import Cue, detect_node_cues, node_features


def fit_extractor(
    pages: DataFrame,
    sample_pages: int = 300,
    practice_pages: int = 2000,
    nodes_per_page: int = 30,
    html_column: str = "html",
) -> BoostedTrees:
    """Train on up to ``sample_pages`` rows of ``pages`` plus ``practice_pages`` synthetic pages.

    Elements with the ``data-main-text`` attribute are labelled as main text. Pages without it are
    labelled only where their markup is unambiguous. At most ``nodes_per_page`` nodes are collected
    per page. Sampling is based on a hash of the page, so it is deterministic.
    """
    sample_modulus = max(pages.count() // max(2 * sample_pages, 1), 1)
    sample = (
        pages.select(F.col(html_column).cast("string").alias("html"))
        .dropna()
        .withColumn("lot", F.xxhash64("html"))
        .where(F.col("lot") % sample_modulus == 0)
        .distinct()
        .orderBy("lot")
        .limit(sample_pages)
    )
    synthetic_seeds = pages.sparkSession.range(practice_pages).toDF("lot")
    examples = (
        sample.unionByName(synthetic_seeds, allowMissingColumns=True)
        .mapInArrow(
            partial(_build_training_examples, limit=nodes_per_page),
            "lot long, nodes binary, main binary",
        )
        .toArrow()
        .sort_by("lot")
    )
    labels = from_binary_array(examples["main"], bool)
    features = from_binary_array(examples["nodes"], np.float32).reshape(len(labels), -1)
    return fit_trees(np.ascontiguousarray(features.T), labels)


def extract_main_text(
    pages: DataFrame, model: BoostedTrees, html_column: str = "html"
) -> DataFrame:
    """Add each page's main text as ``text`` and its length in code points as ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. A line break ends a block. A null or empty page, or one without
    an article, yields an empty string. Malformed HTML is parsed on a best-effort basis. Pages are
    processed independently, without truncation or deduplication. Existing columns with the same
    names are replaced; all others are preserved. Empty input returns no rows.
    """

    def extract_chunk(chunk: pa.Array) -> tuple:
        texts = predict_main_texts(chunk.to_pylist(), model)
        return texts, [len(text) for text in texts]

    source = F.col(html_column).cast("string")
    return with_computed_columns(
        pages, source, extract_chunk, "text string, n_chars long"
    )


def predict_main_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    forest = Forest(pages)
    is_selected = decode_tree(forest, model.log_odds(node_features(forest)))
    blocks = np.flatnonzero(is_selected & (forest.chars > 0))
    blocks_by_page = np.split(blocks, np.searchsorted(blocks, forest.roots[1:]))
    return [
        "\n".join(forest.texts[block] for block in page.tolist())
        for page in blocks_by_page
    ]


def decode_tree(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return the most likely node selection in which every selected node's parent is also selected.

    A bottom-up pass scores each node as its log-odds plus its children's positive scores. A
    top-down pass selects a node if it and all its ancestors have positive scores.
    """
    scores = log_odds.tolist()
    for node, parent in reversed(list(enumerate(forest.parents.tolist()))):
        if scores[node] > 0 and parent != node:
            scores[parent] += scores[node]
    return forest.above(np.array(scores) <= 0) == 0


def _build_training_examples(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row of labelled nodes per page, generating a synthetic page if ``html`` is null."""
    for batch in batches:
        seeds = batch["lot"].to_pylist()
        input_rows = zip(seeds, batch["html"].to_pylist())
        pages = pa.array(
            [
                generate_synthetic_page(seed) if page is None else page
                for seed, page in input_rows
            ]
        )
        for chunk in chunk_by_cost(get_lengths(pages), CHUNK_SIZE):
            forest = Forest(pages[chunk].to_pylist())
            features, (is_main, has_label) = node_features(forest).T, _label_nodes(
                forest
            )
            rows = []
            for seed, root in zip(seeds[chunk], forest.roots):
                labelled_nodes = root + np.flatnonzero(
                    has_label[root : forest.ends[root]]
                )
                nodes = np.random.default_rng(abs(seed)).permutation(labelled_nodes)[
                    :limit
                ]
                serialized = {
                    "nodes": features[nodes].tobytes(),
                    "main": is_main[nodes].tobytes(),
                }
                rows.append({"lot": seed, **serialized})
            yield pa.RecordBatch.from_pylist(rows)


def _label_nodes(forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the nodes that contain main text and the nodes whose label is known.

    An unannotated page is labelled heuristically if its only ``article`` element contains an h1 and
    at least half of the text. The article's direct child paragraphs and headings, except
    boilerplate, are then labelled positive, and nodes outside the article are labelled negative.
    """
    cues = detect_node_cues(forest)
    page_root = forest.root_of
    chars = forest.below(forest.chars)
    is_marked = np.array(
        [MAIN_TEXT_ATTRIBUTE in attributes for attributes in forest.attributes]
    )
    is_annotated = forest.below(is_marked)[page_root] > 0

    is_article = (
        cues[Cue.ARTICLE]
        & ~is_annotated
        & (forest.below(cues[Cue.ARTICLE])[page_root] == 1)
    )
    is_article &= (forest.below(cues[Cue.HEADLINE]) > 0) & (
        2 * chars >= chars[page_root]
    )
    is_content = (cues[Cue.PROSE] | cues[Cue.HEADING]) & ~cues[Cue.FURNITURE]
    is_marked |= is_article[forest.parents] & is_content
    is_main = forest.below((forest.above(is_marked) > 0) & cues[Cue.TEXT]) > 0
    outside_article = (forest.below(is_article)[page_root] > 0) & (
        forest.above(is_article) == 0
    )
    outside_article &= forest.below(is_article) == 0
    return is_main, (is_annotated | is_main | outside_article) & (chars > 0)
