"""Synthetic text generators and brute-force reference implementations shared across tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

SYLLABLES = "ka lo mi ren tu sha vel or ni da pe su wen ti go fa".split()


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 5))) for _ in range(n_words)
    ]


def generate_prose(rng: random.Random, n_sentences: int) -> str:
    sentences = (
        " ".join(generate_words(rng, rng.randint(4, 14))) for _ in range(n_sentences)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
