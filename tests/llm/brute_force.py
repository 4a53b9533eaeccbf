"""Brute-force reference implementations used to verify the operators."""

from __future__ import annotations

from os.path import commonprefix

import numpy as np


def find_component_ids(adjacency: np.ndarray, ids: list[int]) -> list[int]:
    """Return the minimum id in each node's connected component, given a symmetric adjacency matrix."""
    labels = np.array(ids)
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1)
    ):
        labels = np.minimum(labels, next_labels)
    return labels.tolist()


def is_one_edit_apart(word: str, other: str) -> bool:
    if word == other or abs(len(word) - len(other)) > 1:
        return False
    prefix_len = len(commonprefix([word, other]))
    return (
        word[prefix_len + (len(word) >= len(other)) :]
        == other[prefix_len + (len(other) >= len(word)) :]
    )


def reference_spellings(counts: dict[str, int]) -> list[tuple]:
    """Return sorted ``(word, form, root, n, n_near, form_n)`` tuples by comparing all pairs of words."""
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: other
        for word, other in top_neighbor.items()
        if counts[other] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    )
