"""Compact windows (Feng and Deng, 2021; Peng et al., 2023): a space-efficient encoding of all subsequence min-hashes.

In the Cartesian tree of a text's token hashes, the minimum is the root and the tokens on either side form its
subtrees. A *compact window* is a node together with the span of its subtree. Every subsequence within that span that
includes the node has the node's hash as its min-hash, and every subsequence belongs to exactly one window. For n
tokens, only about 2n / t windows are wide enough for a subsequence of t tokens.
"""

from __future__ import annotations

import numpy as np

from shoalkit.llm.texts import sliding_reduce


def _nearest_ancestors(
    values: np.ndarray, direction: int, is_descendant: np.ufunc
) -> np.ndarray:
    """Find each node's nearest non-descendant in the given ``direction`` by pointer jumping."""
    nearest = np.arange(len(values)) + direction
    active = np.flatnonzero(values)
    while len(active := active[is_descendant(values[nearest[active]], values[active])]):
        nearest[active] = nearest[nearest[active]]
    return nearest


def find_compact_windows(
    hashes: np.ndarray, min_width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first, min-hash and last positions of each compact window of at least ``min_width`` tokens.

    ``hashes`` contains any number of texts, with a 0 sentinel before and after each; all other values are positive.
    On ties, the earlier hash counts as smaller. Only the top of each tree is built: the nodes that are the minimum of
    some span of ``min_width`` tokens. All their ancestors also meet this condition.
    """
    minima = sliding_reduce(np.minimum, np.pad(hashes, min_width - 1), min_width)
    nodes = np.flatnonzero(sliding_reduce(np.maximum, minima, min_width) == hashes)
    node_hashes = hashes[nodes]
    token_idx = np.flatnonzero(node_hashes)
    first = nodes[_nearest_ancestors(node_hashes, -1, np.greater)[token_idx]] + 1
    last = nodes[_nearest_ancestors(node_hashes, +1, np.greater_equal)[token_idx]] - 1
    is_wide_enough = last - first + 1 >= min_width
    return first[is_wide_enough], nodes[token_idx][is_wide_enough], last[is_wide_enough]
