"""Task-local step of the Jaccard similarity join: a trie over one block of ordered sets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Probes traverse the trie in batches, sized to keep the token-by-probe weight matrix within this many cells.
_MAX_CELLS = 2_000_000


class OrderedSet(NamedTuple):
    """A set's tokens in global order. `weights` counts the elements per token; `size` includes unlisted elements."""

    tokens: np.ndarray
    weights: np.ndarray
    size: int


@dataclass
class _Node:
    edge: np.ndarray
    smallest_size: int
    longest_rest: int
    members: list[int] = field(default_factory=list)
    children: list[_Node] = field(default_factory=list)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length


class SetTrie:
    """Compressed trie of ordered sets. A probe's overlap with a shared prefix is computed only once."""

    def __init__(self, sets: Sequence[OrderedSet], token_order: np.ndarray):
        """Build the trie. `token_order` lists the distinct tokens of `sets` in global order."""
        self._sets = sets
        self._ranks = np.argsort(token_order)
        self._tokens = token_order[self._ranks]
        self._root = self._build(
            [
                self._ranks[np.searchsorted(self._tokens, token_set.tokens)]
                for token_set in sets
            ]
        )

    def _build(self, paths: list[np.ndarray]) -> _Node:
        """Build the nodes and return the root. Sorting makes each subtree a contiguous range of paths."""
        members = sorted(
            range(len(paths)), key=lambda member: paths[member].astype(">u4").tobytes()
        )
        prefix_lengths = np.array(
            [
                _common_prefix_length(paths[left], paths[right])
                for left, right in pairwise(members)
            ]
        )
        sizes = np.array([self._sets[member].size for member in members])
        total_weights = np.array(
            [self._sets[member].weights.sum() for member in members]
        )
        roots: list[_Node] = []
        stack = [(roots, 0, len(members), 0)]
        while stack:
            siblings, low, high, depth = stack.pop()
            first = members[low]
            split_depth = (
                prefix_lengths[low : high - 1].min()
                if high - low > 1
                else len(paths[first])
            )
            max_suffix_weight = (
                total_weights[low:high].max()
                - self._sets[first].weights[:split_depth].sum()
            )
            node = _Node(
                paths[first][depth:split_depth],
                sizes[low:high].min(),
                max_suffix_weight,
            )
            siblings.append(node)
            for start, end in pairwise(
                [
                    low,
                    *(
                        low
                        + 1
                        + np.flatnonzero(prefix_lengths[low : high - 1] == split_depth)
                    ),
                    high,
                ]
            ):
                if len(paths[members[start]]) == split_depth:
                    node.members.append(members[start])
                else:
                    stack.append((node.children, start, end, split_depth))
        return roots[0]

    def matches(
        self, probes: Sequence[OrderedSet], threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (stored set index, probe indices) for pairs with a Jaccard similarity of at least `threshold`."""
        batch_size = max(1, _MAX_CELLS // len(self._tokens))
        for start in range(0, len(probes), batch_size):
            for member, probe_indices in self._descend(
                probes[start : start + batch_size], threshold
            ):
                yield member, probe_indices + start

    def _descend(
        self, probes: Sequence[OrderedSet], threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        probe_weights = np.zeros((len(self._tokens), len(probes)), np.int32)
        for column, probe in enumerate(probes):
            positions = np.searchsorted(self._tokens, probe.tokens) % len(self._tokens)
            in_trie = self._tokens[positions] == probe.tokens
            probe_weights[self._ranks[positions[in_trie]], column] = probe.weights[
                in_trie
            ]
        suffix_weights = probe_weights.sum(axis=0) - probe_weights.cumsum(axis=0)
        sizes = np.array([probe.size for probe in probes])
        size_factor = threshold.numerator
        overlap_factor = threshold.numerator + threshold.denominator

        stack = [(self._root, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
        while stack:
            node, active, overlap = stack.pop()
            if len(node.edge):
                overlap = overlap + probe_weights[node.edge[:, None], active].sum(
                    axis=0
                )
                # Upper bound for pruning: assume the shorter of the two suffixes matches in full.
                max_overlap = overlap + np.minimum(
                    suffix_weights[node.edge[-1], active], node.longest_rest
                )
                can_match = overlap_factor * max_overlap >= size_factor * (
                    sizes[active] + node.smallest_size
                )
                active, overlap = active[can_match], overlap[can_match]
            if not len(active):
                continue
            for member in node.members:
                matched = active[
                    overlap_factor * overlap
                    >= size_factor * (sizes[active] + self._sets[member].size)
                ]
                if len(matched):
                    yield member, matched
            stack.extend((child, active, overlap) for child in node.children)
