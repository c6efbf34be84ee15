"""Executor-side top-k search of a single shard using Block-Max MaxScore (Chakrabarti et al., 2011).

Once the heap is full, posting lists whose upper bounds sum to less than its minimum score are *non-essential*:
a document found only in those lists can't make the top k. Candidates come from the essential lists only. A
candidate is pruned if it can't reach the threshold even with the maxima of the non-essential blocks covering it,
before those blocks are decompressed. Documents are processed in windows, and the lists are split again for each.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wattshed.llm.postings import decode_varints
from wattshed.llm.words import sizes_to_offsets, concat_ranges, raw_bytes

_INITIAL_WINDOW_SIZE = 256
_WINDOW_GROWTH = 4


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so that identical documents tie exactly. Defaults to k1 = 0.8 and b = 0.75."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must be between 0 and 100"
            )

    def dampings(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return the length norms ``k1 * (1 - b + b * length / mean length)`` in thousandths.

        The intermediate product can exceed 64 bits.
        """
        scaled_lengths = (
            lengths.astype(object) * (self.b_percent * n_docs) // n_terms
        ).astype(np.int64)
        return self.k1_tenths * (100 - self.b_percent + scaled_lengths)


def _impacts(term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
    """Return the impact scores ``term_freqs / (term_freqs + length_norms)`` in millionths."""
    return 1_000_000_000 * term_freqs // (1000 * term_freqs + length_norms)


class IndexShard:
    """Posting lists whose blocks are decompressed lazily on first access.

    A posting's *key* is ``list index * number of documents + document index``.
    """

    def __init__(
        self, blocks: pa.Table, length_norms: np.ndarray, precedence: np.ndarray
    ):
        """Initialize the shard. When scores tie, the document with the higher `precedence` ranks first."""
        blocks = blocks.sort_by([("term", "ascending"), ("first_doc", "ascending")])
        terms = blocks["term"].combine_chunks().dictionary_encode()
        self._sizes, self._first, self._last, max_term_freqs = (
            blocks[name].to_numpy().astype(np.int64)
            for name in ("n_docs", "first_doc", "last_doc", "top_count")
        )
        self.terms = terms.dictionary
        self.is_open = np.zeros(len(blocks), bool)
        self._dampings = length_norms
        self._precedence = precedence
        self._packed = raw_bytes(blocks["postings"].combine_chunks())
        self._origins = terms.indices.to_numpy().astype(np.int64) * len(length_norms)
        self._first_keys, self._last_keys = (
            self._origins + self._first,
            self._origins + self._last,
        )
        self._block_maxima = _impacts(max_term_freqs, length_norms[self._last])
        self._list_maxima = np.maximum.reduceat(
            self._block_maxima, np.unique(self._origins, return_index=True)[1]
        )
        self._starts = sizes_to_offsets(self._sizes)
        # Use each block's last key as a placeholder until it is decompressed, so the keys stay sorted.
        self._keys = self._last_keys.repeat(self._sizes)
        self._impacts = np.zeros(len(self._keys), np.int32)

    def best(
        self, term_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> list[tuple[int, int]]:
        """Return (score, document index) for the top `k` documents with a positive sum of weighted impacts."""
        bounds = weights * self._list_maxima[term_ids]
        order = bounds.argsort()
        base_keys = term_ids[order] * len(self._dampings)
        weights = weights[order]
        cum_bounds = bounds[order].cumsum()
        heap: list[tuple[int, int, int]] = []
        low = 0
        while low < len(self._dampings):
            high = min(
                max(_INITIAL_WINDOW_SIZE, _WINDOW_GROWTH * low), len(self._dampings)
            )
            threshold = heap[0][0] if len(heap) == k else 1
            split = cum_bounds.searchsorted(threshold)
            if split == len(term_ids):
                break
            scores = self._add_lists(base_keys[split:], weights[split:], low, high)
            docs = np.flatnonzero(scores)
            max_gains = self._add_block_maxima(
                base_keys[:split], weights[:split], low, high
            )[docs]
            docs, scores = self._complete(
                docs + low,
                scores[docs] + max_gains,
                base_keys[:split],
                weights[:split],
                threshold,
            )
            top = np.lexsort((self._precedence[docs], scores))[-k:]
            for entry in zip(
                scores[top].tolist(),
                self._precedence[docs[top]].tolist(),
                docs[top].tolist(),
            ):
                (heapq.heappushpop if len(heap) == k else heapq.heappush)(heap, entry)
            low = high
        return [(score, doc) for score, _, doc in heap]

    def _add_lists(
        self, base_keys: np.ndarray, weights: np.ndarray, low: int, high: int
    ) -> np.ndarray:
        """Sum the weighted impacts of the given posting lists for each document in the window."""
        self._open(self._blocks_within(base_keys, low, high)[0])
        starts = self._keys.searchsorted(base_keys + low)
        sizes = self._keys.searchsorted(base_keys + high) - starts
        postings = concat_ranges(starts, sizes)
        scores = np.zeros(high - low, np.int64)
        doc_offsets = self._keys[postings] - (base_keys + low).repeat(sizes)
        np.add.at(scores, doc_offsets, self._impacts[postings] * weights.repeat(sizes))
        return scores

    def _add_block_maxima(
        self, base_keys: np.ndarray, weights: np.ndarray, low: int, high: int
    ) -> np.ndarray:
        """Return the given lists' score upper bound for each document in the window, without decompressing blocks."""
        blocks, sizes = self._blocks_within(base_keys, low, high)
        maxima = self._block_maxima[blocks] * weights.repeat(sizes)
        deltas = np.zeros(high - low + 1, np.int64)
        np.add.at(deltas, np.maximum(self._first[blocks], low) - low, maxima)
        np.subtract.at(deltas, np.minimum(self._last[blocks] + 1, high) - low, maxima)
        return deltas.cumsum()

    def _complete(
        self,
        docs: np.ndarray,
        bounds: np.ndarray,
        base_keys: np.ndarray,
        weights: np.ndarray,
        threshold: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace block maxima with exact impacts, highest-bound list first, pruning documents below `threshold`."""
        is_candidate = bounds >= threshold
        for base_key, weight in zip(base_keys[::-1], weights[::-1]):
            if not is_candidate.any():
                break
            docs = docs[is_candidate]
            bounds = bounds[is_candidate]
            keys = base_key + docs
            blocks = self._last_keys[:-1].searchsorted(keys)
            in_block = (self._first_keys[blocks] <= keys) & (
                keys <= self._last_keys[blocks]
            )
            keys, blocks = keys[in_block], blocks[in_block]
            self._open(blocks)
            postings = self._keys.searchsorted(keys)
            impacts = self._impacts[postings] * (self._keys[postings] == keys)
            bounds[in_block] -= weight * (self._block_maxima[blocks] - impacts)
            is_candidate = bounds >= threshold
        return docs[is_candidate], bounds[is_candidate]

    def _blocks_within(
        self, base_keys: np.ndarray, low: int, high: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the blocks of the given lists that overlap the window, and the block count per list."""
        starts = self._last_keys.searchsorted(base_keys + low)
        sizes = self._first_keys.searchsorted(base_keys + high) - starts
        return concat_ranges(starts, sizes), sizes

    def _open(self, blocks: np.ndarray) -> None:
        blocks = blocks[~self.is_open[blocks]]
        if not len(blocks):
            return
        blocks = np.unique(blocks)
        starts = self._packed.bounds[blocks]
        sizes = self._sizes[blocks]
        decoded = decode_varints(
            self._packed.values[
                concat_ranges(starts, self._packed.bounds[blocks + 1] - starts)
            ]
        )
        cum_deltas = decoded[::2].cumsum()
        docs = cum_deltas + (
            self._first[blocks] - cum_deltas[sizes.cumsum() - sizes]
        ).repeat(sizes)
        postings = concat_ranges(self._starts[blocks], sizes)
        self._keys[postings] = self._origins[blocks].repeat(sizes) + docs
        self._impacts[postings] = _impacts(decoded[1::2], self._dampings[docs])
        self.is_open[blocks] = True
