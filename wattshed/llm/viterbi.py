"""Streaming Viterbi tokenization: segment characters into vocabulary pieces without storing the full lattice.

For a unigram model, the transition score is the piece's log-probability. A BPE model has no such scores, but
its encoding is the unique sequence in which every adjacent pair, re-encoded in isolation, yields the same two
pieces. A BPE transition therefore scores 0 for such a pair and negative infinity otherwise, so the best path
matches the standard BPE encoding exactly.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import batched, pairwise
from math import inf
from sys import intern

# Out-of-vocabulary characters score this much below the rarest piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0


class BoundedCache(dict):
    """Memoization cache that evicts all entries once it reaches `limit`."""

    def __init__(self, compute: Callable, limit: int):
        self.compute, self.limit = compute, limit

    def __missing__(self, key: object) -> object:
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class StreamingViterbi:
    def __init__(self, scores: Mapping[str, float], by_merging: bool):
        self._scores, self.by_merging = scores, by_merging
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self.longest = max(map(len, scores))
        self.unfinished = {piece[:end] for piece in scores for end in range(len(piece))}
        self.endings = BoundedCache(self._find_endings, 100_000)
        self.steps = BoundedCache(self._score_step, 340_000)
        self.settled = BoundedCache(self._settle, 690_000)
        self.finished = BoundedCache(
            lambda text: _Lattice(self, text).finish(), 170_000
        )

    def _find_endings(self, text: str) -> tuple[str, list[tuple[str, int]]]:
        """Return the longest suffix that is a proper prefix of a piece, and the suffixes that are candidate pieces."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        pieces = [
            (intern(suffix), len(suffix))
            for suffix in suffixes
            if suffix in self._scores or len(suffix) == 1
        ]
        return next(suffix for suffix in suffixes if suffix in self.unfinished), pieces

    def _score_step(self, pair: tuple[str, str]) -> float:
        if not self.by_merging:
            return self._scores.get(pair[1], self._unknown_score)
        symbols = list("".join(pair))
        while len(symbols) > 1:
            merge_scores = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            best_index = merge_scores.index(max(merge_scores))
            if merge_scores[best_index] == -inf:
                break
            symbols[best_index : best_index + 2] = [
                symbols[best_index] + symbols[best_index + 1]
            ]
        return 0.0 if symbols == [piece for piece in pair if piece] else -inf

    def _settle(self, text: str) -> tuple[tuple[str, ...], str]:
        committed = _Lattice(self, text).commit()
        return committed, intern(text[sum(map(len, committed)) :])

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield each piece on the best path as soon as further input can no longer change it.

        Committed text does not affect later decisions. The pieces a character commits therefore depend only on
        the short pending buffer, so results are cached by buffer contents.
        """
        characters = iter(characters)
        commit_cache = self.settled
        pending = ""
        max_piece_length = self.longest
        for character in characters:
            committed, pending = commit_cache[pending + character]
            if committed:
                yield from committed
            elif len(pending) > 2 * max_piece_length:
                lattice = _Lattice(self, pending)
                for chunk in batched(characters, max_piece_length):
                    lattice.extend(chunk)
                    yield from lattice.commit()
                yield from lattice.finish()
                return
        yield from self.finished[pending]


class _Lattice:
    """Tracks the best path to each character boundary since the last commit.

    A path's last piece serves as its backpointer. Scores are kept only in a sliding window sized to the longest piece.
    """

    def __init__(self, model: StreamingViterbi, characters: Iterable[str]):
        self._model, self._recent = model, ""
        self._window = deque([0.0], model.longest)
        self._last_pieces = [""]
        self.extend(characters)

    def extend(self, characters: Iterable[str]) -> None:
        model = self._model
        window = self._window
        last_pieces = self._last_pieces
        for character in characters:
            self._recent, candidates = model.endings[self._recent + character]
            best_score = -inf
            for piece, length in candidates:
                score = window[-length] + model.steps[last_pieces[-length], piece]
                if score > best_score:
                    best_score, best_piece = score, piece
                    if model.by_merging:
                        break
            window.append(best_score)
            last_pieces.append(best_piece)

    def commit(self) -> tuple[str, ...]:
        """Remove and return the common prefix of all survivor paths (those ending where a piece may still start)."""
        suffix = self._recent
        offset = len(self._last_pieces) - 1 - len(self._recent)
        survivors = {
            offset + start
            for start in range(len(suffix) + 1)
            if suffix[start:] in self._model.unfinished
        }
        while len(survivors) > 1:
            latest = max(survivors)
            survivors.remove(latest)
            survivors.add(latest - len(self._last_pieces[latest]))
        (boundary,) = survivors
        committed = self._path_to(boundary)
        del self._last_pieces[:boundary]
        return committed

    def finish(self) -> tuple[str, ...]:
        return self._path_to(len(self._last_pieces) - 1)

    def _path_to(self, boundary: int) -> tuple[str, ...]:
        path = []
        while boundary:
            path.append(piece := self._last_pieces[boundary])
            boundary -= len(piece)
        return tuple(reversed(path))
