"""Vectorized `StreamingViterbi` segmentation of short words, advancing every word one character per step."""

from __future__ import annotations

from itertools import accumulate

import numpy as np

from wattshed.llm.viterbi import StreamingViterbi

# A word's piece start positions must fit in one integer bitmask. Longer words are segmented individually.
_MAX_WORD_LENGTH = 62
_CODE_BITS = 21
_END_OF_WORD = (1 << _CODE_BITS) - 1
_TABLE_BITS = 21
_MAX_STATES = 500_000


class LockstepEncoder:
    """Batch encoder that caches (pending text, next character) state transitions in a fixed-size hash table."""

    def __init__(self, viterbi: StreamingViterbi):
        self._viterbi = viterbi
        self._forget()

    def _forget(self) -> None:
        self._undecided, self._states = [""], {"": 0}
        self._table = np.full((1 << _TABLE_BITS, 3), -1, np.int64)

    def _work_out(self, key: int) -> tuple[int, int, int]:
        """Compute (key, next state, bitmask), with bit ``n`` set if a committed piece starts ``n`` characters back."""
        pending = self._undecided[key >> _CODE_BITS]
        code_point = key & _END_OF_WORD
        if code_point == _END_OF_WORD:
            committed = self._viterbi.finished[pending]
            next_pending = ""
        else:
            committed, next_pending = self._viterbi.settled[pending + chr(code_point)]
        if next_pending not in self._states:
            self._states[next_pending] = len(self._undecided)
            self._undecided.append(next_pending)
        starts = list(accumulate(map(len, committed), initial=0))[:-1]
        return (
            key,
            self._states[next_pending],
            sum(1 << len(pending) - start for start in starts),
        )

    def _step(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys.view(np.uint64) * 0x9E3779B97F4A7C15 >> 64 - _TABLE_BITS).view(
            np.int64
        )
        entries = self._table.take(slots, axis=0)
        misses = np.flatnonzero(entries[:, 0] != keys)
        if len(misses):
            distinct, inverse = np.unique(keys[misses], return_inverse=True)
            entries[misses] = self._table[slots[misses]] = np.array(
                [*map(self._work_out, distinct.tolist())]
            )[inverse]
        return entries

    def piece_starts(
        self, text: str, code_points: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the start position of each piece in `text`, given its code points and word boundary `offsets`."""
        if len(self._undecided) > _MAX_STATES:
            self._forget()
        lengths = np.diff(offsets)
        short_words = np.flatnonzero(lengths <= _MAX_WORD_LENGTH)
        short_words = short_words[
            np.argsort(lengths[short_words].astype(np.uint8), kind="stable")
        ]
        starts = offsets[short_words]
        states = np.zeros_like(short_words)
        bitmasks = np.zeros_like(short_words)
        n_done = 0
        for step, n_ended in enumerate(np.cumsum(np.bincount(lengths[short_words]))):
            inputs = np.concatenate(
                [
                    np.full(n_ended - n_done, _END_OF_WORD),
                    code_points[step:].take(starts[n_ended:]),
                ]
            )
            entries = self._step(states[n_done:] << _CODE_BITS | inputs)
            states[n_done:], bitmasks[n_done:] = (
                entries[:, 1],
                bitmasks[n_done:] << 1 | entries[:, 2],
            )
            n_done = n_ended

        is_start = np.zeros(len(code_points), bool)
        ends = offsets[short_words + 1]
        while len(bitmasks):
            is_start[ends - np.bitwise_count(~bitmasks & (bitmasks - 1))] = True
            bitmasks &= bitmasks - 1
            remaining = np.flatnonzero(bitmasks)
            ends = ends[remaining]
            bitmasks = bitmasks[remaining]
        for word in np.flatnonzero(lengths > _MAX_WORD_LENGTH):
            sizes = np.fromiter(
                map(
                    len, self._viterbi.segment(text[offsets[word] : offsets[word + 1]])
                ),
                np.int64,
            )
            is_start[offsets[word] + np.cumsum(sizes) - sizes] = True
        return np.flatnonzero(is_start)
