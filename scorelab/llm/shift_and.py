"""Multi-pattern glob matching with a bit-parallel Shift-And automaton (Baeza-Yates and Gonnet, 1992)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from scorelab.llm.batches import get_byte_buffers

# Texts are processed in batches whose state vectors total at most this many 64-bit words.
STATE_WORDS = 1 << 17

_IS_CONTINUATION_BYTE = np.arange(256) >> 6 == 0b10


class GlobAutomaton:
    """A glob matcher: ``*`` matches any sequence, ``?`` matches one character, and a backslash escapes the next one.

    Wildcards never match the ASCII character ``barrier``. Each pattern has a start state plus one state per byte it
    consumes. The states of all patterns are packed into a bit vector of 64-bit words. Each byte value has two masks:
    one for states it enters from the previous state, and one for states it keeps active (self-loops).
    """

    def __init__(self, patterns: Sequence[str], barrier: str) -> None:
        n_words = sum(len(pattern.encode()) + 1 for pattern in patterns) // 64 + 1
        self._enter, self._stay = np.zeros((2, 256, n_words), np.uint64)
        self._start, self._accept = np.zeros((2, n_words), np.uint64)
        self._pattern_of = np.full(64 * n_words, -1, np.int32)
        wildcard_mask = np.arange(256) != ord(barrier)
        state = -1
        for pattern_index, pattern in enumerate(patterns):
            state += 1
            _set_state_bit(self._start, (), state)
            symbols = iter(pattern.encode())
            for symbol in symbols:
                if symbol == ord("*"):
                    _set_state_bit(self._stay, (wildcard_mask,), state)
                    continue
                state += 1
                if symbol == ord("?"):
                    _set_state_bit(
                        self._enter, (wildcard_mask & ~_IS_CONTINUATION_BYTE,), state
                    )
                    _set_state_bit(self._stay, (_IS_CONTINUATION_BYTE,), state)
                else:
                    _set_state_bit(
                        self._enter,
                        (next(symbols, symbol) if symbol == ord("\\") else symbol,),
                        state,
                    )
            _set_state_bit(self._accept, (), state)
            self._pattern_of[state] = pattern_index

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first pattern that fully matches each text, or -1 if none does."""
        data, offsets = get_byte_buffers(texts)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        matches = np.empty(len(texts), np.int32)
        batch_size = max(1, STATE_WORDS // len(self._start))
        for start in range(0, len(texts), batch_size):
            rows = longest_first[start : start + batch_size]
            matches[rows] = self._first_accepted(
                self._run(data, offsets[rows], lengths[rows])
            )
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Advance all texts one byte per step and return their final states. ``lengths`` must be sorted descending."""
        states = np.tile(self._start, (len(starts), 1))
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            active = states[:n_active]
            symbols = data[starts[:n_active] + step]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active[:] = shifted & self._enter[symbols] | active & self._stay[symbols]
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._accept
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(states)), word_index]
        trailing_zeros = np.bitwise_count(~bits & (bits - 1)) % 64
        return np.where(
            bits != 0, self._pattern_of[64 * word_index + trailing_zeros], -1
        )


def escape(text: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches ``text`` literally."""
    return "".join(f"\\{char}" if char in "\\*?" else char for char in text)


def _set_state_bit(mask: np.ndarray, index: tuple, state: int) -> None:
    mask[(*index, state // 64)] |= np.uint64(1 << state % 64)
