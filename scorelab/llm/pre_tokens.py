"""Pre-tokenization for the published byte-level vocabularies, on whole texts or in chunks."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import tiktoken

from scorelab.llm.batches import to_code_points

# The pre-tokenization regex of those vocabularies, and the Unicode character classes it uses.
SPLIT_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
CHAR_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

# Maximum number of characters the regex needs to read past the end of a match.
LOOKAHEAD = 2

_MAX_BMP_CODE_POINT = 0xFFFF
_NON_BMP_PATTERN = re.compile(f"[^\0-{chr(_MAX_BMP_CODE_POINT)}]")


class PreTokenizer:
    """A regex pre-tokenizer whose character classes are expanded to the code point ranges that tiktoken uses.

    Regex engines support different Unicode versions and disagree on whether thousands of recently added characters
    are letters. Explicit ranges make the splits match tiktoken and stay consistent across executors.
    """

    def __init__(self) -> None:
        class_points = _get_class_code_points()
        bmp_ranges = {
            name: _to_regex_ranges(points[points <= _MAX_BMP_CODE_POINT])
            for name, points in class_points.items()
        }
        self._pattern = re.compile(SPLIT_PATTERN.format_map(bmp_ranges))
        self._far_letter, self._far_number = (
            re.compile(
                f"{_NON_BMP_PATTERN.pattern}(?<=[{_to_regex_ranges(points[points > _MAX_BMP_CODE_POINT])}])"
            )
            for points in (class_points["L"], class_points["N"])
        )

    def split(self, text: str) -> list[str]:
        """Split a complete text into pre-tokens."""
        if not _NON_BMP_PATTERN.search(text):
            return self._pattern.findall(text)
        offsets = accumulate(
            map(len, self._pattern.findall(self._with_stand_ins(text))), initial=0
        )
        return [text[start:stop] for start, stop in pairwise(offsets)]

    def certain_lengths(self, chunk: str) -> np.ndarray:
        """Return a chunk's pre-token lengths, excluding trailing pre-tokens that the following text could change."""
        lengths = np.fromiter(map(len, self.split(chunk)), np.int32)
        return lengths[np.cumsum(lengths) <= len(chunk) - LOOKAHEAD]

    def stitch(
        self, text: str, chunk_boundaries: Iterable[np.ndarray]
    ) -> Iterator[str]:
        """Yield the pre-tokens of ``text`` by merging boundaries that were computed independently for each chunk.

        If a pre-token extends past the overlap, adjacent chunks share no boundary. The regex is then run on the text
        itself until it reaches a known boundary, so the overlap size affects only performance.
        """
        masked_text = self._with_stand_ins(text)
        position = 0
        for boundaries in chunk_boundaries:
            offsets = [position]
            while offsets[-1] < boundaries[-1]:
                next_index = np.searchsorted(boundaries, offsets[-1])
                if boundaries[next_index] == offsets[-1]:
                    offsets += boundaries[next_index + 1 :].tolist()
                else:
                    offsets.append(self._pattern.match(masked_text, offsets[-1]).end())
            yield from (text[start:stop] for start, stop in pairwise(offsets))
            position = offsets[-1]
        yield from self.split(text[position:])

    def _with_stand_ins(self, text: str) -> str:
        """Replace characters outside the Basic Multilingual Plane (BMP) with ASCII placeholders of the same class.

        Within the BMP, a class check is one table lookup. Non-BMP ranges would be scanned linearly after every word.
        """
        return _NON_BMP_PATTERN.sub(
            "#", self._far_number.sub("0", self._far_letter.sub("x", text))
        )


def _get_class_code_points() -> dict[str, np.ndarray]:
    """Return each class's sorted code points, found by round-tripping Unicode through an encoding matching only it."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", errors="ignore")
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    class_points = {}
    for name, pattern in CHAR_CLASSES.items():
        encoding = tiktoken.Encoding(
            name, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        class_points[name] = to_code_points(
            encoding.decode(encoding.encode_ordinary(all_chars))
        )
    return class_points


def _to_regex_ranges(code_points: np.ndarray) -> str:
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)
