"""License detection using an exact set-similarity join between text blocks and license templates.

A first pass counts the templates' words across the corpus and sorts them by ascending frequency. The templates are
the small side of the join, so their index is sent to every task and no text is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from scorelab.errors import SizeLimitError
from scorelab.llm.batches import (
    IS_DIGIT,
    IS_LETTER,
    map_texts,
    sanitize_text,
    split_words,
    iter_text_slices,
)
from scorelab.llm.containment import ContainmentIndex
from scorelab.llm.license_texts import PHRASES, TEMPLATES

# Capped because every task holds the full template index in memory.
MAX_TEMPLATE_WORDS = 2_000_000

LabelledTexts = Sequence[tuple[str, str]]

_SEPARATORS = (np.arange(256) < 128) & ~IS_LETTER & ~IS_DIGIT
_SPAN_FIELDS = [
    ("label", pa.string()),
    ("first_word", pa.int64()),
    ("last_word", pa.int64()),
]
_SCAN_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("phrases", pa.list_(pa.struct(_SPAN_FIELDS))),
        (
            "matches",
            pa.list_(pa.struct([*_SPAN_FIELDS, ("containment", pa.float64())])),
        ),
    ]
)


class _TokenizedText(NamedTuple):
    label: str
    tokens: list[int]


class _Match(NamedTuple):
    label: str
    first_word: int
    last_word: int
    containment: float
    shared: frozenset[int]


class LicenseScanner:
    """Match labelled phrases exactly, and labelled templates by containment (the fraction of their words in a block).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Blocks are sliding windows of
    words that overlap by 50% and cover the whole text. Each template is joined with blocks whose stride is its length
    rounded up to a power of two, so every occurrence falls entirely within some block, regardless of line breaks.
    """

    def __init__(
        self,
        vocabulary: pa.Array,
        templates: LabelledTexts,
        phrases: LabelledTexts,
        threshold: float,
    ) -> None:
        self._vocabulary = vocabulary
        self._phrases = self._tokenised(phrases)
        templates_by_stride = defaultdict(list)
        for template in self._tokenised(templates):
            templates_by_stride[1 << (len(template.tokens) - 1).bit_length()].append(
                template
            )
        self._joins = [
            (
                stride,
                group,
                ContainmentIndex(
                    [template.tokens for template in group], len(vocabulary), threshold
                ),
            )
            for stride, group in templates_by_stride.items()
        ]

    @classmethod
    def for_corpus(
        cls,
        docs: DataFrame,
        templates: LabelledTexts = TEMPLATES,
        phrases: LabelledTexts = PHRASES,
        threshold: float = 0.9,
    ) -> LicenseScanner:
        """Build a scanner whose vocabulary is sorted by ascending word frequency in the ``text`` column of ``docs``."""
        words, _ = _tokenize(
            pa.array([text for _, text in (*templates, *phrases)], pa.string())
        )
        if len(words) > MAX_TEMPLATE_WORDS:
            raise SizeLimitError(
                f"more than {MAX_TEMPLATE_WORDS:,} words in templates and phrases"
            )
        vocabulary = words.unique()
        counts_df = docs.select(sanitize_text("text")).mapInArrow(
            partial(_count_words, vocabulary), "word bigint, n bigint"
        )
        word_counts = counts_df.groupBy("word").sum("n").toArrow()
        frequencies = np.bincount(
            word_counts[0].to_numpy(), word_counts[1].to_numpy(), len(vocabulary)
        )
        return cls(
            vocabulary.take(np.argsort(frequencies, kind="stable")),
            templates,
            phrases,
            threshold,
        )

    def scan(self, text: Column | str = "text") -> Column:
        """Scan the full text, returning a struct of ``n_words``, ``phrases`` and ``matches``. Null is treated as empty.

        Both lists contain ``label`` and the zero-based ``first_word`` and ``last_word``; matches also have
        ``containment``. A match is dropped if its words are a strict subset of an overlapping match's words, so
        ``CC BY-SA 4.0`` is not also reported as ``CC BY 4.0``.
        """
        return map_texts(
            self._scan_all, from_arrow_type(_SCAN_RESULT_TYPE).simpleString(), text
        )

    def _tokenised(self, labelled_texts: LabelledTexts) -> list[_TokenizedText]:
        tokenized = [
            _TokenizedText(
                label, _tokens(self._vocabulary, pa.array([text]))[0].tolist()
            )
            for label, text in labelled_texts
        ]
        if not all(entry.tokens for entry in tokenized):
            raise ValueError("every template and phrase needs at least one word")
        return tokenized

    def _scan_all(self, texts: pa.Array) -> pa.Array:
        tokens, offsets = _tokens(self._vocabulary, texts)
        phrases = defaultdict(list)
        matches = defaultdict(set)
        for row, span in self._phrase_places(tokens, offsets):
            phrases[row].append(span)
        for row, match in self._template_matches(tokens, offsets):
            matches[row].add(match)
        results = [
            (
                n_words,
                sorted(phrases[row], key=lambda span: span[1]),
                _select_best_matches(matches[row]),
            )
            for row, n_words in enumerate(np.diff(offsets))
        ]
        return pa.array(results, _SCAN_RESULT_TYPE)

    def _phrase_places(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, tuple[str, int, int]]]:
        for label, phrase in self._phrases:
            starts = np.flatnonzero(tokens == phrase[0])
            for i, token in enumerate(phrase[1:], 1):
                starts = starts[tokens.take(starts + i, mode="clip") == token]
            for start, row in zip(
                starts, np.searchsorted(offsets, starts, "right") - 1, strict=True
            ):
                if start + len(phrase) <= offsets[row + 1]:
                    yield row, (
                        label,
                        start - offsets[row],
                        start - offsets[row] + len(phrase) - 1,
                    )

    def _template_matches(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, _Match]]:
        """Join text blocks, keyed by the position of their first word, with the templates."""
        positions = np.flatnonzero(tokens >= 0)
        text_starts = offsets[np.searchsorted(offsets, positions, "right") - 1]
        for stride, templates, index in self._joins:
            aligned_starts = positions - (positions - text_starts) % stride
            block_starts = np.concatenate(
                [aligned_starts, np.maximum(aligned_starts - stride, text_starts)]
            )
            for block_start, template_id in zip(
                *index.matches(block_starts, np.tile(tokens[positions], 2)), strict=True
            ):
                row = np.searchsorted(offsets, block_start, "right") - 1
                block_tokens = tokens[
                    block_start : min(block_start + 2 * stride, offsets[row + 1])
                ].tolist()
                yield row, _find_shortest_match(
                    templates[template_id], block_tokens, block_start - offsets[row]
                )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.ascii_lower(texts), _SEPARATORS)


def _tokens(vocabulary: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's token id (-1 if out of vocabulary) and the word offsets of each text."""
    words, offsets = _tokenize(texts)
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy(), offsets


def _count_words(
    vocabulary: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(vocabulary), np.int64)
    for texts in iter_text_slices(batches):
        tokens, _ = _tokens(vocabulary, texts)
        counts += np.bincount(tokens[tokens >= 0], minlength=len(vocabulary))
    yield pa.record_batch({"word": np.arange(len(counts)), "n": counts})


def _find_shortest_match(
    template: _TokenizedText, block_tokens: list[int], block_offset: int
) -> _Match:
    """Find the shortest span of the block that contains every token shared with the template."""
    template_tokens = frozenset(template.tokens)
    shared_tokens = template_tokens.intersection(block_tokens)
    last_seen = {}
    spans = []
    for position, token in enumerate(block_tokens, block_offset):
        if token in shared_tokens:
            last_seen[token] = position
            if len(last_seen) == len(shared_tokens):
                spans.append((min(last_seen.values()), position))
    first_word, last_word = min(spans, key=lambda span: span[1] - span[0])
    return _Match(
        template.label,
        first_word,
        last_word,
        len(shared_tokens) / len(template_tokens),
        shared_tokens,
    )


def _select_best_matches(
    matches: Iterable[_Match],
) -> list[tuple[str, int, int, float]]:
    sorted_matches = sorted(matches, key=lambda match: (match.first_word, *match[:4]))
    subsumed, overlapping = set(), []
    for match in sorted_matches:
        overlapping = [
            other for other in overlapping if other.last_word >= match.first_word
        ]
        subsumed.update(other for other in overlapping if other.shared < match.shared)
        if any(match.shared < other.shared for other in overlapping):
            subsumed.add(match)
        overlapping.append(match)
    return [match[:4] for match in sorted_matches if match not in subsumed]
