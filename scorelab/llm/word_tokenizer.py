"""Encode text as token ids with a tokenizer that processes each word independently."""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import batched, chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from scorelab.llm.batches import (
    IS_BLANK,
    IS_LETTER,
    IS_PUNCTUATION,
    EncodingCache,
    to_list_array,
    map_texts,
    lookup_byte_mask,
    split_words,
)
from scorelab.llm.tables import read_vocabulary_file

# Uncached words are batched into lines of this many words to amortize the tokenizer's per-text overhead.
WORDS_PER_LINE = 200

_SEPARATOR = "\n"

# Latin, Greek and Cyrillic letters, none of which combines with an adjacent letter under Unicode normalization.
# The dotted capital I is excluded because its lowercase form ends in a combining mark.
_LETTERS = "".join(
    filter(
        str.isalpha,
        map(chr, [*range(0x130), *range(0x131, 0x250), *range(0x386, 0x530)]),
    )
)


class _LetterWordEncoder:
    """Fast path that passes letter-only words directly to the tokenizer's model.

    Normalization and pre-tokenization cost more than the BPE merges, but for these words they reduce to a
    per-character mapping, which is precomputed once. ``is_usable`` is false if the tokenizer handles letter
    sequences any other way.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        def pre_tokenize(text: str) -> list[str]:
            text = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return [
                piece
                for piece, _ in (
                    tokenizer.pre_tokenizer or WhitespaceSplit()
                ).pre_tokenize_str(text)
            ]

        self._spelling = {
            ord(letter): "".join(pre_tokenize(letter)) for letter in _LETTERS
        } | {ord(" "): " "}
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = WhitespaceSplit()
        suffix = tokenizer.model.end_of_word_suffix
        vocabulary = self._model.get_vocab()
        self._is_last = np.zeros(max(vocabulary.values()) + 1, bool)
        self._is_last[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        probe_text = _LETTERS + _LETTERS[::-1]
        translated = probe_text.translate(self._spelling)
        self.is_usable = (
            pre_tokenize(probe_text) == [translated]
            and all(self._spelling.values())
            and all(
                char in vocabulary and char + suffix in vocabulary
                for char in translated
            )
            and not any(
                token.content.isalpha()
                for token in tokenizer.get_added_tokens_decoder().values()
            )
        )

    def accepts(self, words: list[str]) -> np.ndarray:
        return (
            np.fromiter(map(frozenset(_LETTERS).issuperset, words), bool, len(words))
            & self.is_usable
        )

    def encode(self, words: list[str]) -> pa.ListArray:
        lines = [
            " ".join(line).translate(self._spelling)
            for line in batched(words, WORDS_PER_LINE)
        ]
        ids = _encode_lines(self._model, lines)
        return to_list_array(ids, np.append(0, np.flatnonzero(self._is_last[ids]) + 1))


def _encode_lines(tokenizer: Tokenizer, lines: list[str]) -> np.ndarray:
    encodings = tokenizer.encode_batch_fast(lines, add_special_tokens=False)
    return np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.int32
    )


class WordTokenizer:
    """A BPE tokenizer with an end-of-word suffix, defined in the JSON format of the ``tokenizers`` library.

    Whitespace is dropped, and only added tokens can span a letter and the punctuation after it. A text's ids are
    therefore the concatenation of its words' ids, so a task only needs to tokenize each distinct word once.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        config = json.loads(definition)
        if not config["model"].get("end_of_word_suffix"):
            raise ValueError(
                "the tokenizer must mark word ends; use ByteBpe for one that encodes white space"
            )
        self._definition = definition
        self._end_id = end_id
        added_token_bytes = list(
            "".join(token["content"] for token in config["added_tokens"]).encode()
        )
        self._ends_word = IS_PUNCTUATION & ~np.isin(np.arange(256), added_token_bytes)

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> WordTokenizer:
        return cls(read_vocabulary_file(name, folder), end_id)

    def ids(self, text: Column | str = "text") -> Column:
        """Return the token ids of the whole text, followed by the end id. Null text is treated as empty."""
        return map_texts(self._encode_texts, "array<int>", text)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        """The tokenizer with an added separator token, which no word can contain, to delimit words in its output."""
        # Each task has one core, so the library's own thread pool would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        return tokenizer

    @cached_property
    def _letter_words(self) -> _LetterWordEncoder:
        return _LetterWordEncoder(self._tokenizer)

    @cached_property
    def _cache(self) -> EncodingCache:
        return EncodingCache(self._encode_words)

    def _is_cut(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return lookup_byte_mask(IS_LETTER, left) & lookup_byte_mask(
            self._ends_word, right
        )

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        words, offsets = split_words(texts, IS_BLANK, self._is_cut)
        sequences = self._cache.sequences(words.view(pa.string()), offsets)
        starts = sequences.offsets.to_numpy()
        return to_list_array(
            np.insert(sequences.values, starts[1:], self._end_id),
            starts + np.arange(len(starts)),
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        is_alpha = self._letter_words.accepts(words)
        other_words, alpha_words = (
            list(compress(words, mask.tolist())) for mask in (~is_alpha, is_alpha)
        )
        ids = pa.concat_arrays(
            [self._encode_any(other_words), self._letter_words.encode(alpha_words)]
        )
        return ids.take(
            np.where(
                is_alpha, len(other_words) + np.cumsum(is_alpha), np.cumsum(~is_alpha)
            )
            - 1
        )

    def _encode_any(self, words: list[str]) -> pa.ListArray:
        ids = _encode_lines(
            self._tokenizer,
            [_SEPARATOR.join([*line, ""]) for line in batched(words, WORDS_PER_LINE)],
        )
        word_ends = np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR))
        return to_list_array(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )
