"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists character n-grams in descending order of frequency. Each text is assigned the language whose profile
has the smallest out-of-place distance to the text's own profile.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, desc, lit, pmod, xxhash64

from scorelab.llm.batches import (
    to_code_points,
    map_texts,
    sanitize_text,
    get_value_sizes,
    slice_by_size,
)
from scorelab.llm.hashing import MULTIPLIER
from scorelab.operators.relational import top_n_per_group
from scorelab.session import collect_bounded

UNDETERMINED = "und"
WINDOW_CHARS = 1 << 19
RANKING_SALTS = 64

_SPACE = ord(" ")
_GUESS = pa.struct(
    [("lang", pa.string()), ("score", pa.float64()), ("margin", pa.float64())]
)


@dataclass(frozen=True)
class ProfileSettings:
    """Settings for fitting and comparing language profiles.

    Languages with more than ``sample_docs`` labelled documents are downsampled by hash to about that many. Fitting
    raises :class:`SizeLimitError` for more than ``max_languages`` labels, since every task holds all profiles in memory.
    """

    max_order: int = 4
    language_grams: int = 3_000
    document_grams: int = 400
    sample_docs: int = 2_000
    max_languages: int = 200

    def __post_init__(self) -> None:
        if (
            min(self.max_order, self.document_grams, self.sample_docs) < 1
            or self.language_grams < self.document_grams
        ):
            raise ValueError(
                "sizes must be positive, and a language's profile no shorter than a document's"
            )


@dataclass(frozen=True)
class LanguageProfiles:
    """Fitted profiles. ``ranks[i, j]`` is the rank of n-gram hash ``grams[i]`` in language ``j``, or -1 if absent."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    settings: ProfileSettings

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: ProfileSettings = ProfileSettings()
    ) -> LanguageProfiles:
        """Fit profiles on ``text`` and ``lang``; ``doc_id`` is used only for sampling.

        Rows with no language or no letters are ignored, and duplicate texts are counted once per language.
        """
        sample_df = _sample_training_docs(docs.where(col("lang").isNotNull()), settings)
        counts_df = (
            sample_df.mapInArrow(
                partial(_count_ngrams_by_language, settings.max_order),
                "lang string, gram bigint, n bigint",
            )
            .groupBy("lang", "gram")
            .agg(F.sum("n").alias("n"))
        )
        top_ngrams = (
            _top_ngrams(counts_df, settings.language_grams).toArrow().to_pandas()
        )
        languages, language_indices = np.unique(top_ngrams["lang"], return_inverse=True)
        ngrams, ngram_indices = np.unique(top_ngrams["gram"], return_inverse=True)
        ranks = np.full(
            (len(ngrams), len(languages)),
            -1,
            np.min_scalar_type(-settings.language_grams),
        )
        ranks[ngram_indices, language_indices] = top_ngrams["rank"] - 1
        return cls(tuple(languages), ngrams, ranks, settings)

    def identify(self, text: Column | str = "text") -> Column:
        """Predict the language of the full text, returning a struct of ``lang``, ``score`` and ``margin``.

        The score is 1 minus the out-of-place distance divided by its maximum, and the margin is the difference from
        the second-best score. Ties are broken by language name. The result is ``und`` with score 0 if the text is
        null or has no letters, or if no languages were fitted.
        """
        return map_texts(
            self._guess_all, "struct<lang: string, score: double, margin: double>", text
        )

    def _guess_all(self, texts: pa.Array) -> pa.Array:
        raw_texts = texts.to_pylist()
        return pa.array(
            map(self._guess, raw_texts, _normalise_texts(raw_texts)), _GUESS
        )

    def _guess(self, text: str, code_points: np.ndarray) -> tuple[str, float, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        ngrams, counts = _count_ngrams([code_points], self.settings.max_order)
        profile = ngrams[
            np.argsort(-counts, kind="stable")[: self.settings.document_grams]
        ]
        ngram_indices = np.minimum(
            np.searchsorted(self.grams, profile), len(self.grams) - 1
        )
        ranks = self.ranks[ngram_indices]
        penalty = self.settings.language_grams
        is_ranked = (self.grams[ngram_indices] == profile)[:, None] & (ranks >= 0)
        distances = np.where(
            is_ranked, np.abs(ranks - np.arange(len(profile))[:, None]), penalty
        )
        scores = 1 - distances.mean(axis=0) / penalty
        best = int(scores.argmax())
        return (
            self.languages[best],
            scores[best],
            scores[best] - np.delete(scores, best).max(initial=0.0),
        )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.05,
    languages: Iterable[str] | None = None,
) -> DataFrame:
    """Keep documents predicted to be in ``languages`` (default: all fitted languages), preserving all columns.

    Texts with no letters are dropped, as are those scoring below ``min_score``, such as texts in an unknown script.
    """
    allowed_languages = list(profiles.languages if languages is None else languages)
    prediction = profiles.identify()
    return docs.where(
        prediction["lang"].isin(allowed_languages) & (prediction["score"] >= min_score)
    )


def _sample_training_docs(
    labelled_df: DataFrame, settings: ProfileSettings
) -> DataFrame:
    doc_counts = collect_bounded(
        labelled_df.groupBy("lang").count(), settings.max_languages, "languages"
    )
    is_sampled = (
        pmod(xxhash64("doc_id", "text"), _lookup_by_language(dict(doc_counts)))
        < settings.sample_docs
    )
    return (
        labelled_df.where(is_sampled)
        .select("lang", sanitize_text("text").alias("text"))
        .distinct()
    )


def _top_ngrams(counts_df: DataFrame, size: int) -> DataFrame:
    """Return the top ``size`` n-grams per language by count with a 1-based ``rank``, breaking ties by smallest hash.

    The top n-grams are first selected within each of :data:`RANKING_SALTS` salt buckets, so that no single task sorts
    all n-grams of a language.
    """
    order_by = [desc("n"), "gram"]
    salted_df = counts_df.withColumn("salt", pmod(xxhash64("gram"), lit(RANKING_SALTS)))
    candidates_df = top_n_per_group(salted_df, ["lang", "salt"], order_by, size)
    return top_n_per_group(candidates_df, ["lang"], order_by, size, "rank").select(
        "lang", "gram", "rank"
    )


def _lookup_by_language(numbers: Mapping[str, int]) -> Column:
    lookup_map = create_map(*(lit(item) for entry in numbers.items() for item in entry))
    return lookup_map.cast("map<string, bigint>")[col("lang")]


def _count_ngrams_by_language(
    max_order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in slice_by_size(get_value_sizes(texts)):
                ngrams, counts = _count_ngrams(
                    _normalise_texts(texts[chunk].to_pylist()), max_order
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "n": counts,
                    }
                )


def _normalise_texts(texts: list[str]) -> Iterator[np.ndarray]:
    """Yield each text as the code points of its lowercased letters and marks, with a single space around each run."""
    unique_code_points = np.flatnonzero(
        np.bincount(to_code_points(" ".join([*texts, " "])))
    )
    translation_table = np.full(unique_code_points[-1] + 1, _SPACE, np.uint32)
    for char in map(chr, unique_code_points):
        if unicodedata.category(char)[0] in "LM":
            translation_table[ord(char)] = ord(char.lower()[0])
    for text in texts:
        code_points = translation_table[to_code_points(f" {text} ")]
        is_letter = code_points != _SPACE
        yield code_points[
            is_letter | np.concatenate([[is_letter.any()], is_letter[:-1]])
        ]


def _count_ngrams(
    texts: Iterable[np.ndarray], max_order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted n-gram hashes of normalised texts and their counts. Long texts are processed in windows."""
    window_counts = [
        np.unique(
            _hash_ngrams(
                code_points[start : start + WINDOW_CHARS + max_order - 1], max_order
            ),
            return_counts=True,
        )
        for code_points in texts
        for start in range(0, max(len(code_points), 1), WINDOW_CHARS)
    ]
    if len(window_counts) == 1:
        return window_counts[0]
    ngrams, counts = map(np.concatenate, zip(*window_counts, strict=True))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)


def _hash_ngrams(window: np.ndarray, max_order: int) -> np.ndarray:
    """Compute polynomial hashes of the n-grams starting in the first :data:`WINDOW_CHARS` positions of ``window``."""
    hashes_by_order = [window.astype(np.uint64) * MULTIPLIER]
    for offset in range(1, max_order):
        hashes_by_order.append(
            (hashes_by_order[-1][:-1] + window[offset:]) * MULTIPLIER
        )
    return np.concatenate([hashes[:WINDOW_CHARS] for hashes in hashes_by_order]).view(
        np.int64
    )
