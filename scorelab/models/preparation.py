"""Feature preprocessing, fitted on training data only and applicable to any data."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    lit,
    xxhash64,
)

from scorelab.defaults import LABEL_COL, SNAPSHOT_KEY_COLS
from scorelab.functions.numeric import double_array_lit, finite_or_null
from scorelab.functions.text import texts
from scorelab.models.blocks import (
    MAX_BLOCK_ROWS,
    Block,
    BlockDataset,
    repartition_by_set,
)
from scorelab.operators.profiling import ValueCounts, get_quantile_values
from scorelab.operators.weights import ClassCounts
from scorelab.session import collect_bounded, run_concurrently, materialize
from scorelab.sources.catalog import MART, Catalog, require_columns

MISSING_LEVEL = "__missing__"
QUANTILE_STEPS = 256

# Every level becomes a model input, so free text cannot be a categorical feature.
MAX_LEVELS = 2_000

ArrowColumns = Mapping[str, pa.Array] | pa.Table | pa.RecordBatch


def to_float_array(values: pa.Array, fill_value: float) -> np.ndarray:
    """Convert a numeric or boolean Arrow column to doubles, replacing null and non-finite values with ``fill_value``."""
    floats = values.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
    return np.where(np.isfinite(floats), floats, fill_value)


def encode_levels(values: pa.Array, levels: Sequence[str]) -> np.ndarray:
    """Encode each string as its index in ``levels``. Unknown values map to ``len(levels)``."""
    indices = pc.index_in(
        values.fill_null(MISSING_LEVEL), pa.array(levels, values.type)
    )
    return indices.fill_null(len(levels)).to_numpy()


@dataclass(frozen=True)
class Bins:
    """A feature's binning: by ascending ``cuts``, or by ``levels`` with an extra bin for all other values."""

    feature: str
    fill: float = 0.0
    cuts: Sequence[float] = ()
    levels: Sequence[str] | None = None

    @property
    def count(self) -> int:
        return len(self.cuts if self.levels is None else self.levels) + 1

    def codes(self, columns: ArrowColumns) -> np.ndarray:
        """Return each row's bin index. Numeric bins include their lower bound."""
        if self.levels is None:
            codes = np.searchsorted(
                self.cuts, to_float_array(columns[self.feature], self.fill), "right"
            )
        else:
            codes = encode_levels(columns[self.feature], self.levels)
        return codes.astype(np.min_scalar_type(self.count - 1))


class SharedBins:
    """A fine-grained encoding of a feature whose codes can be mapped to any of several :class:`Bins`."""

    def __init__(self, binnings: Sequence[Bins]) -> None:
        self.feature = binnings[0].feature
        self._alternatives = binnings
        if binnings[0].levels is None:
            # Missing values are filled with -inf, below the smallest finite double, so they get their own code.
            cuts = sorted(
                {
                    float(np.finfo(float).min),
                    *(cut for bins in binnings for cut in bins.cuts),
                }
            )
            self._fine = Bins(self.feature, -math.inf, cuts)
            self._examples = pa.array([None, *cuts])
        else:
            levels = sorted({level for bins in binnings for level in bins.levels})
            self._fine = Bins(self.feature, levels=levels)
            self._examples = pa.array([*levels, "".join(levels) + "?"])

    def codes(self, columns: ArrowColumns) -> np.ndarray:
        return self._fine.codes(columns)

    def own_codes(self, binning_idx: int) -> np.ndarray:
        """Return a lookup array from shared codes to the bin indices of the given binning."""
        return self._alternatives[binning_idx].codes({self.feature: self._examples})


@dataclass(frozen=True)
class NumericStats:
    """A numeric feature's median, post-imputation mean and scale, minimum and quantiles."""

    median: float = 0.0
    mean: float = 0.0
    scale: float = 1.0
    minimum: float = 0.0
    quantiles: Sequence[float] = ()

    @classmethod
    def from_summary(cls, summary: Row, n_rows: int) -> NumericStats:
        """Derive the imputed column's moments from those of the non-missing values, avoiding a second pass."""
        missing_fraction = 1 - summary.n_present / n_rows
        if summary.n_distinct == 1:
            return cls(summary.median, summary.median, 1.0, summary.median)
        shift = summary.median - summary.mean_value
        variance = (
            summary.squares / n_rows
            + missing_fraction * (1 - missing_fraction) * shift * shift
        )
        mean = summary.mean_value + missing_fraction * shift
        return cls(
            summary.median,
            mean,
            math.sqrt(variance) or 1.0,
            summary.min_value,
            get_quantile_values(summary),
        )

    def cuts(self, max_bins: int) -> list[float]:
        """Return cut points for at most ``max_bins`` non-empty bins of roughly equal frequency."""
        n_quantiles = len(self.quantiles)
        edges = {
            self.quantiles[math.ceil(i * n_quantiles / max_bins) - 1]
            for i in range(1, max_bins + 1)
            if n_quantiles
        }
        return sorted(edges - {self.minimum})[: max_bins - 1]


@dataclass(frozen=True)
class Preprocessor:
    """Fitted imputation, scaling and encoding. Model inputs are ordered numeric, then categorical, then boolean."""

    numeric: dict[str, NumericStats]
    levels: dict[str, list[str]]
    flags: list[str]

    @property
    def features(self) -> list[str]:
        return [*self.numeric, *self.levels, *self.flags]

    @property
    def terms(self) -> list[str]:
        """Return the names of the elements of :meth:`linear_vector`."""
        indicators = [
            f"{name}_{level}"
            for name, levels in self.levels.items()
            for level in levels
        ]
        return [*self.numeric, *indicators, *self.flags]

    def only(self, features: Collection[str]) -> Preprocessor:
        """Return a preprocessor restricted to ``features``. Each feature is preprocessed independently."""
        return Preprocessor(
            {name: stats for name, stats in self.numeric.items() if name in features},
            {name: levels for name, levels in self.levels.items() if name in features},
            [name for name in self.flags if name in features],
        )

    def filled(self, name: str, value: Column | None = None) -> Column:
        """Impute missing values with the median (numeric), ``MISSING_LEVEL`` (categorical) or 0 (boolean)."""
        value = name if value is None else value
        if name in self.levels:
            return coalesce(value, lit(MISSING_LEVEL))
        return coalesce(
            finite_or_null(value),
            lit(self.numeric[name].median if name in self.numeric else 0.0),
        )

    def scaled(self, name: str, value: Column | None = None) -> Column:
        """Impute and standardize a numeric feature. Boolean features remain 0 or 1."""
        stats = self.numeric.get(name, NumericStats())
        return (self.filled(name, value) - stats.mean) / stats.scale

    def level_number(self, name: str, value: Column | None = None) -> Column:
        """Return the 1-based index of a categorical value among the training levels, or 0 if unseen."""
        return array_position(texts(self.levels[name]), self.filled(name, value)).cast(
            "int"
        )

    def linear_vector(self) -> Column:
        """The design row as ``array<double>``. An unseen level sets none of its feature's indicators."""

        def one_hot_encode(name: str) -> Column:
            zeros = array_repeat(lit(0.0), len(self.levels[name]))
            padded_one_hot = array_insert(zeros, self.level_number(name) + 1, lit(1.0))
            return F.slice(padded_one_hot, 2, len(self.levels[name]))

        numeric, flags = (
            array(*map(self.scaled, names)) for names in (self.numeric, self.flags)
        )
        return concat(numeric, *map(one_hot_encode, self.levels), flags)

    def linear_score(
        self, coefficients: Sequence[float], **overrides: Column
    ) -> Column:
        """Compute the dot product of the feature vector and ``coefficients`` without building the vector."""
        total, coef_iter = lit(0.0), iter(coefficients)
        for name in self.features:
            if name in self.levels:
                level_coefs = double_array_lit(
                    [0.0, *islice(coef_iter, len(self.levels[name]))]
                )
                total += get(level_coefs, self.level_number(name, overrides.get(name)))
            else:
                total += self.scaled(name, overrides.get(name)) * next(coef_iter)
        return total

    def encode(self, columns: ArrowColumns) -> dict[str, np.ndarray]:
        """Encode Arrow columns compactly as one NumPy array per feature. Runs on executors."""
        return {
            **{
                name: (to_float_array(columns[name], stats.median) - stats.mean)
                / stats.scale
                for name, stats in self.numeric.items()
            },
            **{
                name: Bins(name, levels=levels).codes(columns)
                for name, levels in self.levels.items()
            },
            **{
                name: to_float_array(columns[name], 0.0).astype(np.uint8)
                for name in self.flags
            },
        }

    def design(self, encoded: Mapping[str, np.ndarray]) -> np.ndarray:
        """Expand the output of :meth:`encode` into a design matrix of shape (n_terms, n_rows). Runs on executors."""
        indicators = [
            encoded[name] == np.arange(len(levels))[:, None]
            for name, levels in self.levels.items()
        ]
        arrays = [
            *(encoded[name] for name in self.numeric),
            *indicators,
            *(encoded[name] for name in self.flags),
        ]
        return np.vstack(arrays, dtype=np.float64)

    def bins(self, max_bins: int, one_hot: bool = False) -> list[Bins]:
        """Build the bins for every feature. With ``one_hot``, each level becomes a separate binary input."""
        if not 2 <= max_bins <= QUANTILE_STEPS:
            raise ValueError(
                f"max_bins must lie between 2 and {QUANTILE_STEPS}, got {max_bins}"
            )
        categorical_bins = [
            Bins(name, levels=level_group)
            for name, levels in self.levels.items()
            for level_group in ([[level] for level in levels] if one_hot else [levels])
        ]
        numeric_bins = [
            Bins(name, stats.median, stats.cuts(max_bins))
            for name, stats in self.numeric.items()
        ]
        return [
            *numeric_bins,
            *categorical_bins,
            *(Bins(name, cuts=[0.5]) for name in self.flags),
        ]

    def to_document(self) -> dict[str, Any]:
        return {**asdict(self), "terms": self.terms}

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> Preprocessor:
        numeric = {
            name: NumericStats(**stats) for name, stats in document["numeric"].items()
        }
        return cls(numeric, document["levels"], document["flags"])


def fit_imputer(df: DataFrame, catalog: Catalog = MART) -> Preprocessor:
    """Fit only the medians that :meth:`Preprocessor.filled` needs. Categorical cardinality is not limited."""
    numeric_cols, categorical_cols, boolean_cols = _group_features_by_type(catalog)
    summary_df = ValueCounts.of(df, numeric_cols).number_summary({"median": 0.5})
    medians = dict(summary_df.select("column_name", "median").collect())
    numeric_stats = {
        name: NumericStats(medians.get(name, 0.0)) for name in numeric_cols
    }
    return Preprocessor(
        numeric_stats, {name: [] for name in categorical_cols}, boolean_cols
    )


def _group_features_by_type(catalog: Catalog) -> list[list[str]]:
    return [
        catalog.features(type_family=family)
        for family in ("numeric", "categorical", "boolean")
    ]


@dataclass(frozen=True)
class TrainingSets:
    """One or more training sets, each with its own preprocessor.

    Every row is stored once and belongs to one ``part``; ``members`` lists the parts that make up each set.
    This lets cross-validation and backtests preprocess and fit all their overlapping sets in the same passes.
    """

    rows: DataFrame
    n_rows: int
    members: Sequence[Sequence[int]]
    preparations: list[Preprocessor]
    classes: list[ClassCounts]
    catalog: Catalog = MART
    is_dealt: bool = False

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        parts_by_set: Sequence[Sequence[int]] | None = None,
        catalog: Catalog = MART,
        max_levels: int = MAX_LEVELS,
    ) -> TrainingSets:
        """Fit each set's preprocessor from shared per-part value counts. Without ``parts_by_set``, all rows form one set.

        Raises :class:`SizeLimitError` if there are more than ``max_levels`` categorical levels per set.
        """
        require_columns(df, [*SNAPSHOT_KEY_COLS, *catalog.features(), LABEL_COL])
        if parts_by_set is None:
            df = df.withColumn("part", lit(0))
            parts_by_set = [[0]]
        df = df.filter(
            isnotnull(LABEL_COL) & col("part").isin(sorted(set().union(*parts_by_set)))
        ).withColumns(
            {
                "set_id": lit(0),
                "row_hash": xxhash64(*SNAPSHOT_KEY_COLS),
                LABEL_COL: col(LABEL_COL).cast("boolean"),
            }
        )
        numeric_cols, categorical_cols, boolean_cols = _group_features_by_type(catalog)
        filled_df = df.fillna(MISSING_LEVEL, categorical_cols)
        count_cols = [*numeric_cols, *categorical_cols, LABEL_COL]
        n_sets = len(parts_by_set)
        if n_sets == 1:
            value_counts, n_rows = (
                ValueCounts.of(filled_df, count_cols, ["set_id"]),
                None,
            )
        else:
            value_counts, n_rows = (
                ValueCounts.of(filled_df, count_cols, ["part"]).united(
                    parts_by_set, "set_id"
                ),
                df.count(),
            )
        summaries, level_rows = run_concurrently(
            df.sparkSession,
            lambda: value_counts.number_summary(
                {"median": 0.5}, QUANTILE_STEPS
            ).collect(),
            lambda: collect_bounded(
                value_counts.texts(),
                n_sets * max_levels,
                "levels of categorical features",
            ),
        )
        level_counts: dict[tuple[int, str], dict[str, int]] = defaultdict(dict)
        for row in level_rows:
            level_counts[row.set_id, row.column_name][row.text] = row.n
        class_counts = [
            ClassCounts(
                level_counts[s, LABEL_COL].get("true", 0),
                level_counts[s, LABEL_COL].get("false", 0),
            )
            for s in range(n_sets)
        ]
        numeric_stats = {
            (row.set_id, row.column_name): NumericStats.from_summary(
                row, class_counts[row.set_id].n_rows
            )
            for row in summaries
        }
        preprocessors = [
            Preprocessor(
                {
                    name: numeric_stats.get((s, name), NumericStats())
                    for name in numeric_cols
                },
                {name: sorted(level_counts[s, name]) for name in categorical_cols},
                boolean_cols,
            )
            for s in range(n_sets)
        ]
        return cls(
            df,
            n_rows or class_counts[0].n_rows,
            parts_by_set,
            preprocessors,
            class_counts,
            catalog,
        )

    @property
    def n_parts(self) -> int:
        return max(map(max, self.members)) + 1

    def preparation(self, cohort: str = "hybrid", set_id: int = 0) -> Preprocessor:
        return self.preparations[set_id].only(self.catalog.features(cohort))

    def dealt(self) -> TrainingSets:
        """Return a copy with the rows repartitioned and materialized, so that multiple fits share one shuffle."""
        return replace(
            self,
            rows=materialize(repartition_by_set(self.rows, [self.n_rows])),
            is_dealt=True,
        )

    def blocks(
        self,
        pack_fn: Callable[[int, pa.Table], Block],
        block_rows: int = MAX_BLOCK_ROWS,
        **extra_cols: Column,
    ) -> BlockDataset:
        """Pack the rows into cached blocks. ``pack_fn`` receives the part, features, label and ``extra_cols``."""
        aliased_cols = (column.alias(name) for name, column in extra_cols.items())
        input_df = self.rows.select(
            "set_id",
            "row_hash",
            "part",
            *self.catalog.features(),
            LABEL_COL,
            *aliased_cols,
        )
        return BlockDataset(input_df, [self.n_rows], pack_fn, block_rows, self.is_dealt)
