"""Mixing sources to target weights, with hash-threshold histograms and built-in functions only.

Every document draws a number from a hash. A source is taken whole as often as its target allows, and once more for
the documents that draw below a threshold. The threshold comes from a histogram of words by hash bucket, of which only
the bucket that holds the boundary is refined. Documents are never sorted or grouped by source, and mixes are nested:
a larger target keeps every document of a smaller one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from scorelab.defaults import SEED
from scorelab.llm.joins import join_lookup
from scorelab.operators.ordering import with_row_number, with_running_totals
from scorelab.session import materialize, materialize_with_count

WORD = r"[^\x20\x09-\x0D]+"
DRAW_BITS = 60
BUCKET_BITS = 10

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class SourceMix:
    """Which documents a mix takes, and how often.

    ``sizes`` has each document's ``doc_id``, ``origin``, ``size`` and ``draw``, where ``origin.source`` is the source.
    ``quotas`` has each of the ``n_sources`` origins' ``source_size``, ``target``, whole ``epochs`` and ``threshold``.
    """

    sizes: DataFrame
    quotas: DataFrame
    n_sources: int
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: Weights,
        budget: float = 1.0,
        max_epochs: float = 2.0,
        seed: int = SEED,
    ) -> SourceMix:
        """Share ``budget`` times the corpus's words among its sources by weight.

        ``weights`` maps sources to weights, 0 if not named, or is a sequence that is dealt again and again to
        the sources in code point order. Null is a source like any other, and comes last. No target exceeds
        ``max_epochs`` times its source's size; the others share the excess by weight.

        Each source comes within half a document of its target. Rows that are equal in id and text draw alike, and so
        count as one large document. A null text has no words, and an empty table gives an empty mix.
        """
        if budget < 0 or max_epochs <= 0:
            raise ValueError(
                "the budget must not be negative, and max_epochs must be positive"
            )
        size = coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("bigint")
        sizes = materialize(
            docs.select(
                "doc_id",
                _source_key(),
                size.alias("size"),
                _sampling_hash(seed).alias("draw"),
            )
        )
        sources, n_sources = materialize_with_count(
            sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
        )
        targets = _with_source_targets(
            _with_source_weights(sources, n_sources, weights), budget, max_epochs
        )
        return cls(
            sizes, _with_sampling_thresholds(sizes, targets, n_sources), n_sources, seed
        )

    def decisions(self) -> DataFrame:
        """Per document: ``doc_id``, ``source``, ``size``, ``source_size``, its source's ``target``, and ``copies``."""
        decided = join_lookup(
            self.sizes, self.quotas, self.n_sources, "origin", col("draw")
        )
        return decided.select(
            "doc_id",
            "origin.source",
            "size",
            "source_size",
            "target",
            _copies().alias("copies"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """The mixed corpus: every planned document, with all its columns, as many times as it is taken."""
        rows = docs.select(
            struct("*").alias("row"),
            _source_key(),
            _sampling_hash(self.seed).alias("draw"),
        )
        decided = join_lookup(rows, self.quotas, self.n_sources, "origin", col("draw"))
        return decided.select("row", explode(array_repeat(lit(0), _copies()))).select(
            "row.*"
        )


def _source_key() -> Column:
    """The source as a key that is never null, and that sorts the null source last."""
    return struct(col("source").isNull().alias("unnamed"), "source").alias("origin")


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 64 - DRAW_BITS)


def _copies() -> Column:
    return expr("epochs + IF(draw < threshold, 1, 0)")


def _with_source_weights(
    sources: DataFrame, n_sources: int, weights: Weights
) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("at least one weight is needed, and none may be negative")
    if isinstance(weights, Mapping):
        named = create_map(
            *(
                lit(part)
                for name, weight in weights.items()
                if name is not None
                for part in (name, float(weight))
            )
        ).cast("map<string, double>")
        weight = when(col("origin.unnamed"), weights.get(None)).otherwise(
            named[col("origin.source")]
        )
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    numbered = with_row_number(sources, [], ["origin"], "number", n_rows=n_sources)
    return numbered.withColumn(
        "weight", lit(values)[((col("number") - 1) % len(values)).cast("int")]
    )


def _with_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``, the whole ``epochs`` that fit in it, and the words still ``wanted`` after those.

    Sources fill up in the order of cap over weight. Supposing that those before one source are full gives a level,
    in words per weight, for the rest. No such level is too high, and the right supposition gives the true one.
    """
    capped = sources.withColumn(
        "cap", col("source_size") * when(col("weight") > 0, max_epochs).otherwise(0.0)
    )
    ordered = capped.withColumn("full_at", expr("coalesce(try_divide(cap, weight), 0)"))
    filling = materialize(
        with_running_totals(
            ordered, [], ["full_at", "origin"], ["cap", "weight", "source_size"]
        )
    )
    left = budget * col("total_source_size") - (col("cum_cap") - col("cap"))
    sharing = col("total_weight") - col("cum_weight") + col("weight")
    level = (
        filling.filter("weight > 0").agg(F.max(try_divide(left, sharing))).first()[0]
        or 0.0
    )
    return (
        filling.select(
            "origin", "source_size", least("cap", level * col("weight")).alias("target")
        )
        .withColumn("epochs", expr("int(coalesce(try_divide(target, source_size), 0))"))
        .withColumn("wanted", expr("target - epochs * source_size"))
    )


def _with_sampling_thresholds(
    sizes: DataFrame, targets: DataFrame, n_sources: int
) -> DataFrame:
    """Add the ``threshold`` below which each source's draws hold the words that it still wants.

    While a source is ``open``, its threshold is the start of its boundary bucket. Every pass narrows that bucket by
    :data:`BUCKET_BITS` bits, until it holds a single draw, which is taken if that comes closer to the target.
    """
    fixed = ["origin", "source_size", "target", "epochs"]
    quotas = materialize(
        targets.selectExpr(
            *fixed, "wanted", "bigint(0) AS threshold", "wanted > 0 AS open"
        )
    )
    for bits in range(DRAW_BITS, 0, -BUCKET_BITS):
        searching = quotas.filter("open")
        if searching.isEmpty():
            break
        inside = join_lookup(sizes, searching, n_sources, "origin", col("draw")).filter(
            shiftright("draw", bits) == shiftright("threshold", bits)
        )
        narrowed = quotas.join(
            _find_boundary_buckets(inside, bits - BUCKET_BITS), "origin", "left"
        ).selectExpr(
            *fixed,
            "coalesce(missing, wanted) AS wanted",
            "coalesce(IF(lowest = highest, lowest + IF(2 * missing >= words, 1, 0), start), threshold) AS threshold",
            "coalesce(lowest < highest, false) AS open",
        )
        quotas = materialize(narrowed)
    return quotas.select(*fixed, "threshold")


def _find_boundary_buckets(rows: DataFrame, width_bits: int) -> DataFrame:
    """For each source, the bucket in which its wanted words are reached, and how many are ``missing`` at its start."""
    start = shiftleft(shiftright("draw", width_bits), width_bits).alias("start")
    histogram = rows.groupBy("origin", "wanted", start).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    before = F.sum("words").over(Window.partitionBy("origin").orderBy("start")) - col(
        "words"
    )
    buckets = histogram.withColumn("missing", col("wanted") - before).drop("wanted")
    return buckets.filter("0 < missing AND missing <= words")
