"""Decision tree ensembles over raw features: scoring and serialization."""

from __future__ import annotations

import math
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count
from typing import Any, NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from scorelab.models.classifier import Classifier, vectorized_column
from scorelab.models.preparation import ArrowColumns, Preprocessor, to_float_array
from scorelab.session import collect_bounded, create_small_df
from scorelab.sources.inputs import SCHEMAS

MAX_NODES = 1_000_000

# Depth is limited because scoring stores leaf indices as signed 16-bit integers.
MAX_DEPTH = 14

# Either a leaf value or a (condition, yes subtree, no subtree) tuple.
TreeTuple = float | tuple


class SplitCondition(NamedTuple):
    """A split on ``feature < cut`` (numeric) or ``feature = cut`` (string), with its result for missing values."""

    feature: str
    cut: float | str
    if_missing: bool


class Node(NamedTuple):
    """A split node with a ``condition``, or a leaf with a ``value``. ``cover`` is the node's training weight."""

    cover: float
    value: float = 0.0
    condition: SplitCondition | None = None
    yes: Node | None = None
    no: Node | None = None


class Turn(NamedTuple):
    """One split on a root-to-leaf path: its condition, the branch taken, and that branch's fraction of the cover."""

    condition: SplitCondition
    answer: bool
    share: float


class NodeRecord(NamedTuple):
    """One row of a model table. The child IDs of a leaf equal its own ID."""

    node_id: int
    tree_no: int
    node_depth: int
    node_kind: str
    feature: str
    cut_value: float
    cut_text: str
    yes_id: int
    no_id: int
    missing_id: int
    leaf_value: float
    cover: float


class ConditionCache(dict):
    """Per-batch cache of 0/1 masks by split condition, so each condition is evaluated once across all trees."""

    def __init__(self, columns: ArrowColumns) -> None:
        super().__init__()
        self._columns = columns
        self._numbers: dict[str, np.ndarray] = {}

    def __missing__(self, condition: SplitCondition) -> np.ndarray:
        feature, cut, if_missing = condition
        if isinstance(cut, str):
            matches = pc.equal(self._columns[feature].cast("string"), cut)
            mask = matches.fill_null(if_missing).to_numpy(zero_copy_only=False)
        else:
            if feature not in self._numbers:
                self._numbers[feature] = to_float_array(self._columns[feature], np.nan)
            mask = (
                ~(self._numbers[feature] >= cut)
                if if_missing
                else self._numbers[feature] < cut
            )
        self[condition] = mask.astype(np.int16)
        return self[condition]


def paths(
    node: Node, turns: tuple[Turn, ...] = ()
) -> Iterator[tuple[float, tuple[Turn, ...]]]:
    """Yield each leaf value with its root-to-leaf decision path."""
    if node.condition is None:
        yield node.value, turns
        return
    cover = node.yes.cover + node.no.cover
    for child, branch in ((node.yes, True), (node.no, False)):
        yield from paths(
            child,
            (
                *turns,
                Turn(node.condition, branch, child.cover / cover if cover else 0.5),
            ),
        )


def bare(node: Node) -> TreeTuple:
    """Reduce a tree to the fields needed for scoring, as built-in types that are much cheaper to serialize."""
    return (
        node.value
        if node.condition is None
        else (tuple(node.condition), bare(node.yes), bare(node.no))
    )


def _compute_leaf_index(
    tree: TreeTuple, cache: ConditionCache, leaf_values: list[float]
) -> np.ndarray | int:
    """Append the tree's leaves to ``leaf_values`` and return each row's leaf index, using branchless arithmetic."""
    if not isinstance(tree, tuple):
        leaf_values.append(tree)
        return len(leaf_values) - 1
    yes = _compute_leaf_index(tree[1], cache, leaf_values)
    no = _compute_leaf_index(tree[2], cache, leaf_values)
    leaf_index = cache[tree[0]] * (yes - no)
    leaf_index += no
    return leaf_index


def staged_log_odds(
    trees: Iterable[TreeTuple], columns: ArrowColumns, n_rows: int
) -> Iterator[np.ndarray]:
    """Yield a batch's cumulative log-odds after each tree. Runs on executors."""
    cache = ConditionCache(columns)
    log_odds = np.zeros(n_rows)
    for tree in trees:
        leaf_values: list[float] = []
        leaf_index = _compute_leaf_index(tree, cache, leaf_values)
        log_odds = log_odds + np.array(leaf_values).take(leaf_index)
        yield log_odds


def _final_log_odds(
    trees: Sequence[TreeTuple], columns: ArrowColumns, n_rows: int
) -> np.ndarray:
    return deque(staged_log_odds(trees, columns, n_rows), maxlen=1).pop()


@dataclass(frozen=True)
class TreeEnsemble(Classifier):
    """An additive tree ensemble whose leaf values sum to the log-odds.

    Models trained by this package keep ``preparation`` as metadata; the preprocessing is already folded
    into their split conditions.
    """

    trees: Sequence[Node]
    preparation: Preprocessor | None = None

    @cached_property
    def conditions(self) -> set[SplitCondition]:
        return {
            step.condition
            for tree in self.trees
            for _, path in paths(tree)
            for step in path
        }

    @property
    def features(self) -> list[str]:
        if self.preparation:
            return self.preparation.features
        return sorted({condition.feature for condition in self.conditions})

    def log_odds(self, **overrides: Column) -> Column:
        return vectorized_column(
            partial(_final_log_odds, list(map(bare, self.trees))),
            self.features,
            overrides,
        )

    @classmethod
    def from_frame(
        cls, nodes_df: DataFrame, max_nodes: int = MAX_NODES
    ) -> TreeEnsemble:
        """Load a model table with one row per node. Raise if it is empty, too large or not a valid set of trees."""
        return cls(
            _rebuild_trees(
                collect_bounded(
                    nodes_df.select(*NodeRecord._fields), max_nodes, "tree nodes"
                )
            )
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model table read by :meth:`from_frame`, with ``cover`` rounded up to an integer."""
        records = [
            record._replace(cover=math.ceil(record.cover))
            for record in _flatten_trees(self.trees)
        ]
        return create_small_df(spark, records, SCHEMAS["champion_trees"])

    def to_document(self) -> dict[str, Any]:
        return {
            "nodes": _flatten_trees(self.trees),
            "preparation": self.preparation and self.preparation.to_document(),
        }

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> TreeEnsemble:
        preprocessor_doc = document["preparation"]
        return cls(
            _rebuild_trees(document["nodes"]),
            preprocessor_doc and Preprocessor.from_document(preprocessor_doc),
        )


def _flatten_trees(trees: Sequence[Node]) -> list[NodeRecord]:
    records, ids = [], count(1)

    def visit(node: Node, tree_no: int, depth: int) -> int:
        node_id = next(ids)
        if node.condition is None:
            fields = ("leaf", "", 0.0, "", node_id, node_id, node_id)
        else:
            feature, cut, if_missing = node.condition
            yes_id = visit(node.yes, tree_no, depth + 1)
            no_id = visit(node.no, tree_no, depth + 1)
            split_fields = (
                ("equal", feature, 0.0, cut)
                if isinstance(cut, str)
                else ("less", feature, cut, "")
            )
            fields = (*split_fields, yes_id, no_id, yes_id if if_missing else no_id)
        records.append(
            NodeRecord(node_id, tree_no, depth, *fields, node.value, node.cover)
        )
        return node_id

    for tree_no, tree in enumerate(trees):
        visit(tree, tree_no, 0)
    return sorted(records)


def _rebuild_trees(rows: Iterable[Sequence]) -> list[Node]:
    records = [NodeRecord(*row) for row in rows]
    if not records:
        raise ValueError("the model has no trees")
    unvisited = {record.node_id: record for record in records}

    def require(is_valid: bool, message: str) -> None:
        if not is_valid:
            raise ValueError(f"the model is malformed: {message}")

    def visit(node_id: int, tree_no: int, depth: int) -> Node:
        require(node_id in unvisited, f"node {node_id} is absent or has two parents")
        r = unvisited.pop(node_id)
        require(
            (r.tree_no, r.node_depth) == (tree_no, depth),
            f"node {node_id} is out of place",
        )
        require(depth <= MAX_DEPTH, f"tree {tree_no} is deeper than {MAX_DEPTH}")
        require(
            math.isfinite(r.leaf_value) and not math.isnan(r.cut_value),
            f"node {node_id} holds no number",
        )
        if r.node_kind == "leaf":
            return Node(r.cover, r.leaf_value)
        require(
            r.node_kind in ("less", "equal"),
            f"node {node_id} is of unknown kind {r.node_kind!r}",
        )
        require(
            r.missing_id in (r.yes_id, r.no_id),
            f"node {node_id} sends missing values to neither child",
        )
        cut = r.cut_text if r.node_kind == "equal" else r.cut_value
        yes = visit(r.yes_id, tree_no, depth + 1)
        no = visit(r.no_id, tree_no, depth + 1)
        return Node(
            r.cover,
            0.0,
            SplitCondition(r.feature, cut, r.missing_id == r.yes_id),
            yes,
            no,
        )

    require(all(None not in record for record in records), "a node has a null field")
    require(len(unvisited) == len(records), "node ids repeat")
    roots = sorted(
        (record.tree_no, record.node_id) for record in records if record.node_depth == 0
    )
    require(
        set(Counter(tree_no for tree_no, _ in roots).values()) == {1},
        "a tree needs exactly one root",
    )
    trees = [visit(node_id, tree_no, 0) for tree_no, node_id in roots]
    require(not unvisited, f"{len(unvisited)} nodes belong to no tree")
    return trees
