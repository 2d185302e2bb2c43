"""Random forest model representation and vectorized scoring.

Each leaf is an axis-aligned box in feature space, and a row falls in exactly one leaf per tree.
Its class 1 vote count is therefore the number of class 1 boxes that contain it. For each feature,
a lookup table maps a value to a bitset of matching boxes, so scoring a row takes one binary search
per feature, a bitwise AND and a popcount, regardless of tree depth. (See QuickScorer, Lucchese et
al., SIGIR 2015.) Impure leaves use separate bitsets, whose bits are weighted by leaf probability
instead of counted.

Scoring runs in an Arrow UDF because the equivalent SQL expressions exceed the JVM's method size
limit for JIT compilation and are several times slower.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

from forecourt.axes import REGULAR, Axis, LoyaltyForm
from forecourt.errors import ModelError

# Limit the forest size because it is serialized and sent to every task.
MAX_NODES = 1_000_000

# Boxes per block of lookup tables. Bounds the size of the tables and of each batch's bitsets.
_BOXES_PER_BLOCK = 2048


class Node(NamedTuple):
    """A split node (values <= ``threshold`` go left) or a leaf node with a class vote.

    A leaf may also have a class 1 ``probability``, which takes precedence over the vote.
    """

    feature: str | None = None
    threshold: float | None = None
    left_node: int | None = None
    right_node: int | None = None
    vote: int | None = None
    probability: float | None = None


class _Leaf(NamedTuple):
    """A leaf's (tree, node) index, its probability, and its bounds ``low < value <= high``."""

    place: tuple[int, int]
    probability: float
    box: tuple[list[float], list[float]]


@dataclass(frozen=True)
class Forest:
    """A random forest for one axis. Each tree is a list of nodes with the root first.

    ``importances`` is available on a newly fitted forest and holds each feature's share of the
    decrease in Gini impurity, averaged over the trees. ``record`` holds training metadata and is
    persisted with the model.
    """

    axis: Axis
    trees: Sequence[Sequence[Node]] = field(repr=False)
    loyalty_form: LoyaltyForm = LoyaltyForm.MEMBER
    importances: tuple[float, ...] | None = field(default=None, compare=False)
    record: Mapping[str, object] = field(default_factory=dict, compare=False)

    def __post_init__(self):
        used_features = {node.feature for tree in self.trees for node in tree}
        unknown_features = sorted(used_features - {None, *self.axis.features})
        if unknown_features:
            raise ModelError(
                f"the {self.axis.name} forest names foreign features: {unknown_features}"
            )
        if not 0 < sum(map(len, self.trees)) <= MAX_NODES:
            raise ModelError(
                f"the {self.axis.name} forest must have 1 to {MAX_NODES} nodes"
            )

    @property
    def needs_member_totals(self) -> bool:
        """Whether a row's score depends on the member's other rows."""
        return self.axis == REGULAR and self.loyalty_form is LoyaltyForm.MEMBER

    def probability(self) -> Column:
        """Return the mean leaf probability or vote, or null unless all features are finite."""
        return self._mean_of_leaves(*self._inputs())

    def reached_leaves(self) -> Column:
        """Return the index of the leaf a row reaches in each tree. Features must be finite."""
        blocks = [
            _build_bitset_tables(block) for block in _split_into_blocks(self._leaves)
        ]
        block_size = _BOXES_PER_BLOCK
        n_trees = len(self.trees)
        match_boxes = _make_box_matcher()

        @arrow_udf("array<bigint>")
        def reached_leaves(*features: pa.Array) -> pa.Array:
            values = np.array(
                [feature.to_numpy(zero_copy_only=False) for feature in features]
            )
            matches = []
            for block_idx, block in enumerate(blocks):
                row_ids, box_ids = np.unpackbits(
                    match_boxes(block, values).view(np.uint8), 1
                ).nonzero()
                matches.append((row_ids, block_idx * block_size + box_ids))
            row_ids, leaf_ids = np.hstack(matches)
            offsets = np.arange(values.shape[1] + 1) * n_trees
            return pa.ListArray.from_arrays(
                offsets, leaf_ids[np.argsort(row_ids, kind="stable")]
            )

        # Mark as nondeterministic so Spark cannot evaluate it before the finite-feature filter.
        return reached_leaves.asNondeterministic()(*self._inputs())

    def with_probabilities(self, leaf_probabilities: Mapping[int, float]) -> "Forest":
        """Return a copy with the given leaf probabilities, keyed by leaf index."""
        trees = [list(tree) for tree in self.trees]
        for leaf_idx, probability in leaf_probabilities.items():
            tree_idx, node_idx = self._leaves[leaf_idx].place
            trees[tree_idx][node_idx] = trees[tree_idx][node_idx]._replace(
                probability=probability
            )
        return replace(self, trees=trees)

    def _inputs(self) -> list[Column]:
        return [col(name).cast("double") for name in self.axis.features]

    @cached_property
    def _mean_of_leaves(self):
        pure_blocks = _split_into_blocks(
            [leaf for leaf in self._leaves if leaf.probability == 1]
        )
        impure_blocks = _split_into_blocks(
            [leaf for leaf in self._leaves if 0 < leaf.probability < 1]
        )
        pure_tables = [_build_bitset_tables(block) for block in pure_blocks]
        impure_tables = [
            (_build_bitset_tables(block), _build_probability_lookup(block))
            for block in impure_blocks
        ]
        n_trees = len(self.trees)
        match_boxes = _make_box_matcher()

        # The closure captures only arrays, so executors do not need this package installed.
        @arrow_udf("double")
        def mean_of_leaves(*features: pa.Array) -> pa.Array:
            values = np.array(
                [feature.to_numpy(zero_copy_only=False) for feature in features]
            )
            sums = np.zeros(values.shape[1])
            for block in pure_tables:
                sums += np.bitwise_count(match_boxes(block, values)).sum(
                    axis=1, dtype=np.int64
                )
            for block, byte_sums in impure_tables:
                match_bytes = match_boxes(block, values).view(np.uint8)
                row_ids, byte_offsets = match_bytes.nonzero()
                sums += np.bincount(
                    row_ids,
                    byte_sums[byte_offsets, match_bytes[row_ids, byte_offsets]],
                    len(sums),
                )
            return pa.array(sums / n_trees, mask=~np.isfinite(values).all(axis=0))

        return mean_of_leaves

    @cached_property
    def _leaves(self) -> list[_Leaf]:
        return [
            leaf for i in range(len(self.trees)) for leaf in self._reachable_leaves(i)
        ]

    def _reachable_leaves(self, tree_idx: int) -> Iterator[_Leaf]:
        tree = self.trees[tree_idx]
        features = self.axis.features
        stack = [(0, 0, [-math.inf] * len(features), [math.inf] * len(features))]
        while stack:
            node_idx, depth, low, high = stack.pop()
            if node_idx not in range(len(tree)) or depth >= len(tree):
                raise ModelError(
                    f"a walk through a {self.axis.name} tree ends in no leaf"
                )
            node = tree[node_idx]
            if node.feature is None:
                probability = (
                    float(node.vote == 1)
                    if node.probability is None
                    else node.probability
                )
                yield _Leaf((tree_idx, node_idx), probability, (low, high))
                continue
            if node.threshold is None or math.isnan(node.threshold):
                raise ModelError(f"a split in a {self.axis.name} tree has no threshold")
            slot = features.index(node.feature)
            if node.threshold > low[slot]:
                left_high = [
                    *high[:slot],
                    min(high[slot], node.threshold),
                    *high[slot + 1 :],
                ]
                stack.append((node.left_node, depth + 1, low, left_high))
            if node.threshold < high[slot]:
                right_low = [
                    *low[:slot],
                    max(low[slot], node.threshold),
                    *low[slot + 1 :],
                ]
                stack.append((node.right_node, depth + 1, right_low, high))


def _split_into_blocks(leaves: Sequence[_Leaf]) -> list[Sequence[_Leaf]]:
    return [
        leaves[i : i + _BOXES_PER_BLOCK]
        for i in range(0, len(leaves), _BOXES_PER_BLOCK)
    ]


def _make_box_matcher():
    """Return a function that computes each row's box bitset, nested so it is pickled by value."""

    def match_boxes(
        block: list[tuple[np.ndarray, np.ndarray]], values: np.ndarray
    ) -> np.ndarray:
        feature_bitsets = (
            bitsets.take(np.searchsorted(thresholds, value), axis=0)
            for (thresholds, bitsets), value in zip(block, values)
        )
        matches = next(feature_bitsets)
        for bitsets in feature_bitsets:
            matches &= bitsets
        return matches

    return match_boxes


def _build_probability_lookup(leaves: Sequence[_Leaf]) -> np.ndarray:
    """Build a table of summed leaf probabilities, indexed by bitset byte offset and byte value."""
    probabilities = np.pad([leaf.probability for leaf in leaves], (0, -len(leaves) % 8))
    return probabilities.reshape(-1, 8) @ np.unpackbits(
        np.arange(256, dtype=np.uint8)[None], 0
    )


def _build_bitset_tables(
    leaves: Sequence[_Leaf],
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each feature's sorted thresholds and the bitset of boxes covering each interval."""
    tables = []
    for low, high in np.array([leaf.box for leaf in leaves]).transpose(2, 1, 0):
        bounds = np.union1d(low, high)
        thresholds = bounds[np.isfinite(bounds)]
        interval_ends = np.append(thresholds, np.inf)[:, np.newaxis]
        in_bounds = (low < interval_ends) & (interval_ends <= high)
        padded_mask = np.pad(in_bounds, ((0, 0), (0, -len(leaves) % 64)))
        tables.append((thresholds, np.packbits(padded_mask, axis=1).view(np.uint64)))
    return tables
