"""Gradient-boosted trees for binary classification, trained with aggregations and scored in SQL.

Each tree level runs one aggregation that sums gradients and Hessians per node, feature and bin to
find the best splits (Chen and Guestrin, "XGBoost", 2016). Only this histogram is collected to the
driver, and its size is bounded by the hyperparameters.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from platelake.runtime import materialized

_ROOT = 1
_L2_REGULARIZATION = 1.0
_MIN_GAIN = 0.1
_ROWS_PER_TASK = 25_000


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters: maximum tree count, maximum depth, learning rate and bins per feature."""

    trees: int = 12
    depth: int = 3
    learning_rate: float = 0.5
    bins: int = 32


@dataclass
class Tree:
    """A decision tree where node n has children 2n (feature <= threshold) and 2n + 1."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, numbered: bool = False, node: int = _ROOT) -> str:
        """Build a SQL expression for a row's leaf value, or its leaf ID if `numbered` is true."""
        if node not in self.splits:
            return str(node) if numbered else f"{self.values[node]!r}D"
        feature, threshold = self.splits[node]
        left = self.sql(numbered, 2 * node)
        right = self.sql(numbered, 2 * node + 1)
        return f"IF(`{feature}` <= {threshold!r}D, {left}, {right})"


class _GradientStats(NamedTuple):
    gradient: float
    curvature: float

    @property
    def step(self) -> float:
        return -self.gradient / (self.curvature + _L2_REGULARIZATION)

    @property
    def gain(self) -> float:
        return -self.gradient * self.step


class _Split(NamedTuple):
    gain: float
    feature: str
    threshold: float
    low: _GradientStats
    high: _GradientStats


def probability(trees: Sequence[Tree]) -> Column:
    """Return the predicted probability of the positive class, or 0.5 if there are no trees."""
    margin = " + ".join(["0D", *[tree.sql() for tree in trees]])
    return expr(f"1 / (1 + exp(-({margin})))")


def fit_trees(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    params: BoostingParams = BoostingParams(),
) -> list[Tree]:
    """Fit trees that minimize logistic loss on a boolean label. Labels and features must be non-null.

    Training stops early when a tree has no split with enough gain. It runs many small jobs, so the
    task count is based on the number of training rows rather than the session's partition setting.
    """
    trees: list[Tree] = []
    with materialized(
        _bin_features(train_df, feature_cols, label_col, params.bins)
    ) as binned_df:
        while len(trees) < params.trees and (not trees or trees[-1].splits):
            trees.append(_grow_tree(binned_df, feature_cols, trees, params))
    return trees


def _bin_features(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, num_bins: int
) -> DataFrame:
    """Round features up to quantile bin edges, then count rows and positives per bin combination."""
    quantiles = [i / num_bins for i in range(1, num_bins + 1)]
    numeric_df = train_df.select(
        label_col, *[col(name).cast("double") for name in feature_cols]
    )
    binned_cols = []
    for name, edges in zip(
        feature_cols, numeric_df.approxQuantile(list(feature_cols), quantiles, 0.001)
    ):
        cases = [
            f"WHEN `{name}` <= {edge!r}D THEN {edge!r}D"
            for edge in sorted(set(edges)) or [0.0]
        ]
        binned_cols.append(
            expr(f"CASE {' '.join(cases)} ELSE double('inf') END").alias(name)
        )
    counts_df = numeric_df.groupBy(*binned_cols).agg(
        count("*").alias("_rows"), count_if(label_col).alias("_positives")
    )
    return counts_df.coalesce(train_df.count() // _ROWS_PER_TASK + 1)


def _grow_tree(
    binned_df: DataFrame,
    feature_cols: Sequence[str],
    previous_trees: Sequence[Tree],
    params: BoostingParams,
) -> Tree:
    scored_df = binned_df.withColumn("_chance", probability(previous_trees))
    stack_args = ", ".join(f"'{name}', `{name}`" for name in feature_cols)
    tree = Tree(values={_ROOT: 0.0})
    for level in range(params.depth):
        gradients_df = scored_df.selectExpr(
            f"{tree.sql(numbered=True)} AS node",
            "_rows * _chance - _positives AS gradient",
            "_rows * _chance * (1 - _chance) AS curvature",
            f"stack({len(feature_cols)}, {stack_args}) AS (feature, bin)",
        )
        grouped = gradients_df.filter(col("node") >= 2**level).groupBy(
            "node", "feature", "bin"
        )
        histogram_df = grouped.agg(
            *[F.sum(name).alias(name) for name in _GradientStats._fields]
        )
        if not _split_leaves(
            tree, histogram_df.coalesce(1).collect(), params.learning_rate
        ):
            break
    return tree


def _split_leaves(tree: Tree, histogram: Sequence[Row], learning_rate: float) -> bool:
    """Apply each leaf's best split if its gain exceeds `_MIN_GAIN`. Return whether any leaf split."""
    leaves = defaultdict(lambda: defaultdict(list))
    for row in sorted(histogram):
        leaves[row.node][row.feature].append(row)
    for node, bins_by_feature in leaves.items():
        bins = next(iter(bins_by_feature.values()))
        total = _GradientStats(
            *[math.fsum(row[name] for row in bins) for name in _GradientStats._fields]
        )
        tree.values[node] = learning_rate * total.step
        splits = [
            split
            for bins in bins_by_feature.values()
            for split in _candidate_splits(bins, total)
        ]
        if splits and (best := max(splits)).gain > _MIN_GAIN:
            tree.splits[node] = best.feature, best.threshold
            tree.values[2 * node] = learning_rate * best.low.step
            tree.values[2 * node + 1] = learning_rate * best.high.step
    return any(node in tree.splits for node in leaves)


def _candidate_splits(bins: Sequence[Row], total: _GradientStats) -> Iterator[_Split]:
    left = _GradientStats(0.0, 0.0)
    for row in bins[:-1]:
        left = _GradientStats(
            left.gradient + row.gradient, left.curvature + row.curvature
        )
        right = _GradientStats(
            total.gradient - left.gradient, total.curvature - left.curvature
        )
        # Round so that tie-breaking does not depend on Spark's floating-point summation order.
        gain = round(left.gain + right.gain - total.gain, 6)
        yield _Split(gain, row.feature, row.bin, left, right)
