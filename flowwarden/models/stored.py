"""Framework-independent models stored as plain tables of tree nodes and coefficients."""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flowwarden.models.matrices import as_matrix, apply_matrix_udf
from flowwarden.models.scoring import Classifier
from flowwarden.sources.tables import collect_at_most, read_table

# Models are broadcast, so their in-memory size is checked before collecting them to the driver.
MAX_MODELS = 100
MAX_FOREST_BYTES = 128 << 20
_TRAVERSAL_BATCH_ROWS = 256
# Linear scores are divided by this power of two before summing. This loses no precision and keeps
# even the largest finite feature from overflowing before the maximum score is subtracted.
_SCORE_SCALE = 2.0**256


def _take_unchecked(table: np.ndarray, indexes: np.ndarray) -> np.ndarray:
    """Return ``table[indexes]`` for in-range indexes. Skipping bounds checks halves the runtime."""
    return table.take(indexes, axis=0, mode="wrap")


@dataclass(frozen=True, eq=False)
class StoredForest:
    """A forest that predicts the mean class distribution of the leaves a flow reaches.

    A flow goes left if its value is at most the threshold, so null and NaN go right. Thousands
    of nested conditions are too many for Spark code generation, so the nodes of all trees are
    stored in flat arrays and tasks traverse all trees level by level for a batch of flows.

    With ``rescaled``, the summed distributions are normalized by their total, as in MLlib, rather
    than by the number of trees. The results can differ in the last digit.
    """

    name: str
    features: Sequence[str]
    labels: Sequence[str]
    roots: np.ndarray
    tested: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    shares: np.ndarray
    rescaled: bool = False

    @classmethod
    def from_trees(
        cls,
        name: str,
        features: Sequence[str],
        labels: Sequence[str],
        trees: pa.ListArray,
    ) -> "StoredForest":
        """Build a forest from one list of nodes per tree."""
        tree_sizes = pc.list_value_length(trees).to_numpy().astype(np.intp)
        roots = np.cumsum(tree_sizes) - tree_sizes
        nodes = trees.flatten()
        split_features, left, right = (
            nodes.field(field).to_numpy().astype(np.intp)
            for field in ("feature_index", "left_child", "right_child")
        )
        # Indexed as [node, goes_left]. Leaves point to themselves.
        children = (
            np.stack([right, left], axis=1) + np.repeat(roots, tree_sizes)[:, None]
        )
        children[split_features < 0] = np.flatnonzero(split_features < 0)[:, None]
        return cls(
            name,
            tuple(features),
            tuple(labels),
            roots,
            np.maximum(split_features, 0),
            nodes.field("threshold").to_numpy(),
            children,
            as_matrix(nodes.field("class_shares"), len(labels)),
        )

    def cut_at(self, depth: int) -> "StoredForest":
        """Return the forest with every tree truncated to ``depth``.

        As in post-training pruning, sibling leaves that predict the same class are merged into
        their parent.
        """
        levels = [self.roots]
        for _ in range(depth):
            levels.append(np.unique(self.children[levels[-1]]))
        children = self.children.copy()
        classes = self.shares.argmax(axis=1)
        children[levels[-1]] = levels[-1][:, None]
        for nodes in reversed(levels[:-1]):
            right, left = children[nodes].T
            has_leaf_children = (children[left, 0] == left) & (
                children[right, 0] == right
            )
            merged = nodes[has_leaf_children & (classes[left] == classes[right])]
            children[merged] = merged[:, None]
        return replace(self, children=children)

    def _levels(self, batch: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a (tree, flow) matrix of node indexes for each level, from roots to leaves."""
        values = batch.ravel()
        row_offsets = np.arange(len(batch)) * batch.shape[1]
        nodes = np.repeat(self.roots[:, None], len(batch), axis=1)
        changed = True
        while changed:
            yield nodes
            goes_left = _take_unchecked(
                values, _take_unchecked(self.tested, nodes) + row_offsets
            ) <= _take_unchecked(self.thresholds, nodes)
            previous = nodes
            nodes = _take_unchecked(self.children.ravel(), 2 * nodes + goes_left)
            changed = not np.array_equal(previous, nodes)

    def probabilities(self, flows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each row of features."""
        sums = np.empty((len(flows), len(self.labels)))
        for start in range(0, len(flows), _TRAVERSAL_BATCH_ROWS):
            batch = slice(start, start + _TRAVERSAL_BATCH_ROWS)
            (leaves,) = deque(self._levels(flows[batch]), maxlen=1)
            sums[batch] = _take_unchecked(self.shares, leaves).sum(axis=0)
        return sums / (
            sums.cumsum(axis=1)[:, -1:] if self.rescaled else len(self.roots)
        )

    def contributions(self, flows: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return each feature's contribution to each flow's probability for its given class.

        Each split on the decision path attributes the change in class probability to its feature.
        """
        sums = np.zeros(flows.shape)
        for start in range(0, len(flows), _TRAVERSAL_BATCH_ROWS):
            batch = slice(start, start + _TRAVERSAL_BATCH_ROWS)
            path = np.stack(list(self._levels(flows[batch])))
            deltas = np.diff(self.shares[path, classes[batch]], axis=0)
            flat_indexes = (
                self.tested[path[:-1]] + np.arange(path.shape[2]) * flows.shape[1]
            )
            totals = np.bincount(
                flat_indexes.ravel(), deltas.ravel(), minlength=sums[batch].size
            )
            sums[batch] = totals.reshape(-1, flows.shape[1])
        return sums / len(self.roots)

    def with_probabilities(self, flows: DataFrame, output: str) -> DataFrame:
        return flows.withColumn(
            output, apply_matrix_udf(self.probabilities, self.features)
        )


@dataclass(frozen=True)
class StoredLinearModel:
    """A softmax model over features scaled by standard deviation. Requires finite features."""

    name: str
    features: Sequence[str]
    labels: Sequence[str]
    stds: Sequence[float]
    coefficients: Sequence[Sequence[float]]
    intercepts: Sequence[float]

    def probabilities(self, flows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each row, or NaNs if any feature is non-finite."""
        weights = np.array(self.coefficients) / [std or np.inf for std in self.stds]
        values = np.where(np.isfinite(flows), flows, np.nan)
        scores = np.einsum("nf,cf->nc", values, weights / _SCORE_SCALE)
        scores += np.array(self.intercepts) / _SCORE_SCALE
        # Clip at -1: the probability is already 0 there, and rescaling lower values could overflow.
        shifted_scores = np.maximum(scores - scores.max(axis=1, keepdims=True), -1.0)
        exp_scores = np.exp(shifted_scores * _SCORE_SCALE)
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)

    def with_probabilities(self, flows: DataFrame, output: str) -> DataFrame:
        return flows.withColumn(
            output, apply_matrix_udf(self.probabilities, self.features)
        )


def read_model_bundles(spark: SparkSession, data_dir: str) -> dict[str, Row]:
    """Return the rows of the ``model_bundles`` table in ``data_dir``, keyed by model name."""
    bundles = collect_at_most(
        read_table(spark, data_dir, "model_bundles"), MAX_MODELS, "models"
    )
    return {bundle.model_name: bundle for bundle in sorted(bundles)}


def load_stored_models(spark: SparkSession, data_dir: str) -> dict[str, Classifier]:
    """Load the models by name. A bundle without intercepts is the forest in ``forest_trees``."""
    models = {}
    for name, bundle in read_model_bundles(spark, data_dir).items():
        if bundle.intercepts:
            models[name] = StoredLinearModel(*bundle)
        else:
            features_and_labels = bundle.feature_names, bundle.label_names
            trees = _load_trees(spark, data_dir, len(bundle.label_names))
            models[name] = StoredForest.from_trees(name, *features_and_labels, trees)
    return models


def _load_trees(spark: SparkSession, data_dir: str, classes: int) -> pa.ListArray:
    trees = read_table(spark, data_dir, "forest_trees")
    # Eight bytes per tree root, and per node for its feature, threshold, each child and each class.
    size = (
        trees.agg(
            F.sum(8 + 8 * (4 + classes) * F.size("nodes").cast("bigint"))
        ).first()[0]
        or 0
    )
    if size > MAX_FOREST_BYTES:
        raise ValueError(
            f"A forest may take {MAX_FOREST_BYTES} bytes, but this one takes {size}"
        )
    return trees.toArrow().sort_by("tree_id")["nodes"].combine_chunks()
