"""Executor-side random forest code: fit regression trees on a bounded sample and predict with them.

Each distinct value of a feature is a *level*. A node splits on one level, with the condition
``value <= level`` for numeric features and ``value == level`` for categorical features.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rows that satisfy a node's split condition go left (child); the rest go right (child + 1). A leaf
# points to itself. Each tree stores its levels and the gain (reduction in squared error) per level.
TREE_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "numbers": pa.list_(pa.list_(pa.int64())),
        "categories": pa.list_(pa.list_(pa.string())),
        "gains": pa.list_(pa.float64()),
        "level": pa.list_(pa.int32()),
        "child": pa.list_(pa.int32()),
        "value": pa.list_(pa.float64()),
    }
)
_MAX_CELLS_PER_BATCH = 1 << 16


class FeatureEncoding:
    """Maps the levels of all features to consecutive integer codes, numeric features first."""

    def __init__(self, numbers: list[list[int]], categories: list[list[str]]) -> None:
        self.numbers = numbers
        self.categories = categories
        cardinalities = [len(levels) for levels in (*numbers, *categories)]
        self.bounds = np.cumsum([0, *cardinalities])
        self._feature = np.repeat(np.arange(len(cardinalities)), cardinalities)
        self._lowest = np.where(
            self._feature < len(numbers),
            self.bounds[self._feature],
            np.arange(self.bounds[-1]),
        )

    def codes(self, features: pa.Table) -> np.ndarray:
        """Encode rows as level codes. Unseen numeric values map to the nearest level, unseen categories to -1."""
        encoded_columns = []
        for i, levels in enumerate(self.numbers):
            encoded_columns.append(
                np.searchsorted(
                    np.add(levels[1:], levels[:-1]) / 2, features[i].to_numpy()
                )
            )
        for i, levels in enumerate(self.categories, len(self.numbers)):
            encoded_columns.append(
                pc.index_in(features[i], pa.array(levels, pa.string()))
                .fill_null(-1)
                .to_numpy()
            )
        local_codes = np.stack(encoded_columns, axis=1)
        return np.where(local_codes < 0, -1, local_codes + self.bounds[:-1])

    def answers_no(
        self, codes: np.ndarray, rows: np.ndarray, levels: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the rows that fail the split condition for their level and go to the right child."""
        row_codes = codes.take(rows * codes.shape[1] + self._feature[levels])
        return (row_codes < self._lowest[levels]) | (row_codes > levels)


def grow_trees(
    sample: pa.Table,
    num_numeric: int,
    trees: Iterable[int],
    min_leaf_rows: int,
    seed: int,
) -> pa.Table:
    """Fit one tree per id in ``trees``, each on its own bootstrap sample, and return :data:`TREE_SCHEMA` rows.

    The sample's last column is the target, and its first ``num_numeric`` columns are numeric features.
    """
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    levels = [pc.unique(column).sort().to_pylist() for column in sample.columns[:-1]]
    encoding = FeatureEncoding(levels[:num_numeric], levels[num_numeric:])
    codes = encoding.codes(sample)
    targets = sample.columns[-1].to_numpy()
    fitted_trees = []
    for tree_id in trees:
        bootstrap_indices = np.random.default_rng([seed, tree_id]).integers(
            len(sample), size=len(sample)
        )
        weights = np.bincount(bootstrap_indices, minlength=len(sample)).astype(float)
        nodes = _grow_tree(codes, weights, weights * targets, encoding, min_leaf_rows)
        fitted_trees.append(
            {
                "tree": tree_id,
                "numbers": encoding.numbers,
                "categories": encoding.categories,
            }
            | nodes
        )
    return pa.Table.from_pylist(fitted_trees, TREE_SCHEMA)


def sum_tree_predictions(trees: pa.Table, features: pa.Table) -> np.ndarray:
    """Sum the trees' predictions for each row. All trees must share the same feature encoding."""
    encoding = FeatureEncoding(
        trees["numbers"][0].as_py(), trees["categories"][0].as_py()
    )
    codes = encoding.codes(features)
    total = np.zeros(len(features))
    for i in pc.sort_indices(trees["tree"]).to_pylist():
        level, child, value = (
            trees[column][i].values.to_numpy() for column in ("level", "child", "value")
        )
        rows = np.arange(len(codes))
        nodes = np.zeros(len(codes), np.int32)
        while len(rows):
            left_child = child[nodes]
            is_leaf = left_child == nodes
            total[rows[is_leaf]] += value[nodes[is_leaf]]
            rows, nodes = (
                rows[~is_leaf],
                (left_child + encoding.answers_no(codes, rows, level[nodes]))[~is_leaf],
            )
    return total


def _grow_tree(
    codes: np.ndarray,
    weights: np.ndarray,
    sums: np.ndarray,
    encoding: FeatureEncoding,
    min_leaf_rows: int,
) -> dict[str, np.ndarray]:
    """Split nodes in batches until no valid split reduces the squared error. Depth is unlimited."""
    rows, num_levels = np.flatnonzero(weights), encoding.bounds[-1]
    child = np.arange(2 * len(rows), dtype=np.int32)
    level = np.zeros_like(child)
    value = np.zeros(len(child))
    gains, num_nodes = np.zeros(num_levels), 1
    # Each batch holds row indices, each row's node index within the batch, and consecutive node ids.
    stack = [(rows, np.zeros(len(rows), int), np.arange(1))]
    while stack:
        rows, node_idx, nodes = stack.pop()
        if (half := len(nodes) // 2) * num_levels > _MAX_CELLS_PER_BATCH:
            in_first_half = node_idx < half
            stack += [
                (rows[in_first_half], node_idx[in_first_half], nodes[:half]),
                (rows[~in_first_half], node_idx[~in_first_half] - half, nodes[half:]),
            ]
            continue
        cells = (codes[rows] + num_levels * node_idx[:, None]).ravel()
        left_count, left_sum = (
            _candidate_split_totals(cells, row_values[rows], len(nodes), encoding)
            for row_values in (weights, sums)
        )
        total_count, total_sum = (
            totals[:, encoding.bounds[1] - 1, None] for totals in (left_count, left_sum)
        )
        is_valid_split = (left_count >= min_leaf_rows) & (
            left_count <= total_count - min_leaf_rows
        )
        contrast = left_sum * total_count - total_sum * left_count
        split_gains = contrast**2 / np.where(
            is_valid_split,
            left_count * (total_count - left_count) * total_count,
            np.inf,
        )

        best_level = split_gains.argmax(axis=1)
        gain = split_gains.max(axis=1)
        level[nodes], value[nodes] = best_level, (total_sum / total_count)[:, 0]
        np.add.at(gains, best_level, gain)
        child_offset = 2 * np.cumsum(gain > 0) - 2
        child[nodes[gain > 0]] = num_nodes + child_offset[gain > 0]
        if num_children := child_offset[-1] + 2:
            rows, node_idx = rows[(gain > 0)[node_idx]], node_idx[(gain > 0)[node_idx]]
            node_idx = child_offset[node_idx] + encoding.answers_no(
                codes, rows, best_level[node_idx]
            )
            stack.append((rows, node_idx, num_nodes + np.arange(num_children)))
            num_nodes += num_children
    return {
        "gains": gains,
        "level": level[:num_nodes],
        "child": child[:num_nodes],
        "value": value[:num_nodes],
    }


def _candidate_split_totals(
    cells: np.ndarray, row_values: np.ndarray, num_nodes: int, encoding: FeatureEncoding
) -> np.ndarray:
    """For each node and candidate split level, sum ``row_values`` over the rows that would go left."""
    bounds = encoding.bounds
    totals = np.bincount(
        cells, np.repeat(row_values, len(bounds) - 1), num_nodes * bounds[-1]
    ).reshape(num_nodes, -1)
    for i in range(len(encoding.numbers)):
        feature_totals = totals[:, bounds[i] : bounds[i + 1]]
        feature_totals.cumsum(axis=1, out=feature_totals)
    return totals
