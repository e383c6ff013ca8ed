"""Grow multiple squared-error trees together, using one histogram aggregation per level.

Tasks aggregate row counts and target sums by tree, splittable node, feature and bin. The histograms
are shuffled by tree, and each node's best split is returned to the driver. Histograms of the
largest nodes are also returned for histogram subtraction: the larger child's histogram is the
parent's minus the smaller child's, so its rows need not be aggregated.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple, Self

import numpy as np

from tabwright.models.binned import BinnedRows, Block

ROOT = 1

# Floating-point sums depend on summation order, so values within this relative tolerance are tied.
_TIE_TOLERANCE = 1e-9

# Below this row count, recomputing a histogram is faster than sending it to the driver and back.
_LEAST_ROWS_TO_KEEP_SUMS = 20_000

# A split found by histogram subtraction is trusted only if its effect exceeds this fraction of the
# largest sum involved.
_ROUNDING_MARGIN = 1e-6

# Poisson(1) CDF scaled to 16 bits. A row's bootstrap weight is how many of these its draw reaches.
_POISSON_THRESHOLDS = [
    round(2**16 * sum(1 / math.factorial(k) for k in range(n)) / math.e)
    for n in range(1, 9)
]


class Split(NamedTuple):
    """Rows go left if their ``feature`` bin is at most ``cut``, reducing variance by ``gain``."""

    feature: int
    cut: int
    gain: float


@dataclass
class Node:
    """A tree node with its row count, target mean and sum of squared deviations from the mean."""

    count: float
    mean: float
    squares: float = 0.0
    split: Split | None = None


class NodeHistogram(NamedTuple):
    """A node's histogram ``cells``, indexed by feature and bin.

    ``largest`` is the largest absolute sum used to compute them, which sets their rounding error.
    """

    cells: np.ndarray
    largest: float


class Route(NamedTuple):
    """The part of a tree that a task needs to route rows to the selected ``nodes``."""

    nodes: list[int]
    splits: dict[int, tuple[int, int]]
    seed: tuple[int, ...] | None
    left_out: int | None

    def rows(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return row indices, indices into ``nodes`` and weights for the nodes' training rows."""
        n_rows = block.bins.shape[1]
        members = (
            np.ones(n_rows, bool)
            if self.left_out is None
            else block.folds != self.left_out
        )
        draws = None
        if self.seed is not None:
            bits = np.random.PCG64([*self.seed, *block.number]).random_raw(
                n_rows // 4 + 1
            )
            draws = bits.view(np.uint16)[:n_rows]
            members &= draws >= _POISSON_THRESHOLDS[0]
        positions = self.numbers(block, members)
        row_indices = np.flatnonzero(positions > 0)
        weights = np.ones(len(row_indices), np.uint8)
        if draws is not None:
            row_draws = _take_rows(draws, row_indices)
            for threshold in _POISSON_THRESHOLDS[1:]:
                weights += (row_draws >= threshold).view(np.uint8)
        return row_indices, _take_rows(positions, row_indices) - 1, weights

    def lookup(self, values: np.ndarray, block: Block) -> np.ndarray:
        """Return the value of each row's node, or 0 for rows outside the selected nodes."""
        return np.append(0, values).take(self.numbers(block), mode="clip")

    def subtract(self, values: np.ndarray, block: Block, residuals: np.ndarray) -> None:
        """Subtract the value of each row's node from ``residuals`` in place."""
        residuals -= self.lookup(values, block)

    def numbers(self, block: Block, members: np.ndarray | None = None) -> np.ndarray:
        """Return the 1-based position in ``nodes`` of each row's node, or 0 if it has none.

        No selected node may be an ancestor of another. Rows are routed as bitmasks, depth first, so
        that the few active masks stay in the CPU cache.
        """
        n_rows = block.bins.shape[1]
        position_by_node = {
            node: position for position, node in enumerate(self.nodes, start=1)
        }
        root_mask = np.packbits(np.ones(n_rows, bool) if members is None else members)
        bit_planes = [
            np.zeros_like(root_mask) for _ in range(len(self.nodes).bit_length())
        ]
        stack = [(ROOT, root_mask)]
        while stack:
            node, mask = stack.pop()
            if split := self.splits.get(node):
                left_mask = mask & block.at_most(*split)
                mask ^= left_mask
                stack += (2 * node + 1, mask), (2 * node, left_mask)
            elif position := position_by_node.get(node):
                for bit, bit_plane in enumerate(bit_planes):
                    if position >> bit & 1:
                        bit_plane |= mask
        positions = np.zeros(n_rows, np.uint8)
        for n_bits, bit_plane in enumerate(reversed(bit_planes), start=1):
            positions = positions.astype(np.min_scalar_type(2**n_bits - 1), copy=False)
            positions += positions
            positions += np.unpackbits(bit_plane, count=n_rows)
        return positions


@dataclass
class Tree:
    """A tree's stopping criteria and its ``nodes`` so far. Node n has children 2n and 2n + 1.

    If ``seed`` is set, the tree is trained on a bootstrap sample. Fold ``left_out`` is held out.
    """

    max_depth: int
    min_leaf_rows: float = 1
    min_gain: float = 0.0
    seed: tuple[int, ...] | None = None
    left_out: int | None = None
    nodes: dict[int, Node] = field(default_factory=dict)

    def leaves(self) -> list[int]:
        """Return the IDs of the leaf nodes."""
        return [node_id for node_id, node in self.nodes.items() if not node.split]

    def leaf_means(self) -> np.ndarray:
        """Return each leaf's prediction, in the order of ``leaves``."""
        return np.array([self.nodes[leaf].mean for leaf in self.leaves()])

    def route_to(self, nodes: list[int]) -> Route:
        """Build a route from the splits that lead to the given nodes."""
        ancestors = {node // 2 for node in _with_ancestors(nodes) - {ROOT}}
        splits = {node: self.nodes[node].split[:2] for node in ancestors}
        return Route(nodes, splits, self.seed, self.left_out)

    def cut_back(self, depth: int) -> Self:
        """Return a new tree pruned to the given depth."""
        nodes = {
            node_id: node if node_id < 2 ** depth else replace(node, split=None)
            for node_id, node in self.nodes.items()
            if node_id < 2 ** (depth + 1)
        }
        return replace(self, max_depth=depth, nodes=nodes)

    def set_squares(self, leaf_squares: Sequence[float]) -> None:
        """Set each leaf's sum of squared deviations and propagate the sums up to the root."""
        for leaf, squares in zip(self.leaves(), leaf_squares, strict=True):
            self.nodes[leaf].squares = squares
        for node_id, node in sorted(self.nodes.items(), reverse=True):
            if node.split:
                children_sse = (
                    self.nodes[2 * node_id].squares
                    + self.nodes[2 * node_id + 1].squares
                )
                node.squares = children_sse + node.count * node.split.gain


def grow_trees(
    rows: BinnedRows, trees: Sequence[Tree], task_megabytes: int = 64
) -> None:
    """Grow the trees in place until no split within their limits reduces the error.

    Each scan processes as many pending nodes as fit in ``task_megabytes`` of histograms. The same
    limit bounds the histograms cached between scans, regardless of the row count.
    """
    n_cuts = max(
        len(cuts)
        for fold_cuts in rows.cuts_without or [rows.cuts]
        for cuts in fold_cuts
    )
    shape = len(rows.cuts), max(1, n_cuts) + 1
    batch_size = max(
        1, task_megabytes * 2**20 // (math.prod(shape) * np.dtype(complex).itemsize)
    )
    min_rows_to_cache = max(
        _LEAST_ROWS_TO_KEEP_SUMS, rows.n_rows * len(trees) / batch_size
    )
    parent_cache: dict[tuple[int, int], NodeHistogram] = {}
    pending = [(i, ROOT) for i in range(len(trees))]
    while pending:
        batch, pending = sorted(pending[:batch_size]), pending[batch_size:]
        if pending:
            # Skip histogram subtraction for the next node: its sibling may be split in this batch,
            # and one scan cannot aggregate both a node and its children.
            parent_cache.pop(pending[0], None)
        nodes: dict[int, list[int]] = {}
        for i, node in batch:
            nodes.setdefault(i, []).append(node)
        parent_hists = {
            key: parent_cache.pop(key) for key in batch if key in parent_cache
        }
        results = _find_best_splits(
            rows, trees, nodes, parent_hists, min_rows_to_cache, *shape
        )
        for i, node_ids in nodes.items():
            splits, to_rescan, to_cache = results[i]
            for node, best in zip(node_ids, splits.tolist(), strict=True):
                if node in to_rescan:
                    pending.append((i, node))
                    continue
                splittable = _apply_split(trees[i], node, *best)
                pending += [(i, child) for child in splittable]
                if splittable and node in to_cache:
                    _, larger = max(
                        (trees[i].nodes[child].count, child) for child in splittable
                    )
                    parent_cache[i, larger] = NodeHistogram(*to_cache[node])


def compute_squared_deviations(
    rows: BinnedRows, trees: Sequence[Tree], learning_rates: Sequence[float] = ()
) -> None:
    """Compute every node's sum of squared deviations (``squares``) in a single scan.

    With ``learning_rates``, the trees are treated as one boosted ensemble, in which each tree was
    fitted to the residuals of the previous ones.
    """
    routes = [tree.route_to(tree.leaves()) for tree in trees]
    means = [tree.leaf_means() for tree in trees]

    def update(block: Block, i: int, squares: np.ndarray) -> None:
        members, node_indices, weights = routes[i].rows(block)
        node_indices = node_indices.astype(np.intp)
        deviations = means[i].take(node_indices, mode="clip")
        deviations -= _take_rows(block.target, members)
        deviations *= deviations
        deviations *= weights
        squares += np.bincount(node_indices, deviations, len(squares))
        if learning_rates:
            block.target = block.target.copy()
            routes[i].subtract(learning_rates[i] * means[i], block, block.target)

    shapes = {i: leaf_means.shape for i, leaf_means in enumerate(means)}
    for i, squares in rows.add_up(
        shapes, float, update, lambda _, total: total.tolist()
    ).items():
        trees[i].set_squares(squares)


def _find_best_splits(
    rows: BinnedRows,
    trees: Sequence[Tree],
    nodes: dict[int, list[int]],
    parent_hists: dict[tuple[int, int], NodeHistogram],
    min_rows_to_cache: float,
    width: int,
    n_bins: int,
) -> dict[int, tuple[np.ndarray, set[int], dict[int, tuple]]]:
    """Return each tree's best splits, nodes to rescan due to rounding, and histograms to cache."""
    scan_nodes = {
        i: [n ^ 1 if (i, n) in parent_hists else n for n in nodes[i]] for i in nodes
    }
    routes = {i: trees[i].route_to(sorted(set(scan_nodes[i]))) for i in nodes}
    min_leaf_rows = {i: max(1, trees[i].min_leaf_rows) for i in nodes}
    bin_maps = [
        list(map(_merged_bins, rows.cuts, fold_cuts)) for fold_cuts in rows.cuts_without
    ]

    def update(block: Block, i: int, hists: np.ndarray) -> None:
        fold = routes[i].left_out
        members, node_indices, weights = routes[i].rows(block)
        # Pack the weighted target (real) and count (imaginary) to accumulate both in one operation.
        stats = np.empty(len(members), complex)
        stats.imag = weights
        np.multiply(stats.imag, _take_rows(block.target, members), out=stats.real)
        n_paired = 0
        if fold is None and len(members) >= hists[0].size * n_bins:
            n_paired = width - width % 2
            _accumulate_feature_pairs(block, members, node_indices, stats, hists)
        offsets = node_indices * np.min_scalar_type(hists[0].size).type(n_bins)
        for feature in range(n_paired, width):
            bins = _take_rows(block.bins[feature], members)
            bins = (
                bins
                if fold is None
                else bin_maps[fold][feature].take(bins, mode="clip")
            )
            np.add.at(
                hists[feature].reshape(-1), (offsets + bins).astype(np.intp), stats
            )

    def finalize(
        i: int, hists: np.ndarray
    ) -> tuple[np.ndarray, set[int], dict[int, tuple]]:
        hists = hists[:, np.unique(scan_nodes[i], return_inverse=True)[1]]
        max_sums = np.abs(hists.real).max(axis=(0, 2))
        for index, node in enumerate(nodes[i]):
            if parent := parent_hists.get((i, node)):
                hists[:, index] = parent.cells - hists[:, index]
                max_sums[index] = max(max_sums[index], parent.largest)
        best = _select_splits(hists, min_leaf_rows[i])
        to_rescan = set()
        to_cache = {}
        for index, node in enumerate(nodes[i]):
            _, _, gain, n_left, _, n_right, _ = best[index]
            is_reliable = (
                np.sqrt(gain) * min(n_left, n_right)
                > _ROUNDING_MARGIN * max_sums[index]
            )
            if (i, node) in parent_hists and not is_reliable:
                to_rescan.add(node)
            elif gain > 0 and n_left + n_right >= min_rows_to_cache:
                to_cache[node] = hists[:, index].copy(), max_sums[index]
        return best, to_rescan, to_cache

    shapes = {i: (width, len(route.nodes), n_bins) for i, route in routes.items()}
    results = rows.add_up(shapes, complex, update, finalize)
    for i, (best, _, _) in results.items():
        if (fold := trees[i].left_out) is not None:
            for index in np.flatnonzero(best[:, 2] > 0):
                feature, cut = best[index, :2].astype(int)
                best[index, 1] = rows.cuts_without[fold][feature][cut]
    return results


def _accumulate_feature_pairs(
    block: Block,
    members: np.ndarray,
    node_indices: np.ndarray,
    stats: np.ndarray,
    hists: np.ndarray,
) -> None:
    """Accumulate two features at a time by building their joint histogram and adding its marginals.

    This is faster when rows outnumber the joint histogram's cells. An unpaired feature is skipped.
    """
    _, n_nodes, n_bins = hists.shape
    joint = np.empty((n_nodes, n_bins, n_bins), complex)
    offsets = node_indices * np.min_scalar_type(joint.size).type(n_bins**2)
    for pair, cells in enumerate(block.in_pairs(n_bins)):
        joint.fill(0)
        np.add.at(
            joint.reshape(-1),
            (offsets + _take_rows(cells, members)).astype(np.intp),
            stats,
        )
        hists[2 * pair] += joint.sum(axis=2)
        hists[2 * pair + 1] += joint.sum(axis=1)


def _take_rows(values: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Return the values at unique, sorted indices. Clipping is faster than bounds checking."""
    return (
        values
        if len(row_indices) == len(values)
        else values.take(row_indices, mode="clip")
    )


def _merged_bins(cuts: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Map each original bin to its merged bin when only the cut indices in ``kept`` are used."""
    return np.searchsorted(kept, np.arange(len(cuts) + 1)).astype(
        np.min_scalar_type(len(kept))
    )


def _select_splits(hists: np.ndarray, min_leaf_rows: float) -> np.ndarray:
    """Return each node's best split, in ``_apply_split`` argument order. Ties go to the first."""
    by_node = hists.transpose(1, 0, 2)
    left = by_node[..., :-1].cumsum(axis=2).reshape(len(by_node), -1)
    right = by_node[..., :0:-1].cumsum(axis=2)[..., ::-1].reshape(len(by_node), -1)
    with np.errstate(all="ignore"):
        left_mean = left.real / left.imag
        right_mean = right.real / right.imag
        mean_diff = np.abs(left_mean - right_mean)
        is_valid = np.minimum(left.imag, right.imag) >= min_leaf_rows
        is_valid &= mean_diff > _TIE_TOLERANCE * np.abs(left_mean)
        score = np.where(is_valid, mean_diff * np.sqrt(left.imag * right.imag), 0)
        best = np.argmax(
            score >= score.max(axis=1, keepdims=True) * (1 - _TIE_TOLERANCE), axis=1
        )
        left, right, score = (
            array[np.arange(len(best)), best] for array in (left, right, score)
        )
        gain = (score / (left.imag + right.imag)) ** 2
    feature, cut = np.divmod(best, hists.shape[2] - 1)
    return np.column_stack(
        [feature, cut, gain, left.imag, left.real, right.imag, right.real]
    )


def _apply_split(
    tree: Tree,
    node_id: int,
    feature: float,
    cut: float,
    gain: float,
    n_left: float,
    left_sum: float,
    n_right: float,
    right_sum: float,
) -> list[int]:
    """Split a node unless a stopping criterion is met, and return the nodes to process next."""
    if node_id == ROOT:
        if not n_left + n_right and tree.seed is not None:
            # A bootstrap sample of very few rows can be empty, so retry without bootstrapping.
            tree.seed = None
            return [ROOT]
        tree.nodes[ROOT] = Node(
            n_left + n_right, (left_sum + right_sum) / (n_left + n_right)
        )
    depth = node_id.bit_length() - 1
    if depth >= tree.max_depth or gain <= 0 or gain < tree.min_gain:
        return []
    tree.nodes[node_id].split = Split(int(feature), int(cut), gain)
    tree.nodes[2 * node_id] = Node(n_left, left_sum / n_left)
    tree.nodes[2 * node_id + 1] = Node(n_right, right_sum / n_right)
    children = (2 * node_id, 2 * node_id + 1) if depth + 1 < tree.max_depth else ()
    return [
        n for n in children if tree.nodes[n].count >= 2 * max(1, tree.min_leaf_rows)
    ]


def _with_ancestors(nodes: Sequence[int]) -> set[int]:
    visited = set()
    for node in nodes:
        while node and node not in visited:
            visited.add(node)
            node //= 2
    return visited
