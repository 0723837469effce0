"""Gradient-boosted trees for many models at once: folds, training sizes and candidates of one table.

Boosting is a long row of small steps, so fitting fifty models one by one costs fifty times as many jobs
as fitting one.  Here all models grow their next tree together, and each tree level costs one job of a single stage:
every task adds its rows' residuals up by (model, node, feature, bin), and the best split of each node is chosen from
the tasks' sums, whose size does not depend on the number of rows.

The trees follow MLlib's boosted classifier with log loss: labels -1 and 1, a first tree with weight 1, variance as
impurity, and leaves that hold mean residuals.  Features are cut into at most 32 bins, if not told otherwise.

Rows are counted by cells that combine the bins of several features, and the cells' sums are added up by feature at the
end of a task: a handful of counts per row instead of one for every feature.
"""

from __future__ import annotations

import pickle
import sys
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain
from math import ceil, prod

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import RDD, Broadcast, SparkContext, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit import schema as S
from churnkit.session import checkpoint_root, materialize

# Ship this module's code with the task functions, so that executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
# Bin numbers are bytes.
MOST_BINS = 256
# Features share a cell as long as there are at most so many cells.
CELLS = 1024
# Rows times models of one block, and its rows at most; Spark copies a block several times when it keeps it.
BLOCK_CELLS = 1_000_000
BLOCK_ROWS = 20_000
# The models' margins are kept with the rows in memory; after so many trees they are saved, which cuts their lineage.
SAVED_EVERY = 25
# Rows of one partition at most, where there are more partitions than cores.
PARTITION_ROWS = 1_000_000
# The sums of more tasks than this are added up in two steps.
TASKS_AT_ONCE = 64
BLOCK = {"row_keys": np.uint64, "bins": np.uint8, "cells": np.uint16, "labels": np.int8, "orders": np.int64}


@dataclass(frozen=True)
class TreeParams:
    n_estimators: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    subsample: float = 1.0
    min_samples_leaf: int = 1


@dataclass(frozen=True)
class Fit:
    """One model: trained on the first ``size`` rows of fold ``fold``'s training part (all if None), in their order."""

    fold: int
    size: int | None
    params: TreeParams


@dataclass
class Trees:
    """The next tree of every model.  Node i has the children 2i + 1 and 2i + 2; a node without a feature is a leaf."""

    feature: np.ndarray
    split: np.ndarray
    value: np.ndarray
    count: np.ndarray
    gain: np.ndarray

    @classmethod
    def empty(cls, models: int, depth: int) -> Trees:
        shape = models, 2**(depth + 1) - 1
        return cls(np.full(shape, -1), np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape, np.int64), np.zeros(shape))

    def nodes(self, model: int, bins: np.ndarray, rows: np.ndarray, levels: int) -> np.ndarray:
        """The node that a model's tree sends each of ``rows`` to, after at most ``levels`` splits; ``bins`` are by feature."""
        at, flat = np.zeros(len(rows), np.int64), bins.ravel()
        starts, splits = np.maximum(self.feature[model], 0) * bins.shape[1], self.split[model]
        # A leaf keeps its rows.
        left = np.where(self.feature[model] >= 0, 2 * np.arange(len(starts)) + 1, np.arange(len(starts)))
        splits = np.where(self.feature[model] >= 0, splits, MOST_BINS)
        for _ in range(levels):
            at = left.take(at) + (flat.take(starts.take(at) + rows) > splits.take(at))
        return at


@dataclass
class Cells:
    """Groups of features whose bins together make one cell number, at most ``CELLS`` in a group if it has several."""

    groups: list[list[int]]
    sizes: list[int]

    @classmethod
    def of(cls, sizes: list[int]) -> Cells:
        """Features with so many bins each, put into the first group with room, those with most bins first."""
        groups: list[list[int]] = []
        for feature in sorted(range(len(sizes)), key=lambda f: -sizes[f]):
            room = (g for g in groups if prod(sizes[f] for f in g) * sizes[feature] <= CELLS)
            group = next(room, None)
            if group is None:
                groups.append([feature])
            else:
                group.append(feature)
        return cls(groups, sizes)

    def shape(self, group: int) -> list[int]:
        return [self.sizes[f] for f in self.groups[group]]

    def numbers(self, bins: np.ndarray) -> np.ndarray:
        return np.stack([np.ravel_multi_index([bins[f] for f in group], self.shape(g)) for g, group in enumerate(self.groups)])

    def by_feature(self, sums: list[np.ndarray]) -> np.ndarray:
        """Sums by (node, feature, bin) from each group's sums by (node, cell)."""
        found = np.zeros((len(sums[0]), len(self.sizes), max(self.sizes)))
        for g, group in enumerate(self.groups):
            cube = sums[g].reshape(-1, *self.shape(g))
            for axis, f in enumerate(group, 1):
                found[:, f, :self.sizes[f]] = cube.sum(tuple(a for a in range(1, cube.ndim) if a != axis))
        return found


class Block:
    """Rows of one table as arrays, with the margins of all models."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.row_keys, self.labels = arrays["row_keys"], arrays["labels"]
        self.bins, self.cells = arrays["bins"], arrays["cells"]
        self.orders, self.margins = arrays["orders"], arrays["margins"]

    def trains(self, fit: Fit) -> np.ndarray:
        order = self.orders[fit.fold]
        return order >= 0 if fit.size is None else (order >= 0) & (order < fit.size)

    def chances(self, tree: int, seed: int) -> np.ndarray:
        """A hash of row, tree and seed from 0 to 1; a model's tree is grown on the rows below its subsample."""
        x = self.row_keys ^ np.uint64((tree * 0x9E3779B97F4A7C15 + seed) % (1 << 64))
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        return (x >> np.uint64(11)) / 2.0**53


def _batches_of(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.Table]:
    """Batches joined until they hold ``least`` rows."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= least:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _arrays(models: int):
    """A packed block's arrays, with margins of 0 for so many models."""
    def read(row) -> dict[str, np.ndarray]:
        flat = {name: np.frombuffer(row[name], kind) for name, kind in BLOCK.items()}
        rows = len(flat["row_keys"])
        tables = {name: flat[name].reshape(-1, rows) for name in ("bins", "cells", "orders")}
        return {**flat, **tables, "margins": np.zeros((models, rows))}
    return read


def quantile_edges(rows: DataFrame, features: list[str], bins: int = BINS) -> list[np.ndarray]:
    """The greatest value of each of a feature's bins but the last; bins hold about equally many rows."""
    quantiles = [i / bins for i in range(1, bins)]
    bounds = rows.agg(*[F.percentile_approx(F.col(f).cast("double"), quantiles, 10_000).alias(f) for f in features]).first()
    return [np.unique(bounds[f] or []) for f in features]


def value_edges(rows: DataFrame, features: list[str], bins: int = BINS) -> list[np.ndarray]:
    """As :func:`quantile_edges`, but a feature with at most ``bins`` values has a bin for each, however rare it is."""
    def some_values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = dict.fromkeys(features, np.empty(0))
        for batch in batches:
            for f in features:
                if len(found[f]) <= bins:
                    found[f] = np.union1d(found[f], batch.column(f).to_numpy())
        values = pa.array([v[:bins + 1].tolist() for v in found.values()], pa.list_(pa.float64()))
        yield pa.record_batch([pa.array(features), values], names=["feature", "some"])

    some = rows.select(*[F.col(f).cast("double").alias(f) for f in features]).mapInArrow(some_values, "feature string, some array<double>")
    values = some.select("feature", F.explode("some").alias("value")).groupBy("feature").agg(F.collect_set("value").alias("all"))
    few = {r["feature"]: np.unique(r["all"])[:-1] for r in values.where(F.size("all") <= bins).collect()}
    many = [f for f in features if f not in few]
    edges = few | (dict(zip(many, quantile_edges(rows, many, bins))) if many else {})
    return [edges[f] for f in features]


def pack_blocks(rows: DataFrame, features: list[str], label: str, folds: int, block_rows: int,
                edges: list[np.ndarray], drawn_by: list[str]) -> tuple[DataFrame, Cells]:
    """Rows with ``orders`` (a row's place in each fold's training part, -1 if the fold holds it out) as binned blocks.

    Subsamples are drawn by a hash of ``drawn_by`` and ``orders``.
    """
    cells = Cells.of([len(e) + 1 for e in edges])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _batches_of(batches, block_rows):
            for start in range(0, table.num_rows, block_rows):
                part = table.slice(start, block_rows)
                # A value equal to a bound falls in the bin below it, so a split sends it left.
                bins = np.stack([np.searchsorted(e, part.column(f).to_numpy()) for f, e in zip(features, edges)])
                orders = pa.compute.list_flatten(part.column("orders")).to_numpy().astype(np.int64).reshape(-1, folds).T
                yield pa.record_batch([pa.array([value.tobytes()], pa.binary()) for value in (
                    part.column("row_key").to_numpy().astype(np.int64), bins.astype(np.uint8), cells.numbers(bins).astype(np.uint16),
                    part.column("label").to_numpy().astype(np.int8), orders)], names=list(BLOCK))

    wanted = [*[F.col(f).cast("double").alias(f) for f in features], (2 * F.col(label) - 1).cast("long").alias("label"), "orders",
              F.xxhash64(*drawn_by, "orders").alias("row_key")]
    count, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    parts = max(1, min(cores, ceil(count / block_rows)), ceil(count / PARTITION_ROWS))
    packed = rows.select(*wanted).repartition(parts).mapInArrow(pack, ", ".join(f"{name} binary" for name in BLOCK))
    return materialize(packed), cells


def _residual_sums(fits: list[Fit], trees: Trees, cells: Cells, level: int, tree: int, seed: int):
    """Counts and residual sums by (node, kind, feature, bin) for each model that still grows, over a task's rows.

    Below the root only left children are counted: what their parent has besides them is in the right ones.
    """
    nodes = max(2**level // 2, 1)
    shapes = [nodes * prod(cells.shape(g)) for g in range(len(cells.groups))]

    def add_up(blocks: Iterable[dict]) -> Iterator[dict[int, np.ndarray]]:
        sums = {m: [np.zeros((2, size)) for size in shapes] for m, fit in enumerate(fits) if level < fit.params.max_depth}
        for block in map(Block, blocks):
            chances = block.chances(tree, seed)
            for model, found in sums.items():
                rows = np.flatnonzero(block.trains(fits[model]) & (chances < fits[model].params.subsample))
                at = trees.nodes(model, block.bins, rows, level)
                if level:
                    left = np.flatnonzero((at >= 2**level - 1) & (at & 1 == 1))
                    rows, at = rows.take(left), (at.take(left) - (2**level - 1)) >> 1
                residuals = block.labels.take(rows).astype(float)
                if tree:
                    residuals = 4 * residuals / (1 + np.exp(2 * residuals * block.margins[model].take(rows)))
                # Multiples of 2**-20 add up exactly, so that the sums do not depend on the order or the partitions of rows.
                residuals = np.rint(residuals * 2.0**20) / 2.0**20
                for g, size in enumerate(shapes):
                    cell = at * (size // nodes) + block.cells[g].take(rows)
                    found[g][0] += np.bincount(cell, minlength=size)
                    found[g][1] += np.bincount(cell, residuals, minlength=size)
        yield {model: np.stack([cells.by_feature([s[kind].reshape(nodes, -1) for s in found]) for kind in (0, 1)], 1)
               for model, found in sums.items()}
    return add_up


def _add(one: dict[int, np.ndarray], other: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    return {model: sums + other[model] for model, sums in one.items()}


def _with_right_children(left: np.ndarray, parents: np.ndarray, split_up: np.ndarray) -> np.ndarray:
    """The sums of all nodes of a level from those of its left children and of the level above."""
    right = np.where(split_up[:, None, None, None], parents - left, 0.0)
    return np.stack([left, right], 1).reshape(-1, *left.shape[1:])


def _choose_splits(trees: Trees, model: int, sums: np.ndarray, level: int, least: int) -> None:
    """Enter the best split of each node of a level, and the values of its children, into a model's tree."""
    nodes = 2**level
    count, total = sums.transpose(1, 0, 2, 3)
    left_n, left = np.cumsum(count, 2), np.cumsum(total, 2)
    all_n, whole = left_n[:, :, -1:], left[:, :, -1:]
    right_n, right = all_n - left_n, whole - left
    mean_square = lambda s, n: s * s / np.maximum(n, 1)
    gain = mean_square(left, left_n) + mean_square(right, right_n) - mean_square(whole, all_n)
    gain = np.where((left_n >= max(least, 1)) & (right_n >= max(least, 1)), gain, -1.0)
    feature, split = np.divmod(gain.reshape(nodes, -1).argmax(1), gain.shape[2])
    i = np.flatnonzero(gain[np.arange(nodes), feature, split] > 1e-12)
    node, at = i + nodes - 1, (i, feature[i], split[i])
    trees.feature[model, node], trees.split[model, node], trees.gain[model, node] = feature[i], split[i], gain[at]
    trees.count[model, 2 * node + 1], trees.count[model, 2 * node + 2] = left_n[at], right_n[at]
    trees.value[model, 2 * node + 1] = left[at] / np.maximum(left_n[at], 1)
    trees.value[model, 2 * node + 2] = right[at] / np.maximum(right_n[at], 1)
    if not level:
        trees.value[model, 0], trees.count[model, 0] = whole[0, 0, 0] / max(all_n[0, 0, 0], 1), all_n[0, 0, 0]


def _confusion(fits: list[Fit]):
    def count(blocks: Iterable[dict]) -> Iterator[np.ndarray]:
        cells = np.zeros((6, len(fits)), np.int64)
        for block in map(Block, blocks):
            churns, predicted = block.labels > 0, block.margins > 0
            held = block.orders[[f.fold for f in fits]] < 0
            cells += [(part & rows).sum(1) for rows in (np.stack([block.trains(f) for f in fits]), held)
                      for part in (predicted & churns, predicted & ~churns, ~predicted & churns)]
        yield cells
    return count


def fit_together(rows: DataFrame, fits: list[Fit], folds: int, tree_counts: list[int], seed: int = 42,
                 features: list[str] = S.TABLE_FEATURES, label: str = S.LABEL, lanes: int = 4) -> list[dict]:
    """F1 on the training rows and on the held-out fold, and the seconds taken, for each fit and number of trees.

    ``rows`` holds ``orders``, as :func:`pack_blocks` reads it.  The fits' own numbers of trees are not used.  Fits of
    about equal depth grow together, in up to ``lanes`` groups at a time; results do not depend on the grouping.  Each
    fit has an equal share of its group's time.
    """
    block_rows = min(max(BLOCK_CELLS // len(fits), 1), BLOCK_ROWS)
    blocks, cells = pack_blocks(rows, features, label, folds, block_rows, quantile_edges(rows, features), features)
    checkpoint_root(rows.sparkSession)
    ordered = sorted(fits, key=lambda f: -f.params.max_depth)
    size = ceil(len(fits) / lanes)
    groups = [ordered[i: i + size] for i in range(0, len(fits), size)]
    with ThreadPoolExecutor(max_workers=lanes) as pool:
        return list(chain(*pool.map(lambda group: _grow(blocks.rdd, cells, group, tree_counts, seed), groups)))


def fit_whole(rows: DataFrame, params: TreeParams, seed: int, features: list[str], label: str, drawn_by: list[str],
              bins: int = BINS, saved_every: int | None = None) -> tuple[list[Trees], list[np.ndarray]]:
    """The trees of one model trained on all of ``rows``, and the greatest value of each bin of each feature.

    Subsamples are drawn by a hash of ``drawn_by`` and, if there is one, the row's ``position``.
    """
    place = F.col("position") if "position" in rows.columns else F.lit(0)
    edges = value_edges(rows, features, bins)
    placed = rows.withColumn("orders", F.array(place.cast("long")))
    blocks, cells = pack_blocks(placed, features, label, 1, BLOCK_ROWS, edges, drawn_by)
    checkpoint_root(rows.sparkSession)
    grown: list[Trees] = []
    _grow(blocks.rdd, cells, [Fit(0, None, params)], [params.n_estimators], seed, grown, saved_every)
    return grown, edges


def _shipped(context: SparkContext, steps: dict[str, Callable]) -> tuple[Broadcast, Callable]:
    """A function by which tasks call ``steps``: worker processes unpack their code once, not with every task.

    Growing runs thousands of short jobs, which would otherwise spend most of their time on sending code."""
    sent = context.broadcast({"packed": cloudpickle.dumps(steps)})

    def call(step: str, *arguments):
        held = sent.value
        if "steps" not in held:
            held["steps"] = pickle.loads(held["packed"])
        return held["steps"][step](*arguments)
    return sent, call


def _steps(fits: list[Fit], cells: Cells, seed: int) -> dict[str, Callable]:
    """What the tasks of a growth do; trees come as plain arrays, which carry no code."""
    return {"sums": lambda blocks, trees, level, tree: _residual_sums(fits, Trees(**trees), cells, level, tree, seed)(blocks),
            "margins": lambda arrays, trees, weights: _with_margins(fits, Trees(**trees), weights)(arrays)}


def _grow(blocks: RDD, cells: Cells, fits: list[Fit], tree_counts: list[int], seed: int, grown: list[Trees] | None = None,
          saved_every: int | None = None) -> list[dict]:
    """The scores of models with each number of trees; the trees themselves are added to ``grown``."""
    start = time.perf_counter()
    state, older = blocks.map(_arrays(len(fits))).persist(StorageLevel.MEMORY_AND_DISK_DESER), None
    depth, models, steps = max(f.params.max_depth for f in fits), len(fits), 1 if blocks.getNumPartitions() <= TASKS_AT_ONCE else 2
    weights = np.array([f.params.learning_rate for f in fits])
    results, saved, saved_every = [], None, saved_every or SAVED_EVERY
    sent, call = _shipped(blocks.context, _steps(fits, cells, seed))

    def sums_of(trees: dict, level: int, tree: int) -> Callable:
        return lambda blocks: call("sums", blocks, trees, level, tree)

    def margins_of(trees: dict, weights: np.ndarray) -> Callable:
        return lambda arrays: call("margins", arrays, trees, weights)

    for tree in range(max(tree_counts)):
        trees = Trees.empty(models, depth)
        above: dict[int, np.ndarray] = {}
        for level in range(depth):
            sums = state.mapPartitions(sums_of(vars(trees), level, tree)).treeReduce(_add, steps)
            if level:
                split_up = trees.feature[:, 2**(level - 1) - 1: 2**level - 1] >= 0
                sums = {m: _with_right_children(left, above[m], split_up[m]) for m, left in sums.items()}
            for model, found in sums.items():
                _choose_splits(trees, model, found, level, fits[model].params.min_samples_leaf)
            above = sums
        if grown is not None:
            grown.append(trees)
        if older:
            older.unpersist()
        older, state = state, state.map(margins_of(vars(trees), weights if tree else np.ones(models)))
        state.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if saved_every > 0 and (tree + 1) % saved_every == 0:
            state.checkpoint()
            state.count()
            _drop_checkpoint(saved)
            saved = state
        if tree + 1 in tree_counts:
            f1 = lambda tp, fp, fn: 2.0 * float(tp) / float(2 * tp + fp + fn) if tp else 0.0
            counts = state.mapPartitions(_confusion(fits)).treeReduce(np.add, steps)
            seconds = (time.perf_counter() - start) / models
            results += [{"fit": fit, "n_estimators": tree + 1, "train_f1": f1(*found[:3]), "val_f1": f1(*found[3:]),
                         "seconds": seconds} for fit, found in zip(fits, counts.T)]
    older.unpersist()
    state.unpersist()
    sent.destroy()
    _drop_checkpoint(saved)
    return results


def _drop_checkpoint(saved: RDD | None) -> None:
    """Delete the files that an earlier state of this growth was saved to."""
    if saved:
        path = saved.context._jvm.org.apache.hadoop.fs.Path(saved.getCheckpointFile())
        path.getFileSystem(saved.context._jsc.hadoopConfiguration()).delete(path, True)


def _with_margins(fits: list[Fit], trees: Trees, weights: np.ndarray):
    def update(arrays: dict) -> dict:
        block = Block(arrays)
        margins, rows = np.empty(block.margins.shape), np.arange(len(block.row_keys))
        for model, fit in enumerate(fits):
            steps = trees.value[model].take(trees.nodes(model, block.bins, rows, fit.params.max_depth))
            margins[model] = block.margins[model] + weights[model] * steps
        return {**arrays, "margins": margins}
    return update
