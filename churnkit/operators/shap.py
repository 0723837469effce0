"""Exact path-dependent TreeSHAP for MLlib boosted-tree models, over a whole table.

Trees are read from the saved model's node data (split feature, threshold,
children, leaf value and the training row count of every node), which is a
few kilobytes per tree and is shipped to every task with the function.  Rows
are processed in Arrow batches by Algorithm 2 of Lundberg, Erion and Lee,
"Consistent Individualized Feature Attribution for Tree Ensembles" (2018).
A row's values on a tree depend only on which way it goes at each split, so a
task works a small tree out once for every combination of its decisions and
looks its rows up.  MLlib's class-1 log-odds are 2 * sum(weight * tree value),
so values are scaled by 2 * weight.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Ship this module's code with the task function, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Trees with more splits have too many combinations of decisions for a table.
TABLE_SPLITS = 10


@dataclass
class Tree:
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    weight: float

    def expected_value(self) -> float:
        leaves = self.left < 0
        return float(np.sum(self.value[leaves] * self.cover[leaves]) / np.sum(self.cover[leaves]))

    @cached_property
    def splits(self) -> list[int]:
        return np.flatnonzero(self.left >= 0).tolist()

    @cached_property
    def by_decisions(self) -> dict[int, np.ndarray]:
        """Each used feature's SHAP value for every combination of decisions; bit i tells whether split i sends left."""
        numbers = np.arange(1 << len(self.splits))
        return tree_shap({j: (numbers >> i & 1).astype(bool) for i, j in enumerate(self.splits)}, self, len(numbers))


def trees_from_saved_model(spark: SparkSession, gbt_path: str, tree_weights: list[float]) -> list[Tree]:
    """Read the node table of a saved GBT model into arrays indexed by node id."""
    data = spark.read.parquet(f"{gbt_path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.rawCount", "nodeData.leftChild",
        "nodeData.rightChild", "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold").collect()
    by_tree: dict[int, list] = {}
    for r in data:
        by_tree.setdefault(r["treeID"], []).append(r)
    trees = []
    for tid in sorted(by_tree):
        nodes = by_tree[tid]
        n = max(r["id"] for r in nodes) + 1
        left, right = np.full(n, -1), np.full(n, -1)
        feature, threshold = np.full(n, -1), np.zeros(n)
        value, cover = np.zeros(n), np.zeros(n)
        for r in nodes:
            i = r["id"]
            value[i], cover[i] = r["prediction"], float(r["rawCount"])
            if r["leftChild"] >= 0:
                left[i], right[i], feature[i] = r["leftChild"], r["rightChild"], r["featureIndex"]
                threshold[i] = float(r["leftCategoriesOrThreshold"][0])
        trees.append(Tree(left, right, feature, threshold, value, cover, float(tree_weights[tid])))
    return trees


def _extend(d, z, o, w, pz, po, pi):
    """Grow the path by one feature; z, o, w hold one array (over rows) per path element."""
    n = len(d)
    d, z, o = d + [pi], z + [pz], o + [po]
    w = list(w) + [np.ones_like(pz) if n == 0 else np.zeros_like(pz)]
    for i in range(n - 1, -1, -1):
        w[i + 1] = w[i + 1] + po * w[i] * ((i + 1) / (n + 1))
        w[i] = pz * w[i] * ((n - i) / (n + 1))
    return d, z, o, w


def _safe(x):
    return np.where(x == 0, 1.0, x)


def _unwind(d, z, o, w, i):
    """Remove path element ``i``, undoing its extension, for all rows at once."""
    n = len(d) - 1
    w = list(w)
    carry = w[n]
    oi, zi = o[i], z[i]
    hot = oi != 0
    for j in range(n - 1, -1, -1):
        tmp = w[j]
        w_hot = carry * (n + 1) / ((j + 1) * _safe(oi))
        carry = np.where(hot, tmp - w_hot * zi * ((n - j) / (n + 1)), carry)
        w[j] = np.where(hot, w_hot, tmp * (n + 1) / (_safe(zi) * (n - j)))
    d, z, o = list(d), list(z), list(o)
    for j in range(i, n):
        d[j], z[j], o[j] = d[j + 1], z[j + 1], o[j + 1]
    return d[:n], z[:n], o[:n], w[:n]


def _unwound_sum(d, z, o, w, i):
    return sum(_unwind(d, z, o, w, i)[3])


def tree_shap(goes_left: dict[int, np.ndarray], tree: Tree, rows: int) -> dict[int, np.ndarray]:
    """Path-dependent SHAP values of every row on one tree, by used feature, given which rows each split sends left.

    The recursion visits each node once for all rows: the features along a
    path are the same for every row, only the path weights differ, and those
    are arrays over the rows.
    """
    phi = {int(tree.feature[j]): np.zeros(rows) for j in tree.splits}

    def recurse(j, d, z, o, w, pz, po, pi):
        d, z, o, w = _extend(d, z, o, w, pz, po, pi)
        if tree.left[j] < 0:
            for i in range(1, len(d)):
                phi[d[i]] += _unwound_sum(d, z, o, w, i) * (o[i] - z[i]) * tree.value[j]
            return
        f = int(tree.feature[j])
        left_share = goes_left[j].astype(float)
        iz, io = np.ones(rows), np.ones(rows)
        k = next((i for i in range(1, len(d)) if d[i] == f), None)
        if k is not None:
            iz, io = z[k], o[k]
            d, z, o, w = _unwind(d, z, o, w, k)
        left, right, rj = tree.left[j], tree.right[j], tree.cover[j]
        recurse(left, d, z, o, w, iz * (tree.cover[left] / rj), io * left_share, f)
        recurse(right, d, z, o, w, iz * (tree.cover[right] / rj), io * (1.0 - left_share), f)

    recurse(0, [], [], [], [], np.ones(rows), np.ones(rows), -1)
    return phi


def base_value(trees: list[Tree], margin_scale: float = 2.0) -> float:
    """The expected log-odds."""
    return margin_scale * sum(t.weight * t.expected_value() for t in trees)


def shap_matrix(X: np.ndarray, trees: list[Tree], margin_scale: float = 2.0) -> tuple[np.ndarray, float]:
    """SHAP values (rows x features) and the base value, in log-odds."""
    columns = np.ascontiguousarray(X.T)
    phi = np.zeros(columns.shape)
    for t in trees:
        goes_left = {j: columns[t.feature[j]] <= t.threshold[j] for j in t.splits}
        if len(t.splits) <= TABLE_SPLITS:
            number = np.zeros(len(X), np.int64)
            for i, j in enumerate(t.splits):
                number += goes_left[j].astype(np.int64) << i
            found = {f: values.take(number) for f, values in t.by_decisions.items()}
        else:
            found = tree_shap(goes_left, t, len(X))
        for f, values in found.items():
            phi[f] += margin_scale * t.weight * values
    return phi.T, base_value(trees, margin_scale)


def shap_values(df: DataFrame, keys: list[str], features_col: str, feature_names: list[str],
                trees: list[Tree], margin_scale: float = 2.0) -> DataFrame:
    """One row per (input row, feature): shap_value and base_value, from ``features_col`` (array<double>)."""
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keys).schema.fields)
    width = len(feature_names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            X = pa.compute.list_flatten(batch.column(len(keys))).to_numpy(zero_copy_only=False).reshape(-1, width)
            phi, _ = shap_matrix(X, trees, margin_scale)
            starts = pa.array(np.arange(0, phi.size + 1, width, dtype=np.int32))
            values = pa.ListArray.from_arrays(starts, pa.array(np.ascontiguousarray(phi).reshape(-1)))
            yield pa.record_batch([*batch.columns[:len(keys)], values], names=[*keys, "shap_values"])

    found = df.select(*keys, features_col).mapInArrow(run, f"{key_schema}, shap_values array<double>")
    names = F.array(*[F.lit(n) for n in feature_names])
    return found.select(*keys, F.posexplode("shap_values").alias("__at", "shap_value")).select(
        *keys, F.get(names, F.col("__at")).alias("feature"), "shap_value", F.lit(base_value(trees, margin_scale)).alias("base_value"))


def shap_importance(values: DataFrame, feature_order: list[str], digits: int = 6) -> DataFrame:
    """Mean absolute SHAP value per feature, rounded half-to-even; rank 1 for the largest, ties in model order."""
    order = F.create_map(*[x for i, f in enumerate(feature_order) for x in (F.lit(f), F.lit(i))])
    agg = values.groupBy("feature").agg(F.avg(F.abs("shap_value")).alias("m"))
    rounded = F.rint(F.col("m") * 10 ** digits) / 10 ** digits
    # One row per feature: a bounded table, ranked in a single window.
    w = Window.orderBy(F.col("mean_abs_shap").desc(), F.col("__o"))
    return agg.select("feature", rounded.alias("mean_abs_shap"), order[F.col("feature")].alias("__o")) \
        .withColumn("rank", F.row_number().over(w).cast("long")).drop("__o")
