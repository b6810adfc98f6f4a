"""A regression forest whose trees are grown side by side, each from its own bootstrap sample, and kept as a table.

Rows are dealt to the trees in packed batches, so a task only ever holds one
tree and that tree's rows. Neither fitting nor scoring brings a tree to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import SparkContext
from pyspark.ml import Estimator, Model
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.session import settle

#: Numbers are compared at up to this many of their quantiles; with fewer different values, at each of them.
MOST_CUTS = 1023
#: Leaf values are multiples of this, so that their sum over the trees does not depend on its order.
GRAIN = 2.0**-16
#: Chances of being drawn at most 0, 1, 2, ... times into a sample as large as its source.
DRAWN = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 16)]))
TREE_SCHEMA = "tree int, input array<int>, cut array<int>, left array<int>, value array<double>"


def draws(keys: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often each row is in a tree's sample. It follows from the row's hash, not from where the row is stored."""
    z = keys.astype(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (tree + 1) + 0xD1B54A32D192ED03 * seed) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        z = (z ^ (z >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(DRAWN, ((z ^ (z >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53, side="right")


def grow(codes: np.ndarray, y: np.ndarray, times: np.ndarray, n_numbers: int, max_depth: int) -> tuple[np.ndarray, ...]:
    """The input, cut, left child and value of every node of one tree; the right child follows the left one.

    The first ``n_numbers`` inputs are split into codes up to a cut and those above
    it, the others into one category and all others. Every split takes the most
    squared error away. Leaves (input -1) have one value or one row, or lie at
    ``max_depth``. ``codes`` has a row for each input.
    """
    middle = np.round(np.average(y, weights=times))
    total = times * (y - middle)
    n_codes = codes.max(axis=1).astype(np.int64) + 1
    node, count, levels, n_nodes = np.zeros(len(y), np.int64), 1, [], 1
    for depth in range(max_depth + 1):
        weight, sums = (np.bincount(node, x, count) for x in (times, total))
        one = np.empty(count)
        one[node] = y
        mixed = np.bincount(node, y != one[node], count) > 0
        chosen, cut = np.full(count, -1), np.zeros(count, int)
        if depth < max_depth and mixed.any():
            # Only nodes with different values go on, and only their rows.
            rows = np.flatnonzero(mixed[node])
            node, codes, y, times, total = (np.cumsum(mixed) - 1)[node[rows]], codes[:, rows], y[rows], times[rows], total[rows]
            chosen[mixed], cut[mixed] = _best_splits(node, codes, n_codes, times, total, weight[mixed], sums[mixed], n_numbers)
        split = chosen >= 0
        left = np.where(split, n_nodes + 2 * (np.cumsum(split) - 1), -1)
        levels.append((chosen, cut, left, np.round((sums / weight + middle) / GRAIN) * GRAIN))
        if not split.any():
            break
        n_nodes, count = n_nodes + 2 * int(split.sum()), 2 * int(split.sum())
        chosen, cut, split = chosen[mixed], cut[mixed], split[mixed]
        if not split.all():
            rows = np.flatnonzero(split[node])
            node, codes, y, times, total = node[rows], codes[:, rows], y[rows], times[rows], total[rows]
        by = chosen[node]
        node = 2 * (np.cumsum(split) - 1)[node] + _right(codes[by, np.arange(len(node))], cut[node], by < n_numbers)
    return tuple(np.concatenate(x) for x in zip(*levels))


def _best_splits(
    node: np.ndarray, codes: np.ndarray, n_codes: np.ndarray, times: np.ndarray, total: np.ndarray,
    weight: np.ndarray, sums: np.ndarray, n_numbers: int,
) -> tuple[np.ndarray, np.ndarray]:
    """The input (-1 for none) and the cut that take the most squared error away from each node."""
    count = len(weight)
    best, chosen, cut = sums**2 / weight * (1 + 1e-12) + 1e-9, np.full(count, -1), np.zeros(count, int)
    for k, n in enumerate(n_codes):
        found, w, s = _tally(node * n + codes[k], count * n, times, total)
        owner = found // n
        begin = _starts(owner)
        if k < n_numbers:
            w, s = np.cumsum(w), np.cumsum(s)
            w, s = (x - np.append(0, x)[begin][owner] for x in (w, s))
        rest = weight[owner] - w
        kept = np.where(rest > 0, s**2 / w + (sums[owner] - s) ** 2 / np.maximum(rest, 1), -1.0)
        most = np.maximum.reduceat(kept, begin)
        hits = np.flatnonzero(kept == most[owner])
        at = hits[_starts(owner[hits])]
        better = most > best
        best, chosen, cut = np.where(better, most, best), np.where(better, k, chosen), np.where(better, found[at] % n, cut)
    return chosen, cut


def _tally(key: np.ndarray, n_keys: int, times: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, ...]:
    """The keys that occur, in order, with the sums of their ``times`` and ``total``."""
    if n_keys <= 8 * len(key):
        w = np.bincount(key, times, n_keys)
        found = np.flatnonzero(w)
        return found, w[found], np.bincount(key, total, n_keys)[found]
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = _starts(key)
    return key[first], np.add.reduceat(times[order], first), np.add.reduceat(total[order], first)


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))


def _right(code: np.ndarray, cut: np.ndarray, number: np.ndarray) -> np.ndarray:
    return np.where(number, code > cut, code != cut)


def leaf_values(tree: tuple[np.ndarray, ...], codes: np.ndarray, n_numbers: int) -> np.ndarray:
    """The value of the leaf that each row reaches."""
    split_by, cut, left, value = tree
    at = np.zeros(codes.shape[1], int)
    on = np.flatnonzero(split_by[at] >= 0)
    while len(on):
        here = at[on]
        k = split_by[here]
        at[on] = here = left[here] + _right(codes[k, on], cut[here], k < n_numbers)
        on = on[split_by[here] >= 0]
    return value[at]


class Forest(Estimator):
    """Fits ``n_trees`` trees to ``label`` on number columns and on columns of category indices (0, 1, ...)."""

    def __init__(self, numbers: list[str], categories: list[str], label: str, output: str, n_trees: int, max_depth: int, seed: int):
        super().__init__()
        self.numbers, self.categories, self.label, self.output = numbers, categories, label, output
        self.n_trees, self.max_depth, self.seed = n_trees, max_depth, seed

    def _fit(self, train: DataFrame) -> ForestModel:
        label, n_trees, max_depth, seed, n_numbers = self.label, self.n_trees, self.max_depth, self.seed, len(self.numbers)
        shares = [k / (MOST_CUTS + 1) for k in range(1, MOST_CUTS + 1)]
        found = train.agg(*[F.percentile(c, F.lit(shares)).alias(c) for c in self.numbers]).first() if self.numbers else []
        spec = {"numbers": self.numbers, "categories": self.categories, "output": self.output, "cuts": [sorted(set(x)) for x in found]}
        inputs, cuts = [*self.numbers, *self.categories], spec["cuts"]

        def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                codes, y, keys = encode(b[inputs], cuts), b[label].to_numpy(float), b["_key"].to_numpy()
                dealt = []
                for tree in range(n_trees):
                    times = draws(keys, tree, seed)
                    i = np.flatnonzero(times)
                    dealt.append((tree, codes[:, i].tobytes(), y[i].tobytes(), times[i].tobytes()))
                yield pd.DataFrame(dealt, columns=["tree", "codes", "y", "times"])

        def fit_tree(key: tuple, b: pd.DataFrame) -> pd.DataFrame:
            codes = np.concatenate([np.frombuffer(x, np.int32).reshape(len(inputs), -1) for x in b["codes"]], axis=1)
            y, times = np.frombuffer(b"".join(b["y"])), np.frombuffer(b"".join(b["times"]), np.int64)
            order = np.lexsort((times, y, *codes))  # the order of arrival must not decide between equal splits
            nodes = grow(codes[:, order], y[order], times[order], n_numbers, max_depth)
            return pd.DataFrame({"tree": [key[0]]} | {name: [x] for name, x in zip(("input", "cut", "left", "value"), nodes)})

        rows = train.select(*inputs, label, F.xxhash64(*train.columns).alias("_key"))
        dealt = rows.mapInPandas(deal, "tree int, codes binary, y binary, times binary")
        trees = dealt.repartition(n_trees, "tree").groupBy("tree").applyInPandas(fit_tree, TREE_SCHEMA)
        return ForestModel(spec, settle(trees, "forest"))


def encode(inputs: pd.DataFrame, cuts: list[list[float]]) -> np.ndarray:
    """A row of whole numbers for each input: how many cuts lie below a number, or a category's index."""
    columns = [inputs.iloc[:, k].to_numpy(float) for k in range(inputs.shape[1])]
    return np.array([np.searchsorted(cuts[k], x) if k < len(cuts) else x for k, x in enumerate(columns)]).astype(np.int32)


class ForestModel(Model, MLWritable, MLReadable):
    """A fitted forest: ``trees`` has a row for each tree, ``spec`` names the inputs, their cuts and the output."""

    def __init__(self, spec: dict, trees: DataFrame):
        super().__init__()
        self.spec, self.trees = spec, trees

    def _transform(self, df: DataFrame) -> DataFrame:
        cuts, inputs, output = self.spec["cuts"], [*self.spec["numbers"], *self.spec["categories"]], self.spec["output"]
        rows = settle(df.withColumn("_row", F.monotonically_increasing_id()), "scored")
        numbers = [r[0] for r in self.trees.select("tree").collect()]

        def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                codes, ids = encode(b[inputs], cuts).tobytes(), b["_row"].to_numpy(np.int64).tobytes()
                yield pd.DataFrame({"tree": numbers, "codes": codes, "ids": ids})

        def score(tree: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
            if b.empty:
                return pd.DataFrame({"_row": [], "value": []})
            nodes = tuple(tree[c].iloc[0] for c in ("input", "cut", "left", "value"))
            values = [leaf_values(nodes, np.frombuffer(x, np.int32).reshape(len(inputs), -1), len(cuts)) for x in b["codes"]]
            return pd.DataFrame({"_row": np.frombuffer(b"".join(b["ids"]), np.int64), "value": np.concatenate(values)})

        dealt = rows.select("_row", *inputs).mapInPandas(deal, "tree int, codes binary, ids binary")
        values = self.trees.groupBy("tree").cogroup(dealt.groupBy("tree")).applyInPandas(score, "_row long, value double")
        means = values.groupBy("_row").agg((F.sum("value") / len(numbers)).alias(output))
        return rows.join(means, "_row", "left").drop("_row")

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, SparkContext.getOrCreate(), {"spec": self.model.spec})
        self.model.trees.write.parquet(f"{path}/trees")


class _Reader(MLReader):
    def load(self, path: str) -> ForestModel:
        found = DefaultParamsReader.loadMetadata(path, SparkContext.getOrCreate())
        model = ForestModel(found["spec"], SparkSession.active().read.parquet(f"{path}/trees"))
        return model._resetUid(found["uid"])
