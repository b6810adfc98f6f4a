"""A ridge regression on numbers and categories, fitted by conjugate gradients over rows that stay in their tasks."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark import SparkContext
from pyspark.ml import Estimator, Model
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The residual's size at the end, as a share of the first one.
TOLERANCE = 1e-12
MOST_STEPS = 1000
#: Rows that are kept together.
BATCH = 1 << 17
log = logging.getLogger(__name__)


class Design:
    """A block of rows: numbers, and for each category the place of its weight. Unseen categories take the last place, which has no weight."""

    def __init__(self, inputs: pd.DataFrame, n_numbers: int, sizes: list[int]):
        self.numbers = inputs.iloc[:, :n_numbers].to_numpy(float)
        firsts, self.width = n_numbers + np.cumsum([0, *sizes[:-1]]), n_numbers + sum(sizes)
        codes = [inputs.iloc[:, n_numbers + k].to_numpy(np.int64) for k in range(len(sizes))]
        self.places = [np.where(code < size, first + code, self.width) for code, first, size in zip(codes, firsts, sizes)]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """The weighted sum of every row's inputs."""
        padded = np.append(weights, 0.0)
        return self.numbers @ weights[: self.numbers.shape[1]] + sum(padded[p] for p in self.places)

    def sums(self, values: np.ndarray, power: int = 1) -> np.ndarray:
        """For every input, the sum over the rows of its ``power`` times the row's value; then the sum of the values."""
        numbers = (self.numbers**power).T @ values
        found = sum(np.bincount(p, values, self.width + 1) for p in self.places)
        return np.concatenate([numbers, found[len(numbers) : self.width], [values.sum()]])


def solve(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
    """The solution of a symmetric positive system from its products with vectors, scaled by its diagonal."""
    found, left = np.zeros_like(right), right.copy()
    step = left / diagonal
    size = first = left @ step
    for _ in range(MOST_STEPS):
        if size <= TOLERANCE**2 * first:
            return found
        moved = product(step)
        share = size / (step @ moved)
        found += share * step
        left -= share * moved
        scaled = left / diagonal
        size, before = left @ scaled, size
        step = scaled + size / before * step
    log.warning("the weights are within %.0e of the solution after %d steps", np.sqrt(size / first), MOST_STEPS)
    return found


class Ridge(Estimator):
    """Minimises the sum of squared errors plus ``alpha`` times the sum of squared weights; the intercept is free.

    ``sizes`` has the number of categories of each column in ``categories``.
    Only sums over the rows, one for each weight, leave the tasks.
    """

    def __init__(self, numbers: list[str], categories: list[str], sizes: list[int], label: str, output: str, alpha: float):
        super().__init__()
        self.spec = {"numbers": numbers, "categories": categories, "sizes": sizes, "output": output}
        self.label, self.alpha = label, alpha

    def _fit(self, train: DataFrame) -> RidgeModel:
        n_numbers, sizes, alpha = len(self.spec["numbers"]), self.spec["sizes"], self.alpha
        inputs = [*self.spec["numbers"], *self.spec["categories"]]

        def blocks(rows: Iterator) -> Iterator[tuple[Design, np.ndarray]]:
            for some in batched(rows, BATCH):
                found = pd.DataFrame(some, columns=[*inputs, "label"])
                yield Design(found[inputs], n_numbers, sizes), found["label"].to_numpy(float)

        rows = train.select(*inputs, F.col(self.label).cast("double")).rdd.mapPartitions(blocks).persist()
        try:

            def total(sums: Callable[[Design, np.ndarray], np.ndarray]) -> np.ndarray:
                return rows.map(lambda block: sums(*block)).treeReduce(np.add)

            first = total(lambda x, y: np.array([x.sums(np.ones(len(y))), x.sums(np.ones(len(y)), 2), x.sums(y)]))
            n, mean_label = first[0, -1], first[2, -1] / first[0, -1]
            means = first[0, :-1] / n

            def product(weights: np.ndarray) -> np.ndarray:
                found = total(lambda x, _: x.sums(x.times(weights) - means @ weights))
                return found[:-1] - means * found[-1] + alpha * weights

            diagonal = np.maximum(first[1, :-1] - n * means**2, 0) + alpha
            weights = solve(product, first[2, :-1] - means * first[2, -1], np.where(diagonal > 0, diagonal, 1.0))
        finally:
            rows.unpersist()
        return RidgeModel(self.spec | {"weights": weights.tolist(), "intercept": float(mean_label - means @ weights)})


class RidgeModel(Model, MLWritable, MLReadable):
    """A fitted ridge regression: ``spec`` names the inputs and the output and has the weights and the intercept."""

    def __init__(self, spec: dict):
        super().__init__()
        self.spec = spec

    def _transform(self, df: DataFrame) -> DataFrame:
        weights, intercept = np.array(self.spec["weights"]), self.spec["intercept"]
        n_numbers, sizes = len(self.spec["numbers"]), self.spec["sizes"]

        @F.pandas_udf("double")
        def predict(inputs: pd.DataFrame) -> pd.Series:
            return pd.Series(Design(inputs, n_numbers, sizes).times(weights) + intercept)

        return df.withColumn(self.spec["output"], predict(F.struct(*self.spec["numbers"], *self.spec["categories"])))

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, model: RidgeModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, SparkContext.getOrCreate(), {"spec": self.model.spec})


class _Reader(MLReader):
    def load(self, path: str) -> RidgeModel:
        found = DefaultParamsReader.loadMetadata(path, SparkContext.getOrCreate())
        return RidgeModel(found["spec"])._resetUid(found["uid"])
