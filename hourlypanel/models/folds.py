"""Ridge errors over many folds from one set of sums.

A ridge fit needs only sums of products of its features. Here they are taken over values and over marks of nulls,
once per group of rows. Sums of groups add up, and the marks let every fold fill nulls with its own medians
afterwards. So the rows are read once for all fits, however many folds use them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlypanel.models.forecast import RIDGE_ALPHA
from hourlypanel.operators.stats import grouped_quantiles
from hourlypanel.schemas import TARGET

#: Variance, relative to the feature's mean square, below which it counts as constant: rounding leaves that much.
CONSTANT = 1e-12


class Fit(NamedTuple):
    """Fill values, weights of the filled features, and the constant."""

    fill: np.ndarray
    weights: np.ndarray
    constant: float


def fold_medians(rows: DataFrame, group: str, folds: dict[int, list[int]], features: list[str]) -> dict[int, list[float | None]]:
    """For each fold, the medians of the features over the groups that train it."""
    trained = F.array_compact(F.array(*[F.when(F.col(group).isin(groups), F.lit(fold)) for fold, groups in folds.items()]))
    each = F.explode(F.array(*[F.struct(F.lit(k).alias("feature"), F.col(f).cast("double").alias("x")) for k, f in enumerate(features)]))
    long = rows.select(F.explode(trained).alias("fold"), *features).select("fold", each.alias("v")).select("fold", "v.*")
    found = {fold: [None] * len(features) for fold in folds}
    for r in grouped_quantiles(long, ["fold", "feature"], "x", [0.5], ["median"]).collect():  # one row per fold and feature
        found[r.fold][r.feature] = r.median
    return found


def product_sums(rows: DataFrame, group: str, features: list[str], centre: np.ndarray, target: str = TARGET) -> dict[int, np.ndarray]:
    """Per group, the sums of all products of: features less ``centre`` (0 where null), marks of nulls, 1, and the target.

    A centre near the values keeps the sums exact enough. Each task adds up its own rows; only sums travel.
    """
    width = 2 * len(features) + 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:-1]]).astype(float) - centre
            null = np.isnan(x)
            z = np.column_stack([np.where(null, 0, x), null, np.ones(len(x)), batch.columns[-1].to_numpy(zero_copy_only=False)])
            for g in np.unique(own):
                part = z[own == g]
                sums[int(g)] = sums.get(int(g), 0) + part.T @ part
        for g, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(width * width, g, np.int32)), pa.array(np.arange(width * width, dtype=np.int32)),
                                              pa.array(total.ravel())], ["g", "cell", "total"])

    given = rows.select(F.col(group).cast("int"), *[F.col(f).cast("double") for f in features], F.col(target).cast("double"))
    found: dict[int, np.ndarray] = {}
    for r in given.mapInArrow(run, "g int, cell int, total double").groupBy("g", "cell").agg(F.sum("total").alias("total")).toLocalIterator():
        found.setdefault(r.g, np.zeros(width * width))[r.cell] = r.total
    return {g: total.reshape(width, width) for g, total in found.items()}


def fit(sums: np.ndarray, centre: np.ndarray, medians: list[float | None], alpha: float = RIDGE_ALPHA) -> Fit:
    """The ridge regression on standardised features whose nulls are filled with these medians (0 without one)."""
    p = len(medians)
    fill = np.array([0.0 if m is None else m for m in medians])
    filled = np.zeros((p, len(sums)))
    filled[range(p), range(p)] = 1
    filled[range(p), range(p, 2 * p)] = fill - centre
    n = sums[-2, -2]
    mean, mean_y = filled @ sums[:, -2] / n, sums[-1, -2] / n
    square = filled @ sums @ filled.T
    products = square - n * np.outer(mean, mean)
    against_y = filled @ sums[:, -1] - n * mean * mean_y
    varies = np.diag(products) > CONSTANT * np.diag(square)
    std = np.sqrt(np.where(varies, np.diag(products) / n, 1))
    scaled = np.where(np.outer(varies, varies), products / np.outer(std, std), 0)
    weights = np.linalg.solve(scaled + alpha * np.eye(p), np.where(varies, against_y / std, 0)) / std
    return Fit(fill, weights, float(mean_y - weights @ (mean + centre)))


def ridge_by_fold(rows: DataFrame, group: str, folds: dict[int, list[int]], features: list[str], target: str = TARGET) -> DataFrame:
    """Errors of each fold's rows by a ridge regression trained on other groups of rows.

    ``folds`` maps a value of ``group`` to those that train it. Returns one row per fold: group, n_train, n_test, mae,
    rmse and naive_mae, the error of the previous hour's value where there is one.
    """
    spark = rows.sparkSession
    schema = f"{group} int, n_train long, fill array<double>, weights array<double>, constant double"
    fits = []
    if folds:
        medians = fold_medians(rows, group, folds, features)
        centre = np.array([next((m[k] for m in reversed(medians.values()) if m[k] is not None), 0.0) for k in range(len(features))])
        sums = product_sums(rows, group, features, centre, target)
        for fold, groups in folds.items():
            total = sum(sums[g] for g in groups)
            found = fit(total, centre, medians[fold])
            fits.append((int(fold), int(round(total[-2, -2])), found.fill.tolist(), found.weights.tolist(), found.constant))
    scored = rows.join(F.broadcast(spark.createDataFrame(fits, schema)), group)
    terms = [F.coalesce(F.col(f).cast("double"), F.col("fill")[k]) * F.col("weights")[k] for k, f in enumerate(features)]
    error = F.col(target) - (F.col("constant") + reduce(add, terms))
    return scored.select(group, "n_train", error.alias("e"), (F.col(target) - F.col("lag_1h_bikes")).alias("naive")).groupBy(
        group, "n_train").agg(F.count(F.lit(1)).alias("n_test"), F.avg(F.abs("e")).alias("mae"),
                                                   F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"), F.avg(F.abs("naive")).alias("naive_mae"))
