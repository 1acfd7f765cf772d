"""Ridge regression from sums that can be added up across groups of rows.

The model needs no more than the sums of products of its inputs and label. One
pass takes them per group (a season, say); any set of groups, and any subset of
the inputs, is then fitted from the added sums without reading the rows again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package


@dataclass
class Moments:
    """Sums of products of (1, inputs, label) over some rows."""

    sums: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.sums + other.sums)

    @property
    def rows(self) -> int:
        return int(round(self.sums[0, 0]))

    def ridge(self, alpha: float = 1.0, inputs: int | None = None) -> tuple[float, np.ndarray]:
        """Intercept and weights that minimise the squared error plus ``alpha`` times the squared weights.

        The intercept is not penalised and inputs are not scaled. ``inputs``
        fits on the first so many inputs only.
        """
        k = len(self.sums) - 2 if inputs is None else inputs
        n, x, y = self.sums[0, 0], self.sums[0, 1 : k + 1], self.sums[0, -1]
        spread = self.sums[1 : k + 1, 1 : k + 1] - np.outer(x, x) / n
        shared = self.sums[1 : k + 1, -1] - x * y / n
        weights = np.linalg.lstsq(spread + alpha * np.eye(k), shared, rcond=None)[0]
        return float((y - weights @ x) / n), weights


def grouped_moments(df: DataFrame, group: str, inputs: str, label: str) -> dict[int, Moments]:
    """Moments of each value of the integer column ``group``, which must have few values.

    ``inputs`` is an array<double> column of one length without nulls. Tasks add
    up their own rows, so each sends one set of sums per group, whatever its size.
    Rows with a null group or label are left out.
    """
    ship_package(df.sparkSession)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)
            rows = np.column_stack([np.ones(len(x)), x, batch["y"].to_numpy()])
            groups = batch["g"].to_numpy()
            for g in np.unique(groups):
                own = rows[groups == g]
                totals[int(g)] = totals.get(int(g), 0.0) + own.T @ own
        for g, sums in totals.items():
            flat = sums.ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(flat), g)), pa.array(np.arange(len(flat))), pa.array(flat)], ["g", "place", "part"]
            )

    rows = df.select(F.col(group).cast("bigint").alias("g"), F.col(inputs).alias("x"), F.col(label).cast("double").alias("y"))
    parts = rows.filter("g is not null and y is not null").mapInArrow(add_up, "g bigint, place bigint, part double")
    sums = parts.groupBy("g", "place").agg(F.sum("part").alias("total")).toPandas().sort_values(["g", "place"])
    shape = lambda flat: flat.reshape(int(len(flat) ** 0.5), -1)
    return {int(g): Moments(shape(part["total"].to_numpy())) for g, part in sums.groupby("g")}


def linear(inputs: Column, intercept: Column, weights: Column) -> Column:
    """intercept + weights . inputs, over the first inputs if there are fewer weights."""
    terms = F.zip_with(F.slice(inputs, F.lit(1), F.size(weights)), weights, lambda x, w: x * w)
    return intercept + F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
