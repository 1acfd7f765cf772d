"""How much each request field moves the network's forecast."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from . import network as nn

SUMS = "split string, feature string, rows bigint, change double, error double"
# Rows scored at a time: their layers stay in a core's cache.
BLOCK = 512


def held_field_sums(
    net: nn.Network, fields: dict[str, list[int]], means: np.ndarray, x: np.ndarray, actual: np.ndarray, group: np.ndarray, groups: int
) -> np.ndarray:
    """Per field and group of rows: rows, summed change of the forecast and summed error if the field is held at its mean."""
    inputs = np.ascontiguousarray(net.weights["trunk1"].T)
    totals = np.zeros((len(fields), groups, 3))
    for start in range(0, len(x), BLOCK):
        rows = slice(start, start + BLOCK)
        sums, gaps, own = nn.first_layer(net, x[rows]), means - x[rows], group[rows]
        given = nn.days(*nn.from_first_layer(net, sums.copy()))
        held = np.empty_like(sums)  # reused by every field
        for total, (first, *others) in zip(totals, fields.values()):
            np.multiply(gaps[:, first, None], inputs[first], out=held)
            for i in others:
                held += gaps[:, i, None] * inputs[i]
            held += sums
            days = nn.days(*nn.from_first_layer(net, held))
            error = np.abs(actual[rows] - np.maximum(days, 0.0))
            for k, values in enumerate((None, np.abs(days - given), error)):
                total[:, k] += np.bincount(own, values, groups)
    return totals


def held_field_effects(rows: DataFrame, net: nn.Network, means: np.ndarray, label: str) -> DataFrame:
    """Per split and field, how the forecast changes if the field is held at its mean.

    ``rows`` has split, features (array<double> in the network's order) and the
    label in days. ``means`` holds the mean of every input; the inputs of one
    field are replaced together. Returns split, feature, mean_change (mean
    absolute change of the predicted days) and held_mae (mean absolute error of
    the held forecast, clipped at 0).

    All fields are scored in one pass: the first layer is computed once per row,
    and holding a field only corrects its sums by that field's inputs.
    """
    spark = rows.sparkSession
    ship_package(spark)
    fields: dict[str, list[int]] = {}
    for slot in net.feature_order:
        fields.setdefault(slot.feature, []).append(slot.feature_id)
    shared = spark.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, str], np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch["features"].flatten().to_numpy().reshape(batch.num_rows, -1)
            splits, group = np.unique(batch["split"].to_pylist(), return_inverse=True)
            sums = held_field_sums(shared.value, fields, means, x, batch["actual"].to_numpy(), group, len(splits))
            for field, parts in zip(fields, sums):
                for split, part in zip(splits, parts):
                    totals[split, field] = totals.get((split, field), 0.0) + part
        if totals:
            splits, names = zip(*totals)
            counts, changes, errors = np.array(list(totals.values())).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(splits), pa.array(names), pa.array(counts.astype(np.int64)), pa.array(changes), pa.array(errors)],
                ["split", "feature", "rows", "change", "error"],
            )

    parts = rows.select("split", F.col(label).alias("actual"), "features").mapInArrow(run, SUMS)
    return parts.groupBy("split", "feature").agg(
        (F.sum("change") / F.sum("rows")).alias("mean_change"), (F.sum("error") / F.sum("rows")).alias("held_mae")
    )
