"""Input vectors in a model's feature order.

A model's feature order is a small table (one row per input dimension:
feature_id, feature and, for the one-hot position dimensions, the category).
Vectors are built as native array expressions from that order, so encoding
runs inside the JVM with no per-row Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeatureSlot:
    feature_id: int
    feature: str
    category: str | None


def load_feature_order(model_features: DataFrame, model_version: str | None = None) -> list[FeatureSlot]:
    """The input dimensions of one model version, by feature_id (a fixed, model-sized table)."""
    rows = model_features
    if model_version is not None:
        rows = rows.filter(F.col("model_version") == model_version)
    slots = [FeatureSlot(int(r["feature_id"]), r["feature"], r["category"]) for r in rows.collect()]
    slots.sort(key=lambda s: s.feature_id)
    if [s.feature_id for s in slots] != list(range(len(slots))):
        raise ValueError("feature ids must run 0..n-1 without gaps")
    return slots


def slot_value(slot: FeatureSlot) -> Column:
    """Value of one input dimension: the numeric column, or a 0/1 indicator for a category."""
    if slot.category is not None:
        return F.when(F.col(slot.feature) == F.lit(slot.category), F.lit(1.0)).otherwise(F.lit(0.0))
    return F.col(slot.feature).cast("double")


def feature_vector(slots: list[FeatureSlot]) -> Column:
    """array<double> with element i for feature_id i. A category matching no slot gives all zeros."""
    return F.array(*[slot_value(s) for s in slots])


def default_feature_order(numeric: list[str], categorical: str, categories: list[str]) -> list[FeatureSlot]:
    """Feature order sorted by name, one-hot dimensions named by their category (a fresh model's layout)."""
    entries = [(n, None) for n in numeric] + [(categorical, c) for c in categories]
    entries.sort(key=lambda e: (e[0], e[1] or ""))
    return [FeatureSlot(i, f, c) for i, (f, c) in enumerate(entries)]


def feature_order_frame(spark, slots: list[FeatureSlot], model_version: str) -> DataFrame:
    return spark.createDataFrame(
        [(s.feature_id, model_version, s.feature, s.category) for s in slots],
        "feature_id bigint, model_version string, feature string, category string",
    )
