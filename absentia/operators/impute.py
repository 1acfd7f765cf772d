"""Median fills for height (per position group) and age (global).

Medians are exact. Spark's ``median`` keeps a count per distinct value and
merges those counts partially before the shuffle, so memory grows with the
number of distinct heights or ages, not with rows. The fitted medians are
few values (one per position group, one age), so they are collected as
constants and applied as literal expressions - the fit/transform pattern of
MLlib's Imputer, but exact.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_medians(df: DataFrame, value: str, by: str) -> DataFrame:
    """Rows and exact median of ``value`` per ``by`` over rows where both are non-null."""
    return (
        df.filter(F.col(by).isNotNull() & F.col(value).isNotNull())
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("rows"), F.median(value).cast("double").alias(f"median_{value}"))
    )


def fit_group_medians(df: DataFrame, value: str, by: str) -> dict:
    """Collect the per-group medians; the group column holds a fixed, small set of labels."""
    return {r[by]: r[f"median_{value}"] for r in group_medians(df, value, by).collect()}


def fill_from_map(col: Column, key: Column, values: dict) -> Column:
    """``col``, or the value fitted for ``key`` when ``col`` is null."""
    if not values:
        return col
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(values.items())])
    return F.coalesce(col, F.try_element_at(lookup, key))


def global_median(df: DataFrame, value: str) -> DataFrame:
    """One row: count of non-null values and their exact median (null when none)."""
    return df.filter(F.col(value).isNotNull()).agg(
        F.count(F.lit(1)).alias("rows"), F.median(value).cast("double").alias(f"median_{value}")
    )
