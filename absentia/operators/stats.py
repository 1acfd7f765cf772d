"""Profiling statistics, each computed in one pass and returned in long form.

Every helper builds a single aggregation over all requested columns (one
scan, partial aggregation before the shuffle) and then unpivots the one
result row into one row per column. Exact quantiles use Spark's
``percentile``, which interpolates at position p(n - 1) and keeps one count
per distinct value; ``approximate=True`` switches to ``percentile_approx``
for columns with very many distinct values.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)
# percentile_approx accuracy: rank error at most n / accuracy (0.0001 n here).
APPROX_ACCURACY = 10000


def _unpivot(row_df: DataFrame, names: list[str], fields: dict[str, callable], name_col: str) -> DataFrame:
    """Turn one wide row into one row per name, with the given per-name fields."""
    structs = [
        F.struct(F.lit(name).alias(name_col), *[build(name).alias(field) for field, build in fields.items()])
        for name in names
    ]
    return row_df.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")


def _quantiles(col: Column, approximate: bool) -> Column:
    if approximate:
        return F.percentile_approx(col, list(QUARTILES), APPROX_ACCURACY)
    return F.percentile(col, list(QUARTILES))


def describe_columns(
    df: DataFrame, columns: list[str], name_col: str = "column_name", approximate: bool = False
) -> DataFrame:
    """count, mean, sample stddev, min, q25, q50, q75 and max of each numeric column.

    Over non-null values (NaN should already be null). With count 0 the other
    statistics are null; stddev is null below two values.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"sd{i}"),
            F.min(v).alias(f"min{i}"),
            _quantiles(v, approximate).alias(f"q{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    row = df.agg(*aggs)
    idx = {c: i for i, c in enumerate(columns)}
    fields = {
        "count": lambda c: F.col(f"n{idx[c]}"),
        "mean": lambda c: F.col(f"mean{idx[c]}"),
        "stddev": lambda c: F.col(f"sd{idx[c]}"),
        "min": lambda c: F.col(f"min{idx[c]}"),
        "q25": lambda c: F.col(f"q{idx[c]}")[0].cast("double"),
        "q50": lambda c: F.col(f"q{idx[c]}")[1].cast("double"),
        "q75": lambda c: F.col(f"q{idx[c]}")[2].cast("double"),
        "max": lambda c: F.col(f"max{idx[c]}"),
    }
    return _unpivot(row, list(columns), fields, name_col)


def describe_dates(df: DataFrame, columns: list[str], name_col: str = "column_name") -> DataFrame:
    """count, min, max dates and mean / quartiles as UTC instants (dates read as midnight)."""
    aggs = []
    for i, c in enumerate(columns):
        days = F.unix_date(F.col(c)).cast("double")
        aggs += [
            F.count(F.col(c)).alias(f"n{i}"),
            F.min(c).alias(f"min{i}"),
            F.max(c).alias(f"max{i}"),
            F.avg(days).alias(f"mean{i}"),
            F.percentile(days, list(QUARTILES)).alias(f"q{i}"),
        ]
    row = df.agg(*aggs)
    idx = {c: i for i, c in enumerate(columns)}

    def instant(day_value: Column) -> Column:
        return F.timestamp_micros(F.round(day_value * 86400.0 * 1_000_000).cast("bigint"))

    fields = {
        "count": lambda c: F.col(f"n{idx[c]}"),
        "min": lambda c: F.col(f"min{idx[c]}"),
        "mean": lambda c: instant(F.col(f"mean{idx[c]}")),
        "q25": lambda c: instant(F.col(f"q{idx[c]}")[0]),
        "q50": lambda c: instant(F.col(f"q{idx[c]}")[1]),
        "q75": lambda c: instant(F.col(f"q{idx[c]}")[2]),
        "max": lambda c: F.col(f"max{idx[c]}"),
    }
    return _unpivot(row, list(columns), fields, name_col)


def null_counts(df: DataFrame, name_col: str = "column_name") -> DataFrame:
    """Row count and null count of every column (NaN should already be null)."""
    columns = df.columns
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"z{i}") for i, c in enumerate(columns)],
    )
    idx = {c: i for i, c in enumerate(columns)}
    fields = {"rows": lambda c: F.col("_rows"), "nulls": lambda c: F.col(f"z{idx[c]}")}
    return _unpivot(row, columns, fields, name_col)


def column_profile(df: DataFrame, name_col: str = "column_name") -> DataFrame:
    """Rows, nulls and exact number of distinct non-null values of every column.

    Each column is counted on its own: a columnar source is read column by
    column, and only one row per task and distinct value is shuffled, instead of
    a copy of every row for every column. Texts are compared exactly.
    """
    parts = []
    for c in df.columns:
        values = df.groupBy(F.col(c).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            values.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
                F.count("v").alias("distinct_values"),
            ).select(F.lit(c).alias(name_col), "rows", "nulls", "distinct_values")
        )
    return reduce(DataFrame.unionByName, parts)


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Sample Pearson r of every ordered pair, over rows where both values are non-null.

    A first pass finds each column's mean and whether it has nulls; the second
    sums products of the centred values, so large means cost no precision. A
    sum depends on a column and on the columns that limit its rows: those of
    the pair that have nulls. Pairs share every sum they have in common. r is
    null if either column is constant over the shared rows (so also with fewer
    than two rows); otherwise the diagonal is exactly 1.
    """
    k = len(columns)
    value = [F.col(c).cast("double") for c in columns]
    facts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(v).alias(f"n{i}") for i, v in enumerate(value)],
        *[F.avg(v).alias(f"mean{i}") for i, v in enumerate(value)],
    ).first()
    gaps = [facts[f"n{i}"] < facts["rows"] for i in range(k)]
    centred = df.select(*[(v - F.lit(facts[f"mean{i}"] or 0.0)).alias(f"x{i}") for i, v in enumerate(value)])
    sums: dict[str, str] = {}

    def over(call: str, rows: list[int]) -> str:
        """Name of an aggregate over the rows where the columns ``rows`` have values."""
        present = " AND ".join(f"x{c} IS NOT NULL" for c in rows)
        return sums.setdefault(call + (f" FILTER (WHERE {present})" if rows else ""), f"s{len(sums)}")

    def literal(name: str) -> str:
        return "'" + name.replace("'", "''") + "'"

    entries = []
    for i, j in [(i, i) for i in range(k)] + list(combinations(range(k), 2)):
        rows = [c for c in sorted({i, j}) if gaps[c]]
        varies = " AND ".join(f"{over(f'MIN(x{c})', rows)} < {over(f'MAX(x{c})', rows)}" for c in sorted({i, j}))
        r = "1D"
        if i != j:
            n, a, b = over("COUNT(*)", rows), over(f"SUM(x{i})", rows), over(f"SUM(x{j})", rows)
            aa, bb = over(f"SUM(x{i} * x{i})", rows), over(f"SUM(x{j} * x{j})", rows)
            ab = over(f"SUM(x{i} * x{j})", rows)
            spread = f"sqrt(({aa} - {a} * {a} / {n}) * ({bb} - {b} * {b} / {n}))"
            # Rounding can push |r| a hair above 1; clip to the valid range.
            r = f"greatest(-1D, least(1D, try_divide({ab} - {a} * {b} / {n}, {spread})))"
        for a, b in sorted({(i, j), (j, i)}):
            entries.append(
                f"named_struct('col_a', {literal(columns[a])}, 'col_b', {literal(columns[b])}, "
                f"'r', CASE WHEN {varies} THEN {r} END)"
            )
    aggregates = ", ".join(f"{call} AS {name}" for call, name in sums.items())
    return df.sparkSession.sql(
        f"WITH sums AS (SELECT {aggregates} FROM {{frame}}) SELECT inline(array({', '.join(entries)})) FROM sums",
        frame=centred,
    )


def box_stats(df: DataFrame, values: list[str], by: str, name_col: str | None = "column_name") -> DataFrame:
    """Box-plot numbers of each value column within each ``by`` group.

    n, q1, median and q3 (linear interpolation at p(n - 1)), the whiskers
    (most extreme values within 1.5 IQR of the quartiles) and the outlier
    count. Rows are first counted per group, column and value, so a group that
    holds most rows is spread over many tasks and all later steps read one row
    per distinct value.
    """
    pairs = F.array(*[F.struct(F.lit(v).alias("name"), F.col(v).cast("double").alias("x")) for v in values])
    counts = (
        df.filter(F.col(by).isNotNull())
        .select(F.col(by).alias("_by"), F.inline(pairs))
        .filter("x IS NOT NULL")
        .groupBy("_by", "name", "x")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    quartiles = counts.groupBy("_by", "name").agg(F.percentile("x", list(QUARTILES), F.col("n")).alias("q"))
    reach = 1.5 * (F.col("q")[2] - F.col("q")[0])
    low, high = F.col("q")[0] - reach, F.col("q")[2] + reach
    inside = F.col("x").between(low, high)
    boxes = counts.join(quartiles, ["_by", "name"]).groupBy("_by", "name").agg(
        F.sum("n").alias("n"),
        F.first("q").alias("q"),
        F.min(F.when(F.col("x") >= low, F.col("x"))).alias("low_whisker"),
        F.max(F.when(F.col("x") <= high, F.col("x"))).alias("high_whisker"),
        F.sum(F.when(inside, 0).otherwise(F.col("n"))).alias("outliers"),
    )
    return boxes.select(
        F.col("_by").alias(by),
        *([F.col("name").alias(name_col)] if name_col else []),
        "n",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
        "low_whisker",
        "high_whisker",
        "outliers",
    )
