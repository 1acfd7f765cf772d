"""Overlapping day intervals merged into periods, and intervals joined by distance in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(df: DataFrame, by: str, start: str, end: str, measures: dict[str, Column]) -> DataFrame:
    """Merge the intervals of each ``by`` group that share a day, directly or through others.

    ``start`` and ``end`` are dates, both inclusive. Returns ``by``, ``start``,
    ``end`` and the summed ``measures`` of every period. Intervals without a
    start or that end before it are left out, and so are those of a null group.

    Rows are first combined per group and start day, before and after the
    shuffle. So a group with millions of rows is summed up in many tasks, and the
    running latest end is then taken over one row a calendar day at most.
    """
    valid = df.filter(F.col(by).isNotNull() & (F.col(end) >= F.col(start)))
    days = valid.groupBy(by, start).agg(F.max(end).alias(end), *[F.sum(m).alias(name) for name, m in measures.items()])
    in_order = Window.partitionBy(by).orderBy(start)
    latest = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    marked = days.withColumn("_opens", F.coalesce(F.col(start) > latest, F.lit(True)).cast("int"))
    numbered = marked.withColumn("_period", F.sum("_opens").over(in_order))
    return (
        numbered.groupBy(by, "_period")
        .agg(F.min(start).alias(start), F.max(end).alias(end), *[F.sum(name).alias(name) for name in measures])
        .drop("_period")
    )


def recently_ended(starts: DataFrame, spells: DataFrame, by: list[str], start: str, end: str, within: int) -> DataFrame:
    """The rows of ``starts`` that begin 0 to ``within`` days after the end of an earlier spell of their group.

    ``starts`` has the ``by`` columns and ``start``; an earlier spell is a row of
    ``spells`` with the same ``by`` values, a smaller ``start`` and an ``end``.
    Returns distinct (by, start). Ends are dealt into buckets of ``within`` + 1
    days and each start looks into its own bucket and the one before. Of the
    spells that end on one day only the earliest start matters, so a group
    brings one row a day to a bucket at most.
    """
    width = within + 1
    day = lambda c: F.unix_date(F.col(c))
    ends = spells.filter(F.col(end).isNotNull()).groupBy(*by, F.col(end).alias("_end")).agg(F.min(start).alias("_first"))
    ends = ends.withColumn("_bucket", F.floor(day("_end") / width))
    own = F.floor(day(start) / width)
    probes = starts.select(*by, start).distinct().withColumn("_bucket", F.explode(F.array(own - 1, own)))
    gap = F.datediff(F.col(start), F.col("_end"))
    found = probes.join(ends, [*by, "_bucket"]).filter((F.col("_first") < F.col(start)) & gap.between(0, within))
    return found.select(*by, start).distinct()
