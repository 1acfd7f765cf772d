"""Ranks over whole tables without funnelling rows through one partition.

A window with no PARTITION BY sorts the whole table in a single task. Both
helpers here instead range-partition on the sort key (Spark samples the key
to pick balanced boundaries, and a unique tie-breaking key keeps a heavy
score value from landing in one partition), rank locally, then add each
partition's offset. Offsets come from one small table with a row per
partition (and group), which is broadcast back: its size is bounded by the
partition count times the number of groups.

The partitioned, tagged rows are checkpointed to the shared checkpoint folder
so the two passes over them (partition sizes, then the ranked rows) see the
same partitions even if an executor is lost in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

FEW_VALUES = 200_000  # ranks that are broadcast, some 10 MB at most
_LOCAL_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _checkpoint(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _offsets(sizes: DataFrame, size_col: str, by: tuple[str, ...], keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows in earlier partitions of the same group, for each (partition, group), plus ``keep`` columns."""
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(
        "_pid", *by, *keep, F.coalesce(F.sum(size_col).over(earlier), F.lit(0)).alias("_offset")
    )


def row_positions(
    df: DataFrame,
    order: list[Column],
    out: str = "rank",
    by: tuple[str, ...] = (),
    partitions: int | None = None,
) -> DataFrame:
    """1-based position of each row in ``order`` within each ``by`` group.

    ``order`` must be a total order (end it with unique key columns) so that
    positions are well defined.
    """
    n = _partition_count(df, partitions)
    sort = [F.col(b) for b in by] + order
    tagged = (
        df.repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    tagged = _checkpoint(tagged)
    tagged = tagged.withColumn("_pid", F.shiftright("_rid", _LOCAL_BITS))
    # One row per (partition, group): its size and first row id. A row's
    # position inside its partition and group is its id minus that first id.
    sizes = tagged.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    offsets = _offsets(sizes, "_n", by, keep=("_first",))
    ranked = tagged.join(F.broadcast(offsets), ["_pid", *by])
    position = F.col("_offset") + (F.col("_rid") - F.col("_first")) + 1
    return ranked.withColumn(out, position.cast("bigint")).drop("_rid", "_pid", "_first", "_offset")


def average_ranks(
    df: DataFrame, value: str, out: str, by: tuple[str, ...] = (), partitions: int | None = None
) -> DataFrame:
    """Adds the average rank of ``value`` within each ``by`` group (ties share their mean rank).

    Rows are first combined to one row per distinct value and group (a
    map-side combined count, so a value held by most rows is one row), the
    running counts are computed over that table, and the rank is joined back.
    Columns where a few values hold most rows have few distinct ones: up to
    ``FEW_VALUES`` ranks are broadcast, so a value that most rows share is not
    gathered in one task. Null values get a null rank.
    """
    n = _partition_count(df, partitions)
    counts = df.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    sort = [*by, value]
    tagged = _checkpoint(
        counts.repartitionByRange(n, *sort).withColumn("_pid", F.spark_partition_id())
    )
    before_here = Window.partitionBy("_pid", *by).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_before", F.coalesce(F.sum("_c").over(before_here), F.lit(0)))
    sizes = tagged.groupBy("_pid", *by).agg(F.sum("_c").alias("_n"))
    offsets = F.broadcast(_offsets(sizes, "_n", by))
    ranks = local.join(offsets, ["_pid", *by]).select(
        *by,
        value,
        (F.col("_offset") + F.col("_before") + (F.col("_c") + 1) / 2.0).cast("double").alias(out),
    )
    return df.join(F.broadcast(ranks) if tagged.count() <= FEW_VALUES else ranks, [*by, value], "left")


def running_totals(
    df: DataFrame, by: list[str], value: str, amount: str, out: str, partitions: int | None = None
) -> DataFrame:
    """Adds the sum of ``amount`` over the rows of the same ``by`` group up to and including this ``value``.

    ``by`` and ``value`` identify a row and are never null. A group may spread
    over many tasks: sums are taken within each and shifted by those before it.
    """
    n = _partition_count(df, partitions)
    tagged = _checkpoint(df.repartitionByRange(n, *by, value).withColumn("_pid", F.spark_partition_id()))
    up_to_here = Window.partitionBy("_pid", *by).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumn(out, F.sum(amount).over(up_to_here))
    offsets = _offsets(tagged.groupBy("_pid", *by).agg(F.sum(amount).alias("_n")), "_n", tuple(by))
    shifted = local.join(F.broadcast(offsets), ["_pid", *by])
    return shifted.withColumn(out, F.col(out) + F.col("_offset")).select(*df.columns, out)
