"""The next row of each group in time order, without a window over a whole group.

A window with ``PARTITION BY player`` sends every row of one player to one
task, so a single heavily scraped player would set the run time of the whole
stage. Here rows get their global position in (group, order) from
:func:`row_positions` (range-partitioned, so one group's rows spread over
many partitions), and the next row is found by an equi-join on position + 1:
a join on a unique key, which no group size can skew. The following row
belongs to the same group exactly when its group columns are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import row_positions


def with_next(
    df: DataFrame,
    by: list[str],
    order: list[str],
    carry: list[str],
    prefix: str = "next_",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``prefix + c`` for each ``carry`` column: its value on the next row of the same ``by`` group.

    ``by + order`` must identify a row (the order is then total). The last row
    of a group gets nulls. Group columns match null-safely, so a null key is a
    group of its own.
    """
    ranked = row_positions(df, [F.col(c) for c in [*by, *order]], out="_pos", partitions=partitions)
    following = ranked.select(
        (F.col("_pos") - 1).alias("_pos"),
        *[F.col(c).alias(f"_next_by_{i}") for i, c in enumerate(by)],
        *[F.col(c).alias(f"{prefix}{c}") for c in carry],
    )
    joined = ranked.join(following, "_pos", "left")
    same_group = F.lit(True)
    for i, c in enumerate(by):
        same_group = same_group & F.col(c).eqNullSafe(F.col(f"_next_by_{i}"))
    return joined.select(
        *df.columns,
        *[F.when(same_group, F.col(f"{prefix}{c}")).alias(f"{prefix}{c}") for c in carry],
    )
