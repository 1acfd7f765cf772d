"""Groups of linked ids, found with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def _settled(links: DataFrame) -> bool:
    """Whether every larger id has one link only, to an id that has no smaller one itself."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1))
    )
    each = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not each.agg(F.max(F.expr("up + down > 1 and up > 0"))).first()[0]


def connected_groups(links: DataFrame) -> DataFrame:
    """Map every linked id to the smallest id it can reach.

    ``links`` has long columns a and b; order and repeats do not matter. The
    result has columns id and root, one row per id that occurs in a link to
    another id. Each round hangs the larger neighbours of every id, then the
    smaller ones, under its smallest neighbour, until all members of a group
    hang under its smallest id (no round if they do so from the start, about
    the logarithm of the longest chain for others). Rounds are cut with a
    checkpoint in the shared folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = (
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .filter("a > b")
        .distinct()
        .checkpoint()
    )
    while not _settled(links):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        links = (
            small.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b")))
            .filter("a > b")
            .distinct()
            .checkpoint()
        )
    return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
