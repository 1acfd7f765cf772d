"""A bitmap of ids that tells rows a join may need from rows it surely does not."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26  # a million 64-bit words


def id_filter(ids: DataFrame) -> Callable[..., DataFrame]:
    """A function that takes out of a table the rows whose id is surely not in ``ids``.

    ``ids`` has one column. The function takes a table, the name of its id
    column and ``listed``: true keeps all rows whose id is listed and few others,
    false keeps exactly the rest. So large rows that a join cannot need stay out
    of its shuffle. Only the bitmap's filled words are broadcast, a million at
    most; with more than some ten million ids it lets more rows through, and
    loses none. A null id is an id like any other; repeated ids do no harm.
    """
    name = ids.columns[0]
    slot = lambda column: F.pmod(F.xxhash64(column), F.lit(BITS))
    words = (
        ids.select(slot(name).alias("slot"))
        .groupBy(F.floor(F.col("slot") / 64).alias("_word_at"))
        .agg(F.expr("bit_or(shiftleft(1L, CAST(slot % 64 AS INT)))").alias("_word"))
    )

    def apply(rows: DataFrame, column: str, listed: bool = True) -> DataFrame:
        place = slot(rows[column])
        hit = (F.floor(place / 64) == words["_word_at"]) & (F.getbit(words["_word"], F.pmod(place, F.lit(64)).cast("int")) == 1)
        return rows.join(F.broadcast(words), hit, "left_semi" if listed else "left_anti")

    return apply
