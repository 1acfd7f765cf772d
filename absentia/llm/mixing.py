"""Mix sources to target weights by pivotal dependent rounding.

Each source has a target number of words. Its documents are taken a whole
number of times each, plus a fraction that must be rounded. Rounding works on
pairs: words move at random from one document's fraction to the other's until
one of them is 0 or 1, so the words taken stay the same and each document's
expected share is kept. Blocks of documents are rounded side by side; the one
fraction that each block leaves goes to the next level of a reduction tree. The
last fraction of a source is taken as part of that document's words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import row_positions
from ..session import ensure_checkpoint_dir

BLOCK = 128  # fractions that one step of the tree rounds
WORD = r"[^\x20\x09-\x0D]+"
_ITEM = "struct<key:bigint,row:bigint,size:bigint,part:double>"


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Share all words among the sources by weight, at most ``most`` times a source's own words.

    ``sizes`` has one row per source: source and source_size. Sources in order
    of code points, null last, weigh ``weights`` in turn. What a source cannot
    take is shared among the others by weight until none is above its limit.
    Adds the column target.
    """
    ranked = row_positions(sizes, [F.col("source").asc_nulls_last()], out="position")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = ranked.select(
        "source",
        "source_size",
        F.element_at(turn, ((F.col("position") - 1) % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * most).alias("limit"),
    ).checkpoint()
    level, stopped = 0.0, -1
    while True:
        above = F.col("weight") * level >= F.col("limit")
        row = ranked.agg(
            F.sum("source_size").alias("all"),
            F.count_if(above).alias("stopped"),
            F.sum(F.when(above, F.col("limit")).otherwise(0.0)).alias("taken"),
            F.sum(F.when(~above, F.col("weight"))).alias("weight"),
        ).first()
        if row["stopped"] == stopped or not row["weight"]:
            break
        stopped, level = row["stopped"], (row["all"] - row["taken"]) / row["weight"]
    return ranked.select("source", "source_size", F.least("limit", F.col("weight") * level).alias("target"))


def _meet(level: int):
    """Move words between the open fraction and the next one until one of the two is 0 or 1."""

    def item(of: Column, part: Column) -> Column:
        return F.struct(of["key"].alias("key"), of["row"].alias("row"), of["size"].alias("size"), part.alias("part"))

    def step(state: Column, b: Column) -> Column:
        a = state["open"]
        draw = F.shiftrightunsigned(F.xxhash64(a["key"], b["key"], F.lit(level)), 11) / float(1 << 53)
        # How much a's fraction can rise, by words of b, and fall before a or b is settled. Going
        # up as often as down is far, and down as often as up is far, keeps both expected shares.
        up = F.least(1 - a["part"], b["part"] * b["size"] / a["size"])
        down = F.least(a["part"], (1 - b["part"]) * b["size"] / a["size"])

        def move(m: Column) -> Column:
            rises = m["draw"] * (m["up"] + m["down"]) < m["down"]
            a_ends = F.when(rises, m["up"] >= 1 - a["part"]).otherwise(m["down"] >= a["part"])
            return F.struct(rises.alias("rises"), a_ends.alias("a_ends"), F.when(rises, m["up"]).otherwise(-m["down"]).alias("by"))

        def settle(m: Column) -> Column:
            whole = lambda up: F.when(up, 1.0).otherwise(0.0)
            rest_b = F.least(F.lit(1.0), F.greatest(F.lit(0.0), b["part"] - m["by"] * a["size"] / b["size"]))
            return F.struct(
                F.when(m["a_ends"], item(b, rest_b)).otherwise(item(a, a["part"] + m["by"])).alias("open"),
                F.concat(
                    state["done"],
                    F.array(F.when(m["a_ends"], item(a, whole(m["rises"]))).otherwise(item(b, whole(~m["rises"])))),
                ).alias("done"),
            )

        return _let(_let(F.struct(draw.alias("draw"), up.alias("up"), down.alias("down")), move), settle)

    return step


def _round_blocks(parts: DataFrame, level: int) -> DataFrame:
    """Round each block of fractions but for one; ``parts`` has source, block and item."""
    blocks = parts.groupBy("source", "block").agg(F.array_sort(F.collect_list("item")).alias("items"))
    start = F.struct(F.col("items")[0].alias("open"), F.array().cast(f"array<{_ITEM}>").alias("done"))
    rest = F.slice("items", F.lit(2), F.size("items"))
    return blocks.select("source", "block", F.aggregate(rest, start, _meet(level)).alias("state")).checkpoint()


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (1, 2, 3),
    most: float = 3.0,
    seed: int = 11,
) -> DataFrame:
    """Decide how many words of each document a mix of all sources takes.

    Returns one row per input row: doc_id, source, size (words of the text),
    source_size, target (words the mix wants of the source) and taken (words
    it takes of the document; above size if the text is repeated). Only one
    document per source may be taken in part. A null or empty text has size 0
    and is not taken; a null source is a source of its own. Repeated rows are
    rounded one by one. The result depends on the rows and ``seed`` only, up to
    which of several equal rows is taken. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
    ).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("n"))
    targets = source_targets(totals.select("source", "source_size"), weights, most).checkpoint()
    wanted = (
        sized.alias("d")
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")), "left")
        .select("doc_id", "d.source", "size", "row", "source_size", "target")
        .withColumn("copies", F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    )
    item = F.struct(
        F.xxhash64("doc_id", "size", F.lit(seed)).alias("key"),
        "row",
        "size",
        (F.col("copies") - F.floor("copies")).alias("part"),
    )
    blocks, level, settled = math.ceil((totals.agg(F.max("n")).first()[0] or 1) / BLOCK), 0, []
    parts = wanted.select("source", item.alias("item")).filter("item.part > 0")
    parts = parts.withColumn("block", F.pmod(F.col("item.key"), F.lit(blocks)))
    while True:
        rounded = _round_blocks(parts, level)
        settled.append(rounded.select(F.explode("state.done").alias("item")))
        parts = rounded.select("source", F.floor(F.col("block") / BLOCK).alias("block"), F.col("state.open").alias("item"))
        if blocks == 1:
            break
        blocks, level = math.ceil(blocks / BLOCK), level + 1
    settled.append(parts.select("item"))
    shares = settled[0]
    for more in settled[1:]:
        shares = shares.union(more)
    words = F.floor("copies") * F.col("size") + F.round(F.coalesce("part", F.lit(0.0)) * F.col("size"))
    return wanted.join(shares.select("item.row", "item.part"), "row", "left").select(
        "doc_id", "source", "size", "source_size", "target", words.cast("bigint").alias("taken")
    )


def apply_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 11) -> DataFrame:
    """The mix itself: each row of ``docs``, unchanged, as often as ``mix_sources`` takes it.

    Texts stay whole: where part of a document is taken, a draw gives one more
    copy or none, with the part as the chance of one. Documents that the mix
    does not take are gone. Rows equal in id and text are taken alike.
    """
    key = F.xxhash64(id_col, text_col)
    taken = mix_sources(docs.withColumn("_mix_key", key), "_mix_key", text_col, source_col, seed=seed).filter("taken > 0")
    taken = taken.groupBy(F.col("doc_id").alias("_mix_key")).agg(F.first("size").alias("size"), F.first("taken").alias("taken"))
    draw = F.shiftrightunsigned(F.xxhash64("_mix_key", F.lit(seed)), 11) / float(1 << 53)
    copies = F.floor(F.col("taken") / F.col("size")).cast("int") + (draw * F.col("size") < F.col("taken") % F.col("size")).cast("int")
    rows = docs.withColumn("_mix_key", key).join(taken.select("_mix_key", copies.alias("_mix_copies")), "_mix_key")
    return rows.withColumn("_mix_copy", F.explode(F.array_repeat(F.lit(0), F.col("_mix_copies")))).select(docs.columns)


def mixed_documents(spark, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes of each document."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("source")
