"""Removal of lines that many sites share, such as menus, notices and licences.

How many sites a line stands on is estimated with a HyperLogLog sketch for each
line; sketches merge in the aggregation, so a line on a million pages costs one
small sketch per task. Only lines whose estimate is near the limit get an exact
count of distinct sites.

Lines are looked up by their hashes. Up to ``BROADCAST_LINES`` hashes go to all
tasks, and no text moves for them; more are joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

SKETCH_BITS = 8  # 256 registers: a standard error of about 6.5 percent
MARGIN = 0.25  # estimates this close to the limit are counted exactly
BROADCAST_LINES = 1_000_000  # 8 bytes each


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _mark(line: Column) -> Column:
    """Hash of a line without white space at its ends; null for an empty one."""
    return F.transform(F.array(F.btrim(line, F.lit(" \t\r\f\v"))), lambda x: F.when(x != "", F.xxhash64(x)))[0]


def _few(lines: DataFrame, most: int) -> bool:
    return lines.limit(most + 1).count() <= most


def shared_lines(lines: DataFrame, min_sites: int, broadcast_lines: int = BROADCAST_LINES) -> DataFrame:
    """The lines (by hash) that stand on ``min_sites`` sites or more; ``lines`` has line and site."""
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    low, high = min_sites * (1 - MARGIN), min_sites * (1 + MARGIN)
    spread = spread.filter(F.col("sites") >= low).checkpoint()
    near = spread.filter(F.col("sites") <= high).select("line")
    if _few(near, broadcast_lines):
        pairs = lines.join(F.broadcast(near), "line", "left_semi").distinct()
    else:  # one row for each site of a line travels, not one for each document
        pairs = lines.distinct().join(near, "line", "left_semi")
    exact = pairs.groupBy("line").agg(F.count("*").alias("sites")).filter(F.col("sites") >= min_sites)
    return spread.filter(F.col("sites") > high).select("line").union(exact.select("line"))


def remove_common_lines(
    docs: DataFrame,
    min_sites: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    broadcast_lines: int = BROADCAST_LINES,
) -> DataFrame:
    """Take lines that stand on ``min_sites`` sites or more out of all texts.

    Lines are compared without white space at their ends; empty lines are never
    removed. A document without any line of its own is a copy of a whole
    document rather than a page with boilerplate, and is left whole.

    Returns the input's rows and columns with the text changed, and the columns
    n_lines and n_removed (replaced if the input has them). A null text stays
    null and has no lines. A null site is a site of its own. Repeated rows are
    on the same site and change nothing for others.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        F.struct("*").alias("doc"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key")
    )
    marked = docs.select(
        F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site"),
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key"),
        F.explode(F.array_distinct(F.transform(_lines(F.col(text_col)), _mark))).alias("line"),
    ).filter("line is not null")
    common = shared_lines(marked.select("line", "site"), min_sites, broadcast_lines).checkpoint()
    hits = marked.join(F.broadcast(common) if _few(common, broadcast_lines) else common, "line", "left_semi").groupBy("row_key").agg(F.collect_set("line").alias("common"))
    lines = _lines(F.col("text"))
    is_common = lambda x: F.coalesce(F.array_contains("common", _mark(x)), F.lit(False))
    kept = F.when(F.col("common").isNotNull(), F.array_join(F.filter(lines, lambda x: ~is_common(x)), "\n"))
    joined = rows.join(hits, "row_key", "left").withColumn("kept", kept)
    cut = F.coalesce(F.btrim("kept", F.lit(" \t\r\f\v\n")) != "", F.lit(False))
    text = F.when(cut, F.col("kept")).otherwise(F.col("text"))
    n_lines = F.coalesce(F.size(lines), F.lit(0)).cast("bigint")
    n_removed = F.when(cut, F.size(F.filter(lines, is_common))).otherwise(0).cast("bigint")
    doc = F.col("doc").withField(text_col, text).withField("n_lines", n_lines).withField("n_removed", n_removed)
    return joined.select(doc.alias("doc")).select("doc.*")


def documents_without_common_lines(spark, sf_dir: str) -> DataFrame:
    """Documents without the lines that stand on eight sources or more."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    return remove_common_lines(docs)
