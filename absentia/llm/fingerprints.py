"""Document fingerprints that allow comparing texts of very different length.

A fingerprint keeps every shingle hash below a fixed share of the hash range,
for texts of any length. Which hashes are kept depends on the hash alone, so the
fingerprints of parts can be merged, and the share of one text contained in
another can be estimated however unequal they are. A text none of whose hashes
is that low keeps its lowest one, which still tells it from other texts. All
steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WIDTH = 5  # words in a shingle
KEPT = 0.5  # share of the hashes that is kept: more is more exact, and longer
_HASHES = 1 << 32


def _low(hashes: Column, kept: float) -> Column:
    """The hashes below the bound, in ascending order, or the lowest one if there is none."""
    below = lambda h: F.filter(h, lambda x: x < int(kept * _HASHES))
    lowest = lambda h: F.when(F.size(h) > 0, F.array(F.array_min(h))).otherwise(h)
    return F.array_sort(_let(hashes, lambda h: _let(below(h), lambda low: F.when(F.size(low) > 0, low).otherwise(lowest(h)))))


def fingerprint(text: Column, kept: float = KEPT) -> Column:
    """The kept 32-bit hashes of a text's shingles in ascending order.

    A shingle is ``WIDTH`` consecutive words (runs of anything but ASCII white
    space); a text of fewer words is one shingle, a text without words has
    none. Null counts as empty. ``kept`` is the share of hashes that is kept;
    fingerprints can be compared if theirs is the same.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashed = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        run = lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(h, i + k) for k in range(WIDTH)]), 32)
        return F.when(F.size(h) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(0), F.greatest(F.size(h) - WIDTH, F.lit(0))), run)
        )

    return F.array_distinct(_low(_let(hashed, shingles), kept))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all shingles of two texts (two empty texts: 1)."""
    common = lambda n: F.coalesce(F.try_divide(n, F.size(a) + F.size(b) - n), F.lit(1.0))
    return _let(F.size(F.array_intersect(a, b)), common)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has too (0 if it has none)."""
    return F.coalesce(F.try_divide(F.size(F.array_intersect(a, b)), F.size(a)), F.lit(0.0))


def merge(a: Column, b: Column, kept: float = KEPT) -> Column:
    """Fingerprint of two parts taken together (shingles across the seam are not in it)."""
    return _low(F.array_union(a, b), kept)


def as_text(fingerprint: Column) -> Column:
    """The hashes as one text, in base64 of four bytes each."""
    return F.base64(F.unhex(F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h), 8, "0")), "")))


def with_next(docs: DataFrame, extra: dict[str, Column]) -> DataFrame:
    """Add ``extra`` columns, and the text and those columns of the next smaller doc_id as next_<name>.

    ``docs`` has doc_id and text; the largest id follows the smallest. Ids are
    cut into ranges of about equal size, a few per shuffle partition, and each
    range also gets the first document of the range below it. So texts are sent
    once and no range depends on another.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(docs.approxQuantile("doc_id", [k / ranges for k in range(1, ranges)], 0.2 / ranges)))
    bounds = F.array(*[F.lit(int(c)) for c in cuts]).cast("array<bigint>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(cuts).bit_length()))]).cast("array<int>")
    # Binary search: how many bounds lie below the id.
    below = F.aggregate(
        steps, F.lit(0), lambda at, s: F.when(F.get(bounds, at + s - 1) < F.col("doc_id"), at + s).otherwise(at)
    )
    ranged = docs.withColumn("range", below)
    heads = {r["range"]: r["head"] for r in ranged.groupBy("range").agg(F.max("doc_id").alias("head")).collect()}
    order, head, above = sorted(heads), [None] * (len(cuts) + 1), [None] * (len(cuts) + 1)
    for i, k in enumerate(order):
        head[k], above[k] = heads[k], order[(i + 1) % len(order)]
    at = lambda values, kind: F.get(F.array(*[F.lit(v) for v in values]).cast(f"array<{kind}>"), F.col("range"))
    place = lambda where, guest: F.struct(where.alias("range"), F.lit(guest).alias("guest"))
    own, also = place(F.col("range"), False), place(at(above, "int"), True)
    places = F.when(F.col("doc_id") == at(head, "bigint"), F.array(own, also)).otherwise(F.array(own))
    spread = ranged.select("doc_id", "text", F.explode(places).alias("place")).select("doc_id", "text", "place.*")
    down = Window.partitionBy("range").orderBy("guest", F.desc("doc_id"), "text")
    return (
        spread.repartition(F.col("range"))
        .withColumns(extra)
        .withColumns({f"next_{c}": F.lead(c).over(down) for c in ("text", *extra)})
        .filter(~F.col("guest"))
    )


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, an edited form of it, and compare it with both that and the next document.

    The edited text has its last third (rounded down, in code points) replaced
    by as many code points from the start of the next document in descending
    order of ids. Returns one row per input row: doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next. A null text
    counts as empty. Rows without an id are left out, as they have no place in
    the order; rows that repeat an id follow each other. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = with_next(rows.filter("doc_id is not null"), {"own": fingerprint(F.col("text"))})
    n = F.char_length("text")
    cut = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut))
    rows = rows.select("doc_id", n.cast("bigint").alias("n_chars"), edited.alias("edited"), "own", "next_own")
    rows = rows.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "own",
        fingerprint(F.col("edited")).alias("changed"),
        "next_own",
    )
    return rows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"),
    )


def document_fingerprints(spark, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited text and to the next document."""
    return fingerprint_edits(spark.read.parquet(f"{sf_dir}/documents.parquet"))
