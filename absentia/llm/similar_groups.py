"""Groups of texts with similar shingle sets, from candidates that share a key.

Whatever brings the candidates together (bands of a signature, parts of a
sketch), the steps that follow are the same:

1. Every text of a bucket, that is, with the same key, is compared with one
   picked member, so the work is linear in the size of a bucket. A short sketch
   of each text rules most pairs out; the rest are verified on full shingle sets.
2. A bucket whose members still fall into several groups may hold links that the
   picked member did not show. There, the sketches of all pairs across groups are
   compared, block by block, and the pairs that are left are verified too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .id_filter import id_filter
from .links import connected_groups
from .words import hash_runs, hash_words, text_slices

BLOCK = 256  # texts of one bucket compared in one task at a time
_EMPTY = np.zeros(0, np.uint64)


class Pruning(Protocol):
    """Tells from two texts' sketches and set sizes whether they may still be similar.

    ``sharp`` says that few dissimilar pairs pass.
    """

    sharp: bool

    def load(self, sketches: pa.Array) -> np.ndarray:
        """Sketches as the rows of a matrix."""

    def alive(self, left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
        """Row numbers of the pairs that may be similar; ``left`` may be a single row."""


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    words, counts, *_ = hash_words(texts, lower=True)
    runs = hash_runs(words, width)
    for a, b in zip(counts[:-1], counts[1:]):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        elif b > a:
            yield hash_runs(words[a:b], int(b - a))
        else:
            yield _EMPTY


def _prune(pruning: Pruning):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = pruning.load(batch["left_sketch"]), pruning.load(batch["right_sketch"])
                live = pruning.alive(left, right, batch["n_a"].to_numpy(), batch["n_b"].to_numpy())
                yield batch.select(["a", "b"]).take(pa.array(live))

    return run


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)) or not len(a):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _verify(width: int, percent: int):
    """Keep pairs whose full shingle sets reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, kept = None, _EMPTY
        for batch in batches:
            for part in text_slices(batch["a_text"]):
                part = batch.slice(part.start, part.stop - part.start)
                good, ids, texts = [], part["b"].to_pylist(), part["b_text"]
                for i, own in enumerate(shingle_sets(part["a_text"], width)):
                    if ids[i] != last:  # rows of one picked member mostly follow each other
                        last, kept = ids[i], next(shingle_sets(texts.slice(i, 1), width))
                    good.append(_similar(own, kept, percent))
                yield part.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return run


def _cross_pairs(table: pa.Table, pruning: Pruning) -> Iterator[tuple[int, int]]:
    """Pairs of different groups within a block that survive the pruning."""
    group, sizes = table["root"].to_numpy(), table["n"].to_numpy()
    sketches = pruning.load(table["sketch"].combine_chunks())
    for i in range(len(group) - 1):
        others = i + 1 + np.flatnonzero(group[i + 1 :] != group[i])
        if len(others):
            live = pruning.alive(sketches[i : i + 1], sketches[others], sizes[i : i + 1], sizes[others])
            yield from ((i, int(j)) for j in others[live])


def _flag(pruning: Pruning):
    """Texts of a block that may be similar to one of another group, each with its partners' places as bits."""

    def run(table: pa.Table) -> pa.Table:
        pairs = np.array(list(_cross_pairs(table, pruning)), np.int64).reshape(-1, 2)
        rows = np.unique(pairs)
        partners = np.zeros((len(rows), len(rows)), bool)
        partners[tuple(np.searchsorted(rows, pairs).T)] = True
        kept = table.select(["cell", "doc_id", "root"]).take(pa.array(rows))
        bits = [b.tobytes() for b in np.packbits(partners, axis=1)]
        return kept.append_column("place", pa.array(np.arange(len(rows)), pa.int32())).append_column("partners", pa.array(bits, pa.binary()))

    return run


def _join_groups(width: int, percent: int):
    """Links between different groups of one block; as many as it takes to join them."""

    def run(table: pa.Table) -> pa.Table:
        ids, group, place = table["doc_id"].to_pylist(), table["root"].to_numpy().copy(), table["place"].to_numpy()
        sets = [s for c in table["text"].chunks for s in shingle_sets(c, width)]
        found = []
        for i, bits in enumerate(table["partners"].to_pylist()):
            partner = np.unpackbits(np.frombuffer(bits, np.uint8))[place]
            for j in np.flatnonzero(partner):
                if group[i] != group[j] and _similar(sets[i], sets[j], percent):
                    found.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})

    return run


def _candidates(pruning: Pruning):
    """Pairs of a block that lie in different groups and may be similar."""

    def run(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        pairs = np.array(list(_cross_pairs(table, pruning)), np.int64).reshape(-1, 2)
        a, b = ids[pairs[:, 0]], ids[pairs[:, 1]]
        return pa.table({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    return run


def _cells(mixed: DataFrame) -> DataFrame:
    """Spread each bucket over blocks so that every pair across groups meets in one of them.

    Members of the bucket's main group are compared with all others, not among
    themselves. ``mixed`` has key, doc_id, root, main, n_main and n_rest.
    """
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    own = F.when(F.col("is_main"), blocks("n_main")).otherwise(blocks("n_rest"))
    rows = mixed.withColumn("is_main", F.col("root") == F.col("main"))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("doc_id"), own).cast("int"))
    cell = lambda kind, i, j: F.xxhash64("key", F.lit(kind), i, j)
    across = F.when(
        F.col("is_main"), F.transform(F.sequence(F.lit(0), blocks("n_rest") - 1), lambda j: cell("across", F.col("own"), j))
    ).otherwise(F.transform(F.sequence(F.lit(0), blocks("n_main") - 1), lambda i: cell("across", i, F.col("own"))))
    among = F.when(F.col("is_main"), F.array().cast("array<bigint>")).otherwise(
        F.transform(
            F.sequence(F.lit(0), blocks("n_rest") - 1),
            lambda j: cell("among", F.least("own", j), F.greatest("own", j)),
        )
    )
    return rows.select("doc_id", "root", F.explode(F.concat(across, among)).alias("cell"))


def _with_roots(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs a, b with the group that each of them is in so far (itself if none)."""
    for name in ("a", "b"):
        root = groups.select(F.col("id").alias(name), F.col("root").alias(f"{name}_root"))
        pairs = pairs.join(root, name, "left").withColumn(f"{name}_root", F.coalesce(f"{name}_root", name))
    return pairs


def _merge_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after further links between their members."""
    if links.isEmpty():
        return groups
    bridges = _with_roots(links, groups).select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
    return connected_groups(groups.select(F.col("id").alias("a"), F.col("root").alias("b")).union(bridges))


def similar_groups(texts: DataFrame, heads: DataFrame, shared: DataFrame, pruning: Pruning, width: int, percent: int) -> DataFrame:
    """Map every text that has a similar one to the smallest id of its group (columns id and root).

    ``texts`` has doc_id and text, ``heads`` doc_id, n (set size) and sketch for
    every distinct shingle set. ``shared`` has the members of every bucket: key,
    doc_id, pick (the picked member) and n (members; of a bucket of two, the row
    of the picked one may be missing). Candidate pairs bring only their own texts
    to a shuffle.
    """
    pairs = shared.filter("doc_id <> pick").select(F.col("doc_id").alias("a"), F.col("pick").alias("b")).distinct()
    left = heads.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("sketch").alias("left_sketch"))
    right = heads.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("sketch").alias("right_sketch"))
    likely = (
        pairs.join(left, "a")
        .join(right, "b")
        .filter(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        .select("a", "b", "n_a", "n_b", "left_sketch", "right_sketch")
        .mapInArrow(_prune(pruning), "a bigint, b bigint")
        .checkpoint()
    )

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = pairs.checkpoint()
        wanted = id_filter(pairs.select("a").union(pairs.select("b")))(texts, "doc_id")
        both = pairs
        for name in ("a", "b"):
            own = wanted.select(F.col("doc_id").alias(name), F.col("text").alias(f"{name}_text"))
            both = both.join(own, name)
        return both.select("a", "b", "a_text", "b_text").mapInArrow(_verify(width, percent), "a bigint, b bigint").checkpoint()

    # One link for each document settles most groups. After that, texts travel only for
    # pairs that still lie in two groups, not for every pair within a large one.
    groups = connected_groups(verified(likely.groupBy("a").agg(F.min("b").alias("b"))))
    apart = _with_roots(likely, groups).filter("a_root <> b_root").select("a", "b")
    groups = _merge_groups(groups, verified(apart))

    # Buckets of two members are settled; larger ones may hide links between groups.
    placed = (
        shared.filter("n > 2")
        .join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .withColumn("root", F.coalesce("root", "doc_id"))
    )
    main = (
        placed.groupBy("key", "root")
        .agg(F.count("*").alias("m"))
        .groupBy("key")
        .agg(F.max_by("root", F.struct("m", "root")).alias("main"), F.max("m").alias("n_main"), F.sum("m").alias("n_all"))
        .filter("n_all > n_main")
        .select("key", "main", "n_main", (F.col("n_all") - F.col("n_main")).alias("n_rest"))
    )
    mixed = _cells(placed.join(main, "key")).join(heads.select("doc_id", "n", "sketch"), "doc_id")
    blocks = mixed.select("cell", "doc_id", "root", "n", "sketch").groupBy("cell")
    if pruning.sharp:
        # Most pairs are found in many buckets; each is verified once.
        hidden = blocks.applyInArrow(_candidates(pruning), "a bigint, b bigint").distinct()
        return _merge_groups(groups, verified(hidden))
    # Many pairs are left, of few texts: these travel once for each block, not for each pair.
    flagged = blocks.applyInArrow(_flag(pruning), "cell bigint, doc_id bigint, root bigint, place int, partners binary").checkpoint()
    more = (
        flagged.join(id_filter(flagged.select("doc_id"))(texts, "doc_id"), "doc_id")
        .groupBy("cell")
        .applyInArrow(_join_groups(width, percent), "a bigint, b bigint")
        .checkpoint()
    )
    return _merge_groups(groups, more)
