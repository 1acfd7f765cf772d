"""Near-duplicate documents: banded MinHash candidates, Bayesian pruning, exact verification.

Every text becomes its set of word shingles, a digest of that set and a MinHash
signature. Documents with equal sets form one class at once, so a huge group of
copies is one row from here on. Signatures are cut into bands; classes that share
a band are candidates. Their signatures are compared batch by batch, and a pair is
dropped as soon as the posterior chance that it reaches the threshold falls below
``miss``. Survivors are verified on their full shingle sets (see
:mod:`.similar_groups`, which also deals with large bands).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, ship_package
from .id_filter import id_filter
from .similar_groups import shingle_sets, similar_groups
from .words import mix, text_slices

BATCH = 16  # signature values compared per pruning step


def band_count(rows: int, percent: int, miss: float) -> int:
    """Bands of ``rows`` values that miss a pair at exactly the threshold with chance ``miss``."""
    return math.ceil(math.log(miss) / math.log(1 - (percent / 100) ** rows))


def least_matches(size: int, percent: int, miss: float) -> list[tuple[int, int]]:
    """(values compared, fewest matches to stay) after each batch.

    With a uniform prior the similarity of a pair with m matches in n values
    follows Beta(m + 1, n - m + 1); a pair stays while the chance of reaching
    the threshold is at least ``miss``.
    """
    grid = (np.arange(4000) + 0.5) / 4000
    above = grid >= percent / 100
    steps = []
    for n in range(BATCH, size + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(grid) + (n - m) * np.log1p(-grid)
            weight = np.exp(log - log.max())
            if weight[above].sum() >= miss * weight.sum():
                break
        steps.append((n, m))
    return steps


def _sign(width: int, size: int, rows: int):
    rng = np.random.default_rng(7)
    factor = rng.integers(0, 1 << 31, size, np.uint32) * np.uint32(2) + np.uint32(1)
    shift = rng.integers(0, 1 << 32, size, np.uint32)
    salt = mix(np.arange(1, size // rows + 1, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"], 2 << 20):
                part = batch.slice(part.start, part.stop - part.start)
                sets = list(shingle_sets(part["text"], width))
                counts = np.array([len(s) for s in sets], np.int64)
                signature = np.zeros((len(sets), size), np.uint32)
                digest = np.zeros((2, len(sets)), np.uint64)
                full = np.flatnonzero(counts)
                if len(full):
                    values = np.concatenate(sets)
                    first = (np.cumsum(counts) - counts)[full]
                    digest[0, full] = np.add.reduceat(values, first)
                    digest[1, full] = np.bitwise_xor.reduceat(mix(values), first)
                    short = (values >> np.uint64(32)).astype(np.uint32)
                    for k in range(size):
                        signature[full, k] = np.minimum.reduceat(short * factor[k] + shift[k], first)
                keys = np.zeros((len(sets), size // rows), np.uint64) + salt
                for r in range(rows):
                    keys = mix(keys + signature[:, r::rows])
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        pa.array(counts),
                        pa.array(digest[0].view(np.int64), mask=counts == 0),
                        pa.array(digest[1].view(np.int64), mask=counts == 0),
                        pa.array([s.tobytes() for s in signature], pa.binary()),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(len(sets) + 1) * (size // rows), pa.int32()),
                            pa.array(keys.view(np.int64).ravel()),
                        ),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "signature", "bands"],
                )

    return run


class MatchingValues:
    """Pairs of signatures that may still reach the threshold after each batch of values."""

    sharp = False

    def __init__(self, steps: list[tuple[int, int]]):
        self.steps = steps

    def load(self, sketches: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(sketches.to_pylist()), np.uint32).reshape(len(sketches), -1)

    def alive(self, left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
        left = np.broadcast_to(left, right.shape)
        live, matches, done = np.arange(len(right)), np.zeros(len(right), np.int64), 0
        for n, least in self.steps:
            matches[live] += (left[live, done:n] == right[live, done:n]).sum(1)
            live, done = live[matches[live] >= least], n
            if not len(live):
                break
        return live


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
    rows: int = 5,
    miss: float = 1e-5,
) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    A document's set holds its distinct runs of ``width`` words (A-Z read as
    a-z); a text of fewer words counts as one run. Two documents are linked if
    their intersection is at least ``percent`` hundredths of their union. A
    linked pair is missed with a chance of about ``miss`` per test.

    Returns one row per input row: doc_id, n_shingles (size of the set),
    component_id (smallest id reachable over links, its own included) and kept
    (doc_id = component_id). Texts that are null, empty or only white space
    have no shingles and are linked with nothing. Rows that repeat an id all
    get the answer of that document; a null id stays alone, with a null
    component, and is kept. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    size = band_count(rows, percent, miss) * rows
    steps = least_matches(size, percent, miss)
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))

    signed = texts.mapInArrow(
        _sign(width, size, rows),
        "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, signature binary, bands array<bigint>",
    ).checkpoint()
    equal = ["n_shingles", "set_a", "set_b"]
    classes = signed.filter("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("first_id")).filter("first_id is not null")
    heads = (
        signed.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .select("doc_id", F.col("n_shingles").alias("n"), F.col("signature").alias("sketch"), "bands")
        .checkpoint()
    )

    members = heads.select("doc_id", F.explode("bands").alias("key"))
    picked = (
        members.groupBy("key")
        .agg(F.min(F.col("doc_id").bitwiseXOR(F.col("key"))).alias("pick"), F.count("*").alias("n"))
        .filter("n > 1")
        .select("key", "n", F.col("pick").bitwiseXOR(F.col("key")).alias("pick"))
    )
    shared = members.join(picked, "key").checkpoint()
    groups = similar_groups(texts, heads, shared, MatchingValues(steps), width, percent)

    answer = classes.join(groups.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        *equal, F.coalesce("root", "first_id").alias("component")
    )
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        signed.select("doc_id", *equal)
        .join(answer, equal, "left")
        .select("doc_id", "n_shingles", own.alias("component_id"), F.coalesce(own == F.col("doc_id"), F.lit(True)).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that stay: one document of each group of near-duplicates, the one with the smallest id.

    Rows that are equal in id and text are one document. Documents without
    words have no near-duplicates and stay.
    """
    lost = near_duplicates(docs, id_col, text_col, **options).filter("not kept").select(F.col("doc_id").alias(id_col)).distinct()
    lost = lost.checkpoint()
    repeated = docs.groupBy(id_col).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(id_col)
    # Rows whose id is neither lost nor repeated stay as they are and need no shuffle.
    doubtful = id_filter(lost.union(repeated))
    rest = doubtful(docs, id_col).join(lost, id_col, "left_anti").dropDuplicates([id_col, text_col])
    return doubtful(docs, id_col, listed=False).unionByName(rest)


def near_duplicate_documents(spark, sf_dir: str) -> DataFrame:
    """Near-duplicates of the documents table: three-word shingles, similarity of 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=3, percent=85)
