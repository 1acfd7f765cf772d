"""Exact search for the highest inner products, with pivot bounds.

Vectors of unequal length are lifted to one length by an extra component; the
nearest vectors then are those with the highest inner products. A table holds
the distance of every vector to a set of pivots. By the triangle inequality a
query's and a candidate's distances to one pivot bound the distance between
them from below, and the largest bound over all pivots counts. Candidates are
evaluated in the order of their bounds until no bound can beat the scores found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, new_output_dir, ship_package

PIVOTS = 32
SAMPLE = 2_048  # vectors among which pivots are picked
QUERY_BLOCK = 8_192  # queries that one pass over the table answers, about
STEP = 64  # candidates evaluated per query between two looks at the bounds


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """vec_id and vector: each component x as floor(scale * x).

    Rows whose vector is null or holds a null or non-finite component are left out.
    """
    x = F.col(vector_col).cast("array<double>")
    usable = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(v * scale).cast("bigint"))
    return vectors.filter(F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).cast("bigint").alias("vec_id"), whole.alias("vector")
    )


def vector_matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = flat
    return out


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Candidates with the component that brings them all to the length of the longest."""
    x = vectors.astype(np.float64)
    return np.column_stack([x, np.sqrt(np.maximum(0.0, longest - (x * x).sum(1)))])


def _query_table(queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of the queries to the pivots. Queries have nothing in the extra component, so it adds no score."""
    return _distances(np.column_stack([queries.astype(np.float64), np.zeros(len(queries))]), pivots)


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (x * x).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(0.0, square))


def pick_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors that lie far apart: each next one is the farthest from those picked."""
    picked, apart = [0], np.linalg.norm(sample - sample[0], axis=1)
    while len(picked) < min(count, len(sample)) and apart.max() > 0:
        picked.append(int(apart.argmax()))
        apart = np.minimum(apart, np.linalg.norm(sample - sample[picked[-1]], axis=1))
    return sample[picked]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, smaller ids first among equals; an id counts once per score."""
    order = np.lexsort((ids, -scores))
    scores, ids = scores[order], ids[order]
    new = np.append(True, (scores[1:] != scores[:-1]) | (ids[1:] != ids[:-1]))[: len(ids)]
    return scores[new][:k], ids[new][:k]


def _search(queries, size: int, k: int, longest: float):
    """Top k of one task's candidates for each query of a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_ids, own, own_table = queries.value
        norms = (own.astype(np.float64) ** 2).sum(1)
        scores = [np.zeros(0, np.int64)] * len(own)
        ids = [np.zeros(0, np.int64)] * len(own)
        for batch in batches:
            if not batch.num_rows:
                continue
            names, vectors = batch["vec_id"].to_numpy(), vector_matrix(batch["vector"], size)
            table = batch["distances"].flatten().to_numpy().reshape(len(names), -1)
            for q in range(len(own)):
                bound = np.abs(table[:, 0] - own_table[q, 0])
                for p in range(1, table.shape[1]):
                    np.maximum(bound, np.abs(table[:, p] - own_table[q, p]), out=bound)
                # The inner product is at most this; the margin covers rounding.
                most = (norms[q] + longest - bound * bound) / 2
                most += 1 + 1e-9 * (norms[q] + longest)
                if len(scores[q]) == k:
                    live = np.flatnonzero(most >= scores[q][-1])
                    live = live[np.argsort(-most[live])]
                else:
                    live = np.argsort(-most)
                at, step = 0, STEP
                while at < len(live) and (len(scores[q]) < k or most[live[at]] >= scores[q][-1]):
                    some = live[at : at + step]
                    some = some[names[some] != own_ids[q]]
                    found = vectors[some] @ own[q]
                    scores[q], ids[q] = _best(np.append(scores[q], found), np.append(ids[q], names[some]), k)
                    at, step = at + step, step * 2
        lengths = [len(s) for s in scores]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(own_ids, lengths)), pa.array(np.concatenate(ids)), pa.array(np.concatenate(scores))],
            ["query_id", "vec_id", "score"],
        )

    return run


def highest_inner_products(
    vectors: DataFrame, is_query: str, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Components are made integers (floor of ``scale`` times the value), so scores
    are exact. ``is_query`` is a condition on vec_id that marks the queries; all
    other vectors are candidates for each of them, other queries too. Queries
    are sent to the tasks in blocks of about ``QUERY_BLOCK``, one pass over the
    table for each. A block's matches are written before the next block is
    fetched, so memory does not grow with the number of queries.

    Returns query_id, rank (from 1), vec_id and score, ties by smaller vec_id;
    fewer than ``k`` rows if there are fewer candidates. Null vectors and those
    with null or non-finite components take no part. Shorter vectors count as
    ending in zeros. Rows that repeat an id and its vector count once; several
    vectors under one id all take part, and an id may then occur with several
    scores. Rows without an id are left out. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    rows = integer_vectors(vectors, id_col, vector_col, scale).filter("vec_id is not null")
    square = F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v)
    facts = rows.agg(
        F.max(F.size("vector")).alias("size"), F.max(square).alias("longest"), F.count_if(F.expr(is_query)).alias("queries")
    ).first()
    size, longest = facts["size"] or 0, facts["longest"] or 0.0
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    padded = np.array([r["vector"] + [0] * (size - len(r["vector"])) for r in sample], np.int64).reshape(len(sample), size)
    pivots = pick_pivots(_lifted(padded, longest)) if len(sample) else np.zeros((1, size + 1))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = _distances(_lifted(vector_matrix(batch["vector"], size), longest), pivots)
            starts = pa.array(np.arange(len(table) + 1) * table.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(starts, pa.array(table.ravel()))], ["vec_id", "vector", "distances"]
            )

    table = rows.mapInArrow(measure, "vec_id bigint, vector array<bigint>, distances array<double>").checkpoint()
    blocks = max(1, -(-facts["queries"] // QUERY_BLOCK))
    folder = new_output_dir(spark, "best_matches")
    schema = "query_id bigint, vec_id bigint, score bigint"
    for block in range(blocks):
        own = table.filter(is_query).filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "vector")
        own = own.distinct().toArrow().combine_chunks().to_batches()
        if not own:
            continue
        asked = vector_matrix(own[0]["vector"], size)
        queries = spark.sparkContext.broadcast((own[0]["vec_id"].to_numpy(), asked, _query_table(asked, pivots)))
        table.mapInArrow(_search(queries, size, k, longest), schema).write.mode("append").parquet(folder)
        queries.destroy()
    # A folder that got no file reads as empty, given the schema.
    found = spark.createDataFrame([], schema) if not facts["queries"] else spark.read.schema(schema).parquet(folder).distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, sf_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    return highest_inner_products(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id % 100 = 0")
