"""Whitening of embeddings: the leading principal components, scaled to unit variance.

The covariance matrix is never formed. Vectors are packed into blocks once; each
product of the covariance with a few directions is one pass over the blocks, in
which every task centres its vectors and returns sums of a fixed size. The
components come from these products alone (see :mod:`.eigenpairs`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_output_dir, ship_package
from .eigenpairs import largest_eigenpairs
from .nearest_vectors import integer_vectors, vector_matrix

BLOCK_BYTES = 4 << 20


def _pack(size: int):
    """Vectors as rows of binary matrices of about ``BLOCK_BYTES``."""
    rows = max(1, BLOCK_BYTES // (8 * size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = vector_matrix(batch["vector"], size)
            blocks = [matrix[at : at + rows].tobytes() for at in range(0, len(matrix), rows)]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary())], ["block"])

    return run


def _total(blocks: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all blocks of ``part`` of a block, an array whose shape depends on ``size`` alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for cell in batch["block"]:
                value = part(np.frombuffer(cell.as_buffer(), np.int64).reshape(-1, size))
                total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "part"])

    sums = blocks.mapInArrow(run, f"place bigint, part {kind}").groupBy("place").agg(F.sum("part").alias("total")).toArrow()
    out = np.zeros(len(sums), sums["total"].to_numpy().dtype)
    out[sums["place"].to_numpy()] = sums["total"].to_numpy()
    return out


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[Decimal | None]:
    """Sum over dimensions of (n * x - sum)^2 for each row, exactly; null beyond 38 digits."""
    exact = x.astype(object) if len(x) and float(np.abs(x).max()) * float(np.abs(sums).sum() + np.abs(x).max() * len(sums)) > 1e18 else x
    squares, crossed, own = (exact * exact).sum(1), exact @ sums, sum(int(s) ** 2 for s in sums)
    values = (n * n * int(a) - 2 * n * int(b) + own for a, b in zip(squares, crossed))
    return [Decimal(v) if v < 10**38 else None for v in values]


def whiten(
    vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256
) -> DataFrame:
    """Project every vector on the leading principal components, each scaled to unit variance.

    Components of a vector are made integers first (floor of ``scale`` times the
    value), so sums are exact. Means and covariances are taken over the distinct
    vectors, so copies carry no weight, with their number as the divisor.

    Returns one row per vector and component: vec_id, component (from 1, by
    falling variance), n (distinct vectors), deviation (sum over dimensions of
    (n * x - sum of all x)^2; null beyond 38 digits), whitened, explained (the
    component's share of the total variance) and identity_error (largest entry
    of the whitened vectors' covariance minus the identity, measured in a last
    pass). Components without variance are left out, so equal vectors alone give
    no rows. Null vectors and those with null or non-finite entries are dropped.
    Shorter vectors count as ending in zeros. Repeated rows are all returned.
    Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = integer_vectors(vectors, id_col, vector_col, scale)
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    schema = "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not size:
        return spark.createDataFrame([], schema)
    padded = rows.select("vec_id", F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), size - F.size("vector"))).alias("vector"))
    folder = new_output_dir(spark, "vector_blocks")
    padded.select("vector").distinct().mapInArrow(_pack(size), "block binary").write.parquet(folder)
    blocks = spark.read.parquet(folder)

    facts = _total(blocks, size, lambda x: np.append(x.sum(0), len(x)), "bigint")
    sums, n = facts[:-1], int(facts[-1])
    mean = sums / n
    variance = _total(blocks, size, lambda x: ((x - mean) ** 2).sum(0), "double").sum() / n

    def covariance_times(directions: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred.T @ (centred @ directions)).ravel()

        return _total(blocks, size, part, "double").reshape(size, -1) / n

    values, axes = largest_eigenpairs(covariance_times, size, components)
    real = values > size * np.finfo(float).eps * variance
    values, axes = values[real], axes[:, real]
    if not len(values):
        return spark.createDataFrame([], schema)
    axes = axes / np.sqrt(values)
    error = float(np.abs(axes.T @ covariance_times(axes) - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = vector_matrix(batch["vector"], size)
            whitened = ((x - mean) @ axes).ravel()
            places = pa.array(np.arange(len(x) + 1) * len(values), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"],
                    pa.array(_deviations(x, n, sums), pa.decimal128(38, 0)),
                    pa.ListArray.from_arrays(places, pa.array(whitened)),
                ],
                ["vec_id", "deviation", "whitened"],
            )

    share = F.array(*[F.lit(float(v / variance)) for v in values])
    projected = padded.mapInArrow(project, "vec_id bigint, deviation decimal(38,0), whitened array<double>")
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(share, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark, sf_dir: str) -> DataFrame:
    """All embeddings on their four leading components; a deviation too large for a long is null."""
    whitened = whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("bigint"))
