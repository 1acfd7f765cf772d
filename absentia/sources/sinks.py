"""Writers for job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    mode: str = "overwrite",
    cluster_by: tuple[str, ...] = (),
) -> None:
    """Write Parquet, optionally one folder per value of the partition columns.

    With ``cluster_by``, rows are first range-partitioned on the partition
    columns followed by ``cluster_by``: each task then holds a contiguous
    range and writes one or two files, instead of one file per folder value
    it happens to hold (tasks times values small files). The trailing columns
    split a heavy folder value over several tasks, and sort the rows in each
    file so their min/max statistics prune reads on those columns.
    """
    if partition_by and cluster_by:
        order = [*partition_by, *cluster_by]
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_back(spark: SparkSession, path: str, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Read a written Parquet table with its columns in the given order (partition columns included)."""
    return spark.read.parquet(path).select(*columns)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", rows_per_file: int = 1_000_000) -> None:
    """Headered, comma-separated CSV with '"' quoting; null is an empty field; no index column.

    Texts may span lines, and then one task has to read each file whole; so no
    file gets more than ``rows_per_file`` rows.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("maxRecordsPerFile", rows_per_file)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
