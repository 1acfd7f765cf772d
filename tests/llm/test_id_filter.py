"""No listed id is ever turned away, and few others pass."""

from pyspark.sql import functions as F

from absentia.llm.id_filter import id_filter


def test_all_listed_ids_and_few_others_pass(spark):
    ids = spark.range(0, 50_000, 5).select(F.col("id").alias("doc_id")).union(spark.createDataFrame([(None,)], "doc_id bigint"))
    rows = spark.range(-10, 50_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    rows = rows.union(spark.createDataFrame([(None, None)], "doc_id bigint, text string"))
    listed = id_filter(ids)
    passed = {r.doc_id for r in listed(rows, "doc_id").collect()}
    rest = {r.doc_id for r in listed(rows, "doc_id", listed=False).collect()}
    assert not passed & rest and len(passed) + len(rest) == rows.count()
    assert set(range(0, 50_000, 5)) | {None} <= passed
    assert len(passed) < 10_001 + 0.2 * 40_010


def test_no_ids(spark):
    none = id_filter(spark.createDataFrame([], "doc_id bigint"))
    assert none(spark.range(100), "id").count() == 0
