"""Language identification by rank-order profiles.

A profile is a language's most frequent letter n-grams (one to three
characters, word boundaries included), in order. A document's own n-grams are
ranked the same way and compared with every profile: each n-gram adds the
difference between its two ranks, or the profile's length if the profile lacks
it. The language with the smallest sum wins.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package

PROFILE = 400  # n-grams in a profile
SAMPLE = 500  # documents per language that a profile is learned from
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ranked_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's n-grams, most frequent first (ties by hash), and their counts."""
    code = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    code = np.concatenate([[0], np.where(_letters()[code], code, 0), [0, 0]]).astype(np.uint32)
    a, b, c = code[:-2], code[1:-1], code[2:]
    inside = b > 0  # an n-gram is placed by its middle character, which must be a letter
    a, b, c = a[inside], b[inside], c[inside]
    pair = a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA77)
    grams = np.concatenate([b, pair, pair * np.uint32(31) + c * np.uint32(0xC2B2AE3D) + np.uint32(1)])
    grams, counts = np.unique(grams, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    return grams[order], counts[order]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            grams, counts = ranked_grams(text.as_py())
            n = len(grams)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang.as_py()] * n, pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts.astype(np.int64))],
                ["lang", "gram", "n"],
            )


def learn_profiles(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE
) -> dict[str, list[int]]:
    """Learn a profile for each language from at most ``sample`` of its documents.

    The sample is the documents with the smallest hashes of their ids. Only ids
    below a bound, set by the language's number of documents, are ranked, so a
    language that fills the corpus ranks no more of them than a rare one. Rows
    without an id, a language or a text are left out. Only the profiles, ``PROFILE``
    numbers for each language, reach the driver.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rows = rows.filter("id is not null and lang is not null and text is not null")
    # About four times the sample passes: too few of them is out of the question.
    share = F.least(F.lit(1.0), 4 * sample / F.count("*")).alias("share")
    shares = rows.groupBy("lang").agg(share)
    place = F.xxhash64("id") / F.lit(2.0**64) + 0.5
    ranked = rows.select("id", "lang").join(F.broadcast(shares), "lang").filter(place <= F.col("share"))
    first = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = ranked.withColumn("k", F.row_number().over(first)).filter(F.col("k") <= sample)
    texts = rows.join(F.broadcast(chosen.select("id", "lang").distinct()), ["id", "lang"]).select("lang", "text")
    totals = texts.mapInArrow(_count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = totals.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= PROFILE)
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.select("lang", "rank", "gram").collect()):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def _judge(profiles: dict[str, list[int]]):
    """A function that gives a text's language and score."""
    langs = sorted(profiles)
    grams = np.unique(np.array([g for p in profiles.values() for g in p], np.uint32))
    ranks = np.full((len(grams) + 1, len(langs)), PROFILE, np.int32)
    for k, lang in enumerate(langs):
        ranks[np.searchsorted(grams, np.array(profiles[lang], np.uint32)), k] = np.arange(len(profiles[lang]))

    def judge(text: str | None) -> tuple[str, float]:
        own = ranked_grams(text)[0][:PROFILE] if text else ()
        if not len(own) or not langs:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
        at[grams[at] != own] = len(grams)
        found = ranks[at]
        apart = np.where(found < PROFILE, np.abs(found - np.arange(len(own))[:, None]), PROFILE).sum(0)
        best = int(apart.argmin())
        rest = np.delete(apart, best)
        other = rest.min() if len(rest) else PROFILE * len(own)
        return langs[best], float(1 - apart[best] / other) if other else 0.0

    return judge


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Name the language of each whole text.

    Returns one row per input row: doc_id, lang_pred and score (0 to 1: how
    much closer the best profile is than the next). A text that is null or has
    no letter is ``und`` with score 0; so is every text if there are no
    profiles. Equal distances go to the first language by name. Other columns
    are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    judge = _judge(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return rows.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def with_known_language(
    docs: DataFrame, profiles: dict[str, list[int]], text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The rows of ``docs`` whose text has a letter, with the language named where it is null.

    Rows whose text is null or has no letter are gone, whatever the profiles.
    Given languages stay; without profiles, so do null ones.
    """
    ship_package(docs.sparkSession)
    judge, at, lang_at = _judge(profiles), docs.columns.index(text_col), docs.columns.index(lang_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array([any(map(str.isalpha, t.as_py() or "")) for t in batch.column(at)], pa.bool_()))
            langs = batch.column(lang_at)
            if profiles and langs.null_count:
                named = [x.as_py() if x.is_valid else judge(t.as_py())[0] for x, t in zip(langs, batch.column(at))]
                batch = batch.set_column(lang_at, batch.schema.field(lang_at), pa.array(named, langs.type))
            yield batch

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark, sf_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents, by a hash of the id, is held out of the learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return identify_language(docs, learn_profiles(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
