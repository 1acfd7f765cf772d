"""Toxicity scores from a learned term list, tolerant of misspellings and aware of quotation.

Learning uses a bounded sample of labelled documents. Word beginnings that
occur in toxic documents far more often than chance allows become the terms.
A document's words are matched with them through a Levenshtein automaton over
the terms' trie. Each match is weighed by its context: the quotation marks
around it and the number of other matches within a window of words tell talk
about a term from abuse. A logistic model over these few figures gives the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .fuzzy_terms import FuzzyTerms
from .words import hash_words, text_slices

SAMPLE = 12_000  # labelled documents that a model is fitted on
TERMS = 2_000  # longest term list
STEM = range(4, 13)  # letters in a term
WINDOW = 12  # words on each side that count as a match's context
_EDGE = re.compile(r"^[\W_]+|[\W_]+$")
_QUOTES = re.compile("[\"“”„«»]")


@dataclass
class ToxicityModel:
    """Terms, and the weights of the figures that ``document_figures`` gives."""

    terms: list[str]
    weights: list[float]


def _stems(text: str) -> set[str]:
    words = {_EDGE.sub("", w) for w in set(text.lower().split())}
    return {w[:k] for w in words for k in STEM if len(w) >= k}


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each stem, by label; added up per slice of texts."""
    for batch in batches:
        for part in text_slices(batch["text"], 2 << 20):
            part = batch.slice(part.start, part.stop - part.start)
            found = (Counter(), Counter())
            for text, toxic in zip(part["text"], part["toxic"]):
                found[toxic.as_py()].update(_stems(text.as_py()))
            names = list(found[0] | found[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *[pa.array([f[x] for x in names], pa.int64()) for f in found]],
                ["stem", "clean", "toxic"],
            )


def _choose(rows: list[tuple[str, int, int]]) -> list[str]:
    """Of stems that extend each other and mark the same documents, keep the longest."""
    longest: Counter[str] = Counter()
    for stem, toxic, _ in rows:
        for k in range(1, len(stem)):
            longest[stem[:k]] = max(longest[stem[:k]], toxic)
    chosen: dict[str, None] = {}
    for stem, toxic, _ in sorted(rows, key=lambda r: (-r[1], r[0])):
        if longest[stem] < 0.95 * toxic and not any(stem[:k] in chosen for k in range(1, len(stem))):
            chosen[stem] = None
    return list(chosen)[:TERMS]


class _Reader:
    """Finds a model's terms in batches of texts."""

    def __init__(self, terms: list[str]):
        self.terms = FuzzyTerms(terms)

    def figures(self, texts: pa.Array) -> np.ndarray:
        """Per text: exact, misspelled and quoted matches, the densest context, and the share of words matched."""
        out = np.zeros((len(texts), 5))
        hashes, counts, data, starts, ends = hash_words(texts, lower=True)
        _, first, kind = np.unique(hashes, return_index=True, return_inverse=True)
        found = {}
        for k, i in enumerate(first):
            word = data[starts[i] : ends[i]].tobytes().decode("utf-8", "replace").lower()
            if match := self.terms.find(_EDGE.sub("", word)):
                found[k] = match
        hits = np.flatnonzero(np.isin(kind, list(found)))
        cuts = np.searchsorted(hits, counts)
        for d in np.flatnonzero(np.diff(cuts)):
            own = hits[cuts[d] : cuts[d + 1]]
            near = np.searchsorted(own, own + WINDOW, "right") - np.searchsorted(own, own - WINDOW)
            exact = quoted = 0
            for i in own:
                exact += found[kind[i]][1] == 0
                a, b = max(i - WINDOW, counts[d]), min(i + WINDOW, counts[d + 1] - 1)
                before, after = data[starts[a] : starts[i] + 4].tobytes(), data[max(starts[i], ends[i] - 4) : ends[b]].tobytes()
                # An odd number of marks on both sides: the word stands within a quotation.
                quoted += all(len(_QUOTES.findall(x.decode("utf-8", "ignore"))) % 2 for x in (before, after))
            out[d] = exact, len(own) - exact, quoted, near.max(), len(own) / (counts[d + 1] - counts[d])
        out[:, :4] = np.log1p(out[:, :4])
        return out


def _figures(terms: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(terms)
        for batch in batches:
            for part in text_slices(batch["text"]):
                part = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays(
                    [part["toxic"], pa.array(list(reader.figures(part["text"])), pa.list_(pa.float64()))], ["toxic", "figures"]
                )

    return run


def _fit(x: np.ndarray, y: np.ndarray, rounds: int = 30, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method; the first weight is the intercept."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    penalty = np.eye(len(w)) * ridge
    penalty[0, 0] = 1e-6
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += np.clip(step, -3, 3)
    return w


def learn_toxicity(labelled: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit a model on at most ``SAMPLE`` labelled documents, those with the smallest hashes of their ids.

    ``labels`` has the id column and ``toxic`` (0 or 1). Rows without a label or
    a text are left out. Without both kinds of label the model gives every
    text the share of toxic ones (a half if there are none at all).
    """
    ship_package(labelled.sparkSession)
    chosen = labels.filter("toxic in (0, 1)").select(F.col(id_col).alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.filter("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(SAMPLE)
    texts = labelled.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).filter("text is not null")
    sample = texts.join(F.broadcast(chosen), "doc_id").select("toxic", "text")

    n = {row["toxic"]: row["n"] for row in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_clean = n.get(1, 0), n.get(0, 0)
    if not n_toxic or not n_clean:
        share = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
        return ToxicityModel([], [math.log(share / (1 - share)), 0, 0, 0, 0, 0])
    # A stem that marks a documents by chance does so with odds of share ** a; a million stems are tried.
    share = n_toxic / (n_toxic + n_clean)
    least = math.ceil(math.log(1e-7) / math.log(share)) if share < 0.5 else 24
    stems = (
        sample.mapInArrow(_count_stems, "stem string, clean bigint, toxic bigint")
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((F.col("toxic") >= least) & (F.col("toxic") * n_clean >= 30 * F.col("clean") * n_toxic))
        .orderBy(F.desc("toxic"), "stem")
        .limit(10 * TERMS)
    )
    terms = _choose([tuple(r) for r in stems.select("stem", "toxic", "clean").collect()])
    rows = sample.mapInArrow(_figures(terms), "toxic int, figures array<double>").collect()
    weights = _fit(np.array([r["figures"] for r in rows]), np.array([r["toxic"] for r in rows]))
    return ToxicityModel(terms, weights.tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score each whole text: doc_id and score (0 to 1; higher means toxic is likelier).

    A null or empty text has no matches and gets the score of such texts. One
    row per input row; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, weights = _Reader(model.terms), np.array(model.weights)
        for batch in batches:
            for part in text_slices(batch["text"]):
                part = batch.slice(part.start, part.stop - part.start)
                value = reader.figures(part["text"]) @ weights[1:] + weights[0]
                score = 1 / (1 + np.exp(-np.clip(value, -30, 30)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(score)], ["doc_id", "score"])

    return rows.mapInArrow(run, f"doc_id {kind}, score double")


def document_toxicity(spark, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels, by a hash of the id, is held out of the learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return score_toxicity(docs, learn_toxicity(docs, labels.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
