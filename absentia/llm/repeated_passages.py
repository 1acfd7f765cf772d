"""Removal of passages that occur more than once in a collection of texts.

A window is a run of ``width`` consecutive words. A window is removed wherever
it occurs if the same words also start somewhere else. The steps:

1. Every window has an anchor: its smallest hash of ``ANCHOR`` consecutive
   words. Equal windows have equal anchors, and about one position in fifteen
   is an anchor, so anchors are cheap to count. Each task counts its anchors in
   a count-min sketch; the sketches are merged by aggregation. A merged count
   is never too low, so a window whose anchor counts once is certainly unique.
2. All other windows are grouped exactly. Each batch of texts sends its
   windows' hashes, every hash once, to the shard that owns them; shards answer
   with the places whose window occurs elsewhere. A window that fills a
   third of all documents so weighs one entry per batch in its shard.
3. The answers are put together per document and the words are taken out.

The sketch has a fixed size (``2 * 2**sketch_bits`` bits are broadcast). Over
far more anchors than that it lets more windows through to step 2, which stays
exact; the result is the same for any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, ship_package
from .words import hash_runs, hash_words, mix, text_slices

ANCHOR = 8
SLICES = 64  # parts in which sketches are merged
_SALT = np.uint64(0x9E3779B97F4A7C15)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    span, part = 1, values
    while span * 2 <= width:
        part = pick(part[:-span], part[span:])
        span *= 2
    n = len(values) - width + 1
    return pick(part[:n], part[width - span : width - span + n])


def window_anchors(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each window, and the anchors at every place that is one."""
    short = min(ANCHOR, width)
    runs = hash_runs(words, short)
    span = width - short + 1
    anchors = _sliding(runs, span, np.minimum)
    # A place is an anchor if a window that covers it has no smaller hash.
    edge = np.zeros(span - 1, np.uint64)
    best = _sliding(np.concatenate([edge, anchors, edge]), span, np.maximum)
    return anchors, runs[best == runs]


def _cells(anchors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The sketch cell of each anchor in both rows; row two follows row one."""
    shift = np.uint64(64 - bits)
    return (mix(anchors) >> shift).astype(np.int64), (mix(anchors ^ _SALT) >> shift).astype(np.int64) + (1 << bits)


def _documents(batches: Iterator[pa.RecordBatch], width: int, most: int = 4 << 20):
    """Slices of batches with their word hashes and word counts before each text."""
    for batch in batches:
        for part in text_slices(batch["text"], most):
            part = batch.slice(part.start, part.stop - part.start)
            words, counts, *_ = hash_words(part["text"])
            yield part, words, counts


def _count(width: int, bits: int):
    """Sketch the anchors of a task: per slice of cells, those counted once and those counted more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for _, words, counts in _documents(batches, width):
            found = [
                window_anchors(words[a:b], width)[1] for a, b in zip(counts[:-1], counts[1:]) if b - a >= width
            ]
            total = sum(max(0, int(n) - width + 1) for n in np.diff(counts))
            if not found:
                continue
            cells, times = np.unique(np.concatenate(_cells(np.concatenate(found), bits)), return_counts=True)
            size = (2 << bits) // SLICES
            cuts = np.searchsorted(cells, np.arange(SLICES + 1) * size)
            rows = []
            for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                own, many = (cells[a:b] - k * size).astype(np.uint32), times[a:b] > 1
                rows.append((k, total if k == 0 else 0, own.tobytes(), own[many].tobytes()))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("slice", "windows", "seen", "many"), r)) for r in rows], _SKETCH
            )

    return run


_SKETCH = pa.schema([("slice", pa.int32()), ("windows", pa.int64()), ("seen", pa.binary()), ("many", pa.binary())])


def _merge(bits: int):
    """Add up one slice of all sketches: a bit for each cell that counts two or more."""
    size = (2 << bits) // SLICES

    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, many, windows = np.zeros(size, bool), np.zeros(size, bool), 0
        for batch in batches:
            windows += sum(batch["windows"].to_pylist())
            for cells, repeated in zip(batch["seen"], batch["many"]):
                cells = np.frombuffer(cells.as_buffer(), np.uint32)
                many[cells[seen[cells]]] = True
                seen[cells] = True
                many[np.frombuffer(repeated.as_buffer(), np.uint32)] = True
        yield pa.RecordBatch.from_pydict(
            {"slice": [key[0].as_py()], "windows": [windows], "bits": [np.packbits(many).tobytes()]},
            pa.schema([("slice", pa.int32()), ("windows", pa.int64()), ("bits", pa.binary())]),
        )

    return run


def _pack(values: np.ndarray) -> bytes:
    """Ascending places as differences, which compress well."""
    return np.diff(values, prepend=0).astype(np.uint32).tobytes()


def _unpack(data: pa.BinaryScalar) -> np.ndarray:
    return np.cumsum(np.frombuffer(data.as_buffer(), np.uint32), dtype=np.int64)


_ASK = pa.schema([("shard", pa.int64()), ("batch", pa.int64()), ("hashes", pa.binary()), ("places", pa.binary()), ("rows", pa.binary())])


def _ask(width: int, bits: int, sketch, shards: int):
    """Send each window that may repeat to its shard.

    Places count windows over the whole batch, by the index of the first word.
    The batch's own row (shard below 0) holds the places already known to
    repeat within the batch, and the texts' keys and word counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = sketch.value
        own = TaskContext.get().partitionId() << 32
        for part, words, counts in _documents(batches, width):
            own += 1
            places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for a, b in zip(counts[:-1], counts[1:]):
                if b - a < width:
                    continue
                anchors, _ = window_anchors(words[a:b], width)
                maybe = np.ones(len(anchors), bool)
                for cells in _cells(anchors, bits):
                    maybe &= (repeated[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1
                found = np.flatnonzero(maybe)
                if len(found):
                    places.append(found + a)
                    hashes.append(hash_runs(words[a:b], width)[found])
            places, hashes = np.concatenate(places), np.concatenate(hashes)
            kinds, first, kind, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            known = places[times[kind] > 1]
            shard = (kinds % np.uint64(shards)).astype(np.int64)
            order = np.lexsort((places[first], shard))
            cuts = np.searchsorted(shard[order], np.arange(shards + 1))
            rows = [(-own, own, b"", _pack(known), part["row_key"].to_numpy().tobytes() + counts.astype(np.int64).tobytes())]
            for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                if b > a:
                    at = order[a:b]
                    many = np.packbits(times[at] > 1).tobytes()
                    rows.append((k, own, kinds[at].tobytes(), _pack(places[first[at]]), many))
            yield pa.RecordBatch.from_pylist([dict(zip(_ASK.names, r)) for r in rows], _ASK)

    return run


def _answer(table: pa.Table) -> pa.Table:
    """Of one shard's windows, the places whose window also occurs in another batch."""
    if not len(table) or table["shard"][0].as_py() < 0:
        return table.select(["batch", "places", "rows"])
    lists = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["hashes"]]
    _, kind, times = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    elsewhere = np.split(times[kind] > 1, np.cumsum([len(x) for x in lists])[:-1])
    places = [_pack(_unpack(at)[found]) for at, found in zip(table["places"], elsewhere)]
    return pa.table({"batch": table["batch"], "places": pa.array(places, pa.binary()), "rows": pa.nulls(len(table), pa.binary())})


def _cover(width: int):
    """Put a batch's answers together: per text, the runs of words to remove."""

    def run(table: pa.Table) -> pa.Table:
        starts = np.unique(np.concatenate([_unpack(x) for x in table["places"]]))
        own = np.frombuffer(next(x for x in table["rows"] if x.is_valid).as_buffer(), np.int64)
        keys, counts = own[: len(own) // 2], own[len(own) // 2 :]
        cuts = np.searchsorted(starts, counts)
        out = {"row_key": [], "runs": []}
        for k in np.flatnonzero(np.diff(cuts)):
            own = starts[cuts[k] : cuts[k + 1]] - counts[k]
            new = np.flatnonzero(np.diff(own, prepend=-width - 1) > width)
            last = np.append(new[1:], len(own)) - 1
            out["row_key"].append(int(keys[k]))
            out["runs"].append(np.stack([own[new], own[last] + width], 1).ravel().tolist())
        return pa.table(out, pa.schema([("row_key", pa.int64()), ("runs", pa.list_(pa.int64()))]))

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, n_removed, kept = [], [], []
        for text, runs in zip(batch["text"], batch["runs"]):
            words = text.as_buffer().to_pybytes().split() if text.is_valid else []
            n_words.append(len(words))
            runs = runs.as_py() or []
            for a, b in zip(runs[-2::-2], runs[::-2]):
                del words[a:b]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 50, sketch_bits: int = 27
) -> DataFrame:
    """Take every passage of ``width`` or more words out of all places where it repeats.

    Words are runs of anything but ASCII white space and are compared as they
    are. Each word covered by a window of ``width`` words that also starts
    elsewhere (in another row or the same one, overlapping or not) is removed;
    all windows are judged on the input.

    Returns one row per input row: doc_id, n_words, n_removed and kept_text
    (the remaining words joined by one space). A null text has no words and an
    empty kept_text. Repeated rows repeat each other's passages. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    texts = texts.withColumn("row_key", F.xxhash64("doc_id", "text"))

    slices = (
        texts.select("text")
        .mapInArrow(_count(width, sketch_bits), "slice int, windows bigint, seen binary, many binary")
        .groupBy("slice")
        .applyInArrow(_merge(sketch_bits), "slice int, windows bigint, bits binary")
        .collect()  # SLICES rows that together hold one fixed-size sketch
    )
    size = (2 << sketch_bits) // SLICES // 8
    repeated = np.zeros(SLICES * size, np.uint8)
    for row in slices:
        repeated[row["slice"] * size : (row["slice"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    shards = max(32, sum(row["windows"] for row in slices) // 4_000_000)
    sketch = spark.sparkContext.broadcast(repeated)

    runs = (
        texts.select("row_key", "text")
        .mapInArrow(_ask(width, sketch_bits, sketch, shards), "shard bigint, batch bigint, hashes binary, places binary, rows binary")
        .groupBy("shard")
        .applyInArrow(_answer, "batch bigint, places binary, rows binary")
        .groupBy("batch")
        .applyInArrow(_cover(width), "row_key bigint, runs array<bigint>")
        .dropDuplicates(["row_key"])
    )
    return (
        texts.join(runs, "row_key", "left")
        .select("doc_id", "text", "runs")
        .mapInArrow(_remove, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_removed bigint, kept_text string")
    )


def documents_without_repeats(spark, sf_dir: str) -> DataFrame:
    """Documents with all repeated passages of 35 words taken out, as counts and a digest of what is left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeated_passages(docs, width=35).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
