"""Similarity join of documents by parity sketches.

The sketch of a shingle set is a long row of bits, of which every shingle flips
one. Bits that differ between two sketches come from shingles that only one of
the sets has, so their number is at most the size of the symmetric difference,
and that is small for similar sets of known size.

* Sketches are cut into more parts than similar sets can differ in, so such sets
  agree in some part. Parts are short enough to hold a few shingles each and are
  sent as digests of their set bits; documents with an equal part are candidates.
* How far similar sets may differ depends on their size. Documents are put into
  bands by size: each looks for partners in its own band and the one below.
* A second, short sketch rules out most candidates by its differing bits; the
  others are verified on their full shingle sets (see :mod:`.similar_groups`).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, ship_package
from .similar_groups import shingle_sets, similar_groups
from .words import mix, text_slices

SHORT_BITS = 1024
SHARD_PARTS = 2_000_000  # parts brought together in one task, about
SMALL = 8  # sets under one key that are paired at once; similar sets share many keys, and each pair stays once
ROUNDS = 8  # layouts tried for a set with many empty parts


class Bands:
    """Size bands and the number of parts that sketches are cut into in each of them."""

    def __init__(self, percent: int, largest: int):
        self.starts, self.differences, self.parts = [1], [], []
        while self.starts[-1] <= largest:
            last = self.starts[-1]
            # No set is similar to one two bands below.
            self.starts.append(max(last + 1, (last - 1) * 100 // percent + 1))
            most = (self.starts[-1] - 1) * (100 - percent) // percent
            self.differences.append(most)
            self.parts.append(self._enough_parts(last, most))
        self.starts, self.differences, self.parts = (np.array(x, np.int64) for x in (self.starts, self.differences, self.parts))

    @staticmethod
    def _enough_parts(size: int, most: int) -> int:
        """Parts of which a set of ``size`` shingles mostly fills more than ``most``."""
        parts = most + 1
        while most:
            empty = parts * math.exp(-size / parts)
            if parts - most > empty + math.sqrt(empty):
                break
            parts += 1
        return parts

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, sizes, side="right") - 1


def _layout(values: np.ndarray, first: np.ndarray, sizes: np.ndarray, band: np.ndarray, parts: np.ndarray, salt: int):
    """Digest of every part of every set: the exclusive or of its shingles' hashes, 0 if it is empty.

    Returns the digests of all sets in a row and where each set's parts start.
    """
    starts = np.cumsum(parts) - parts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.repeat(first, sizes) + np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    hashed = mix(values[place] + mix(np.uint64(salt) + band.astype(np.uint64))[owner])
    part = ((hashed >> np.uint64(32)) * parts.astype(np.uint64)[owner]) >> np.uint64(32)
    digests = np.zeros(int(parts.sum()), np.uint64)
    np.bitwise_xor.at(digests, starts[owner] + part.astype(np.int64), mix(hashed))
    return digests, starts


def part_keys(values: np.ndarray, sizes: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the sets' parts, with the row number of the set for each.

    ``values`` holds the sets one after the other. Similar sets differ in no more
    parts than their band allows. A set that fills more parts than that agrees
    with every similar set in a filled one, so its empty parts are not sent. A
    set that fills fewer is cut anew in another layout, up to ``ROUNDS`` times; in
    the last one it sends its empty parts too. Of two similar sets, both have
    used the layout in which the first of them stops.
    """
    first, rows = np.cumsum(sizes) - sizes, np.flatnonzero(sizes)
    own = bands.of(sizes[rows])
    rows, band = np.concatenate([rows, rows[own > 0]]), np.concatenate([own, own[own > 0] - 1])
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for salt in range(ROUNDS):
        if not len(rows):
            break
        parts = bands.parts[band]
        digests, starts = _layout(values, first[rows], sizes[rows], band, parts, salt)
        open_ones = np.add.reduceat((digests != 0).astype(np.int64), starts) <= bands.differences[band]
        sent = digests != 0
        if salt == ROUNDS - 1:
            sent |= np.repeat(open_ones, parts)
        number = np.arange(len(digests)) - np.repeat(starts, parts)
        label = mix(((band.astype(np.uint64) << np.uint64(8)) + np.uint64(salt)))
        label = mix(np.repeat(label, parts) + number.astype(np.uint64))
        keys.append(mix(digests[sent] ^ label[sent]))
        owners.append(np.repeat(rows, parts)[sent])
        rows, band = rows[open_ones], band[open_ones]
    return np.concatenate(keys), np.concatenate(owners)


def _short_sketch(values: np.ndarray) -> bytes:
    flips = np.bincount((mix(values) % np.uint64(SHORT_BITS)).astype(np.int64), minlength=SHORT_BITS)
    return np.packbits(flips & 1).tobytes()


class DifferingBits:
    """Pairs whose short sketches differ in no more bits than similar sets of their sizes may."""

    sharp = True

    def __init__(self, percent: int):
        self.percent = percent

    def load(self, sketches: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(len(sketches), -1)

    def alive(self, left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
        most = (left_sizes + right_sizes) * (100 - self.percent) // (100 + self.percent)
        close = 100 * np.minimum(left_sizes, right_sizes) >= self.percent * np.maximum(left_sizes, right_sizes)
        return np.flatnonzero(close & (np.bitwise_count(left ^ right).sum(1) <= most))


def _digest(values: np.ndarray) -> int:
    """One number for a whole set."""
    sums = np.array([np.add.reduce(values), np.bitwise_xor.reduce(mix(values)), len(values)], np.uint64)
    return int(mix(mix(mix(sums[:1] + np.uint64(1)) + sums[1:2]) + sums[2:]).view(np.int64)[0])


def _summarise(width: int):
    """Size, digest and short sketch of every text's shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (s for part in text_slices(batch["text"], 2 << 20) for s in shingle_sets(batch["text"][part], width))
            rows = [(len(s), _digest(s), _short_sketch(s)) if len(s) else (0, None, None) for s in sets]
            sizes, digests, sketches = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), pa.array(sketches, pa.binary())],
                ["doc_id", "n", "digest", "sketch"],
            )

    return run


def _deal(width: int, bands: Bands, shards: int):
    """Keys of all parts, packed by the shard that compares them; sets go by their digest, so copies count once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: set[int] = set()
            for part in text_slices(batch["text"], 4 << 20):
                sets = {_digest(s): s for s in shingle_sets(batch["text"][part], width) if len(s)}
                sets = {name: s for name, s in sets.items() if name not in known}
                known |= sets.keys()
                if not sets:
                    continue
                keys, owners = part_keys(np.concatenate(list(sets.values())), np.array([len(s) for s in sets.values()]), bands)
                shard = (keys % np.uint64(shards)).astype(np.int32)
                order = np.argsort(shard, kind="stable")
                names = np.array(list(sets), np.int64)[owners[order]]
                keys, shard = keys[order], shard[order]
                cuts = np.append(np.flatnonzero(np.append(True, shard[1:] != shard[:-1])), len(shard))
                spans = list(zip(cuts[:-1], cuts[1:]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(shard[cuts[:-1]]),
                        pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
                        pa.array([names[a:b].tobytes() for a, b in spans], pa.binary()),
                    ],
                    ["shard", "keys", "names"],
                )

    return run


def _meet(table: pa.Table) -> pa.Table:
    """Sets of a shard that share a key: pairs if they are up to ``SMALL``, else all members with the key."""
    keys, names = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (("keys", np.uint64), ("names", np.int64)))
    order = np.argsort(keys)
    keys, names = keys[order], names[order]
    same = keys[1:] == keys[:-1]
    shared = np.append(False, same) | np.append(same, False)
    keys, names = keys[shared], names[shared]
    order = np.lexsort((names, keys))
    keys, names = keys[order], names[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (names[1:] != names[:-1]))[: len(keys)]  # copies from other tasks go
    keys, names = keys[new], names[new]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    counts = np.diff(np.append(starts, len(keys)))
    if len(starts):
        # Similar texts meet under many keys. A key is named by its members, and each company of sets stays once.
        company = np.add.reduceat(mix(names.view(np.uint64)), starts)
        once = np.zeros(len(starts), bool)
        once[np.unique(company, return_index=True)[1]] = True
        keys, names = np.repeat(company, counts)[np.repeat(once, counts)], names[np.repeat(once, counts)]
        counts = counts[once]
        starts = np.cumsum(counts) - counts
    picks = np.repeat(names[starts], counts)
    counts = np.repeat(counts, counts)
    many = counts > SMALL
    pairs = [np.zeros((0, 2), np.int64)]
    for step in range(1, SMALL):
        both = (keys[step:] == keys[:-step]) & ~many[step:]
        pairs.append(np.unique(np.column_stack([names[step:][both], names[:-step][both]]), axis=0))
    pairs = np.unique(np.concatenate(pairs), axis=0)
    return pa.table(
        {
            "key": pa.array(np.append(keys[many].view(np.int64), np.zeros(len(pairs), np.int64))),
            "name": pa.array(np.append(names[many], pairs[:, 0])),
            "pick_name": pa.array(np.append(picks[many], pairs[:, 1])),
            "n": pa.array(np.append(counts[many], np.full(len(pairs), 2))),
        }
    )


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Find all documents that are linked by similar shingle sets, directly or through others.

    A document's set holds its distinct runs of ``width`` words (A-Z read as
    a-z); a text of fewer words counts as one run. Two documents are linked if
    their intersection is at least ``percent`` hundredths of their union. No link
    is missed, but for equal 64-bit hashes of different texts.

    Returns one row per input row: doc_id, n_shingles (size of the set) and
    component_id (smallest id reachable over links, its own included). Texts that
    are null, empty or only white space have no shingles and are linked with
    nothing. Repeated rows get the same answer; of several texts under one id,
    links are looked for through one. A null id stays alone, with a null
    component. Other columns are ignored. A task holds 16 bytes for each different
    text that shares a part, so for a huge group of near copies too.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    sets = texts.mapInArrow(_summarise(width), "doc_id bigint, n bigint, digest bigint, sketch binary").checkpoint()
    named = sets.filter("n > 0 and doc_id is not null")
    classes = named.groupBy("digest").agg(F.min("doc_id").alias("first_id")).checkpoint()
    heads = (
        named.join(classes, (F.col("doc_id") == F.col("first_id")) & (sets["digest"] == classes["digest"]), "left_semi")
        .dropDuplicates(["doc_id"])
        .select("doc_id", "n", "sketch")
        .checkpoint()
    )
    facts = named.agg(F.sum("n").alias("shingles"), F.max("n").alias("largest")).first()
    bands = Bands(percent, facts["largest"] or 1)
    # A set sends about one part for every two shingles.
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (facts["shingles"] or 0) // (2 * SHARD_PARTS))
    met = (
        texts.filter("doc_id is not null")
        .mapInArrow(_deal(width, bands, shards), "shard int, keys binary, names binary")
        .groupBy("shard")
        .applyInArrow(_meet, "key bigint, name bigint, pick_name bigint, n bigint")
    )
    ids = lambda name, out: classes.select(F.col("digest").alias(name), F.col("first_id").alias(out))
    shared = met.join(ids("name", "doc_id"), "name").join(ids("pick_name", "pick"), "pick_name")
    shared = shared.select("key", "doc_id", "pick", "n").distinct().checkpoint()
    groups = similar_groups(texts, heads, shared, DifferingBits(percent), width, percent)
    answer = classes.join(groups.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        "digest", F.coalesce("root", "first_id").alias("component")
    )
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sets.join(answer, "digest", "left").select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"))


def joined_documents(spark, sf_dir: str) -> DataFrame:
    """Links between all documents: five-word shingles, similarity of 0.8 or more."""
    return join_similar(spark.read.parquet(f"{sf_dir}/documents.parquet"))
