"""Pack tokenised documents into training sequences of one length.

Each task keeps a fixed number of open sequences. The end of a document (what
is left after whole sequences are cut off) goes to the open sequence that it
fills best. If it fits none, the fullest is topped up with its first part and
emitted. What is still open when a task ends is small; those rests are packed
again by fewer and fewer tasks until one sequence at most is not full.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import arrow_batches, ensure_checkpoint_dir, ship_package
from .words import hash_words, text_slices

CACHED_WORDS = 1_000_000  # about 40 MB
WORDS_AT_ONCE = 2048  # the tokenizer keeps about 1 KB for each word of a call
TEXT_AT_ONCE = 2 << 20  # bytes of text; the arrays made for its words take about 20 times as much
BATCH_BYTES = 4 << 20  # of documents sent to a task's Python worker at a time
FAN_IN = 16  # tasks whose rests one task packs in the next round

_COLUMNS = (
    ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
)


class WordTokenizer:
    """Token ids of whole batches; each distinct word is tokenised once and remembered.

    This gives the ids of whole texts for tokenizers that never join characters
    across white space.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        # Known words by ascending hash, and where each one's ids stand in _ids.
        self._words = np.zeros(0, np.uint64)
        self._first = self._sizes = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: Iterator[str]) -> None:
        parts, sizes = [self._ids], []
        while some := list(islice(words, WORDS_AT_ONCE)):
            found = [x.ids for x in self._tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            sizes += map(len, found)
            parts.append(np.fromiter(chain.from_iterable(found), np.uint32))
        sizes = np.array(sizes, np.int64)
        first = len(self._ids) + np.cumsum(sizes) - sizes
        place = np.searchsorted(self._words, hashes)
        self._words = np.insert(self._words, place, hashes)
        self._first = np.insert(self._first, place, first)
        self._sizes = np.insert(self._sizes, place, sizes)
        self._ids = np.concatenate(parts)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text (none for null)."""
        hashes, counts, data, starts, ends = hash_words(texts)
        kinds, example, kind = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._words) > CACHED_WORDS:
            self._forget()
        new = np.flatnonzero(~np.isin(kinds, self._words, assume_unique=True))
        self._learn(kinds[new], (data[starts[i] : ends[i]].tobytes().decode() for i in example[new]))
        at = np.searchsorted(self._words, kinds)
        size = self._sizes[at][kind]
        ends_at = np.cumsum(size)
        ids = self._ids[np.repeat(self._first[at][kind] - (ends_at - size), size) + np.arange(int(size.sum()))]
        cuts = np.concatenate([[0], ends_at])[counts]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield ids[a:b]


@lru_cache(maxsize=1)
def shared_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs, so that later tasks know the words of earlier ones."""
    return WordTokenizer(definition)


class Packer:
    """Places pieces of documents in open sequences; finished pieces collect in ``rows``."""

    def __init__(self, length: int, windows: int, first_id: int, keep_ids: bool):
        self.length, self.windows, self.next_id, self.keep_ids = length, windows, first_id, keep_ids
        self.open: list[list] = []  # [tokens, pieces]
        self.rows: list[tuple] = []

    def add(self, doc, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        while len(ids) >= self.length:
            self._emit([(doc, start, ids[: self.length], doc_tokens)])
            start, ids = start + self.length, ids[self.length :]
        if not len(ids):
            return
        fits = [w for w in self.open if w[0] + len(ids) <= self.length]
        if fits:
            best = max(fits, key=lambda w: w[0])
        elif len(self.open) < self.windows:
            best = [0, []]
            self.open.append(best)
        else:
            best = max(self.open, key=lambda w: w[0])
            room = self.length - best[0]
            best[1].append((doc, start, ids[:room], doc_tokens))
            self._emit(best[1])
            start, ids = start + room, ids[room:]
            best[:] = [0, []]
        best[0] += len(ids)
        best[1].append((doc, start, ids.copy(), doc_tokens))
        if best[0] == self.length:
            self._emit(best[1])
            self.open.remove(best)

    def _emit(self, pieces: list[tuple]) -> None:
        at = 0
        for doc, start, ids, doc_tokens in pieces:
            data = ids.astype("<u4").tobytes()
            kept = data if self.keep_ids else None
            self.rows.append((doc, start, len(ids), crc32(data), doc_tokens, self.next_id, at, kept))
            at += len(ids)
        self.next_id += 1

    def rests(self, last: bool) -> None:
        """Hand over what is open: for another round, or as finished sequences if this is the last."""
        pieces = [p for w in self.open for p in w[1]]
        self.open = []
        if last:
            self.windows = 1
            for piece in pieces:
                self.add(*piece)
            for _, rest in self.open:
                self._emit(rest)
        else:
            self.rows += [(d, s, len(i), None, n, None, None, i.astype("<u4").tobytes()) for d, s, i, n in pieces]

    def take(self, id_type: pa.DataType) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        names = ["doc_id", *[c for c, _ in _COLUMNS]]
        kinds = [id_type, *[t for _, t in _COLUMNS]]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = 2048,
    windows: int = 32,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_ids: bool = False,
) -> DataFrame:
    """Tokenise documents, close each with ``end_id`` and pack them into sequences of ``length`` ids.

    ``tokenizer_path`` names a definition for the tokenizers library on the
    driver; the text of that file is sent to the tasks.

    Returns one row per piece of a document: doc_id, start (ids of the document
    before the piece), length, ids_crc32 (of the ids as little-endian 32-bit
    numbers), doc_tokens (ids of the whole document), sequence_id, offset (of
    the piece in its sequence) and, with ``keep_ids``, ids in that binary form.
    All sequences but at most one are full. A null or empty text is a document
    of ``end_id`` alone. Repeated rows are documents of their own. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
        "sequence_id bigint, offset bigint, ids binary"
    )

    def packer(round_: int) -> Packer:
        return Packer(length, windows, (round_ << 56) + (TaskContext.get().partitionId() << 32), keep_ids)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, own, id_type = shared_tokenizer(definition.value), packer(0), pa.int64()
        end = np.array([end_id], np.uint32)
        for batch in batches:
            id_type = batch["doc_id"].type
            for part in text_slices(batch["text"], TEXT_AT_ONCE):
                for doc, ids in zip(batch["doc_id"][part].to_pylist(), tokenizer.encode(batch["text"][part])):
                    own.add(doc, 0, np.concatenate([ids, end]), len(ids) + 1)
                yield own.take(id_type)
        own.rests(last=False)
        yield own.take(id_type)

    def again(round_: int, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, id_type = packer(round_), pa.int64()
            for batch in batches:
                id_type = batch["doc_id"].type
                for doc, start, tokens, data in zip(*(batch[c].to_pylist() for c in ("doc_id", "start", "doc_tokens", "ids"))):
                    own.add(doc, start, np.frombuffer(data, "<u4"), tokens)
            own.rests(last)
            yield own.take(id_type)

        return run

    with arrow_batches(spark, BATCH_BYTES):
        packed = rows.mapInArrow(first, schema).checkpoint()
    tasks, round_, done = packed.rdd.getNumPartitions(), 0, []
    while True:
        done.append(packed.filter("sequence_id is not null"))
        if round_ and tasks == 1:
            break
        tasks, round_ = math.ceil(tasks / FAN_IN), round_ + 1
        rests = packed.filter("sequence_id is null").repartition(tasks)
        packed = rests.mapInArrow(again(round_, tasks == 1), schema).checkpoint()
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out if keep_ids else out.drop("ids")


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """All documents in sequences of 2048 ids of the word-based public tokenizer, each closed with id 1."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, end_id=1)
