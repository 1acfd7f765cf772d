"""Hashes of the words and word runs of whole Arrow batches of texts.

A word is a longest run of bytes other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
Texts are hashed straight from the batch's UTF-8 buffer with array operations,
so no Python object is made per word. Everything here runs inside tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0xD6E8FEB86659FD93)
_ONE = np.uint64(1)
# Bytes hashed at a time: the arrays made on the way take about 40 times as much.
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), _BASE, np.uint64)
    out[0] = _ONE
    return np.multiply.accumulate(out)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each starts, with the end of the last; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a text's first byte always starts anew."""
    inside = ~is_space(data)
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    first = bounds[(bounds > 0) & (bounds < len(data))]
    start[first] = inside[first]
    end = inside.copy()
    end[:-1] &= ~inside[1:]
    end[first - 1] = inside[first - 1]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def hash_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of a batch.

    Returns the 64-bit hashes, the number of words before each text (one more
    entry than texts), and the batch's bytes with the words' starts and ends.
    ``lower`` reads A-Z as a-z and leaves all other letters alone.
    """
    data, offsets = text_buffer(texts)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    starts, ends = word_spans(data, offsets)
    counts = np.searchsorted(starts, offsets)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + CHUNK_BYTES)))
        hashes[at:to] = _hash_spans(data, starts[at:to], ends[at:to])
        at = to
    return hashes, counts, data, starts, ends


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    values = data[place + np.repeat(starts, lengths)].astype(np.uint64) + _ONE
    sums = np.add.reduceat(values * _powers(int(lengths.max()))[place], first)
    return mix(sums ^ (lengths.astype(np.uint64) << np.uint64(48)))


def hash_runs(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words (none if there are fewer)."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    # Doubling: a run of 2k words is two runs of k, so few passes serve any width.
    span, part, done = 1, words, 0
    while True:
        if width & span:
            out = mix(out * _BASE + part[done : done + n])
            done += span
        if done == width:
            return out
        part = mix(part[: len(part) - span] * _BASE + part[span:])
        span *= 2


def text_slices(column: pa.Array, most_bytes: int = 8 << 20) -> Iterator[slice]:
    """Split a batch into runs of rows of about ``most_bytes`` of text (one row at least)."""
    _, offsets = text_buffer(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1)
        yield slice(at, to)
        at = to
