"""Links found between the groups of one large bucket, against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from absentia.llm.similar_groups import _flag, _join_groups


class AllPairs:
    sharp = False

    def load(self, sketches):
        return np.zeros((len(sketches), 1))

    def alive(self, left, right, left_sizes, right_sizes):
        return np.arange(len(right))


def test_groups_of_a_block_are_joined_through_partner_bits():
    rng = random.Random(2)
    texts = []
    for family in range(6):  # invented words; members of a family differ in the last word only
        words = [f"f{family}w{i}" for i in range(40)]
        texts += [" ".join(words + [f"end{rng.random()}"]) for _ in range(3)]
    ids = list(range(100, 100 + len(texts)))
    roots = [i if i % 2 else 100 for i in ids]  # half of them were joined before
    n = len(ids)
    block = pa.table({"cell": [7] * n, "doc_id": ids, "root": roots, "n": [37] * n, "sketch": [b""] * n})
    flagged = _flag(AllPairs())(block)
    assert flagged.column_names == ["cell", "doc_id", "root", "place", "partners"] and flagged.num_rows == n

    order = rng.sample(range(n), n) + [3]  # rows arrive in any order, and a repeated id twice
    joined = flagged.take(order).append_column("text", pa.array([texts[i] for i in order]))
    links = _join_groups(5, 80)(joined).to_pylist()
    group = dict(zip(ids, roots))
    for link in links:
        a, b = link["a"], link["b"]
        assert (a - 100) // 3 == (b - 100) // 3
        group = {k: group[b] if v == group[a] else v for k, v in group.items()}
    assert all(len({group[100 + 3 * f + k] for k in range(3)}) == 1 for f in range(6))


def test_a_block_of_one_group_has_nothing_to_join():
    block = pa.table({"cell": [7, 7], "doc_id": [1, 2], "root": [1, 1], "n": [3, 3], "sketch": [b"", b""]})
    assert _flag(AllPairs())(block).num_rows == 0
