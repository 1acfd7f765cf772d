"""Repeated passages against a dictionary of all windows."""

import random
import re
from collections import Counter

from absentia.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id bigint, text string, n_words string"


def brute_force(rows, width):
    """[(doc_id, n_words, n_removed, kept_text)] in the order of the rows."""
    texts = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text, _ in rows]
    windows = Counter(tuple(t[i : i + width]) for t in texts for i in range(len(t) - width + 1))
    out = []
    for (doc, _, _), words in zip(rows, texts):
        gone = set()
        for i in range(len(words) - width + 1):
            if windows[tuple(words[i : i + width])] > 1:
                gone.update(range(i, i + width))
        kept = [w for i, w in enumerate(words) if i not in gone]
        out.append((doc, len(words), len(gone), " ".join(kept)))
    return out


def compare(spark, rows, width):
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), width=width, sketch_bits=16).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted((tuple(r) for r in got), key=key) == sorted(brute_force(rows, width), key=key)


def test_removal_equals_brute_force(spark):
    rng = random.Random(3)
    word = lambda: rng.choice(["été", "a", "b", "Zug", "zug"]) + str(rng.randrange(400))
    passages = [[word() for _ in range(n)] for n in (34, 35, 36, 80)]
    rows = []
    for doc in range(40):
        text = [word() for _ in range(rng.randrange(90))]
        for passage in rng.sample(passages, rng.randrange(3)):
            at = rng.randrange(len(text) + 1)
            text[at:at] = passage
        rows.append((doc, rng.choice([" ", "\n", " \t "]).join(text), None))
    compare(spark, rows, 35)
    compare(spark, rows, 10)


def test_overlapping_repeats_within_one_text(spark):
    rows = [(1, "x " * 60, None), (2, "x " * 34, None), (3, "a b " * 30, None), (4, "p q r", None)]
    compare(spark, rows, 35)


def test_odd_rows(spark):
    """Null, empty and blank texts, repeated rows and repeated or null ids, other white space."""
    long = " ".join(f"v{i}" for i in range(50))
    rows = [
        (1, None, "z"), (2, "", None), (3, " \n\t", None), (4, long, None), (4, long, None),
        (5, long + " end", None), (None, "only   here", None), (6, long.replace("v0 ", "v0\x0b"), None),
    ]
    compare(spark, rows, 35)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA), sketch_bits=16).collect() == []
