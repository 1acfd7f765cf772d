"""Near-duplicate groups against a comparison of all pairs of shingle sets."""

import random
import re

from absentia.llm.near_duplicates import near_duplicates, without_near_duplicates

SCHEMA = "doc_id bigint, text string, component_id string"


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def brute_force(rows, width, percent):
    """{doc_id: (set size, smallest reachable id)} for rows with distinct ids."""
    sets = {doc: shingles(text, width) for doc, text, _ in rows}
    root = {doc: doc for doc in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {doc: (len(sets[doc]), find(doc)) for doc in ids}


def made_up_documents(seed=5):
    """Invented texts: families of edited copies, exact copies, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(500)]
    rows, doc = [], 0
    for _ in range(12):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([5, 40, 150]))]
        for _ in range(rng.choice([1, 2, 8])):
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((doc, " ".join(copy), "x"))
            doc += rng.choice([1, 7])
    odd = [None, "", " \t\n", "one", "ONE", "one two", "One\ttwo\n", "one two three", "Ä b c", "ä b c"]
    return rows + [(1000 + i, text, None) for i, text in enumerate(odd)]


def test_groups_equal_all_pairs(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    for width, percent in ((3, 85), (5, 80)):
        got = near_duplicates(docs, width=width, percent=percent).collect()
        want = brute_force(rows, width, percent)
        assert len(got) == len(rows)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_chain_joins_documents_that_are_not_similar_themselves(spark):
    """Each text shares most shingles with the next; the ends share few."""
    words = [f"c{i}" for i in range(260)]
    rows = [(i, " ".join(words[6 * i : 6 * i + 140]), None) for i in range(20)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), width=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == {k: v[1] for k, v in brute_force(rows, 3, 85).items()}
    assert {r.component_id for r in got} == {0}


def test_repeated_and_null_ids(spark):
    rows = [(1, "a b c d e f", None), (1, "a b c d e f", None), (None, "a b c d e f", None), (3, None, None)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in got) == [
        ("1", "1", True), ("1", "1", True), ("3", "3", True), ("None", "None", True)
    ]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(docs).collect() == []
    assert without_near_duplicates(docs).collect() == []


def test_one_document_of_each_group_stays(spark):
    rows = made_up_documents(seed=9)
    kept = without_near_duplicates(spark.createDataFrame(rows + rows[:3], SCHEMA))
    want = {doc for doc, (_, root) in brute_force(rows, 5, 80).items() if doc == root}
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(want)
