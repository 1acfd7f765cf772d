"""Common lines against exact counts of sites."""

import random
from collections import defaultdict

from absentia.llm.common_lines import remove_common_lines

SCHEMA = "doc_id bigint, text string, source string, n_removed string"


def brute_force(rows, min_sites):
    sites = defaultdict(set)
    for _, text, source, _ in rows:
        for line in (text or "").split("\n"):
            if line.strip(" \t\r\f\v"):
                sites[line.strip(" \t\r\f\v")].add(source)
    common = {line for line, where in sites.items() if len(where) >= min_sites}
    out = []
    for doc, text, _, _ in rows:
        lines = text.split("\n") if text is not None else []
        kept = [x for x in lines if x.strip(" \t\r\f\v") not in common]
        new = "\n".join(kept)
        if text is None or len(kept) == len(lines) or not new.strip(" \t\r\f\v\n"):
            out.append((doc, text, len(lines), 0))
        else:
            out.append((doc, new, len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_equals_exact_counts(spark):
    rng = random.Random(6)
    shared = {f"notice number {k}": k for k in range(2, 30)}  # stands on k sites
    rows = []
    for site in range(30):
        for _ in range(3):
            lines = [f"own line {rng.random()} of some length" for _ in range(rng.randrange(1, 12))]
            lines += [rng.choice(["", "  "]) + x for x, k in shared.items() if site < k and rng.random() < 0.9]
            rng.shuffle(lines)
            rows.append((len(rows), "\n".join(lines), f"site {site}", None))
    rows += [(500, None, "s", None), (501, "", "s", None), (502, "\n\n", None, None), (503, "notice number 29", "s", None)]
    got = remove_common_lines(spark.createDataFrame(rows, SCHEMA), min_sites=8)
    assert got.columns == ["doc_id", "text", "source", "n_removed", "n_lines"]
    found = sorted(((r.doc_id, r.text, r.n_lines, r.n_removed) for r in got.collect()), key=str)
    assert found == brute_force(rows, 8)
    shuffled = remove_common_lines(spark.createDataFrame(rows, SCHEMA), min_sites=8, broadcast_lines=0)
    assert sorted(((r.doc_id, r.text, r.n_lines, r.n_removed) for r in shuffled.collect()), key=str) == found


def test_repeats_on_one_site_stay(spark):
    rows = [(i, "menu\nhome", "one site", None) for i in range(40)]
    got = remove_common_lines(spark.createDataFrame(rows, SCHEMA), min_sites=2).collect()
    assert {(r.text, r.n_removed) for r in got} == {("menu\nhome", 0)}


def test_pages_that_are_mostly_boilerplate_lose_it(spark):
    menu = "\n".join(f"a long entry of the menu, number {k}" for k in range(20))
    rows = [(i, f"{menu}\n\npage {i}", f"s{i}", None) for i in range(9)] + [(9, f"{menu}\n ", "s9", None)]
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_common_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: (f"\npage {i}", 20) for i in range(9)} | {9: (f"{menu}\n ", 0)}


def test_repeated_rows_are_treated_alike(spark):
    rows = [(1, f"shared text\na line of site {i} that is longer than it", f"s{i}", None) for i in range(9)]
    got = remove_common_lines(spark.createDataFrame(rows + rows, SCHEMA)).collect()
    assert len(got) == 18 and {r.n_removed for r in got} == {1}


def test_empty_table(spark):
    assert remove_common_lines(spark.createDataFrame([], SCHEMA)).collect() == []
