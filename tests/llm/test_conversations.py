"""Cheapest edits of conversations against a search over all edits. All messages are made up for the test."""

import hashlib
import heapq
import random
import re

from absentia.llm.conversations import cheapest_edits, repair_conversations, repair_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string"
NEEDED = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(rows):
    """Cost, letters and messages of the best edits, found by trying them in order of cost and spelling.

    ``rows`` holds (role, text, fault) with fault '', 'truncated' or 'delete'.
    """
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, at, last, messages = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            return cost, letters, messages
        if (at, last) in done:
            continue
        done.add((at, last))
        new = NEEDED[last]
        name = {"u": "user", "a": "assistant"}[new]
        heapq.heappush(queue, (cost + 5, letters + "I", at, new, messages + ((name, ""),)))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(queue, (cost + 2, letters + "D", at + 1, last, messages))
            if fault != "delete":
                extra = 5 if fault else 0
                heapq.heappush(queue, (cost + 1 + extra, letters + "R", at + 1, new, messages + ((name, text),)))
                if role[:1] == new or (role[:1] == "s" and not last):
                    heapq.heappush(queue, (cost + extra, letters + "K", at + 1, role[:1], messages + ((role, text),)))


def expected(rows):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, sha256) of one conversation's ordered rows."""
    seen, judged, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        role, text = role or "", text or ""
        marks = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not marks else "duplicate" if (role, text) in seen else "" if marks[-1] in ".!?" else "truncated"
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        judged.append((role, text, "delete" if fault in ("blank", "duplicate") else fault))
    initials = [r[0][:1] for r in judged]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    cost, audit, messages = cheapest(judged)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in messages).encode()).hexdigest()
    return gaps, *counts.values(), illegal, cost, audit, digest


def made_up_conversations():
    rng = random.Random(4)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", ""]
    texts = ["Yes.", "No!", "Why?", "and then", "", " \t\n", "Fine. \n", "ä", "so…"]
    talks = {
        conv: [(turn, rng.choice(roles), rng.choice(texts) + rng.choice(["", "", f" {turn}."]))
               for turn in sorted(rng.sample(range(-3, 30), rng.choice([1, 2, 5, 9, 14])))]
        for conv in range(80)
    }
    talks[100] = [(None, "user", "One turn without a number.")]
    talks[101] = [(None, None, None), (2, "user", "Hello."), (5, "assistant", None)]
    talks[102] = [(i, "user" if i % 2 == 0 else "assistant", f"Long talk {i}.") for i in range(700) if i % 90]
    talks[103] = [(0, "user", "Twice."), (0, "user", "Twice."), (1, "assistant", "x" * 200_000 + ".")]
    return talks


def test_report_equals_a_search_over_all_edits(spark):
    talks = made_up_conversations()
    rows = [(conv, *row, "clash") for conv, talk in talks.items() for row in talk]
    random.Random(1).shuffle(rows)
    rows += [(None, 1, "user", "No conversation.", None)]
    ids = spark.createDataFrame([(conv,) for conv in [*talks, 500, 500]], "conv_id bigint")
    got = repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5), ids).collect()
    want = {conv: expected(talk) for conv, talk in talks.items()}
    want[500] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert len(got) == len(want)
    assert {r[0]: tuple(r)[1:] for r in got} == want


def test_repaired_messages_are_well_formed_and_keep_texts(spark):
    talks = made_up_conversations()
    rows = spark.createDataFrame([(conv, *row, None) for conv, talk in talks.items() for row in talk], SCHEMA)
    out = {}
    for r in repair_conversations(rows).collect():
        out.setdefault(r.conv_id, []).append(r)
    digests = {r.conv_id: r.repaired_sha256 for r in repair_report(rows).collect()}
    for conv, messages in out.items():
        kept = sorted((m for m in messages if m.place), key=lambda m: m.place)
        assert re.fullmatch("(s?(ua)+)?", "".join(m.role[0] for m in kept))
        assert hashlib.sha256("\n".join(f"{m.role}:{m.text}" for m in kept).encode()).hexdigest() == digests[conv]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_report(empty).collect() == [] and repair_conversations(empty).collect() == []
    assert cheapest_edits(b"")[0] == 0 and list(cheapest_edits(b"")[1]) == []
