"""Packed sequences: every id of every document once, no gaps, little padding."""

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from absentia.llm.packing import WordTokenizer, pack_documents

SCHEMA = "doc_id bigint, text string, sequence_id string"
PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(rows, pieces, length):
    tokenizer = Tokenizer.from_file(PATH)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert set(by_doc) == {doc for doc, *_ in rows}
    for doc, text, _ in rows:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        at = 0
        for p in sorted(by_doc[doc], key=lambda p: p.start):
            ids = np.array(want[at : at + p.length], "<u4").tobytes()
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(want), crc32(ids))
            assert p.ids is None or bytes(p.ids) == ids
            at += p.length
        assert at == len(want)
    rest = 0
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= length
        rest += at < length
    assert rest <= 1


def test_every_id_is_in_one_piece(spark):
    rng = random.Random(1)
    words = ["Haus", "river", "été", "x", "don't", "3.14", "漢字", "\U0001f600", "a b", "..."]
    rows = [(i, rng.choice([" ", "\n\n", "  "]).join(rng.choices(words, k=rng.choice([0, 1, 9, 300]))), None) for i in range(150)]
    rows += [(900, None, "a"), (901, "", None), (902, " \t\n ", None), (903, " lead", None), (904, "word " * 3000, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(20)
    check(rows, pack_documents(docs, PATH, end_id=1, length=64, windows=4, keep_ids=True).collect(), 64)


def test_repeated_rows_are_packed_each(spark):
    docs = spark.createDataFrame([(1, "same text", None)] * 5, SCHEMA)
    pieces = pack_documents(docs, PATH, end_id=1, length=2048).collect()
    assert len(pieces) == 5 and len({(p.sequence_id, p.offset) for p in pieces}) == 5


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), PATH, end_id=1).collect() == []


def test_words_are_tokenised_in_small_lots():
    with open(PATH, encoding="utf-8") as file:
        tokenizer = WordTokenizer(file.read())
    inner, lots = tokenizer._tokenizer, []

    class Counting:
        def encode_batch_fast(self, words, **options):
            lots.append(len(words))
            return inner.encode_batch_fast(words, **options)

    tokenizer._tokenizer = Counting()
    text = " ".join(f"w{i}" for i in range(5000))
    (ids,) = tokenizer.encode(pa.array([text]))
    assert ids.tolist() == inner.encode(text, add_special_tokens=False).ids
    assert sum(lots) == 5000 and max(lots) <= 2048
