"""Packed pieces put together again give every document's tokens."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from reelmart.llm.packing import default_tokenizer, pack_documents, packed_documents


def expected(texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [e.ids + [1] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def check(frame, texts):
    rows = frame.collect()
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0
        pieces[r["doc_id"]][r["start"]] = ids
        sequences[r["sequence_id"]].append((r["offset"], r["length"], r["sequence_length"]))
        assert r["doc_tokens"] == len(texts[r["doc_id"]])
    assert {d: [i for _, ids in sorted(p.items()) for i in ids] for d, p in pieces.items()} == texts
    for parts in sequences.values():
        end = 0
        for offset, length, _ in sorted(parts):
            assert offset == end
            end += length
        assert end == parts[0][2] <= 2048 and end & (end - 1) == 0


def test_round_trip_of_odd_texts(spark):
    texts = [None, "", " ", "a", "It's, they'll. 'Tis... U.S.A., 3.14,", "É́é İ ΣΑΣ", "a b\x85c d\x1ce", "<|endoftext|>",
             "Hello <|endoftext|> world, <|ENDOFTEXT|>", "a<|startoftext|>b", "<|EndOfText|>",
             "😀,😀.", "x" * 5000, "one two, three. " * 9000, "word " * 2047, "word " * 2048, "ok,.ok.,", "\x00 \x0b \x0c"]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids int, start string")
    check(pack_documents(docs.coalesce(1), default_tokenizer(), pool_tokens=5000), dict(enumerate(expected(texts))))


def test_documents_table(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = docs.select("doc_id", "text").collect()
    check(pack_documents(docs, default_tokenizer()), dict(zip([r[0] for r in rows], expected([r[1] for r in rows]))))
    assert "ids" not in packed_documents(spark, sf_dir).columns


def test_empty_table_and_null_ids(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer()).count() == 0
    rows = pack_documents(spark.createDataFrame([(None, "a")], "doc_id string, text string"), os.fspath(default_tokenizer())).collect()
    assert [r["doc_id"] for r in rows] == [None] * len(rows) and sum(r["length"] for r in rows) == 2
