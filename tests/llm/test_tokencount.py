"""Token counts against a unigram tokenizer with the same pieces."""

import os
import random
import tracemalloc

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from reelmart.llm.tokencount import PieceCounter, document_token_counts, read_pieces, token_count, word_counter

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tokenizer():
    pieces = [("<unk>", 0.0)] + [(f"<0x{b:02X}>", 0.0) for b in range(256)] + list(read_pieces(MODEL).items())
    made = Tokenizer(models.Unigram(pieces, 0, True))
    made.pre_tokenizer = pre_tokenizers.Metaspace()
    return made


TEXTS = ["", " ", "  ", "a", " a", "a  b ", "Hello world, again.\nNew line\tand tab", "Éire 😀😀 漢字 ▁x", "zzzzqqqq" * 50, "\x00\x01", "aaaa " * 3000]


def test_counts_equal_the_tokenizer(spark, tokenizer, sf_dir):
    texts = TEXTS + [r[0] for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("text").collect()]
    counter = word_counter(MODEL)
    for text, encoded in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert counter(text) == len(encoded.ids), text[:80]


def test_ties_go_to_the_longer_last_piece():
    rng = random.Random(4)
    for _ in range(60):
        pieces = {"".join(rng.choices("abc", k=rng.randrange(1, 5))): float(-rng.randrange(1, 4)) for _ in range(12)}
        made = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces.items()], 0, False))
        made_min = min([0.0, *pieces.values()])
        counter = PieceCounter(pieces)
        counter.unknown = made_min - 10
        for _ in range(20):
            text = "".join(rng.choices("abc", k=rng.randrange(1, 15)))
            encoded = made.encode(text)
            if 0 not in encoded.ids:
                assert counter.pieces_of(text) == len(encoded.ids)


def test_long_stretches_take_little_memory():
    counter = PieceCounter({"a": -1.0, "ab": -1.5, "bab": -1.0})
    text = "ab" * 200_000
    tracemalloc.start()
    try:
        assert counter.pieces_of(text) == 200_000
        # The automaton copies the text at four bytes a character; nothing else grows with it.
        assert tracemalloc.get_traced_memory()[1] < 4 * len(text) + 100_000
    finally:
        tracemalloc.stop()


def test_column_and_table(spark, sf_dir):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "one two")], "n_tokens long, text string")
    assert [r[0] for r in docs.select(token_count(docs["text"], MODEL)).collect()] == [0, 0, word_counter(MODEL)("one two")]
    assert document_token_counts(spark, sf_dir).columns == ["doc_id", "n_tokens"]
