"""Count the tokens of texts under a unigram vocabulary without producing them.

An Aho-Corasick automaton lists the vocabulary pieces that end at each
character; dynamic programming carries the best score and its number of pieces.
Of paths that score the same, the one whose last piece is longest wins, as in
unigram tokenizers.
"""

from __future__ import annotations

import os
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.text import read_table
from reelmart.llm.wordcache import WordCache

#: Stands for a space inside pieces.
SPACE = "▁"
#: A character without a piece scores this much below the worst piece.
UNKNOWN_PENALTY = 10.0


def read_pieces(model_file: str) -> dict[str, float]:
    """Scores of the ordinary pieces of a sentencepiece vocabulary file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}


class PieceCounter:
    """Number of tokens of a text; characters without a piece cost one token per UTF-8 byte."""

    def __init__(self, pieces: dict[str, float]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.longest = max(map(len, pieces))
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        # Pieces hold a space only at their start or hold nothing else, so words are counted one by one.
        self.by_word = all(SPACE not in p[1:] or not p.strip(SPACE) for p in pieces)
        self.words = WordCache(self.pieces_of)

    def pieces_of(self, text: str) -> int:
        """The Viterbi pass over one stretch of text; it keeps only as many places as the longest piece is long."""
        kept = self.longest + 1
        best, count = [0.0] * kept, [0] * kept
        matches = self.automaton.iter(text)
        last, piece = next(matches, (len(text), None))
        for end in range(1, len(text) + 1):
            found = []
            while last == end - 1:
                found.append(piece)
                last, piece = next(matches, (len(text), None))
            found.sort(reverse=True)
            top, tokens = None, 0
            for size, score in found:
                total = best[(end - size) % kept] + score
                if top is None or total > top:
                    top, tokens = total, count[(end - size) % kept] + 1
            if not found or found[-1][0] > 1:
                total = best[(end - 1) % kept] + self.unknown
                if top is None or total > top:
                    top, tokens = total, count[(end - 1) % kept] + len(text[end - 1].encode("utf-8", "replace"))
            best[end % kept], count[end % kept] = top, tokens
        return count[len(text) % kept]

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        if not self.by_word:
            return self.pieces_of((text if text[0] == " " else " " + text).replace(" ", SPACE))
        words = text.split(" ")
        return sum(map(self.words.__getitem__, words[1:] if text[0] == " " else words))


@lru_cache(maxsize=1)
def word_counter(model_file: str) -> PieceCounter:
    counter = PieceCounter(read_pieces(model_file))
    counter.words = WordCache(lambda word: counter.pieces_of(SPACE + word))
    return counter


def token_count(text: Column, model_file: str) -> Column:
    """Tokens of each text; null and empty texts have none."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(list(map(word_counter(model_file), texts)), dtype="int64")

    return count(text)


def with_token_counts(docs: DataFrame, model_file: str, text_col: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the long column ``name``, which replaces one of that name; rows stay as they are."""
    return docs.withColumn(name, token_count(F.col(text_col), model_file))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every row of the documents table."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return with_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).drop("text")
