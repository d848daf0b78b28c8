"""Score texts with a log-bilinear language model and with smoothed word counts.

The model predicts a word class from the two words before it: the sum of the
context words' vectors times the word's vector, plus a bias.  Tasks train it on
their share of the corpus by noise-contrastive estimation and their parameters
are averaged.  Because the contexts add up, one matrix product gives the
normaliser of every context, so scores are true log-probabilities.  Frequent
words are classes of their own; the others share a class, inside which word
counts decide.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.text import lower_words, read_table, stored

#: Closes every text and is counted as a word; no word can hold it.
END = b"\n"
SMOOTHING = 0.1


def word_counts(docs: DataFrame, text_col: str = "text", pending: int = 400_000) -> DataFrame:
    """(word, n) over all texts, one ``END`` per text; each task adds up its own counts first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                seen.update(lower_words(text.as_py()))
                seen[END] += 1
                if len(seen) >= pending:
                    yield counted()
                    seen.clear()
        yield counted()

    return docs.select(text_col).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Parameters:
    """Vectors of the last word, of the one before it and of the predicted class, and the classes' biases."""

    last: np.ndarray
    before: np.ndarray
    target: np.ndarray
    bias: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return [self.last, self.before, self.target, self.bias]

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of (last, class) and (before, class), and the log normaliser of every (last, before)."""
        by_last, by_before = self.last @ self.target.T + self.bias, self.before @ self.target.T
        top_a, top_b = by_last.max(axis=1, keepdims=True), by_before.max(axis=1, keepdims=True)
        total = np.exp(by_last - top_a) @ np.exp(by_before - top_b).T
        return by_last, by_before, np.log(total) + top_a + top_b.T


def start(counts: np.ndarray, dim: int, seed: int = 3) -> Parameters:
    """Small random vectors and the classes' own log frequencies: at first the model is a unigram model."""
    rng = np.random.default_rng(seed)
    n = len(counts)
    draw = [rng.normal(0, 0.05, (n, dim)).astype(np.float32) for _ in range(3)]
    return Parameters(*draw, np.log((counts + SMOOTHING) / (counts + SMOOTHING).sum()).astype(np.float32))


def _gathered(ids: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows of each id."""
    order = np.argsort(ids.astype(np.uint16), kind="stable")  # a radix sort; there are fewer classes than that
    found = ids[order]
    starts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
    out = np.zeros((size, rows.shape[1]), np.float32)
    out[found[starts]] = np.add.reduceat(rows[order], starts, axis=0)
    return out


class Trainer:
    """Noise-contrastive steps with per-parameter rates (AdaGrad)."""

    def __init__(self, parameters: Parameters, noise: np.ndarray, samples: int = 32, rate: float = 0.1, seed: int = 0):
        self.p = Parameters(*[a.copy() for a in parameters.arrays()])
        self.noise, self.log_noise = noise, np.log(noise * samples).astype(np.float32)
        self.samples, self.rate, self.rng = samples, rate, np.random.default_rng(seed)
        self.squares = [np.full_like(a, 1.0) for a in self.p.arrays()]

    def step(self, last: np.ndarray, before: np.ndarray, word: np.ndarray) -> None:
        p, n = self.p, len(self.noise)
        drawn = self.rng.choice(n, self.samples, p=self.noise)
        context = p.last[last] + p.before[before]
        true = np.einsum("ij,ij->i", context, p.target[word]) + p.bias[word] - self.log_noise[word]
        false = context @ p.target[drawn].T + p.bias[drawn] - self.log_noise[drawn]
        up, down = 1 / (1 + np.exp(true)), -1 / (1 + np.exp(-false))
        to_context = up[:, None] * p.target[word] + down @ p.target[drawn]
        to_target = _gathered(word, np.c_[up[:, None] * context, up], n)
        np.add.at(to_target, drawn, np.c_[down.T @ context, down.sum(axis=0)])
        steps = (_gathered(last, to_context, n), _gathered(before, to_context, n), to_target[:, :-1], to_target[:, -1])
        for value, step, seen in zip(p.arrays(), steps, self.squares):
            seen += step * step
            value += self.rate * step / np.sqrt(seen)


def train(docs: DataFrame, classes: dict[bytes, int], counts: np.ndarray, text_col: str = "text",
          dim: int = 16, batch: int = 2048) -> Parameters:
    """One pass over all of ``docs``: every task trains on its texts, then the parameters are averaged.

    Each task sends one row per parameter row, and Spark averages them, so only
    the averages reach the driver.
    """
    first = start(counts, dim)
    noise = (counts + 1) / (counts + 1).sum()
    other = len(counts) - 1
    marks = np.full(2, -1, np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(first, noise)
        held: list[np.ndarray] = []
        size = seen = 0

        def learn() -> None:
            words = np.concatenate(held)
            # The two marks before each text are read as END and are not predicted themselves.
            at = trainer.rng.permutation(np.flatnonzero(words >= 0))
            words = np.maximum(words, 0)
            last, before = words[at - 1], words[at - 2]
            for i in range(0, len(at), batch):
                part = slice(i, i + batch)
                trainer.step(last[part], before[part], words[at[part]])

        for texts in batches:
            for text in texts.column(0):
                found = lower_words(text.as_py()) + [END]
                held += [marks, np.fromiter(map(classes.get, found, repeat(other)), np.int32, len(found))]
                size += len(found)
                if size >= 256 * batch:
                    learn()
                    seen, held, size = seen + size, [], 0
        if size:
            learn()
            seen += size
        if seen:
            rows = np.concatenate([np.c_[trainer.p.last, trainer.p.before, trainer.p.target, trainer.p.bias]]).astype(np.float64)
            flat = rows.ravel() * seen
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat)), pa.int64()), pa.array(flat),
                                              pa.array(np.full(len(flat), seen), pa.int64())], ["at", "value", "seen"])

    parts = docs.select(text_col).mapInArrow(run, "at long, value double, seen long")
    rows = parts.groupBy("at").agg((F.sum("value") / F.sum("seen")).alias("value")).collect()
    if not rows:
        return first
    flat = np.zeros(len(rows), np.float32)
    flat[[r["at"] for r in rows]] = [r["value"] for r in rows]
    last, before, target, bias = np.split(flat.reshape(len(counts), -1), [dim, 2 * dim, 3 * dim], axis=1)
    return Parameters(last, before, target, bias[:, 0])


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether the id's CRC-32, as text, leaves ``part``; null ids count as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts == part


def scored(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           classes: int = 1024, known_words: int = 100_000) -> DataFrame:
    """One row per row of ``docs``: (id, n_tokens, n_known, train_tokens, base_score, score).

    Scores are log10 probabilities of the whole text and its end.  ``base_score``
    uses smoothed word counts, ``score`` the model.  Null texts are empty; repeated
    rows are scored alike; without training texts every word is unknown and both
    scores still are finite.  ``docs`` may have columns of any other name.

    Counts of the ``known_words`` most frequent words go to every task; the counts
    of rarer words, of which no word has many, are joined.
    """
    counts = stored(word_counts(training, text_col), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    # Stored first: collected directly, every task would send the driver as many words.
    frequent = stored(counts.orderBy(F.desc("n"), "word").limit(known_words), "frequent-words")
    top = sorted(((bytes(r["word"]), r["n"]) for r in frequent.collect()), key=lambda w: (-w[1], w[0]))
    # END is class 0 and words without a class share the last one.
    own = [END] + [w for w, _ in top if w != END][:classes - 2]
    place = {w: i for i, w in enumerate(own)}
    frequency = dict(top)
    sizes = np.array([frequency.get(w, 0) for w in own] + [0], np.float64)
    sizes[-1] = total - sizes.sum()
    model = train(training, place, sizes, text_col)
    by_last, by_before, normaliser = model.tables()

    base_divisor = np.log10(total + SMOOTHING * (distinct + 1))
    other_divisor = np.log10(sizes[-1] + SMOOTHING * (max(0, distinct - len(own)) + 1))
    rank = {w: i for i, w in enumerate(own)}
    for w, _ in top:
        rank.setdefault(w, len(rank) + (len(rank) >= len(own)))  # the shared class's own place stays free
    logs = np.zeros(len(rank) + 2)
    for w, i in rank.items():
        logs[i] = np.log10(frequency.get(w, 0) + SMOOTHING)
    other = len(own)
    shared = docs.sparkSession.sparkContext.broadcast((rank, logs, by_last, by_before, normaliser))
    end_known = int(frequency.get(END, 0) > 0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, logs, by_last, by_before, normaliser = shared.value
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found = lower_words(text.as_py())
                places = np.fromiter(map(rank.get, found, repeat(-1)), np.int32, len(found))
                rare = [found[i] for i in np.flatnonzero(places < 0)]
                places = np.r_[places, np.int32(0)]
                own_class = np.where((places < 0) | (places > other), other, places)
                context = np.r_[0, 0, own_class]
                last, before = context[1:-1], context[:-2]
                model_log = (by_last[last, own_class] + by_before[before, own_class] - normaliser[last, before]).sum(dtype=np.float64) / np.log(10)
                in_other = own_class == other
                held = np.where(places >= 0, logs[places], 0.0)
                rows.append((len(places), int((places > 0).sum()) + end_known, held.sum() - len(places) * base_divisor,
                             model_log + held[in_other].sum() - in_other.sum() * other_divisor, rare))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                                             ["id", "n_tokens", "n_known", "base_score", "score", "rare"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    held = stored(source.mapInArrow(score, f"id {source.schema['id'].dataType.simpleString()}, n_tokens long, n_known long, "
                                           "base_score double, score double, rare array<binary>")
                  .withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = held.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    added = (rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING))).alias("log_counts"),
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("known")))
    more = F.coalesce("log_counts", F.lit(0.0))
    return held.join(added, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"), (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every row of the documents table, learned from nine tenths of it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    out = held_out(F.col("doc_id"), 10, 0)
    return scored(docs, docs.where(~out)).withColumn("held_out", out)
