"""Language identification from averaged hashed subword embeddings.

A text is the average embedding of its hashed character sequences; a linear
softmax on top names the language.  Both are trained in numpy by stochastic
gradient descent on a bounded sample of labelled texts.  A part of the sample
calibrates the probabilities and the score below which a guess is not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.text import read_table

UNDETERMINED = "und"
BUCKETS = 1 << 14
#: ASCII characters other than letters separate words.
_LETTERS = np.array([c if c > 127 or chr(c).isalpha() else 32 for c in range(256)], np.uint32)


def subwords(text: str) -> np.ndarray:
    """Hash buckets of the text's sequences of three and of four bytes, in lower case."""
    b = _LETTERS[np.frombuffer(text.lower().encode("utf-8", "replace").center(4), np.uint8)]
    three = b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)
    four = three[:-1] * np.uint32(31) + b[3:] * np.uint32(0x27D4EB2F)
    return np.concatenate([three, four]) >> np.uint32(18)


def has_letter(text: str | None) -> bool:
    return next(filter(str.isalpha, text or ""), None) is not None


@dataclass
class LanguageModel:
    """``table`` holds each bucket's embedding times the softmax weights, divided by the temperature."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    least_score: float

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        found = subwords(text)
        shares = (np.bincount(found, minlength=BUCKETS) / len(found)).astype(np.float32)
        p = softmax((shares @ self.table).astype(np.float64) + self.bias)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(bags: list[tuple[np.ndarray, np.ndarray]], labels: list[str], dim: int = 16, epochs: int = 12,
        batch: int = 32, rate: float = 0.05, seed: int = 11) -> LanguageModel:
    """Train on bags of (bucket, share of the text); every fifth text calibrates."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0)
    rng = np.random.default_rng(seed)
    y = np.array([languages.index(label) for label in labels])
    order = rng.permutation(len(y))
    held, taught = order[::5], order[np.arange(len(order)) % 5 != 0] if len(order) > 4 else order
    embedding = rng.normal(0, 0.1, (BUCKETS, dim)).astype(np.float32)
    weights = rng.normal(0, 0.1, (dim, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    squares = [np.full_like(p, 1e-8) for p in (embedding, weights, bias)]

    def rows(which: np.ndarray) -> np.ndarray:
        x = np.zeros((len(which), BUCKETS), np.float32)
        for i, at in enumerate(which):
            x[i, bags[at][0]] = bags[at][1]
        return x

    for _ in range(epochs):
        rng.shuffle(taught)
        for at in range(0, len(taught), batch):
            part = taught[at:at + batch]
            x = rows(part)
            hidden = x @ embedding
            error = softmax(hidden @ weights + bias)
            error[np.arange(len(part)), y[part]] -= 1
            steps = (x.T @ (error @ weights.T), hidden.T @ error, error.sum(axis=0))
            for value, step, seen in zip((embedding, weights, bias), steps, squares):
                seen += step * step
                value -= rate * step / np.sqrt(seen)
    logits = np.concatenate([rows(held[i:i + 256]) @ embedding @ weights + bias for i in range(0, len(held), 256)])

    def loss(temperature: float) -> float:
        return -np.log(softmax(logits / temperature)[np.arange(len(held)), y[held]] + 1e-12).mean()

    temperature = min(np.geomspace(0.2, 20, 60), key=loss)
    scores = softmax(logits / temperature)
    right = scores.max(axis=1)[scores.argmax(axis=1) == y[held]]
    return LanguageModel(languages, (embedding @ weights / temperature).astype(np.float32), bias / temperature,
                         float(np.quantile(right, 0.01)) if len(right) else 1.0)


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", sample_rows: int = 4000) -> LanguageModel:
    """Fit on about ``sample_rows`` random texts, as many of each language as there are.

    Rows without a label or a letter are left out.  Only hashed counts leave the executors.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).where(
        "label is not null and text is not null")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    each = sample_rows / max(1, len(counts))
    sample = rows.sampleBy("label", {k: min(1.0, each / n) for k, n in counts.items()}, seed=5)

    def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[[has_letter(t) for t in batch["text"]]]
            found = [np.unique(subwords(t), return_counts=True) for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"].tolist(), "buckets": [k.astype("<u2").tobytes() for k, _ in found],
                                "shares": [(n / n.sum()).astype("<f4").tobytes() for _, n in found]})

    taken = sample.mapInPandas(bags, "label string, buckets binary, shares binary").collect()
    taken.sort(key=lambda r: (r["label"], bytes(r["buckets"])))
    return fit([(np.frombuffer(r["buckets"], "<u2"), np.frombuffer(r["shares"], "<f4")) for r in taken],
               [r["label"] for r in taken])


def predicted(text: Column, model: LanguageModel) -> Column:
    """Struct (lang, score, accepted) for each text.

    ``score`` is a calibrated probability.  Texts that are null or have no letter
    are ``und`` with score 0; guesses below the calibrated limit are not accepted.
    """
    @F.pandas_udf("lang string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])
        out["accepted"] = out["score"] >= max(model.least_score, 1e-9)
        return out

    return predict(text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every row of the documents table, learned from three quarters of its labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2)
    model = train(docs.where(~F.col("held_out")))
    found = docs.withColumn("_p", predicted(F.col("text"), model))
    return found.select("doc_id", "held_out", F.col("_p.lang").alias("lang_pred"), F.col("_p.score").alias("score"),
                        F.col("_p.accepted").alias("accepted"))
