"""Word windows at content-selected places, which repeated passages have in common.

A place is selected when the hash of its five words is the least among
``SPAN`` neighbouring places.  Two texts that share a passage of at least
``SPAN + WIDTH - 1`` words select the same place in it, wherever it stands, and
both hold the window of ``WIDTH`` words that starts there.

Texts are read many at a time: their words stand in one array, so that each
step is one array operation for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM, WIDTH, SPAN = 5, 25, 26

_GAPS = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: Follows every text as a word of its own between blank lines.
_END = b"\n\n.\n\n"


class Words(NamedTuple):
    """The words of several texts in one array, with one word between texts that belongs to none."""

    hashes: np.ndarray
    lines: np.ndarray  #: a number for each word's line; it grows by more than one over a blank line
    first: np.ndarray  #: where each text starts
    end: np.ndarray  #: where each text ends, exclusive

    def left(self) -> np.ndarray:
        """How many words of its text follow from each word on, itself included."""
        return np.repeat(self.end, np.diff(self.end, prepend=-1)) - np.arange(len(self.hashes))

    def owner(self, places: np.ndarray) -> np.ndarray:
        """The number of the text that each place belongs to."""
        return np.searchsorted(self.end, places, side="right")


def read_words(texts: pa.Array) -> Words:
    """The words of ``texts`` with A-Z lower-cased; null texts have none."""
    rows = [text or b"" for text in texts.cast(pa.binary()).to_pylist()]
    data = _END.join([*rows, b""]).lower()
    codes = np.frombuffer(data, np.uint8)
    gaps = _GAPS[codes]
    starts = np.flatnonzero(~gaps & np.r_[True, gaps[:-1]])
    breaks = np.flatnonzero((codes == 10) | ((codes == 13) & (np.r_[codes[1:], 0] != 10)))
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    end = np.searchsorted(starts, np.cumsum(sizes + len(_END)) - len(_END))
    hashes = pd.util.hash_array(np.array(data.split(), object), categorize=False)
    return Words(hashes, np.searchsorted(breaks, starts), np.r_[0, end[:-1] + 1], end)


def parts_of_batches(batches: Iterator[pa.RecordBatch], text: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into parts of about ``size`` bytes of text, which bounds what the arrays of words take."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // size)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if b > a:
                yield batch.slice(a, b - a)


def run_hashes(hashes: np.ndarray, width: int, places: np.ndarray | None = None) -> np.ndarray:
    """A hash of the ``width`` word hashes from each of ``places`` on, or from every place where so many are left."""
    n = max(len(hashes) - width + 1, 0)
    out = np.zeros(n if places is None else len(places), np.uint64)
    for k in range(width):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[k:k + n] if places is None else hashes[places + k]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def least_places(values: np.ndarray, span: int) -> np.ndarray:
    """The place of the first least value among every ``span`` neighbouring ones."""
    at, width = np.arange(len(values)), 1
    while width < span:
        step = min(width, span - width)
        a, b = at[:-step], at[step:]
        at, width = np.where(values[b] < values[a], b, a), width + step
    return at


def selected(words: Words, grams: np.ndarray) -> np.ndarray:
    """The selected places of all texts; ``grams`` are the hashes of all runs of five words.

    Texts of fewer than ``WIDTH`` words have none, those too short for ``SPAN`` places have one.
    """
    left = words.left()
    values = np.full(len(left) + SPAN - 1, np.iinfo(np.uint64).max)
    fits = np.flatnonzero(left >= WIDTH)
    values[fits] = grams[fits]
    asked = left >= SPAN + WIDTH - 1
    asked[words.first[words.end - words.first >= WIDTH]] = True
    chosen = np.zeros(len(left), bool)
    chosen[least_places(values, SPAN)[asked]] = True
    return np.flatnonzero(chosen)


def window_places(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, at, window): the selected places of every text and the hashes of their windows."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col(id_col).isNotNull())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts_of_batches(batches, "text"):
            words = read_words(part.column("text"))
            places = selected(words, run_hashes(words.hashes, GRAM))
            owner = words.owner(places)
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(owner)), pa.array((places - words.first[owner]).astype(np.int32)),
                 pa.array(run_hashes(words.hashes, WIDTH, places).view(np.int64))], ["id", "at", "window"])

    return source.mapInArrow(find, f"id {source.schema['id'].dataType.simpleString()}, at int, window long")


def merged_spans(spans: DataFrame, *least: str) -> DataFrame:
    """(id, start, end, *least): overlapping or touching spans of a document as one.

    ``least`` names columns of which the joined span gets the smallest value.  A
    document's spans are no more than its words, so they fit in one array.
    """
    kinds = {f.name: f.dataType.simpleString() for f in spans.schema.fields}
    span = "struct<start:int,end:int" + "".join(f",{c}:{kinds[c]}" for c in least) + ">"
    held = spans.groupBy("id").agg(F.array_sort(F.collect_set(F.struct(
        F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end"), *least))).alias("s"))

    def step(acc, s):
        last = F.get(acc, F.size(acc) - 1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"),
                          *[F.least(last[c], s[c]).alias(c) for c in least])
        return F.when((F.size(acc) > 0) & (s["start"] <= last["end"]),
                      F.concat(F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))), F.array(joined))).otherwise(
                          F.concat(acc, F.array(s)))

    return held.select("id", F.inline(F.aggregate("s", F.array().cast(f"array<{span}>"), step)))
