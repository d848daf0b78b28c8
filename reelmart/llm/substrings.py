"""Near-duplicate paragraphs inside documents, by MinHash bands.

Paragraphs are lines and the blocks between blank lines.  For passages inside
lines, windows of 25 words at content-selected places count as paragraphs too: a
passage yields the same ones in whatever text it stands.  Paragraphs that agree in
a band of MinHash values are all compared with each other; the exact Jaccard
similarity of their five-word shingles decides; connected paragraphs form a class.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.passages import GRAM, WIDTH, Words, merged_spans, parts_of_batches, read_words, run_hashes, selected
from reelmart.llm.text import read_table, stored
from reelmart.operators.graph import connected_components


def paragraphs(words: Words, grams: np.ndarray, least_words: int) -> np.ndarray:
    """(place, words) of each paragraph of at least ``least_words`` words; ``grams`` are the hashes of all runs of five words."""
    jumps, left, least = np.diff(words.lines, prepend=-2), words.left(), max(GRAM, least_words)
    spans = [np.c_[at := selected(words, grams), np.full(len(at), WIDTH)]]
    for apart in (1, 2):  # lines, then the blocks between blank lines
        starts = np.flatnonzero(jumps >= apart)
        sizes = np.diff(starts, append=len(jumps))
        fits = (left[starts] > 0) & (sizes >= least)
        if apart == 2:
            # Without a blank line inside, the text is no block: its lines are the paragraphs.
            fits &= ~(np.isin(starts, words.first) & (sizes == left[starts]))
        spans.append(np.c_[starts[fits], sizes[fits]])
    keys = np.unique(np.concatenate(spans) @ np.array([1 << 32, 1]))
    return np.c_[keys >> 32, keys & 0xFFFFFFFF]


def folded(by: np.ufunc, grams: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """The shingle hashes of each span, reduced by ``by``."""
    edges = np.c_[spans[:, 0], spans.sum(axis=1) - GRAM + 1].ravel()
    return by.reduceat(grams, edges)[::2] if len(spans) else np.zeros(0, np.uint64)


def tuned_bands(similarity: float, recall: float, most: int = 12) -> tuple[int, int]:
    """(bands, values per band): the most selective bands of at most ``most`` values that find
    pairs of ``similarity`` with at least the probability ``recall``."""
    fits = [(rows, bands) for rows in range(1, most + 1) for bands in range(1, most // rows + 1)
            if 1 - (1 - similarity ** rows) ** bands >= recall]
    rows, bands = max(fits, key=lambda f: (f[0], -f[1]), default=(1, most))
    return bands, rows


def _shingled(docs: DataFrame, id_col: str, text_col: str, least_words: int, bands: int = 0, rows: int = 0) -> DataFrame:
    """(id, at, size, window, bands) of every paragraph; ``window`` names its shingles, so equal paragraphs share it."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col(id_col).isNotNull())
    rng = np.random.default_rng(17)
    factors = rng.integers(1, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts_of_batches(batches, "text"):
            words = read_words(part.column("text"))
            grams = run_hashes(words.hashes, GRAM)
            spans = paragraphs(words, grams, least_words)
            keys = np.full((bands, len(spans)), 1, np.uint64) + np.arange(bands, dtype=np.uint64)[:, None]
            for k, factor in enumerate(factors):
                band = keys[k // rows]
                band[:] = (band ^ folded(np.minimum, grams * factor, spans)) * np.uint64(0x9E3779B97F4A7C15)
                band ^= band >> np.uint64(29)
            owner = words.owner(spans[:, 0])
            ends = np.arange(len(spans) + 1, dtype=np.int32) * np.int32(bands)
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(owner)), pa.array((spans[:, 0] - words.first[owner]).astype(np.int32)),
                 pa.array(spans[:, 1].astype(np.int32)), pa.array(folded(np.add, grams, spans).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.T.ravel().view(np.int64)))],
                ["id", "at", "size", "window", "bands"])

    return source.mapInArrow(find, f"id {source.schema['id'].dataType.simpleString()}, at int, size int, window long, bands array<long>")


def parts_of(shingles: Column) -> Column:
    """Into how many parts a band with so many shingles is cut: up to 8 to spread it, more only to fit in memory."""
    return F.ceil(F.greatest(shingles / 500_000, F.least(shingles / 25_000, F.lit(8)))).cast("int")


def similar_links(held: dict[int, set], similarity: float) -> list[tuple[int, int]]:
    """Links that join all paragraphs (shingles by name) of at least ``similarity``, a spanning set only.

    A paragraph once reached is not searched for again, so a group of near copies
    takes about as many steps as it has members.
    """
    holders = defaultdict(set)
    for name, shingles in held.items():
        for shingle in shingles:
            holders[shingle].add(name)
    links, left, waiting = [], dict(held), []
    while left or waiting:
        if waiting:
            name = waiting.pop()
        else:
            name, shingles = left.popitem()
            for shingle in shingles:
                holders[shingle].discard(name)
        size = len(held[name])
        shared = Counter(chain.from_iterable(holders[shingle] for shingle in held[name])) if left else {}
        for other, n in shared.items():
            if n >= similarity * (size + len(held[other]) - n):
                links.append((name, other))
                waiting.append(other)
                for shingle in left.pop(other):
                    holders[shingle].discard(other)
    return links


def band_links(members: DataFrame, contents: DataFrame, similarity: float) -> DataFrame:
    """(src, dst) links between all paragraphs that share a band and have at least ``similarity``.

    ``members`` has (band, window, parts).  A band of several parts is compared part
    by part, each with itself and with every other, so that no task holds all of it.
    """
    part = F.pmod(F.xxhash64("window"), F.col("parts")).cast("int")
    cells = members.withColumn("part", part).select(
        "band", "window", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"), "part").select(
        F.xxhash64("band", F.least("part", "other"), F.greatest("part", "other")).alias("cell"), "window")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held = None, {}
        for batch in batches:
            links = []
            for key, window, shingles in zip(*(column.to_pylist() for column in batch.columns)):
                if key != cell:
                    links += similar_links(held, similarity)
                    cell, held = key, {}
                held[window] = set(np.frombuffer(shingles, np.uint64).tolist())
            yield _links(links)
        yield _links(similar_links(held, similarity))

    return (cells.join(contents, "window").select("cell", "window", "shingles").repartition("cell")
            .sortWithinPartitions("cell").mapInArrow(compare, "src long, dst long").distinct())


def _links(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([min(p) for p in links], pa.int64()),
                                       pa.array([max(p) for p in links], pa.int64())], ["src", "dst"])


def _contents(docs: DataFrame, places: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(window, shingles) read at one place (id, at, size, window) of each paragraph asked for."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    wanted = stored(places.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("at", "size", "window"))).alias("places")), "candidate-places")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts_of_batches(batches, "text"):
            words = read_words(part.column("text"))
            grams = run_hashes(words.hashes, GRAM)
            asked = part.column("places")
            owner, asked = pc.list_parent_indices(asked).to_numpy(), asked.flatten()
            at, size, window = (asked.field(name).to_numpy() for name in ("at", "size", "window"))
            # Another row with the same id may hold another text.
            inside = at + size <= (words.end - words.first)[owner]
            spans = np.c_[words.first[owner] + at, size][inside].astype(np.int64)
            same = folded(np.add, grams, spans).view(np.int64) == window[inside]
            contents = [np.unique(grams[a:a + n - GRAM + 1]).tobytes() for a, n in spans[same].tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(window[inside][same]), pa.array(contents, pa.binary())], ["window", "shingles"])

    return texts.join(wanted, "id").mapInArrow(cut, "window long, shingles binary")


def repeated_paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        similarity: float = 0.8, recall: float = 0.95, least_words: int = 25) -> DataFrame:
    """One row per stretch of a document whose paragraphs other documents hold too:
    (id, start, end, class_id, first_id), places in words, ``end`` exclusive.

    Lines and blocks of at least ``least_words`` words are compared, those of fewer than
    five never.  Any passage of 50 words or more that documents share is covered by at
    least one paragraph, wherever it stands.  ``class_id`` names a class of similar paragraphs, ``first_id`` is the
    smallest id that holds one of them: dropping the stretches of all other
    documents leaves one copy.  Rows with the same id are one document; rows without
    an id have no paragraphs; an empty table gives no rows.
    """
    bands, rows = tuned_bands(similarity, recall)
    # Exact copies of a paragraph are one row from here on, however many there are.
    distinct = stored(_shingled(docs, id_col, text_col, least_words, bands, rows).groupBy("window").agg(
        F.min(F.struct("id", "at", "size")).alias("place"), F.max("id").alias("last"), F.first("bands").alias("bands"))
        .withColumn("first", F.col("place.id")), "paragraphs")
    banded = distinct.select(F.explode("bands").alias("band"), "window", "place.at", "place.size",
                             F.hash("first").alias("a"), F.hash("last").alias("b"))
    held = banded.groupBy("band").agg(
        F.count("*").alias("n"), F.sum("size").alias("words"), F.max("at").alias("at"), F.min(F.col("at") + F.col("size")).alias("end"),
        F.min(F.least("a", "b")).alias("a"), F.max(F.greatest("a", "b")).alias("b"))
    # Stretches of one text that all overlap are one passage, not copies of each other.
    shared = stored(held.where("n > 1 and (a <> b or at >= end)").select("band", parts_of(F.col("words")).alias("parts")), "shared-bands")
    meeting = stored(banded.join(shared, "band").select("band", "window", "parts"), "candidates")
    places = distinct.join(meeting.select("window").distinct(), "window").select("place.*", "window")
    contents = stored(_contents(docs, places, id_col, text_col), "candidate-contents")
    links = band_links(meeting, contents, similarity)
    members = connected_components(links).withColumnRenamed("node", "window")
    classed = distinct.select("window", "first", "last").join(members, "window", "left").withColumn(
        "class_id", F.coalesce("component", "window"))
    # Alone and in one document only: nothing repeats.
    classed = stored(classed.where("component is not null or first <> last").select("window", "class_id", "first", "last"), "classed")
    classes = classed.groupBy("class_id").agg(F.min("first").alias("first_id"), F.max("last").alias("last_id")).where("first_id <> last_id")
    repeated = stored(classed.join(classes, "class_id").select("window", "class_id", "first_id"), "repeated")
    # Only stretches with the same first holder are joined, so that what one document keeps no other loses.
    spans = _shingled(docs, id_col, text_col, least_words).join(repeated, "window").select(
        F.struct("id", "first_id").alias("id"), F.col("at").alias("start"), (F.col("at") + F.col("size")).alias("end"), "class_id")
    return merged_spans(spans, "class_id").select(F.col("id.id").alias(id_col), "start", "end", "class_id", "id.first_id")


def document_repeated_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    """Repeated paragraphs of the documents table, short lines included."""
    return repeated_paragraphs(read_table(spark, root, "documents"), least_words=GRAM)
