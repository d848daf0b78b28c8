"""Passages that repeat across documents, with exact ends.

Windows at content-selected places tell where documents may share a passage.
Around those that repeat, every suffix is cut to the least length of a passage;
suffixes that are equal up to there are a repeat, and a passage is the union of
its repeats.  A text that many documents hold thus hides no longer match of a few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.passages import SPAN, WIDTH, merged_spans, parts_of_batches, read_words, run_hashes, window_places
from reelmart.llm.text import read_table, stored


def _runs(docs: DataFrame, places: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """(id, start, run): place and hash of every run of ``width`` words that contains the window of a place (id, at)."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    wanted = stored(places.groupBy("id").agg(F.collect_set("at").alias("places")), "repeated-places")
    back = np.arange(width - WIDTH + 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts_of_batches(batches, "text"):
            words = read_words(part.column("text"))
            owner, at = pc.list_parent_indices(part.column("places")).to_numpy(), part.column("places").flatten().to_numpy()
            found = np.unique((words.first[owner] + at)[:, None] - back)
            found = found[found >= 0]
            # Runs that reach over the start of a text start in the one before it and pass its end.
            found = found[words.left()[found] >= width]
            owner = words.owner(found)
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(owner)), pa.array((found - words.first[owner]).astype(np.int32)),
                 pa.array(run_hashes(words.hashes, width, found).view(np.int64))], ["id", "start", "run"])

    return texts.join(wanted, "id").mapInArrow(cut, f"id {texts.schema['id'].dataType.simpleString()}, start int, run long")


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """(key, first_id) of the keys that more than one document holds."""
    return (rows.groupBy(key).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
            .where("first_id <> last_id").drop("last_id"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 50) -> DataFrame:
    """One row per passage of a document that another document holds too:
    (id, start, end, first_id), places in words, ``end`` exclusive.

    Passages of at least ``least_words`` words are found, at least 50; A-Z match a-z
    and white space does not matter.  ``first_id`` is the smallest id known to hold a
    part of the passage; a corpus that drops the passages of all other documents
    keeps one copy.  Rows with the same id are one document; rows without an id or
    text have no passages; neither has an empty table.  Ids may be of any orderable type.
    """
    if least_words < SPAN + WIDTH - 1:
        raise ValueError(f"passages under {SPAN + WIDTH - 1} words are not found reliably")
    places = stored(window_places(docs, id_col, text_col), "window-places")
    # Stored first, here and below, so that Spark can split the join at a key that very many documents hold.
    repeated = places.join(stored(_shared(places, "window"), "shared-windows"), "window")
    runs = stored(_runs(docs, repeated, id_col, text_col, least_words), "runs")
    spans = runs.join(stored(_shared(runs, "run"), "shared-runs"), "run").select(
        "id", "start", (F.col("start") + least_words).alias("end"), "first_id")
    return merged_spans(spans, "first_id").withColumnRenamed("id", id_col)


def document_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that documents of the documents table share."""
    return repeated_passages(read_table(spark, root, "documents"))
