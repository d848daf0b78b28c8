"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle balls.

Two fingerprints at most ``max_bits`` apart have a common point half way.
Every distinct fingerprint therefore emits all its variants within half the
distance, the variants are shuffled, and fingerprints that meet on a variant
are compared.  When ``max_bits`` is odd, one of the differing bits is absorbed
by leaving out one block of bits at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.text import lower_words, read_table, stored
from reelmart.operators.graph import connected_components

BITS = 64
_hash = partial(xxhash.xxh64_intdigest, seed=42)


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of one text as a signed 64-bit number.

    A bit is set when more than half of the shingles' XXH64 hashes have it.
    Texts shorter than a shingle hash as a whole; texts without words give 0.
    """
    found = lower_words(text)
    if not found:
        return 0
    n = max(1, len(found) - shingle + 1)
    shingles = map(b" ".join, zip(*(found[i:] for i in range(shingle)))) if len(found) > shingle else [b" ".join(found)]
    hashes = np.fromiter(map(_hash, shingles), np.uint64, n).view(np.uint8).reshape(-1, 8)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        counts += np.unpackbits(hashes[at:at + (1 << 16)], axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: str, shingle: int) -> Column:
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return fingerprint(F.col(text))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def ball_masks(max_bits: int, blocks: int = 4) -> list[tuple[int, int]]:
    """(kept bits, flipped bits) of every variant a fingerprint emits."""
    left_out = [0] if max_bits % 2 == 0 else [
        ((1 << (BITS // blocks)) - 1) << (b * BITS // blocks) for b in range(blocks)]
    masks = []
    for out in left_out:
        kept = [1 << b for b in range(BITS) if not out >> b & 1]
        for k in range(max_bits // 2 + 1):
            masks += [(_signed(((1 << BITS) - 1) ^ out), _signed(sum(flip))) for flip in combinations(kept, k)]
    return masks


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def _group_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all of one bucket's fingerprints at most ``max_bits`` apart.

    Every pair is compared, a block of rows at a time; only a spanning set of
    links leaves, so a large bucket does not turn into all its pairs.
    """
    label = np.arange(len(values))
    step = max(1, (1 << 22) // len(values))
    changed = True
    while changed:
        changed = False
        for at in range(0, len(values), step):
            near = _apart(values[at:at + step, None], values[None, :]) <= max_bits
            least = np.where(near, label[None, :], len(values)).min(axis=1)
            least = np.minimum(least, label[least])
            if (least < label[at:at + step]).any():
                label[at:at + step] = np.minimum(label[at:at + step], least)
                changed = True
    return [(int(values[i]), int(values[j])) for i, j in enumerate(label) if i != j]


def _bucket_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints of each variant; rows come sorted by variant."""
    rest_keys, rest_values = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
        sizes = np.diff(np.r_[starts, len(keys)])
        twos = starts[sizes == 2]
        a, b = values[twos], values[twos + 1] if len(twos) else values[twos]
        near = _apart(a, b) <= max_bits
        found = set(zip(a[near].tolist(), b[near].tolist()))
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            found.update(_group_links(values[start:start + size], max_bits))
        pairs = [(min(p), max(p)) for p in found if p[0] != p[1]]
        return pa.RecordBatch.from_pydict({"src": pa.array([p[0] for p in pairs], pa.int64()),
                                           "dst": pa.array([p[1] for p in pairs], pa.int64())})

    for batch in batches:
        keys = np.r_[rest_keys, batch.column(0).to_numpy(zero_copy_only=False)]
        values = np.r_[rest_values, batch.column(1).to_numpy(zero_copy_only=False)]
        if not len(keys):
            continue
        # The last variant may go on in the next batch.
        cut = int(np.searchsorted(keys, keys[-1]))
        rest_keys, rest_values = keys[cut:], values[cut:]
        yield links(keys[:cut], values[:cut])
    yield links(rest_keys, rest_values)


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """(src, dst) links that connect all fingerprints at most ``max_bits`` apart.

    ``fingerprints`` has one distinct long column, ``fingerprint``.
    """
    masks = F.array(*[F.struct(F.lit(keep).cast("long").alias("keep"), F.lit(flip).cast("long").alias("flip"))
                      for keep, flip in ball_masks(max_bits)])
    # Spread by number: each fingerprint becomes many rows, so few partitions would be too few tasks.
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = (fingerprints.repartition(tasks, "fingerprint").select("fingerprint", F.explode(masks).alias("m"))
                .select(F.col("fingerprint").bitwiseAND(F.col("m.keep")).bitwiseXOR(F.col("m.flip")).alias("variant"),
                        "fingerprint"))
    return (variants.repartition("variant").sortWithinPartitions("variant")
            .mapInArrow(lambda batches: _bucket_links(batches, max_bits), "src long, dst long").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: (id, fingerprint, component).

    ``fingerprint`` is a long, ``component`` the smallest id that can be reached
    over links of at most ``max_bits`` differing bits, the document's own
    included.  Exact copies share a fingerprint and enter the search once.
    Null and blank texts have fingerprint 0 and are linked like any other;
    repeated rows are returned as often as they occur; null ids are returned
    but never chosen as a component unless all its ids are null.  An empty
    table gives an empty result.  The id may be of any orderable type.
    """
    marked = stored(docs.select(F.col(id_col).alias("id"), fingerprint_column(text_col, shingle).alias("fingerprint")),
                    "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("first"))
    members = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    joined = distinct.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    joined = stored(joined.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")), "roots")
    roots = joined.groupBy("root").agg(F.min("first").alias("component"))
    # Stored first, so that Spark can split the join at a fingerprint with very many copies.
    classes = stored(joined.join(roots, "root").select("fingerprint", "component"), "classes")
    return marked.join(classes, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash groups of the documents table: doc_id, hexadecimal fingerprint, component_id."""
    found = near_duplicates(read_table(spark, root, "documents"), shingle=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` without near-duplicates: of each group the row with the smallest doc_id stays.

    Of rows that share the smallest id, repeated ones included, one stays.  Null
    ids come first.  Null and blank texts are near-duplicates of each other.  All
    columns are kept, whatever their names, and an empty table gives no rows.
    """
    # Row numbers depend on how Spark cuts the input, so they are stored with the rows.
    number = F.struct(F.col("doc_id"), F.monotonically_increasing_id().alias("n"))
    numbered = stored(docs.select(number.alias("number"), F.struct("*").alias("doc")), "numbered")
    groups = near_duplicates(numbered.select("number", "doc.text"), "number", "text", shingle, max_bits)
    firsts = groups.select(F.col("component").alias("number")).distinct()
    return numbered.join(firsts, "number", "left_semi").select("doc.*")
