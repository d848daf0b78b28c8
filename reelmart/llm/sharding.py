"""Put a dataset into shards in random order, by an external shuffle in two passes.

The first pass scatters rows into buckets that fit in memory, by a seeded hash
of their key.  The second shuffles each bucket in one task and writes it.  The
buckets in turn are one random order of all rows, which is cut into shards of
equal length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.text import read_table
from reelmart.session import fresh_dir

#: Text bytes of a bucket; a task holds about three times as much.
BUCKET_BYTES = 32 << 20


def _bucket_starts(rows: DataFrame, buckets: int) -> np.ndarray:
    """Place of each bucket's first row in the order of all rows, and their number at the end.

    The driver gets one count per bucket, that is per ``BUCKET_BYTES`` of text.
    """
    sizes = np.zeros(buckets + 1, np.int64)
    for bucket, n in rows.groupBy("bucket").count().collect():
        sizes[bucket + 1] = n
    return sizes.cumsum()


def _shuffled(starts: np.ndarray, shards: int, seed: int):
    """Function that puts a task's bucket in random order and numbers its rows by shard."""
    total = int(starts[-1])

    def shuffle(bucket: int, table: pa.Table) -> pa.Table:
        # A fixed order first: rows arrive in another one when a task runs again.
        table = table.sort_by([("key_hash", "ascending"), ("text_hash", "ascending")])
        rows = pa.Table.from_batches([pa.RecordBatch.from_struct_array(c) for c in table["row"].chunks])
        order = np.arange(len(rows))
        np.random.default_rng([seed, bucket]).shuffle(order)  # Fisher-Yates
        at = np.arange(len(rows)) + starts[bucket]
        shard = at * shards // total
        first = -(-shard * total // shards)
        return (rows.take(pa.array(order)).append_column("shard", pa.array(shard, pa.int32()))
                .append_column("slot", pa.array(at - first, pa.int64())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            rows = pa.Table.from_batches(held)
            for bucket in rows["bucket"].unique().to_pylist():
                yield from shuffle(bucket, rows.filter(pc.equal(rows["bucket"], bucket))).to_batches(max_chunksize=1000)

    return run


def write_shards(rows: DataFrame, path: str, key: str, text: str, shards: int = 16, seed: int = 42,
                 bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``rows`` in random order to ``path``, a folder per shard, and read them back.

    Adds ``shard`` (0 to ``shards - 1``, row counts at most one apart) and
    ``slot`` (place in the shard, without gaps from 0), replacing columns of these
    names.  The order depends on the rows, their keys and the seed alone, not on
    how Spark cuts the input.  Null keys and texts are values like others, and
    repeated rows all stay; rows that share one key share a bucket, so the key
    should tell rows apart.  An empty table gives no rows.
    """
    rows = rows.drop("shard", "slot")
    size = F.octet_length(F.coalesce(text, F.lit(""))) + 100
    buckets = (rows.agg(F.sum(size)).first()[0] or 0) // bucket_bytes + 1
    hashed = F.xxhash64(F.lit(seed), key)
    scattered = rows.select(F.pmod(hashed, F.lit(buckets)).cast("int").alias("bucket"), hashed.alias("key_hash"),
                            F.xxhash64(text).alias("text_hash"), F.struct("*").alias("row"))
    starts = _bucket_starts(scattered, buckets)
    schema = rows.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")}).schema
    placed = (scattered.repartitionById(buckets, "bucket")
              .mapInArrow(_shuffled(starts, shards, seed), schema))
    (placed.sortWithinPartitions("shard", "slot").write.option("compression", "zstd")
     .partitionBy("shard").parquet(path))
    return rows.sparkSession.read.schema(schema).parquet(path)


def document_shards(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document after a shuffle of all texts.

    Shards hold equally many rows (law ``rows``), so no row has a ``grown_shard``:
    with one more shard, rows would move between all of them.  A null text has
    size 1 and the checksum of an empty one.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    placed = write_shards(docs, fresh_dir(spark, "llm", "shards"), "doc_id", "text", shards)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
