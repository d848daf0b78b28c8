"""Shards hold every row once, in balanced numbers and in an order that looks random."""

import zlib
from collections import Counter

from reelmart.llm.sharding import document_shards, write_shards

COLUMNS = "doc_id long, text string, slot string, bucket int"


def made_up_rows():
    texts = [None, "", "é", "long " * 30_000]
    rows = [(i, texts[i] if i < 4 else f"text {i % 50}", "own", i) for i in range(1003)]
    return rows + [(None, "no id", None, None), (None, None, None, None)] + rows[5:8]


def test_every_row_has_one_slot(spark, scratch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, COLUMNS).repartition(7)
    orders = []
    for name, source in (("a", docs), ("b", docs.repartition(3))):
        placed = write_shards(source, f"{scratch}/{name}", "doc_id", "text", shards=16, bucket_bytes=20_000).collect()
        assert Counter((r["doc_id"], r["text"], r["bucket"]) for r in placed) == Counter((r[0], r[1], r[3]) for r in rows)
        sizes = Counter(r["shard"] for r in placed)
        assert set(sizes) == set(range(16)) and max(sizes.values()) - min(sizes.values()) <= 1
        assert {(r["shard"], r["slot"]) for r in placed} == {(s, k) for s, n in sizes.items() for k in range(n)}
        orders.append([r["doc_id"] for r in sorted(placed, key=lambda r: (r["shard"], r["slot"]))])
    assert orders[0] == orders[1]  # the input's partitions make no difference
    ids = [i for i in orders[0] if i is not None]
    neighbours = sum(abs(a - b) < 10 for a, b in zip(ids, ids[1:]))
    assert neighbours < 60  # about 20 by chance, nearly all in sorted order
    low = Counter(i * 16 // len(ids) for i in ids if i < 500)
    assert len(low) > 1


def test_files_hold_rows_in_slot_order(spark, scratch):
    write_shards(spark.createDataFrame(made_up_rows(), COLUMNS), scratch + "/out", "doc_id", "text", shards=2)
    slots = [r["slot"] for r in spark.read.parquet(scratch + "/out/shard=1").collect()]
    assert slots == list(range(len(slots)))


def test_document_columns(spark, scratch):
    rows = made_up_rows()[:40]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    got = {r["doc_id"]: r for r in document_shards(spark, scratch).collect()}
    for i, text, *_ in rows:
        data = (text or "").encode()
        assert (got[i]["size"], got[i]["text_crc32"], got[i]["law"]) == (len(data) + 1, zlib.crc32(data), "rows")
        assert got[i]["grown_shard"] is None


def test_empty_table(spark, scratch):
    assert write_shards(spark.createDataFrame([], COLUMNS), scratch + "/none", "doc_id", "text").count() == 0
