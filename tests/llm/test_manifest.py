"""Manifests against a tree built by plain recursion."""

import zlib
from hashlib import sha256

from pyspark.sql import Row

from reelmart.llm.manifest import document_manifest, manifest

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, path string, at int"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, extra=0):
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], row["text"]]
    if extra and values[3] is not None:
        values[3] += extra
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes, i):
    """Root over ``nodes``, with the (side, digest) of each node beside the way up from ``i``."""
    beside = []
    while len(nodes) > 1:
        pair = nodes[i - i % 2:i - i % 2 + 2]
        beside.append((i % 2, pair[1 - i % 2] if len(pair) == 2 else ""))
        nodes = [h(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
        i //= 2
    return nodes[0], beside


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append(row)
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for g in langs:
        groups[g].sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf_of(r)))
    leaves = {g: [leaf_of(r) for r in groups[g]] for g in langs}
    tops = [climb(leaves[g], 0)[0] for g in langs]
    out = []
    for k, g in enumerate(langs):
        root, upper = climb(tops, k)
        for i, row in enumerate(groups[g]):
            beside = climb(leaves[g], i)[1] + upper
            tampered = row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 7 == 0
            node = leaf_of(row, tampered)
            for right, other in beside:
                node = h(other, node) if right else h(node, other)
            out.append((row["doc_id"], leaves[g][i], tops[k], root, h(*[b for _, b in beside]), node, node == root))
    return sorted(out, key=str)


def made_up_rows():
    rows = [Row(doc_id=i * 3, source="web" if i % 5 else None, lang=("en", "en", "en", "é", "de")[i % 5],
                n_chars=None if i % 11 == 0 else i, text=None if i % 13 == 0 else "ä" * (i % 7), path="p", at=1)
            for i in range(157)]
    rows += [Row(doc_id=None, source="x", lang=None, n_chars=1, text="", path=None, at=None),
             Row(doc_id=7, source="x", lang="one", n_chars=1, text="long " * 40_000, path=None, at=None)]
    return rows + rows[3:9] + rows[3:9]


def test_equals_plain_trees(spark, scratch):
    for name, rows in (("all", made_up_rows()), ("one", made_up_rows()[:1])):
        spark.createDataFrame(rows, COLUMNS).repartition(5).write.parquet(f"{scratch}/{name}/documents.parquet")
        got = sorted((tuple(r) for r in document_manifest(spark, f"{scratch}/{name}").collect()), key=str)
        assert got == expected(rows)


def test_block_height_makes_no_difference(spark):
    leaves = [(i, "ab"[i > 70], h(str(i)), None) for i in range(90)] + [(0, None, h("x"), h("y"))]
    table = spark.createDataFrame(leaves, "id long, tree string, node string, edited string")
    assert (sorted(map(tuple, manifest(table, height=2).collect()), key=str)
            == sorted(map(tuple, manifest(table).collect()), key=str))


def test_versions_copy_ancestors_only(spark):
    leaves = [(i, "g", h(str(i)), h("new") if i == 5 else None) for i in range(9)]
    rows = {r["id"]: r for r in manifest(
        spark.createDataFrame(leaves, "id long, tree string, node string, edited string")).collect()}
    edited = [h("new") if i == 5 else leaf[2] for i, leaf in enumerate(leaves)]
    assert rows[5]["folded_root"] == climb(edited, 0)[0] == rows[5]["copied"][-1]
    assert len(rows[5]["copied"]) == 4 and rows[5]["copied"][0] == h(edited[4], edited[5])
    assert all(r["copied"] is None and r["folded_root"] == r["root"] for i, r in rows.items() if i != 5)


def test_empty_table(spark):
    assert manifest(spark.createDataFrame([], "id long, tree string, node string, edited string")).count() == 0
