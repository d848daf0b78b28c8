"""Merkle manifest of a dataset: a tree of digests that proves any row, and its versions after edits.

Every group of rows has a binary tree over its leaves, and the trees' roots are
the leaves of one more tree.  Trees are built in aligned blocks of ``2 ** height``
nodes, one block to a call, so that no task holds a whole tree.

The tree is persistent.  An edited leaf makes a new version of it by copying the
leaf's ancestors; every other node is shared with the first version.  Ancestors
inside the leaf's block are copied from the block itself.  Those above continue
from what the upper blocks hand down: for each node, the nodes beside its path.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.llm.text import read_table, stored

#: Height of a block; with 10, it has up to 1,024 nodes.
HEIGHT = 10
DOCUMENT_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

NODES = "tree string, at long, of long, node string"
PATHS = "tree string, at long, path array<string>, subroot string, root string"


def digest(parts: list[str]) -> str:
    """SHA-256 of the joined parts, in lower-case hexadecimal."""
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(*fields: Column) -> Column:
    """Digest of a row: every field as its UTF-8 length, a colon and its text; ``-`` for null."""
    def framed(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[framed(f) for f in fields]), 256)


# ------------------------------------------------------------ one block


def _levels(nodes: list[str], of: int, height: int) -> list[list[str]]:
    """A block's levels from its lowest up; ``of`` is the number of nodes in the whole level."""
    levels = [nodes]
    for _ in range(min(height, (of - 1).bit_length())):
        below = levels[-1]
        levels.append([digest(below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def _beside(levels: list[list[str]], i: int) -> list[str]:
    """What stands beside the path from node ``i`` to the block's top, level by level.

    ``<`` and a digest for a left neighbour, ``>`` and a digest for a right one,
    nothing for a node that goes up alone.
    """
    path = []
    for level in levels[:-1]:
        other = i ^ 1
        path.append(("<" if other < i else ">") + level[other] if other < len(level) else "")
        i >>= 1
    return path


def _copied(leaf: str, path: list[str]) -> list[str]:
    """The ancestors of a replaced leaf in the version that it makes, the root last."""
    copies = [leaf]
    for beside in path:
        parts = [beside[1:], copies[-1]] if beside[:1] == "<" else [copies[-1], beside[1:]]
        copies.append(digest(parts))
    return copies[1:] or copies


def _block(nodes: pa.Table, height: int) -> tuple[pa.Table, list[list[str]]]:
    nodes = nodes.sort_by("at")
    return nodes, _levels(nodes["node"].to_pylist(), nodes["of"][0].as_py(), height)


def _top(height: int):
    """A block's top node, as a node of the level of blocks."""
    def top(nodes: pa.Table) -> pa.Table:
        nodes, levels = _block(nodes, height)
        row = {"tree": nodes["tree"][0].as_py(), "at": nodes["at"][0].as_py() >> height,
               "of": -(-nodes["of"][0].as_py() >> height), "node": levels[-1][0]}
        return pa.Table.from_pylist([row])

    return top


def _paths(height: int):
    """Each node's path to the root, from the path of its block's top."""
    def paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, levels = _block(nodes, height)
        upper = above.to_pylist()[0]
        return pa.table({
            "tree": nodes["tree"], "at": nodes["at"],
            "path": pa.array([_beside(levels, i) + upper["path"] for i in range(len(nodes))], pa.list_(pa.string())),
            "subroot": [upper["subroot"]] * len(nodes), "root": [upper["root"]] * len(nodes)})

    return paths


def _proofs(height: int):
    """Proof, version and root of each leaf of a block."""
    def proofs(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, levels = _block(nodes, height)
        upper = above.to_pylist()[0]
        proof, folded, copies = [], [], []
        for i, (leaf, edited) in enumerate(zip(levels[0], nodes["edited"].to_pylist())):
            path = _beside(levels, i) + upper["path"]
            version = _copied(edited or leaf, path)
            proof.append(digest([beside[1:] for beside in path]))
            folded.append(version[-1])
            copies.append(version if edited else None)
        return pa.table({
            "id": nodes["id"], "leaf": nodes["node"], "subroot": [upper["subroot"]] * len(nodes),
            "root": [upper["root"]] * len(nodes), "proof": proof, "folded_root": folded,
            "copied": pa.array(copies, pa.list_(pa.string()))})

    return proofs


# ------------------------------------------------------------ whole trees


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Nodes with their place ``at`` in their tree and the tree's number of nodes, ``of``.

    Rows are sorted over all tasks and stored with a row number.  A tree's rows
    in one stored part are a run, so places follow from the runs' lengths: at
    most one run per part and tree, however many rows the largest tree has.
    """
    rows = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("row", F.monotonically_increasing_id()), "manifest-sorted")
    part = F.shiftright("row", 33).alias("part")
    runs = rows.groupBy("tree", part).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("of"))
    return (rows.withColumn("part", part).join(runs, ["tree", "part"])
            .withColumn("at", F.col("row") + F.col("shift")).drop("part", "row", "shift"))


def _grown(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The levels of blocks from the given nodes up to one root per tree."""
    levels = [nodes]
    most = nodes.agg(F.max("of")).first()[0] or 0
    while most > 1:
        blocks = levels[-1].select("tree", "at", "of", "node").groupBy("tree", F.shiftright("at", height))
        levels.append(stored(blocks.applyInArrow(_top(height), NODES), "manifest-level"))
        most = -(-most >> height)
    return levels


def _handed_down(levels: list[DataFrame], paths: DataFrame, height: int, last_step, schema: str) -> DataFrame:
    """Take the roots' paths down to the lowest level, where ``last_step`` makes the result."""
    # With one level only, every tree is a single node and its own block.
    for level in reversed(levels[1:-1]):
        paths = (level.groupBy("tree", F.shiftright("at", height)).cogroup(paths.groupBy("tree", "at"))
                 .applyInArrow(_paths(height), PATHS))
    return (levels[0].groupBy("tree", F.shiftright("at", height)).cogroup(paths.groupBy("tree", "at"))
            .applyInArrow(last_step(height), schema))


def manifest(leaves: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Proofs and versions of all rows.

    ``leaves`` has ``id``, ``tree`` (the row's group, null allowed), ``node`` (the
    row's digest) and ``edited`` (its digest after an edit, null for rows left
    alone).  A tree's leaves ascend by id, nulls first, and rows with one id by
    digest; every row is a leaf of its own, repeated rows included.  Trees stand
    in the order of their UTF-8 names, null first.

    Returns per row: ``id``, ``leaf``, ``subroot`` (its tree's root), ``root``,
    ``proof`` (digest of all nodes beside its path), ``folded_root`` (root of the
    version with this row edited, or of a recomputation for rows left alone) and
    ``copied`` (that version's own nodes from the leaf's parent to the root, null
    for rows left alone).  An empty table gives no rows.
    """
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("+"), "tree"), F.lit("")))
    groups = _grown(stored(_numbered(named, ["id", "node"]), "manifest-leaves"), height)
    subroots = groups[-1].select("node", F.col("tree").alias("group"), F.lit("").alias("tree"))
    top = _grown(stored(_numbered(subroots, ["group"]), "manifest-subroots"), height)
    root = top[-1].select("tree", "at", F.array().cast("array<string>").alias("path"),
                          F.lit("").alias("subroot"), F.col("node").alias("root"))
    places = _handed_down(top, root, height, _paths, PATHS)
    handed = (top[0].select("at", "group", F.col("node").alias("top")).join(places, "at")
              .select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("at"), "path",
                      F.col("top").alias("subroot"), "root"))
    return _handed_down(groups, handed, height, _proofs,
                        "id long, leaf string, subroot string, root string, proof string, folded_root string, "
                        "copied array<string>")


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Proof of every document, and whether it still verifies after some lengths were tampered with.

    A tree per language.  Where 7 divides the CRC-32 of the decimal ``doc_id``,
    ``n_chars`` is raised by one (a null stays null, and such a row verifies).
    """
    docs = read_table(spark, root, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    fields = {name: F.col(name) for name in DOCUMENT_FIELDS}
    changed = fields | {"n_chars": F.col("n_chars") + 1}
    leaves = docs.select(F.col("doc_id").alias("id"), F.col("lang").alias("tree"),
                         row_digest(*fields.values()).alias("node"),
                         F.when(tampered, row_digest(*changed.values())).alias("edited"))
    return manifest(stored(leaves, "manifest-digests")).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
