"""Merkle manifest of a dataset, with a witness for each row.

Every row becomes a leaf, a SHA-256 digest of its fields. The leaves of a
partition of the dataset (such as a language) form a binary tree in the order
of their ids, and the roots of the partitions form the tree of the dataset.
The witness of a leaf holds the digests that lead from it to the root, so one
row can be checked without the others.

Leaves are appended to blocks of a fixed size, many blocks at a time. A block
keeps a stack of open subtrees, whose leaves have partial witnesses; each time
a sibling is complete, the witnesses on both sides grow by one digest. The
block roots are then appended in the same way to blocks of the next level,
and what they gain is added to the witnesses of their leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktext.llm.stored import stored
from sparktext.llm.workers import prepare_workers
from sparktext.operators.ranking import grouped_row_number

BLOCK = 1024  # leaves in a block, a power of two
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_LEFT, _RIGHT, _ALONE = b"L", b"R", b"-"  # where the sibling stands
_NODES = "tree string, place long, total long, digest binary"


def node_digest(*children: bytes) -> bytes:
    """Digest of a node from those of its children, which enter as hexadecimal text."""
    return sha256("".join(c.hex() for c in children).encode()).digest()


class WitnessTree:
    """Hash tree over appended digests that keeps the witness of each."""

    def __init__(self) -> None:
        self._open: list[tuple[int, bytes, list[bytearray]]] = []  # height, digest, witnesses of the leaves

    def append(self, digest: bytes) -> None:
        node = (0, digest, [bytearray()])
        while self._open and self._open[-1][0] == node[0]:
            node = self._joined(self._open.pop(), node)
        self._open.append(node)

    @staticmethod
    def _joined(left: tuple, right: tuple) -> tuple[int, bytes, list[bytearray]]:
        for witness in left[2]:
            witness += _RIGHT + right[1]
        for witness in right[2]:
            witness += _LEFT + left[1]
        return left[0] + 1, node_digest(left[1], right[1]), left[2] + right[2]

    def close(self, height: int = 0) -> tuple[bytes, list[bytes]]:
        """Root and witnesses. Nodes without a sibling are hashed alone until one node is left at ``height`` or above."""
        while len(self._open) > 1 or self._open[-1][0] < height:
            node = self._open.pop()
            if self._open and self._open[-1][0] == node[0]:
                node = self._joined(self._open.pop(), node)
            else:
                for witness in node[2]:
                    witness += _ALONE
                node = (node[0] + 1, node_digest(node[1]), node[2])
            self._open.append(node)
        return self._open[0][1], [bytes(w) for w in self._open[0][2]]


def steps(witness: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Side and digest of each sibling, from the leaf to the root; no digest where there is no sibling."""
    at = 0
    while at < len(witness):
        side = witness[at:at + 1]
        size = 0 if side == _ALONE else 32
        yield side, witness[at + 1:at + 1 + size]
        at += 1 + size


def folded(leaf: bytes, witness: bytes) -> bytes:
    """The root that follows from a leaf and its witness."""
    for side, sibling in steps(witness):
        leaf = node_digest(leaf) if side == _ALONE else node_digest(leaf, sibling) if side == _RIGHT else node_digest(sibling, leaf)
    return leaf


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its value, or ``-`` for null."""
    def written(name: str) -> Column:
        value = F.col(f"`{name}`").cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.unhex(F.sha2(F.concat(*map(written, fields)), 256))


def _closed(table: pa.Table, block: int) -> tuple[pa.Table, bytes, list[bytes]]:
    """One block in order, its root and witnesses. Where the tree has other blocks, this one has full height."""
    table = table.sort_by("place")
    tree = WitnessTree()
    for digest in table.column("digest").to_pylist():
        tree.append(digest)
    several = table.column("total")[0].as_py() > block
    return table, *tree.close(block.bit_length() - 1 if several else 0)


def _levels(nodes: DataFrame, block: int) -> list[DataFrame]:
    """``nodes``, their block roots, the block roots of these, until each tree has one node."""
    def roots(table: pa.Table) -> pa.Table:
        table, root, _ = _closed(table, block)
        first = table.slice(0, 1).to_pylist()[0]
        return pa.table({"tree": [first["tree"]], "place": [first["place"] // block], "total": [-(-first["total"] // block)],
                         "digest": pa.array([root], pa.binary())})

    levels = [nodes]
    while not levels[-1].where("total > 1").isEmpty():
        inner = levels[-1].select("tree", "place", "total", "digest", F.floor(F.col("place") / block).alias("block"))
        levels.append(stored(inner.groupBy("tree", "block").applyInArrow(roots, _NODES)))
    return levels


def _witnesses(levels: list[DataFrame], above: DataFrame, block: int) -> DataFrame:
    """Witness of each node of the lowest level: ``(tree, place, digest, witness, subroot)``.

    ``above(tree, place, witness, subroot)`` has what leads from the root of each tree further up.
    """
    def extended(table: pa.Table) -> pa.Table:
        table, _, own = _closed(table, block)
        further = table.column("witness")[0].as_py()
        return table.select(["tree", "place", "digest"]).append_column("witness", pa.array([w + further for w in own], pa.binary())).append_column(
            "subroot", table.column("subroot"))

    if len(levels) == 1:
        return levels[0].join(above, ["tree", "place"]).select("tree", "place", "digest", "witness", "subroot")
    for nodes in reversed(levels[:-1]):
        inner = nodes.withColumn("block", F.floor(F.col("place") / block)).join(
            above.select("tree", F.col("place").alias("block"), "witness", "subroot"), ["tree", "block"])
        found = inner.groupBy("tree", "block").applyInArrow(extended, "tree string, place long, digest binary, witness binary, subroot binary")
        above = stored(found)
    return above


def merkle_manifest(docs: DataFrame, partition: str = "lang", fields: tuple[str, ...] = FIELDS, block: int = BLOCK) -> DataFrame:
    """Manifest of ``docs``: ``(doc_id, leaf, witness, subroot, root)``, digests as binary.

    Leaves of a partition are in the order of ``doc_id``, rows that repeat an
    id in that of their digests. Partitions are in the order of their values'
    bytes, null first. In both trees two consecutive nodes make one of the
    next level, and a last one without a sibling is hashed alone. Null fields
    have a digest of their own, null ids come first, and an empty table has
    an empty manifest. Columns that are not in ``fields`` don't count.
    """
    prepare_workers(docs.sparkSession)
    if block < 2 or block & (block - 1):
        raise ValueError("block must be a power of two")
    # Null and empty names must differ, and a null could not be joined.
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{partition}`").cast("string")), F.lit("")).alias("tree")
    leaves = docs.select(tree, F.struct("doc_id", leaf_digest(fields).alias("digest")).alias("leaf"))
    leaves = grouped_row_number(leaves, ["tree"], "leaf", "number")
    totals = leaves.groupBy("tree").agg(F.count("*").alias("total"))
    leaves = stored(leaves.join(totals, "tree").select("tree", (F.col("number") - 1).alias("place"), "total", "leaf.digest", "leaf.doc_id"))
    levels = _levels(leaves.select("tree", "place", "total", "digest"), block)

    subroots = levels[-1].select(F.lit("").alias("_all"), "tree", "digest")
    count = subroots.count()
    tops = stored(grouped_row_number(subroots, ["_all"], "tree", "number").select(
        F.lit("").alias("tree"), (F.col("number") - 1).alias("place"), F.lit(count).cast("long").alias("total"), "digest", F.col("tree").alias("name")))
    upper = _levels(tops.drop("name"), block)
    start = upper[-1].select("tree", "place", F.lit(b"").alias("witness"), F.col("digest").alias("subroot"))
    top = _witnesses(upper, start, block).select("place", "witness", F.col("subroot").alias("root"))
    above = tops.join(top, "place").select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "witness", F.col("digest").alias("subroot"))
    root = upper[-1].select(F.col("digest").alias("root"))  # one row
    found = _witnesses(levels, above, block)
    return (leaves.select("tree", "place", "doc_id").join(found, ["tree", "place"]).join(F.broadcast(root))
            .select("doc_id", F.col("digest").alias("leaf"), "witness", "subroot", "root"))


def verified_rows(docs: DataFrame, manifest: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Check ``docs`` as they are now against a manifest, row by row.

    Returns for each row of the manifest ``(doc_id, leaf, subroot, root,
    proof_sha256, folded_root, verified)``, digests as hexadecimal text.
    ``folded_root`` follows from the current row and the old witness; it
    equals ``root`` only if the row has not changed, and is null if no row
    has the id any more. ``proof_sha256`` is the digest of the witness's own
    digests. Where an id is repeated, a manifest row is checked against the
    row that equals it, if there still is one.
    """
    prepare_workers(docs.sparkSession)

    @F.pandas_udf("proof string, folded string")
    def check(leaf: pd.Series, witness: pd.Series) -> pd.DataFrame:
        proofs = [sha256("".join(sibling.hex() for _, sibling in steps(w)).encode()).hexdigest() for w in witness]
        return pd.DataFrame({"proof": proofs, "folded": [None if x is None else folded(x, w).hex() for x, w in zip(leaf, witness)]})

    now = docs.select(F.col("doc_id").alias("_id"), leaf_digest(fields).alias("_leaf")).groupBy("_id").agg(F.collect_set("_leaf").alias("_leaves"))
    current = F.when(F.array_contains("_leaves", F.col("leaf")), F.col("leaf")).otherwise(F.array_min("_leaves"))
    written = lambda name: F.lower(F.hex(name)).alias(name)
    found = manifest.join(now, F.col("doc_id").eqNullSafe(F.col("_id")), "left").withColumn("found", check(current, "witness"))
    return found.select("doc_id", written("leaf"), written("subroot"), written("root"), F.col("found.proof").alias("proof_sha256"),
                        F.col("found.folded").alias("folded_root"),
                        F.coalesce(F.col("found.folded") == F.lower(F.hex("root")), F.lit(False)).alias("verified"))
