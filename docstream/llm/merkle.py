"""A Merkle manifest of a dataset: one hash that stands for all documents, and a proof for each.

The documents of a source, in the order of their ids, are the leaves of its
tree; the roots of all sources are the leaves of the tree above. Trees are cut
into superblocks of bounded size, so a source may hold any share of the rows:
each superblock is reduced to one node, these nodes form the next layer, and so
on. On the way down, the nodes of a superblock meet the proof of its top node in
one cogroup, which reduces the block, joins the proofs and folds them.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docstream.session import materialize

FANOUT = 3
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
NODES = "tree string, place long, size long, node string"
PATHS = "tree string, place long, subroot string, lefts array<string>, rights array<string>"
PROOFS = "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string"


def node_hash(children: str) -> str:
    """The node above children whose hexadecimal hashes are given joined."""
    return hashlib.sha256(children.encode()).hexdigest()


def leaf_hash(*fields: Column) -> Column:
    """SHA-256 of the fields, each as its byte count, a colon and its text; ``-`` stands for null."""
    text = lambda c: c.cast("string")
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text(c)), F.lit(":"), text(c)), F.lit("-"))
                             for c in fields]), 256)


def _levels(nodes: list[str], size: int, depth: int) -> list[list[str]]:
    """The nodes of a superblock and the levels above them, up to its top node.

    ``size`` is that of the whole layer of the tree: one that fits a superblock
    ends when a single node remains, a larger one climbs all ``depth`` levels.
    """
    levels = [nodes]
    while len(levels) <= depth and (size > FANOUT ** depth or len(levels[-1]) > 1):
        below = levels[-1]
        levels.append([node_hash("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def _siblings(levels: list[list[str]], i: int) -> tuple[list[str], list[str]]:
    """What stands left and right of node ``i`` and of each node above it, in its run."""
    lefts, rights = [], []
    for level in levels[:-1]:
        start = i - i % FANOUT
        lefts.append("".join(level[start:i]))
        rights.append("".join(level[i + 1:start + FANOUT]))
        i //= FANOUT
    return lefts, rights


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add the place of each node in its ``tree`` and the tree's size.

    Nodes are counted within ranges of equal size, so that no tree is ordered whole in one task.
    """
    ranged = materialize(nodes.repartitionByRange("tree", *order).withColumn("chunk", F.spark_partition_id()))
    tree = Window.partitionBy("tree")
    starts = ranged.groupBy("tree", "chunk").agg(F.count("*").alias("n")).select(
        "tree", "chunk", (F.sum("n").over(tree.orderBy("chunk")) - F.col("n")).alias("before"),
        F.sum("n").over(tree).alias("size"))
    within = Window.partitionBy("tree", "chunk").orderBy(*order)
    return (ranged.withColumn("row", F.row_number().over(within)).join(starts, ["tree", "chunk"])
            .withColumn("place", F.col("before") + F.col("row") - 1).drop("chunk", "row", "before"))


def _block(depth: int) -> Column:
    return F.floor(F.col("place") / FANOUT ** depth).alias("block")


def _layers(nodes: DataFrame, depth: int) -> list[DataFrame]:
    """``nodes`` and the layers above, each made of the superblocks' top nodes, until each tree has one node."""

    def reduce(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        size = int(block["size"].iloc[0])
        top = _levels(block.sort_values("place")["node"].tolist(), size, depth)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "size": [-(-size // FANOUT ** depth)], "node": [top]})

    layers = [nodes]
    while len(layers) == 1 or (layers[-1].agg(F.max("size")).first()[0] or 0) > 1:
        narrow = layers[-1].select("tree", "place", "size", "node")
        layers.append(materialize(narrow.groupBy("tree", _block(depth)).applyInPandas(reduce, NODES)))
    return layers


def _below(layer: DataFrame, above: DataFrame, depth: int, join, schema: str) -> DataFrame:
    """Apply ``join`` to each superblock of ``layer`` (by place, with its levels) and the path of its top node."""

    def meet(block: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        return join(block, _levels(block["node"].tolist(), int(block["size"].iloc[0]), depth), top.iloc[0])

    tops = above.select(*[F.col(c).alias(c) for c in above.columns])  # both sides may come from one table
    return layer.groupBy("tree", _block(depth)).cogroup(
        tops.groupBy("tree", F.col("place").alias("block"))).applyInPandas(meet, schema)


def _paths(block: pd.DataFrame, levels: list[list[str]], outer: pd.Series) -> pd.DataFrame:
    inner = [_siblings(levels, i) for i in range(len(block))]
    return pd.DataFrame({"tree": block["tree"], "place": block["place"], "subroot": outer["subroot"],
                         "lefts": [lefts + list(outer["lefts"]) for lefts, _ in inner],
                         "rights": [rights + list(outer["rights"]) for _, rights in inner]})


def _proofs(block: pd.DataFrame, levels: list[list[str]], outer: pd.Series) -> pd.DataFrame:
    proofs, folded = [], []
    for i, node in enumerate(block["received"]):
        lefts, rights = _siblings(levels, i)
        siblings = list(zip(lefts + list(outer["lefts"]), rights + list(outer["rights"])))
        for left, right in siblings:
            node = node_hash(left + node + right)
        proofs.append(node_hash("".join(left + right for left, right in siblings)))
        folded.append(node)
    return pd.DataFrame({"doc_id": block["doc_id"].astype("Int64"), "leaf": block["node"], "subroot": outer["subroot"],
                         "proof_sha256": proofs, "folded_root": folded})


def prove(docs: DataFrame, received_text: Column | None = None, depth: int = 8) -> DataFrame:
    """The manifest of ``docs`` (doc_id, source, lang, n_chars, text) and the check of each received document.

    ``received_text`` is the text as it arrived, by default the document's own;
    a superblock spans ``depth`` levels, 6561 documents by default.
    Returns doc_id, leaf, subroot (of the source's tree), root (of the dataset),
    proof_sha256 (hash of all siblings up to the root), folded_root (what the
    received document and these siblings give) and verified.

    Every column may be null; a null source is a tree of its own and comes
    first. Rows with equal or null ids are all leaves, null first, then by their
    hash. Other columns are ignored and an empty table gives no rows.
    """
    own = [F.col(c) for c in FIELDS]
    received = leaf_hash(*own) if received_text is None else leaf_hash(*own[:-1], received_text)
    # The prefix sets a null source apart from an empty one and keeps the order of the names.
    leaves = materialize(docs.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
                                     F.col("doc_id").cast("long"), leaf_hash(*own).alias("node"),
                                     received.alias("received")))
    sources = _layers(materialize(_numbered(leaves, "doc_id", "node", "received")), depth)
    subroots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node")
    numbered = materialize(_numbered(subroots, "source"))
    dataset = _layers(numbered, depth)
    root = (dataset[-1].first() or {"node": None})["node"]

    none = F.array().cast("array<string>")
    paths = dataset[-1].select("tree", "place", F.lit("").alias("subroot"), none.alias("lefts"), none.alias("rights"))
    for layer in dataset[-2::-1]:
        paths = _below(layer.select("tree", "place", "size", "node"), paths, depth, _paths, PATHS)
    paths = numbered.select("place", "source", F.col("node").alias("top")).join(paths, "place").select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("top").alias("subroot"), "lefts", "rights")
    for layer in sources[-2:0:-1]:
        paths = _below(layer, paths, depth, _paths, PATHS)
    return _below(sources[0], paths, depth, _proofs, PROOFS).select(
        "doc_id", "leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == F.lit(root)).alias("verified"))
