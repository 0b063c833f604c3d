"""A Merkle manifest of a table: digests that prove each row's place in one root.

Every group of rows has a binary tree over its leaves, and a last tree joins the
groups. Trees are cut into superblocks of consecutive nodes, so that each is
reduced where its nodes are. Only the digests outside of a superblock that its
proofs need are sent back to it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import cut_lineage

FIELDS = "doc_id", "source", "lang", "n_chars", "text"
_NODES = "tree string, position long, size long, digest string"
_OUTER = "tree string, block long, path array<string>, subroot string, root string"


def digest(*parts: str) -> str:
    """Lower-case hex SHA-256 of the concatenated parts."""
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and the value, or "-" if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def number_nodes(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds each row's ``position`` in its ``tree``, from 0, and the tree's ``size``.

    Rows are sorted over all tasks and counted per task first, so that a tree with
    most of the rows is spread like any other.
    """
    spread = cut_lineage(rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()))
    counts = spread.groupBy("tree", "part").agg(F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    offsets = counts.select("tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("offset"),
                            F.sum("n").over(tree).alias("size"))
    rank = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    return spread.withColumn("rank", rank).join(offsets, ["tree", "part"]).withColumn(
        "position", F.col("offset") + F.col("rank") - 1).drop("part", "offset", "rank")


def levels(nodes: Sequence[str], height: int | None) -> Iterator[list[str]]:
    """The nodes and the levels above them: ``height`` of them, or up to a single node."""
    level = list(nodes)
    yield level
    while len(level) > 1 if height is None else height:
        level = [digest(*level[i:i + 2]) for i in range(0, len(level), 2)]
        height = height and height - 1
        yield level


def _height(nodes: pd.DataFrame, block_levels: int) -> int | None:
    """Levels of a superblock: all of them if its tree has others beside it."""
    return block_levels if nodes["size"].iloc[0] > 1 << block_levels else None


def _paths(nodes: pd.DataFrame, outer: pd.DataFrame, block_levels: int) -> tuple[list[list[str]], list[str]]:
    """Siblings of each node inside its superblock, and those of the superblock. A
    sibling is "<" or ">" for its side and its digest, or nothing for a lone node."""
    *inner, _ = levels(nodes["digest"], _height(nodes, block_levels))
    sides = [[">" + level[i + 1] if i + 1 < len(level) else "" for i in range(0, len(level), 2)] for level in inner]
    paths = [["<" + level[(i >> up) - 1] if i >> up & 1 else side[i >> up + 1]
              for up, (level, side) in enumerate(zip(inner, sides, strict=True))] for i in range(len(nodes))]
    return paths, list(outer["path"].iloc[0])


def fold(leaf: str, path: Sequence[str]) -> str:
    """The root that a leaf and its siblings lead to."""
    return reduce(lambda node, by: digest(by[1:], node) if by[:1] == "<" else digest(node, by[1:]), path, leaf)


def _tops(nodes: DataFrame, block_levels: int) -> DataFrame:
    """The top node of every superblock, numbered as a node of the tree above."""

    def top(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        *_, (node,) = levels(block.sort_values("position")["digest"], _height(block, block_levels))
        size = (int(block["size"].iloc[0]) - 1 >> block_levels) + 1
        return pd.DataFrame({"tree": [key[0]], "position": [key[1]], "size": [size], "digest": [node]})

    return nodes.select("tree", "position", "size", "digest").groupBy(
        "tree", F.shiftright("position", block_levels).alias("block")).applyInPandas(top, _NODES)


def _exchange(nodes: DataFrame, outer: DataFrame, block_levels: int):
    """Nodes and the paths of their superblocks, brought together."""
    return nodes.groupBy("tree", F.shiftright("position", block_levels).alias("block")).cogroup(
        outer.groupBy("tree", "block"))


def _climb(nodes: DataFrame, block_levels: int) -> list[DataFrame]:
    """The nodes, the tops of their superblocks, the tops of those, up to one node per tree."""
    rounds = [nodes]
    most = nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        rounds.append(cut_lineage(_tops(rounds[-1], block_levels)))
        most = (most - 1 >> block_levels) + 1
    return rounds


def _descend(rounds: Sequence[DataFrame], outer: DataFrame, block_levels: int) -> DataFrame:
    """Carries the paths of the top nodes down to all nodes of the first round."""

    def extend(key: tuple, nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("position")
        inner, above = _paths(nodes, outer, block_levels)
        return pd.DataFrame({"tree": nodes["tree"], "block": nodes["position"], "path": [p + above for p in inner],
                             "subroot": outer["subroot"].iloc[0], "root": outer["root"].iloc[0]})

    for nodes in reversed(rounds):
        outer = cut_lineage(_exchange(nodes, outer, block_levels).applyInPandas(extend, _OUTER))
    return outer


def merkle_manifest(docs: DataFrame, received: Mapping[str, str] | None = None, fields: Sequence[str] = FIELDS,
                    id_column: str = "doc_id", group_column: str = "lang", block_levels: int = 10) -> DataFrame:
    """Proves every row's place in a Merkle tree, and checks received values by it.

    A leaf is the digest of a row's ``fields``. The leaves of each group ascend by
    id; two neighbours make a node, a last one without a neighbour makes one alone,
    until one node, the group's ``subroot``, is left. Subroots, by group with null
    first, make the ``root`` in the same way. ``received`` names, for some fields, the
    columns with the values to check; without it rows are checked as they are.

    Returns a row per row of ``docs``: the id, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256`` (digest of the siblings from leaf to root), ``folded_root`` (what
    the received row and these siblings lead to) and ``verified``, whether that is the
    root. Null ids come first. Rows that repeat an id ascend by leaf; equal rows have a
    place each. An empty table has no rows. Other columns are ignored.

    Superblocks hold 2 ** ``block_levels`` nodes, so no task holds more of a tree.
    """
    received = received or {}
    leaf = row_digest([F.col(f) for f in fields])
    same = reduce(lambda a, b: a & b, [F.col(f).eqNullSafe(F.col(c)) for f, c in received.items()], F.lit(True))
    claimed = F.when(~same, row_digest([F.col(received.get(f, f)) for f in fields]))
    group = F.col(group_column).cast("string")
    leaves = cut_lineage(docs.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"), F.col(id_column).alias("id"),
        leaf.alias("digest"), claimed.alias("claimed"), F.monotonically_increasing_id().alias("row")))
    id_type = docs.schema[id_column].dataType
    leaves = cut_lineage(number_nodes(leaves, ["id", "digest", "row"]).drop("row").withColumn("id", F.col("id").cast("string")))

    trees = _climb(leaves, block_levels)
    subroots = cut_lineage(trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"))
    subroots = cut_lineage(number_nodes(subroots, ["name"]))
    joined = _climb(subroots, block_levels)
    top = joined[-1].select("tree", F.lit(0).cast("long").alias("block"), F.array().cast("array<string>").alias("path"),
                            F.lit("").alias("subroot"), F.col("digest").alias("root"))
    above = _descend(joined[:-1], top, block_levels).select(F.col("block").alias("position"), "path", "root")
    outer = subroots.join(above, "position").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("block"), "path", F.col("digest").alias("subroot"), "root")
    outer = _descend(trees[1:-1], outer, block_levels)

    def prove(key: tuple, nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("position")
        inner, above = _paths(nodes, outer, block_levels)
        rest = "".join(by[1:] for by in above)
        roots: dict[str, str] = {}  # most leaves of a superblock lead to the same node above it
        folded = []
        for node, claimed, path in zip(nodes["digest"], nodes["claimed"], inner, strict=True):
            reached = fold(claimed or node, path)
            if reached not in roots:
                roots[reached] = fold(reached, above)
            folded.append(roots[reached])
        return pd.DataFrame({"id": nodes["id"], "leaf": nodes["digest"], "subroot": outer["subroot"].iloc[0],
                             "root": outer["root"].iloc[0], "folded_root": folded,
                             "proof_sha256": [digest(*[by[1:] for by in path], rest) for path in inner]})

    proved = _exchange(leaves, outer, block_levels).applyInPandas(
        prove, "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proved.select(F.col("id").cast(id_type).alias(id_column), "leaf", "subroot", "root", "proof_sha256",
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
