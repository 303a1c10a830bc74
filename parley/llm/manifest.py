"""A Merkle manifest of a dataset: one digest for all of it, and a short proof for each row.

Rows are leaves of one binary tree for each part of the dataset, and the parts'
roots are leaves of a last tree.  Of a tree only every eighth level is stored, as
subtrees of 256 neighbouring nodes with their place.  The levels between are
computed again where a proof needs them, from the subtree's stored nodes, and are
not kept.  So the manifest takes little more room than the leaves, and a proof is
put together from one subtree for each stored level, from the root down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.operators.ranking import global_positions
from parley.session import run_dir

#: Levels from one stored level to the next; a subtree between them has 256 nodes at most.
STEP = 8
LEFT, RIGHT = "<", ">"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of texts put together."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf(*values: Column) -> Column:
    """Digest of a row's values, each with its length in bytes before it, so that none runs into the next; null is `-`."""
    told = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in (x.cast("string") for x in values)]
    return digest(*told)


def _parent(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def interior(nodes: list[str], size: int, step: int) -> list[list[str]]:
    """All levels of a subtree, from its stored nodes to the next stored level, or to the root if it is the whole tree of `size` nodes."""
    levels = [nodes]
    while len(levels[-1]) > 1 if size <= 1 << step else len(levels) <= step:
        below = levels[-1]
        levels.append([_parent(below[i : i + 2]) for i in range(0, len(below), 2)])
    return levels


def _climb(subtrees: DataFrame, step: int) -> DataFrame:
    """The top node of each subtree, which is a node of the next stored level."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).to_pylist()
            tops = [interior(nodes, size, step)[-1][0] for size, nodes in zip(sizes, batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([-(-size >> step) for size in sizes], pa.int64()), pa.array(tops, pa.string())],
                names=["tree", "place", "size", "node"])

    return subtrees.select("tree", "place", "size", "nodes.node").mapInArrow(work, "tree string, place long, size long, node string")


def _store(nodes: DataFrame, folder: str, step: int) -> list[DataFrame]:
    """Write every `step`th level of some trees; the last one has only their roots.

    `nodes` has tree, place (from 0), size (nodes of the tree), node and about.  A
    level has a row for each subtree: tree, place, size and its nodes in order.
    """
    spark = nodes.sparkSession
    levels: list[DataFrame] = []
    most = None
    while most is None or most > 1:
        columns = [c for c in ("place", "node", "about") if c in nodes.columns]
        path = f"{folder}/{step * len(levels)}"
        # Dealt out anew by subtree: the rows may lie by tree, and a tree may be most of the table.
        nodes.withColumn("subtree", F.shiftright("place", step)).repartition("tree", "subtree").groupBy("tree", "subtree", "size").agg(
            F.array_sort(F.collect_list(F.struct(*columns))).alias("nodes")).withColumnRenamed("subtree", "place").write.parquet(path)
        levels.append(spark.read.parquet(path))
        most = levels[0].agg(F.max("size")).first()[0] or 1 if most is None else -(-most >> step)
        nodes = _climb(levels[-1], step)
    return levels


def _below(level: DataFrame, paths: DataFrame, step: int) -> DataFrame:
    """A row for each node of a stored level, given the paths of the nodes above: tree, at (the node), path, subroot and root."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (size, above) in enumerate(zip(batch.column(1).to_pylist(), batch.column(3).to_pylist())):
                at = batch.column(2).slice(row, 1).flatten()
                levels = interior(at.field("node").to_pylist(), size, step)  # Inner nodes exist only here.
                paths = []
                for place in range(len(at)):
                    path = []
                    for nodes in levels[:-1]:
                        other = place ^ 1
                        path.append((RIGHT if other > place else LEFT) + nodes[other] if other < len(nodes) else "")
                        place >>= 1
                    paths.append(path + above)
                same = pa.array([row] * len(at))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(same), at, pa.array(paths, pa.list_(pa.string())), *(c.take(same) for c in batch.columns[4:])],
                    names=["tree", "at", "path", "subroot", "root"])

    kind = level.schema["nodes"].dataType.elementType.simpleString()
    return level.join(paths, ["tree", "place"]).select("tree", "size", "nodes", "path", "subroot", "root").mapInArrow(
        work, f"tree string, at {kind}, path array<string>, subroot string, root string")


def _prove(levels: list[DataFrame], paths: DataFrame, step: int) -> DataFrame:
    """Paths of the lowest level's nodes, given those of the roots."""
    for level in reversed(levels[1:]):
        paths = _below(level, paths, step).select("tree", "at.place", "path", "subroot", "root")
    return _below(levels[0], paths, step)


def prove(documents: DataFrame, fields: list[str], part: str = "lang", key: str = "doc_id", carry: list[str] | None = None,
          folder: str | None = None, step: int = STEP) -> DataFrame:
    """Write the manifest of a table and return a proof for each row.

    Returns the key, the columns to `carry`, leaf (digest of the `fields`), subroot (of
    the rows with the same `part`), root (of the table) and path: the siblings from
    the leaf up to the root, marked `<` if they stand on the left and `>` on the right;
    an empty one means that the node had no sibling and was hashed alone.

    Rows are in the order of `key`, nulls first, then of their leaves; parts in the order of their bytes,
    null first.  Repeated rows are leaves of their own.  An empty table has no proofs.
    Every `step`th level goes to `folder`, by default a new one below the shared checkpoint folder.
    """
    spark = documents.sparkSession
    folder = folder or run_dir(spark, "manifest")
    # The mark keeps a null part apart from an empty one, and before it.
    tree = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    about = F.struct(F.col(key).alias("key"), *[F.col(c) for c in carry or []])
    documents.select(tree.alias("tree"), leaf(*map(F.col, fields)).alias("node"), about.alias("about")).write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")
    placed = global_positions(leaves, ["tree", "about.key", "node"], "place", start=0)
    sizes = placed.groupBy("tree").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    levels = _store(placed.join(sizes, "tree").withColumn("place", F.col("place") - F.col("first")).drop("first"), f"{folder}/rows", step)

    subroots = levels[-1].select("tree", F.col("nodes")[0]["node"].alias("node"))
    above = global_positions(subroots, ["tree"], "place", start=0).withColumn("about", F.struct("tree"))
    parts = _store(above.withColumn("tree", F.lit("")).withColumn("size", F.lit(subroots.count()).cast("long")), f"{folder}/parts", step)
    start = parts[-1].select("tree", "place", F.array().cast("array<string>").alias("path"), F.lit("").alias("subroot"), F.col("nodes")[0]["node"].alias("root"))
    roots = _prove(parts, start, step).select(F.col("at.about.tree").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("at.node").alias("subroot"), "root")
    return _prove(levels, roots, step).select(
        F.col("at.about.key").alias(key), *[F.col("at.about")[c].alias(c) for c in carry or []], F.col("at.node").alias("leaf"), "subroot", "root", "path")


def fold(node: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to: the table's root, if neither was changed."""
    def up(node: Column, side: Column) -> Column:
        other = F.substring(side, 2, 64)
        return F.when(side == "", digest(node)).when(side.startswith(LEFT), digest(other, node)).otherwise(digest(node, other))

    return F.aggregate(path, node, up)


def path_digest(path: Column) -> Column:
    """Digest of all siblings of a path, to compare proofs without their length."""
    return digest(F.array_join(F.transform(path, lambda side: F.substring(side, 2, 64)), ""))
