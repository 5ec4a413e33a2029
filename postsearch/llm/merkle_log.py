"""A Merkle manifest of a table, kept as postorder logs.

A node is the hash of up to FAN nodes below it. Builders take aligned blocks of
leaves and append a node as soon as all nodes below it are in the log, so a log lists
its nodes in postorder. How many nodes precede one follows from the sizes of the
subtrees, which gives the place of every sibling without a search. The tops of the
blocks are the leaves of the next tier of builders, until one node is left.

The rows are split into trees (say one per language), each in the order of its rows;
the roots of these trees are the leaves of a last tree, whose root names the table.
Nodes are SHA-256 digests; a parent hashes the hex text of its children.
"""

from __future__ import annotations

import hashlib
from functools import reduce
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FAN = 8
#: Levels that one builder adds above its FAN ** LEVELS leaves.
LEVELS = 4

_LOG = "tree string, block long, width long, nodes binary"
_PATH = "array<struct<before:string,after:string>>"
_ARROW_PATH = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def hex_sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_digest(*columns: Column) -> Column:
    """The hash of a row: per value ``-`` if null, else its bytes in UTF-8, ``:`` and the value."""
    texts = [column.cast("string") for column in columns]
    return hex_sha256(F.concat(*[F.coalesce(
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]))


def node_hash(children: str) -> str:
    return hashlib.sha256(children.encode()).hexdigest()


def levels_above(width: int, most: int) -> int:
    """Levels that a builder adds in a tree of ``width`` leaves: up to the root, or ``most``."""
    return next((level for level in range(most) if FAN ** level >= width), most)


def postorder_log(leaves: list[str], top: int) -> list[str]:
    """The nodes over ``leaves`` up to level ``top``, in the order in which they are complete."""
    log, waiting = [], [[] for _ in range(top + 1)]
    for number, node in enumerate(leaves, 1):
        log.append(node)
        waiting[0].append(node)
        for level in range(top):
            if len(waiting[level]) < FAN and number < len(leaves):
                break
            log.append(node_hash("".join(waiting[level])))
            waiting[level].clear()
            waiting[level + 1].append(log[-1])
    return log


def position(level: int, index: int, leaves: int, top: int) -> int:
    """Where node ``index`` of ``level`` stands in the log over ``leaves`` leaves.

    When it is appended, its own and all lower levels hold every node above the leaves
    so far, and the higher levels hold the subtrees that ended before.
    """
    done = min((index + 1) * FAN ** level, leaves)
    return (sum(-(-done // FAN ** lower) for lower in range(level + 1))
            + sum(index // FAN ** up for up in range(1, top - level + 1)) - 1)


def path_to_top(log: list[str], leaf: int, leaves: int, top: int) -> list[dict[str, str]]:
    """Per level the siblings before and after the node above ``leaf``, joined."""
    path = []
    for level in range(top):
        index, width = leaf // FAN ** level, -(-leaves // FAN ** level)
        first = index - index % FAN
        run = [log[position(level, at, leaves, top)] for at in range(first, min(first + FAN, width))]
        path.append({"before": "".join(run[:index - first]), "after": "".join(run[index - first + 1:])})
    return path


def _build(leaves: pa.Table, levels: int) -> pa.Table:
    """The log of one block from its leaves."""
    leaves = leaves.sort_by("index")
    width = leaves["width"][0].as_py()
    log = postorder_log(leaves["digest"].to_pylist(), levels_above(width, levels))
    return pa.table({"tree": leaves["tree"][:1], "block": [leaves["index"][0].as_py() // FAN ** levels],
                     "width": [width], "nodes": [bytes.fromhex("".join(log))]})


def _add_paths(leaves: pa.Table, logs: pa.Table, levels: int) -> pa.Table:
    """``leaves`` of one block with the path of each to the root."""
    block = logs.to_pylist()[0]
    digests, width = block["nodes"].hex(), block["width"]
    log = [digests[at:at + 64] for at in range(0, len(digests), 64)]
    size, top = FAN ** levels, levels_above(width, levels)
    held = min(size, width - block["block"] * size)
    paths = [path_to_top(log, index % size, held, top) + block["path"]
             for index in leaves["index"].to_pylist()]
    return leaves.append_column("path", pa.array(paths, _ARROW_PATH))


def _tops(log: DataFrame, levels: int) -> DataFrame:
    """The last node of every block, as leaves of the next tier."""
    return log.select("tree", F.col("block").alias("index"), F.ceil(F.col("width") / FAN ** levels).alias("width"),
                      F.lower(F.hex(F.substring("nodes", -32, 32))).alias("digest"))


def build_trees(leaves: DataFrame, folder: str, levels: int) -> list[DataFrame]:
    """Write the logs over ``leaves`` to ``folder``, a table per tier, and return them.

    ``leaves`` has ``tree`` (not null), ``index`` (gapless from 0 in each tree),
    ``width`` (the leaves of its tree) and ``digest``.
    """
    tiers = []
    while not tiers or not leaves.isEmpty():
        path = f"{folder}/{len(tiers)}"
        (leaves.select("tree", "index", "width", "digest").groupBy("tree", F.floor(F.col("index") / FAN ** levels))
         .applyInArrow(lambda rows: _build(rows, levels), _LOG).write.parquet(path))
        tiers.append(leaves.sparkSession.read.schema(_LOG).parquet(path))
        leaves = _tops(tiers[-1].where(F.col("width") > FAN ** levels), levels)
    return tiers


def roots(tiers: list[DataFrame], levels: int) -> DataFrame:
    """``tree, digest``: the root of every tree."""
    found = [_tops(tier.where(F.col("width") <= FAN ** levels), levels).select("tree", "digest") for tier in tiers]
    return reduce(DataFrame.unionByName, found)


def with_paths(leaves: DataFrame, tiers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """Add ``path`` to ``leaves``, whose logs are ``tiers``: the siblings from the leaf up
    to the root of its tree, then the path that ``above`` (tree, path) has for that root."""
    log, whole = tiers[0], F.col("width") <= FAN ** levels
    logs = log.where(whole).join(F.broadcast(above), "tree")
    if len(tiers) > 1:
        higher = with_paths(_tops(log.where(~whole), levels), tiers[1:], above, levels)
        logs = logs.unionByName(log.join(higher.select("tree", F.col("index").alias("block"), "path"), ["tree", "block"]))
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in leaves.schema)
    blocks = leaves.groupBy("tree", F.floor(F.col("index") / FAN ** levels))
    return blocks.cogroup(logs.groupBy("tree", "block")).applyInArrow(
        lambda rows, logs: _add_paths(rows, logs, levels), f"{schema}, path {_PATH}")


def numbered(rows: DataFrame, folder: str, *order: str) -> DataFrame:
    """Add ``index`` and ``width`` to ``rows``, ranked by ``order`` in each ``tree``.

    The rows are written to ``folder`` first, so that the ranges are found and filled
    from the same rows; every file then holds a run of the order.
    """
    spark = rows.sparkSession
    rows.write.parquet(f"{folder}/rows")
    (spark.read.parquet(f"{folder}/rows").repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/sorted"))
    # The place names the partition in its upper bits and counts the rows below.
    placed = spark.read.parquet(f"{folder}/sorted").withColumn("part", F.shiftright("place", 33))
    within = Window.partitionBy("tree")
    earlier = within.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("held"))
            .select("tree", "part", F.sum("held").over(within).alias("width"),
                    (F.coalesce(F.sum("held").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    # One run per partition and tree.
    return placed.join(F.broadcast(runs), ["tree", "part"]).withColumn(
        "index", F.col("place") + F.col("shift")).drop("place", "part", "shift")


def write_manifest(rows: DataFrame, folder: str, *order: str, levels: int = LEVELS) -> DataFrame:
    """Write the manifest of ``rows`` to ``folder`` and return every row with its proof.

    ``rows`` has ``tree`` (a string; null comes first), ``digest`` (see
    :func:`row_digest`), the columns of ``order``, and others that are kept. Added are
    ``subroot`` (the root of the row's tree), ``root`` and ``path``, from which
    :func:`folded` finds the root again. Rows equal in ``order`` follow their digests;
    repeated rows are leaves of their own. An empty table gives an empty result.
    ``folder`` must not exist yet.
    """
    # Null and every string as distinct strings in the same order.
    keyed = rows.withColumn("tree", F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")))
    leaves = numbered(keyed, folder, *order, "digest")
    trees = build_trees(leaves, f"{folder}/trees", levels)
    subroots = roots(trees, levels)
    # One row per tree.
    heads = subroots.select(
        F.lit("").alias("tree"), (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("index"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("width"), "digest", F.col("tree").alias("name"))
    top = build_trees(heads, f"{folder}/top", levels)
    root = roots(top, levels).head()
    end = rows.sparkSession.createDataFrame([("", [])], f"tree string, path {_PATH}")
    above = with_paths(heads, top, end, levels).select(F.col("name").alias("tree"), "path")
    return (with_paths(leaves, trees, above, levels)
            .join(F.broadcast(subroots.withColumnRenamed("digest", "subroot")), "tree")
            .select(*[F.when(F.col("tree") != "", F.expr("substring(tree, 2)")).alias("tree") if name == "tree"
                      else F.col(f"`{name}`") for name in rows.columns],
                    "subroot", F.lit(root["digest"] if root else None).cast("string").alias("root"), "path"))


def siblings(path: Column) -> Column:
    """The digests of all siblings on a path, joined from the leaf up and left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(path, leaf, lambda node, step: hex_sha256(F.concat(step["before"], node, step["after"])))
