"""A hash tree over a table, with a proof for every row.

Rows are leaves, ordered within their part of the table.  Every ``FANOUT`` consecutive
nodes become one parent until one node is left, the part's own root; these roots are
the leaves of a last tree, whose root stands for the whole table.

A block holds ``FANOUT ** LEVELS`` consecutive leaves as one string of hex digests per
level.  Parents are hashes of fixed-width substrings, the siblings of a node are the
substrings at its sides, and the blocks' roots are the leaves of the next round.  So no
group is larger than a block, however large a part of the table is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.session import stored

#: Nodes under one parent.
FANOUT = 8

#: Levels of parents that a block of leaves has.
LEVELS = 3

BLOCK = FANOUT**LEVELS

#: Characters of a SHA-256 digest in hex.
DIGEST = 64


def row_digest(*columns: Column) -> Column:
    """The digest of a row: each value as its UTF-8 length, a colon and its text; null is ``-``."""
    texts = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def _positions(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position``, from 0 within ``part`` by ``order``, and ``total``, the part's rows.

    Rows are sorted over many tasks; a running count of the tasks' rows does the rest."""
    ranged = rows.repartitionByRange("part", *order).sortWithinPartitions("part", *order)
    placed = stored(ranged.withColumn("_at", F.monotonically_increasing_id()), "hash-tree-order")
    task = F.shiftright("_at", 33)
    tasks = placed.groupBy("part", task.alias("_task")).agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    part = Window.partitionBy("part")
    before = F.coalesce(F.sum("_n").over(part.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tasks = tasks.select("part", "_task", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(part).alias("total"))
    joined = placed.withColumn("_task", task).join(tasks, ["part", "_task"])
    return joined.withColumn("position", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift")


def _parents(level: Column) -> Column:
    """The next level of a level: one digest for each run of ``FANOUT`` digests."""
    run = FANOUT * DIGEST
    starts = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / run).cast("int"))
    return F.array_join(F.transform(starts, lambda k: F.sha2(level.substr(k * run + 1, F.lit(run)), 256)), "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Put ``nodes`` (part, position, total, digest, row) into blocks, each with all its levels.

    A block of several goes up all levels, a part's only block until one node is left."""
    member = F.struct("position", "digest", "row")
    blocks = nodes.groupBy("part", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        F.first("total").alias("total"), F.array_sort(F.collect_list(member)).alias("members")
    )
    blocks = blocks.withColumn("level0", F.array_join("members.digest", "").cast("binary"))
    for k in range(LEVELS):
        higher = F.col("total") > FANOUT**k
        blocks = blocks.withColumn(f"level{k + 1}", F.when(higher, _parents(F.col(f"level{k}"))).otherwise(F.col(f"level{k}")))
    return stored(blocks.withColumn("members", F.col("members.row")), "hash-tree-blocks")


def _siblings(k: int) -> Column:
    """The digests at both sides of a node's ancestor in level ``k`` of its block."""
    level, at = F.col(f"level{k}"), F.floor(F.col("place") / FANOUT**k).cast("int")
    own = at % FANOUT
    before = level.substr((at - own) * DIGEST + 1, own * DIGEST)
    after = level.substr((at + 1) * DIGEST + 1, (FANOUT - 1 - own) * DIGEST)
    return F.when(F.col("total") > FANOUT**k, F.struct(before.cast("string").alias("before"), after.cast("string").alias("after")))


def _nodes(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Every node of ``blocks`` with the siblings on its way up: those in its block, then
    those of the block itself, which ``above`` has."""
    members = blocks.join(above, ["part", "block"]).select("*", F.posexplode("members").alias("place", "row"))
    inside = F.array_compact(F.array(*(_siblings(k) for k in range(LEVELS))))
    kept = [c for c in above.columns if c not in ("path", "block")]
    return members.select(*kept, (F.col("block") * BLOCK + F.col("place")).alias("position"), "row", F.concat(inside, "path").alias("path"))


def _above(blocks: DataFrame) -> DataFrame:
    """For each block: the siblings between it and the root of its part, and that root."""
    tops = blocks.select("part", "block", "total", F.col(f"level{LEVELS}").cast("string").alias("digest"))
    if (blocks.agg(F.max("total")).first()[0] or 0) <= BLOCK:
        none = F.array().cast("array<struct<before: string, after: string>>")
        return tops.select("part", "block", none.alias("path"), F.col("digest").alias("part_root"))
    total = F.ceil(F.col("total") / BLOCK)
    upper = _blocks(tops.select("part", F.col("block").alias("position"), total.alias("total"), "digest", F.lit(None).cast("int").alias("row")))
    return _nodes(upper, _above(upper)).select("part", F.col("position").alias("block"), "path", "part_root")


def prove_rows(rows: DataFrame, digest: str, part: str, order: str) -> DataFrame:
    """Build the hash tree of ``rows`` and add to each of them ``part_root``, ``root`` and ``path``.

    ``digest`` names a column of hex digests (see :func:`row_digest`).  Leaves lie in
    ``order`` within each ``part``; the parts' roots are ordered by ``part`` as UTF-8 bytes.
    ``path`` lists the siblings of the row's node in each level, those before it and those
    after it as strings of digests, from the leaves to the root: see :func:`fold_path`.

    A null part or order is a value of its own and comes first.  Rows that are equal in
    ``order`` are ordered by their digests.  An empty table gives no rows.  Columns of
    ``rows`` that are called like the added ones are replaced.
    """
    given = [c for c in rows.columns if c.lower() not in ("part_root", "root", "path")]
    key = F.coalesce(F.concat(F.lit("="), F.col(f"`{part}`").cast("string")), F.lit(""))
    leaves = rows.select(
        key.alias("part"), F.col(f"`{order}`").alias("order"), F.col(f"`{digest}`").alias("digest"), F.struct(*(F.col(f"`{c}`") for c in given)).alias("row")
    )
    leaves = stored(leaves, "hash-tree-leaves")  # sorting reads its input twice, and texts are long
    blocks = _blocks(_positions(leaves, ["order", "digest"]))
    above = _above(blocks)

    roots = above.select("part", "part_root").distinct()
    roots = roots.select(F.lit("").alias("part"), F.col("part").alias("row"), F.col("part_root").alias("digest"))
    roots = _blocks(_positions(roots, ["row"]))
    roots = _nodes(roots, _above(roots)).select(F.col("row").alias("part"), F.col("part_root").alias("root"), F.col("path").alias("last"))

    above = above.join(roots, "part").withColumn("path", F.concat("path", "last")).drop("last")
    return _nodes(blocks, above).select("row.*", "part_root", "root", "path")


def fold_path(digest: Column, path: Column) -> Column:
    """The root that follows from a row's digest and the siblings on its path."""
    return F.aggregate(path, digest, lambda own, s: F.sha2(F.concat(s["before"], own, s["after"]), 256))


def path_digest(path: Column) -> Column:
    """One digest for all siblings of a path, in their order."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)
