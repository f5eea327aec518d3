"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order.  A document finishes
at the virtual time at which its source, served at the rate of its target, has
sent all its words.  The mix takes documents by finish time until its budget is
used.  Everything is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.session import stored

#: Weights of the sources in the order of their names, repeated.
WEIGHTS = (5, 2, 1)

#: Words of the mix as a share of all words, and how often a document may repeat.
BUDGET, REPEATS = 1.5, 2

#: Ranges that running totals are computed in, side by side.
RANGES = 1024


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET, repeats: int = REPEATS) -> DataFrame:
    """Add ``target`` to ``source`` and ``source_size``, one row for each source.

    Sources in the order of their names, null last, have the ``weights`` in turn and
    share ``budget`` times all words by them.  No target exceeds ``repeats`` times
    its source's size; what lies above is shared again by weight.  Filling the
    sources in order of size by weight gives that result at once: a source is full
    if the budget suffices to bring all sources behind it to its own level."""
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*(F.lit(float(w)) for w in weights))[(F.row_number().over(everything) - 1) % len(weights)]
    level = Window.orderBy("level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy()
    before = lambda c: F.coalesce(F.sum(c).over(level), F.lit(0.0))
    free = lambda c: F.coalesce(F.sum(F.when(~F.col("full"), F.col(c))).over(total), F.lit(0.0))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(repeats)))
        .withColumn("level", F.col("most") / F.col("weight"))
        .withColumns({"all_words": F.sum("source_size").over(total) * F.lit(budget), "all_weight": F.sum("weight").over(total)})
        .withColumns({"filled": before("most"), "served": before("weight")})
        .withColumn("full", F.col("filled") + F.col("level") * (F.col("all_weight") - F.col("served")) <= F.col("all_words"))
        .withColumns({"spent": F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(total), F.lit(0.0)), "open": free("weight")})
        .select("source", "source_size", F.when(F.col("full"), F.col("most")).otherwise((F.col("all_words") - F.col("spent")) * F.col("weight") / F.col("open")).alias("target"))
    )


def _running_total(rows: DataFrame, value: str, by: list[str], bucket: str, order: list[str], name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows before and at each one.

    ``bucket`` cuts the order into ranges: totals of ranges are few rows, and within
    a range each task sums on its own."""
    ahead = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*by, bucket).agg(F.sum(value).alias("_sum")).withColumn("_ahead", F.coalesce(F.sum("_sum").over(ahead), F.lit(0))).drop("_sum")
    left, right = rows.alias("l"), starts.alias("r")
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in [*by, bucket]]
    within = Window.partitionBy(*by, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    condition = same[0]
    for c in same[1:]:
        condition &= c
    return left.join(right, condition).select("l.*", "_ahead").withColumn(name, F.col("_ahead") + F.sum(value).over(within)).drop("_ahead")


def _with_key(documents: DataFrame) -> DataFrame:
    """Add ``_text`` and ``_row``, hashes that tell rows apart by text, and by id and source."""
    parts = [p for c in ("doc_id", "source") for p in (F.col(c).isNull(), F.col(c))]
    return documents.withColumns({"_text": F.xxhash64("text"), "_row": F.xxhash64(*parts)})


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET, repeats: int = REPEATS, ranges: int = RANGES, seed: int = 1
) -> DataFrame:
    """The documents of the mix, with all their columns and ``passes``, how often the mix has each.

    See :func:`plan_mix` for the choice.  Documents that it leaves out, and those without
    words, are not returned.  Rows with equal id, source and text are interchangeable."""
    key = ["_text", "_row"]
    chosen = _planned(documents, weights, budget, repeats, ranges, seed).where("taken > 0")
    chosen = chosen.select(*key, (F.col("taken") / F.col("size")).cast("int").alias("passes"))
    chosen = chosen.withColumn("_nth", F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("passes"))))
    rows = _with_key(documents.drop("passes")).withColumn("_nth", F.row_number().over(Window.partitionBy(*key).orderBy(*key)))
    return rows.join(chosen, [*key, "_nth"]).drop(*key, "_nth")


def plan_mix(
    documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET, repeats: int = REPEATS, ranges: int = RANGES, seed: int = 1
) -> DataFrame:
    """How many words a mix takes of each document.

    The columns are ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``.

    ``size`` is the number of words, ``target`` the words that the mix wants of the
    document's source (see :func:`source_targets`) and ``taken`` the words that it
    takes of the document: none, or its size once for each pass, ``repeats`` times
    at most.  A document counts at the middle of its own words, so that the cut at the
    budget falls to the nearest document.  The order within a source is a hash of
    ``doc_id`` and the size, with ``seed``; equal rows are interchangeable, and
    reruns agree.  Null texts have size 0, null sources form one source, and an
    empty table gives an empty result."""
    return _planned(documents, weights, budget, repeats, ranges, seed).drop("_text", "_row")


def _planned(documents: DataFrame, weights: tuple[float, ...], budget: float, repeats: int, ranges: int, seed: int) -> DataFrame:
    sized = stored(_with_key(documents).select("doc_id", "source", "_text", "_row", word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget, repeats)
    queue = sized.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "size"))
    queue = queue.withColumn("range", F.pmod(F.shiftright("draw", 40), F.lit(ranges)))
    queue = _running_total(queue, "size", ["source"], "range", ["draw", "doc_id"], "sent")
    queue = queue.alias("q").join(targets.alias("t"), F.col("q.source").eqNullSafe(F.col("t.source"))).select("q.*", "t.source_size", "t.target")
    queue = stored(queue.drop("draw", "range"), "mix-queue")
    finish = lambda turn: (turn * F.col("source_size") + F.col("sent") - F.col("size") / 2) / F.col("target")
    until = _cut(queue, finish, targets, repeats, ranges)
    turns = [F.when((F.col("target") > 0) & (finish(k) <= until), F.col("size")).otherwise(0) for k in range(repeats)]
    taken = turns[0]
    for turn in turns[1:]:
        taken += turn
    return queue.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"), "_text", "_row")


def _cut(queue: DataFrame, finish: Callable[[Column], Column], targets: DataFrame, repeats: int, ranges: int) -> float:
    """The finish time at which the words taken from all sources reach the sum of the targets.

    Words are summed by ranges of finish times, and then one by one in the range
    in which the budget ends."""
    turns = F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("turn")
    sent = queue.where("size > 0 and target > 0").select("size", "source_size", "sent", "target", turns)
    sent = sent.select("size", finish(F.col("turn")).alias("finish")).where("finish <= 2").withColumn("range", F.floor(F.col("finish") * ranges))
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    before = 0
    for part, words in sent.groupBy("range").agg(F.sum("size")).orderBy("range").collect():  # 2 * ranges rows at most
        if before + words > budget:
            one = Window.orderBy("finish").rangeBetween(Window.unboundedPreceding, 0)
            last = sent.where(F.col("range") == part).groupBy("finish").agg(F.sum("size").alias("size")).withColumn("total", F.sum("size").over(one))
            return last.where(F.col("total") + before <= budget).agg(F.coalesce(F.max("finish"), F.lit(part / ranges))).first()[0]
        before += words
    return 2.0
