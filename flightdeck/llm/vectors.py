"""Links between near-equal embeddings by collision-counting projections.

Vectors are projected on many random lines, and each line is sorted.  Two near vectors
land close to each other on nearly all lines, so a pair is worth a look if one lies in the
window around the other on enough of them.  How many are enough, and how many tables of
lines to cut, follows from the recall asked for.

A task cannot hold whole lines of a large corpus.  Each table therefore cuts a few of the
lines at their middle, and the vectors on the same side of all cuts are compared with each
other; as many lines are cut as keep these cells small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.components import connected_components
from flightdeck.session import stored

#: Least cosine of a link, and the share of links at just that cosine that are found.
COSINE, RECALL = 0.95, 0.9999

#: Lines that collisions are counted on, and half the width of a window (a line's values
#: have a standard deviation of 1).
LINES, REACH = 32, 0.6

#: Vectors that a cell has on average, and at most in one block of a crowded cell.
CELL, BLOCK = 256, 2048


def _normal(x: float) -> float:
    """Share of a standard normal variable within ``x`` of 0."""
    return math.erf(x / math.sqrt(2))


@dataclass
class Plan:
    """What the number of vectors, the cosine and the recall ask for."""

    cuts: int  #: lines cut in each table
    tables: int
    collisions: int  #: least number of windows that a pair shares

    @classmethod
    def of(cls, vectors: int, cosine: float, recall: float, cell: int = CELL) -> Plan:
        cuts = max(0, math.ceil(math.log2(max(vectors, 1) / cell)))
        together = (1 - math.acos(cosine) / math.pi) ** cuts
        missed = (1 - recall) / 2  # one half for the cells, one for the windows
        tables = 1 if together == 1 else math.ceil(math.log(missed) / math.log(1 - together))
        near = _normal(REACH / math.sqrt(2 - 2 * cosine))
        below = 0.0
        for count in range(LINES + 1):
            below += math.comb(LINES, count) * near**count * (1 - near) ** (LINES - count)
            if below > missed:
                return cls(cuts, tables, count)
        return cls(cuts, tables, LINES)


def _directions(number: int, width: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, width]).standard_normal((number, width))


def _units(rows: pa.RecordBatch | pa.Table, width: int) -> np.ndarray:
    """Unit vectors in double precision from packed values."""
    packed = rows.column("packed").to_pylist()
    x = np.frombuffer(b"".join(packed), np.float64 if packed and len(packed[0]) == 8 * width else np.float32)
    x = x.reshape(-1, width).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cells(x: np.ndarray, plan: Plan, seed: int) -> np.ndarray:
    """By vector and table: the sides of the cuts that it is on, as a number."""
    if not plan.cuts:
        return np.zeros((len(x), plan.tables), np.int64)
    sides = x @ _directions(plan.cuts * plan.tables, x.shape[1], seed).T > 0
    return sides.reshape(len(x), plan.tables, plan.cuts) @ (1 << np.arange(plan.cuts, dtype=np.int64))


def _in_cells(vectors: DataFrame, plan: Plan, seed: int, columns: list[str]) -> DataFrame:
    """``columns`` of each vector once for every table, with ``part`` (the table) and ``cell``."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                rows = batch.filter(pa.array(widths == width))
                cells = _cells(_units(rows, int(width)), plan, seed)
                for k in range(plan.tables):
                    new = [pa.array(np.full(len(cells), k, np.int32)), pa.array(cells[:, k])]
                    yield pa.RecordBatch.from_arrays([*new, *(rows.column(c) for c in columns)], ["part", "cell", *columns])

    kinds = {"width": "int", "id": "bigint", "n": "bigint", "packed": "binary"}
    return vectors.mapInArrow(deal, ", ".join(["part int", "cell bigint", *(f"{c} {kinds[c]}" for c in columns)]))


class _Lines:
    """Vectors in the order of each line."""

    def __init__(self, values: np.ndarray):
        self.order = np.argsort(values, axis=0, kind="stable")
        self.sorted = np.take_along_axis(values, self.order, 0)
        self.rank = np.empty_like(self.order)
        np.put_along_axis(self.rank, self.order, np.arange(len(values))[:, None], 0)

    def collisions(self, asked: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an asked vector and one in its windows on ``least`` lines or more."""
        count = np.zeros((len(asked), len(self.rank)), np.uint8)
        for k in range(asked.shape[1]):
            first = np.searchsorted(self.sorted[:, k], asked[:, k] - REACH)[:, None]
            last = np.searchsorted(self.sorted[:, k], asked[:, k] + REACH, "right")[:, None]
            count += (self.rank[:, k] >= first) & (self.rank[:, k] < last)
        return np.nonzero(count >= least)


def _roots(n: int, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest number that each of ``n`` reaches over the pairs."""
    root = np.arange(n)
    changed = True
    while changed:
        before = root.copy()
        for p, q in pairs:
            low = np.minimum(root[p], root[q])
            np.minimum.at(root, p, low)
            np.minimum.at(root, q, low)
        root = root[root]
        changed = not np.array_equal(before, root)
    return root


def _linked(rows: pa.Table, plan: Plan, cosine: float, seed: int) -> pa.Table:
    """Links within a block of a cell, or between two blocks: for each vector the number of
    others that it shares no earlier table with, and the smallest that it reaches."""
    table, width = rows.column("part")[0].as_py(), rows.column("width")[0].as_py()
    rows = rows.sort_by("id")
    ids, n, side = (rows.column(c).to_numpy() for c in ("id", "n", "side"))
    x = _units(rows, width)
    cells = _cells(x, plan, seed)[:, :table]
    lines = x @ _directions(LINES, width, seed + 1).T
    asked, other = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    within = not len(other)
    other = asked if within else other
    sorted_lines = _Lines(lines[other])
    links, pairs = np.zeros(len(ids), np.int64), []
    for at in range(0, len(asked), 256):
        own = asked[at : at + 256]
        i, j = sorted_lines.collisions(lines[own], plan.collisions)
        i, j = own[i], other[j]
        if within:
            i, j = i[i < j], j[i < j]
        for k in range(0, len(i), 1 << 15):
            p, q = i[k : k + (1 << 15)], j[k : k + (1 << 15)]
            new = (np.einsum("ij,ij->i", x[p], x[q]) >= cosine) & ~(cells[p] == cells[q]).any(1)
            p, q = p[new], q[new]
            np.add.at(links, p, n[q])
            np.add.at(links, q, n[p])
            pairs.append((p, q))
    found = np.flatnonzero(links)
    return pa.table({"id": ids[found], "links": links[found], "least": ids[_roots(len(ids), pairs)[found]]})


def link_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL, cell: int = CELL, block: int = BLOCK, seed: int = 1) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    ``embedding`` is an array of floats or doubles.  Two vectors of equal length link if
    their cosine, in double precision, is at least ``cosine``; every link is verified, and
    one at just that cosine is found with probability ``recall``, nearer ones more surely.
    ``n_links`` counts the other vectors linked directly, equal ones included;
    ``component_id`` is the smallest ``vec_id`` that links lead to, and ``kept`` marks the
    rows that have it.  A vector that is null, empty or zero, or that has a null or
    non-finite component, links with nothing.  Rows without ``vec_id`` have no component and
    are no one's link.  Further columns are ignored.

    Equal vectors are one from the start.  A cell with more than ``block`` vectors is
    compared block by block in tasks of its own."""
    value = F.col("embedding")
    sound = F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(value, lambda v: v != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(sound, value).alias("embedding"))
    classes = rows.where("embedding is not null and vec_id is not null").groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))
    classes = stored(classes, "vector-classes")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            values, bounds = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(pa.compute.list_value_length(lists).to_numpy())])
            packed = pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
            widths = pa.array(np.diff(bounds).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n"), widths, packed], ["id", "n", "width", "packed"])

    packed = classes.mapInArrow(pack, "id bigint, n bigint, width int, packed binary")
    plan = Plan.of(classes.count(), cosine, recall, cell)
    place = ["part", "width", "cell"]
    crowded = _in_cells(packed, plan, seed, ["width"]).groupBy(*place).count().where(F.col("count") > block)
    crowded = stored(crowded.select(*place, F.ceil(F.col("count") / block).cast("int").alias("blocks")), "vector-cells")
    dealt = _in_cells(packed, plan, seed, ["width", "id", "n", "packed"]).join(crowded, place, "left")
    own, blocks = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), F.coalesce("blocks", F.lit(1))
    dealt = dealt.withColumn("own", F.coalesce(own, F.lit(0))).withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.select(*place, "id", "n", "packed", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"), (F.col("own") > F.col("with")).cast("int").alias("side"))
    found = dealt.groupBy(*place, "low", "high").applyInArrow(lambda t: _linked(t, plan, cosine, seed), "id bigint, links bigint, least bigint")
    found = stored(found, "vector-links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links")).join(components.withColumnRenamed("node", "id"), "id", "left")
    known = classes.join(links, "id", "left").select("embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    joined = rows.join(known, "embedding", "left").withColumn("component_id", F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")))
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"))
