"""Exact top matches by inner product over a vector-approximation file.

Each component of a vector lies in one of ``CELLS`` cells, so a byte per component says
between which bounds it is.  A search scans these bytes and derives the least and the
highest score that a vector can have with a query.  Whole vectors are then read from the
highest bound downwards, until no other one can reach the worst of the best so far.

Queries and vectors meet in a grid: a task holds one slab of queries and streams one
stripe of the vectors past it, so its memory depends on neither table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Cells per component, so that a byte names one, and the vectors that set their borders.
CELLS, SAMPLE = 256, 4096

#: Bytes of queries that a task holds, and vectors in a stripe at most.
SLAB_BYTES, STRIPE = 32 << 20, 1 << 18

#: Queries that bounds are computed for at once.
TOGETHER = 128

#: Components are clipped to this, and scores to 64 bits.
LARGEST = 1 << 62


def _integers(lists: pa.Array, scale: float, width: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Scaled and floored components of the sound vectors, and where these are.

    Shorter vectors are filled up with zeros to ``width`` or to the longest."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = lists.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))), np.int64)
    finite = np.isfinite(values)
    with np.errstate(over="ignore"):
        scaled = np.floor(np.where(finite, values, 0) * scale)
    out[row, place] = np.clip(scaled, -LARGEST, LARGEST)
    sound = lists.is_valid().to_numpy(zero_copy_only=False)
    sound[row[~finite]] = False
    return out[sound], np.flatnonzero(sound)


def _packed(matrix: np.ndarray) -> pa.Array:
    """One binary value per row."""
    matrix = np.ascontiguousarray(matrix)
    size = matrix.shape[1] * matrix.itemsize
    if not size:
        return pa.array([b""] * len(matrix), pa.binary())
    return pa.Array.from_buffers(pa.binary(size), len(matrix), [None, pa.py_buffer(matrix)]).cast(pa.binary())


def _unpacked(column: pa.Array, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _extent(vectors: DataFrame, scale: float) -> tuple[int, np.ndarray]:
    """The number of sound vectors, and the least and highest value of each component."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, _ = _integers(batch.column(0), scale)
            if found.size:
                low, high = pa.array([found.min(0).tolist()]), pa.array([found.max(0).tolist()])
                yield pa.RecordBatch.from_arrays([pa.array([len(found)]), low, high], ["n", "low", "high"])

    parts = vectors.select("embedding").mapInArrow(measure, "n bigint, low array<bigint>, high array<bigint>")
    each = parts.select("n", F.posexplode(F.arrays_zip("low", "high")))
    found = each.groupBy("pos").agg(F.sum("n"), F.min("col.low"), F.max("col.high")).orderBy("pos").collect()
    # a component that some vectors lack is 0 there
    return max((r[1] for r in found), default=0), np.array([[min(r[2], 0), max(r[3], 0)] for r in found], np.int64).reshape(-1, 2)


def _borders(vectors: DataFrame, rows: int, extent: np.ndarray, scale: float) -> np.ndarray:
    """By component: the first value of each cell, and the value after the last cell.

    A sample of about ``SAMPLE`` vectors, chosen by the hash of their ids, is dealt evenly
    over the cells; the outer ones reach to the extremes of all vectors."""
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, rows // SAMPLE))) == 0
    sample = vectors.where(chosen).select("embedding").toArrow().column(0).combine_chunks()
    found, _ = _integers(sample, scale, len(extent))
    inner = np.zeros((len(extent), 0), np.int64)
    if len(found):
        inner = np.quantile(found, np.arange(1, CELLS) / CELLS, axis=0, method="lower").T
        inner = np.clip(inner, extent[:, :1], extent[:, 1:])
    return np.hstack([extent[:, :1], inner, extent[:, 1:] + 1])


class _Slab:
    """The queries of one task and their best matches so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.best: list[list[tuple[int, int]]] = [[] for _ in ids]  # (-score, id), best first

    def floors(self, at: slice) -> np.ndarray:
        return np.array([-b[-1][0] if len(b) == self.k else -np.inf for b in self.best[at]])

    def scan(self, ids: np.ndarray, cells: np.ndarray, vectors: np.ndarray, borders: np.ndarray) -> None:
        """Meet all queries with some vectors."""
        component = np.arange(len(borders))
        low, high = borders[component, cells], borders[component, cells.astype(np.int64) + 1] - 1
        middle, span = low.astype(np.float64) + high, high.astype(np.float64) - low  # twice the centre and radius
        largest = np.abs(self.vectors).max(initial=0) * (np.abs(middle) + span).sum(1).max(initial=0) * 2.0
        kind = np.float32 if largest < 1 << 24 else np.float64  # in which all sums are whole numbers
        doubt = 0.0 if largest < 1 << 53 else largest * len(borders) * 2.0**-50  # else what rounding can change
        middle, span = middle.astype(kind).T, span.astype(kind).T
        for first in range(0, len(self.ids), TOGETHER):
            at = slice(first, first + TOGETHER)
            queries = self.vectors[at].astype(kind)
            centre, radius = queries @ middle, np.abs(queries) @ span + kind(doubt)
            upper, lower = (centre + radius) / 2, (centre - radius) / 2
            own = self.ids[at, None] == ids
            upper[own] = lower[own] = -np.inf
            floor = self.floors(at)
            if len(ids) > self.k:
                floor = np.maximum(floor, np.partition(lower, -self.k, axis=1)[:, -self.k])
            hopeful = (upper >= floor[:, None]) & ~own
            for k in np.flatnonzero(hopeful.any(1)):
                near = np.flatnonzero(hopeful[k])
                near = near[np.argsort(-upper[k, near], kind="stable")]
                self._read(first + k, ids[near], vectors, near, upper[k, near], largest)

    def _read(self, query: int, ids: np.ndarray, vectors: np.ndarray, near: np.ndarray, upper: np.ndarray, largest: float) -> None:
        """Score vectors exactly, the highest bound first, until the best ones are certain."""
        best, at, step = self.best[query], 0, 4 * self.k
        kind = np.int64 if largest < 1 << 62 else object  # Python's integers where 64 bits are too few
        wanted = self.vectors[query].astype(kind)
        while at < len(near) and (len(best) < self.k or upper[at] >= -best[-1][0]):
            scores = vectors[near[at : at + step]].astype(kind) @ wanted
            found = ids[at : at + step]
            if len(scores) > self.k:
                keep = np.lexsort((found, -scores))[: self.k]
                scores, found = scores[keep], found[keep]
            best = sorted([*best, *((-int(s), int(i)) for s, i in zip(scores, found))])[: self.k]
            at, step = at + step, step * 2
        self.best[query] = best

    def result(self) -> pa.RecordBatch:
        rows = [(int(q), i, min(max(-s, -(1 << 63)), (1 << 63) - 1)) for q, best in zip(self.ids, self.best) for s, i in best]
        columns = zip(*rows) if rows else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])


def top_matches(vectors: DataFrame, asked: Column, k: int = 5, scale: float = 256, slab_bytes: int = SLAB_BYTES, stripe: int = STRIPE) -> DataFrame:
    """The ``k`` best matches of each row of ``vectors`` that ``asked`` marks.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of numbers.  Components become
    integers, ``floor(scale * x)``; the score of two vectors is their inner product.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, equal scores by
    ascending id.  The result is exact.

    All rows but those with the query's own id are candidates, all of them if there are
    fewer than ``k``.  Vectors that are null or hold a null or non-finite component, and
    rows without id, take no part; a shorter vector counts as filled up with zeros.  An id
    that repeats is asked once, with one of its vectors.  Scores beyond 64 bits are returned
    as the largest or smallest such number.  Further columns are ignored.
    """
    rows = vectors.where("vec_id is not null and embedding is not null")
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.coalesce(asked, F.lit(False)).alias("asked"))
    count, extent = _extent(rows, scale)
    borders = _borders(rows, count, extent, scale)
    reach = np.abs(extent).max(initial=0)
    kind = np.dtype(np.int16 if reach < 1 << 15 else np.int32 if reach < 1 << 31 else np.int64)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, at = _integers(batch.column("embedding"), scale, len(borders))
            cells = np.zeros(found.shape, np.uint8)
            for c, border in enumerate(borders):
                cells[:, c] = np.searchsorted(border[1:-1], found[:, c], "right")
            kept = batch.take(pa.array(at))
            columns = [kept.column("vec_id"), kept.column("asked"), _packed(cells), _packed(found.astype(kind))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "asked", "cells", "whole"])

    packed = rows.mapInArrow(pack, "vec_id bigint, asked boolean, cells binary, whole binary")
    queries = packed.where("asked").groupBy("vec_id").agg(F.min("whole").alias("whole"))
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stripes = max(math.ceil(count / stripe), min(partitions, math.ceil(count / 1024)), 1)
    slabs = max(1, math.ceil(queries.count() * len(borders) * 8 / slab_bytes))

    def dealt(n: int, salt: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asking = queries.select(every(stripes).alias("stripe"), dealt(slabs, 1).alias("slab"), F.lit(0).alias("turn"), "vec_id", F.lit(b"").alias("cells"), "whole")
    answering = packed.select(dealt(stripes, 2).alias("stripe"), every(slabs).alias("slab"), F.lit(1).alias("turn"), "vec_id", "cells", "whole")
    place = ["stripe", "slab", "turn"]
    grid = asking.union(answering).repartition("stripe", "slab").sortWithinPartitions(*place)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, slab, waiting = None, None, []
        for batch in batches:
            places = np.stack([batch.column(c).to_numpy() for c in place], 1)
            cuts = [0, *(np.flatnonzero((places[1:] != places[:-1]).any(1)) + 1), len(places)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                *cell, turn = places[a].tolist()
                part = batch.slice(a, b - a)
                if cell != here:
                    if slab:
                        yield slab.result()
                    here, slab, waiting = cell, None, []
                ids, whole = part.column("vec_id").to_numpy(), _unpacked(part.column("whole"), kind).astype(np.int64)
                if turn == 0:
                    waiting.append((ids, whole))
                    continue
                if waiting:
                    slab, waiting = _Slab(*(np.concatenate(x) for x in zip(*waiting)), k), []
                if slab:
                    slab.scan(ids, _unpacked(part.column("cells"), np.uint8), whole, borders)
        if slab:
            yield slab.result()

    found = grid.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
