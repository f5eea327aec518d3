"""Exact ranked search over whole texts with ball trees of term vectors.

A document is a sparse vector with one weight per term, a query counts its own terms, and
a score is their inner product.  Documents stay where they lie: each task puts a few
thousand at a time into a ball tree.  A ball's centre and radius say how high any document
in it can score, so subtrees that cannot reach a query's best matches so far are left out,
and the leaves that remain are scored exactly, the most promising first.

Among thousands of terms, documents are far from each other in some direction that a query
hardly looks at.  So a ball also has a radius along each term, and the closer bound counts.

Weights and scores are whole numbers.  Bounds are real numbers, rounded up by more than
their error, so that they never hide a match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.llm.words import ALPHANUMERIC, pieces, split_words

#: UTF-8 bytes of queries that a task holds; more are searched for in several scans.
PART_BYTES = 4 << 20

#: Documents in a tree and in a leaf, and numbers that the centres of a tree may take.
TREE, LEAF, CENTRES = 4096, 8, 1 << 23

#: By this share bounds are raised, far beyond the error of centres kept in single precision.
ROUNDING = 1e-6


@dataclass
class Queries:
    """The queries of one part, by the terms that they have."""

    ids: list[str | None]
    terms: np.ndarray  #: sorted hashes of all terms
    of: list[tuple[np.ndarray, np.ndarray]]  #: terms and counts of each query

    @classmethod
    def read(cls, rows: list[tuple[str | None, str | None]]) -> Queries:
        words = split_words(pa.array([text for _, text in rows], pa.string()), ALPHANUMERIC)
        terms, own = np.unique(words.hash, return_inverse=True)
        of = [np.unique(own[a:b], return_counts=True) for a, b in zip(words.first[:-1], words.first[1:])]
        return cls([i for i, _ in rows], terms, of)

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The occurrences of these terms as (text, term, count), and the length of each text in words."""
        words = split_words(texts, ALPHANUMERIC)
        sizes = np.diff(words.first)
        if not len(self.terms):
            return *(np.zeros(0, np.int64),) * 3, sizes
        place = np.minimum(np.searchsorted(self.terms, words.hash), len(self.terms) - 1)
        known = self.terms[place] == words.hash
        pairs, counts = np.unique(words.doc[known] * len(self.terms) + place[known], return_counts=True)
        return *np.divmod(pairs, len(self.terms)), counts, sizes


@dataclass
class Statistics:
    """What the weights of terms depend on."""

    documents: int  #: with at least one word
    words: int
    holding: np.ndarray  #: documents that hold each term

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * int(n) + 1))) for n in self.holding], np.int64)

    def impacts(self, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The share of a term's weight that its occurrences in a text of some length earn."""
        lengths, of = np.unique(sizes, return_inverse=True)
        norms = np.array([75 + 25 * int(n) * self.documents // self.words for n in lengths], np.int64)[of]
        return 1_000_000_000 * counts // (1000 * counts + 12 * norms)


def _statistics(documents: DataFrame, queries) -> Statistics:
    """Count over all documents, a few numbers per task and term."""
    n_terms = len(queries.value.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_terms + 2, np.int64)  # the last two: documents and words
        for batch in pieces(batches, "text"):
            _, term, _, sizes = queries.value.count(batch.column("text"))
            totals += np.bincount(term, minlength=n_terms + 2)
            totals[-2:] += (sizes > 0).sum(), sizes.sum()
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], ["term", "n"])

    totals = np.zeros(n_terms + 2, np.int64)
    for term, n in documents.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect():
        totals[term] = n
    return Statistics(int(totals[-2]), int(totals[-1]), totals[:-2])


class Rows:
    """Sparse vectors: row k has the entries from ``first[k]`` up to ``first[k + 1]``."""

    def __init__(self, first: np.ndarray, terms: np.ndarray, values: np.ndarray):
        self.first, self.terms, self.values = first, terms, values

    def take(self, rows: np.ndarray) -> Rows:
        sizes = self.first[rows + 1] - self.first[rows]
        first = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(first[-1]) + np.repeat(self.first[rows] - first[:-1], sizes)
        return Rows(first, self.terms[at], self.values[at])

    def times(self, dense: np.ndarray) -> np.ndarray:
        return np.add.reduceat(dense[self.terms] * self.values, self.first[:-1])


class BallTree:
    """A balanced tree over sparse vectors, none of them empty.

    Node k has the children 2k + 1 and 2k + 2; the last level are the leaves, each a
    run of rows in ``order``."""

    def __init__(self, rows: Rows, n_terms: int, leaf: int = LEAF):
        n = len(rows.first) - 1
        leaf = max(leaf, math.ceil(2 * n * n_terms / CENTRES))
        self.depth = max(0, math.ceil(math.log2(n / leaf)))
        self.centres = np.zeros(((2 << self.depth) - 1, n_terms), np.float32)
        self.tops = np.zeros_like(self.centres)  # centre plus radius along each term
        self.radii = np.zeros(len(self.centres))
        self.norms = np.add.reduceat(rows.values.astype(float) ** 2, rows.first[:-1])
        runs: list[np.ndarray] = []
        self._split(rows, np.arange(n), 0, runs)
        self.by_term = [np.ascontiguousarray(x.T) for x in (self.centres, self.tops)]  # as searches read them
        del self.centres, self.tops
        self.order = np.concatenate(runs)
        self.bounds = np.concatenate([[0], np.cumsum([len(r) for r in runs])])
        self.rows = rows.take(self.order)

    def _split(self, rows: Rows, members: np.ndarray, node: int, runs: list[np.ndarray]) -> None:
        own = rows.take(members)
        centre = np.bincount(own.terms, own.values, self.centres.shape[1]) / len(members)
        squares = self.norms[members] + centre @ centre
        away = squares - 2 * own.times(centre)  # squared distance from the centre
        self.centres[node] = centre
        self.radii[node] = math.sqrt(max(0.0, away.max()) + ROUNDING * squares.max())
        if node >= (1 << self.depth) - 1:
            runs.append(members)
            np.maximum.at(self.tops[node], own.terms, own.values)
            return
        pole = self._dense(own, int(away.argmax()))
        other = self._dense(own, int((self.norms[members] - 2 * own.times(pole)).argmax()))
        sides = np.argsort(own.times(pole - other), kind="stable")
        half = len(members) // 2
        self._split(rows, members[sides[:half]], 2 * node + 1, runs)
        self._split(rows, members[sides[half:]], 2 * node + 2, runs)
        self.tops[node] = self.tops[2 * node + 1 : 2 * node + 3].max(0)

    def _dense(self, rows: Rows, k: int) -> np.ndarray:
        out = np.zeros(self.centres.shape[1])
        out[rows.terms[rows.first[k] : rows.first[k + 1]]] = rows.values[rows.first[k] : rows.first[k + 1]]
        return out

    def leaves(self, terms: np.ndarray, counts: np.ndarray, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """The leaves whose rows may score ``floor``, and how high; the highest first."""
        length = math.sqrt(float((counts.astype(float) ** 2).sum()))
        nodes, limit = np.zeros(1, np.int64), np.full(1, np.inf)
        for level in range(self.depth + 1):
            if level:
                nodes, limit = np.concatenate([2 * nodes + 1, 2 * nodes + 2]), np.tile(limit, 2)
            centres, tops = (counts @ x[np.ix_(terms, nodes)] for x in self.by_term)
            high = np.minimum(centres + length * self.radii[nodes], tops)
            limit = np.minimum(limit, high * (1 + ROUNDING))
            nodes, limit = nodes[limit >= floor], limit[limit >= floor]
        best = np.argsort(-limit, kind="stable")
        return nodes[best] - ((1 << self.depth) - 1), limit[best]

    def scores(self, leaves: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of some leaves, and their exact scores."""
        rows, scores = [], []
        for leaf in leaves:
            a, b = self.bounds[leaf], self.bounds[leaf + 1]
            first = self.rows.first[a : b + 1]
            entries = slice(first[0], first[-1])
            rows.append(self.order[a:b])
            scores.append(np.add.reduceat(query[self.rows.terms[entries]] * self.rows.values[entries], first[:-1] - first[0]))
        return np.concatenate(rows), np.concatenate(scores)


class Best:
    """The best matches of each query so far, equal scores by ascending id."""

    def __init__(self, queries: Queries, k: int):
        self.queries, self.k = queries, k
        self.ids = [np.zeros(0, np.int64)] * len(queries.ids)
        self.scores = [np.zeros(0, np.int64)] * len(queries.ids)

    def search(self, tree: BallTree, ids: np.ndarray) -> None:
        dense = np.zeros(len(self.queries.terms), np.int64)
        for q, (terms, counts) in enumerate(self.queries.of):
            if not len(terms):
                continue
            dense[terms] = counts
            leaves, limits = tree.leaves(terms, counts, self._floor(q))
            at, step = 0, 1
            while at < len(leaves) and limits[at] >= self._floor(q):
                rows, scores = tree.scores(leaves[at : at + step], dense)
                self._add(q, ids[rows], scores)
                at, step = at + step, min(2 * step, 16)
            dense[terms] = 0

    def _floor(self, q: int) -> int:
        return int(self.scores[q][-1]) if len(self.scores[q]) == self.k else 1

    def _add(self, q: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self._floor(q)
        if good.any():
            ids, scores = np.concatenate([self.ids[q], ids[good]]), np.concatenate([self.scores[q], scores[good]])
            best = np.lexsort((ids, -scores))[: self.k]
            self.ids[q], self.scores[q] = ids[best], scores[best]

    def result(self) -> pa.RecordBatch:
        names = [i for i, found in zip(self.queries.ids, self.ids) for _ in found]
        columns = [pa.array(names, pa.string()), *(pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in (self.ids, self.scores))]
        return pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])


def _search(spark: SparkSession, documents: DataFrame, rows: list[tuple[str | None, str | None]], k: int) -> DataFrame:
    """The best matches in each task for the queries ``rows``."""
    queries = spark.sparkContext.broadcast(Queries.read(rows))
    statistics = _statistics(documents, queries)
    weights = statistics.weights()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, waiting, n = Best(queries.value, k), [], 0

        def grow() -> None:
            ids, sizes, terms, values = (np.concatenate(x) for x in zip(*waiting))
            first = np.concatenate([[0], np.cumsum(sizes)])
            best.search(BallTree(Rows(first, terms, values), len(weights)), ids)

        for batch in pieces(batches, "text"):
            doc, term, counts, sizes = queries.value.count(batch.column("text"))
            if len(doc):
                values = weights[term] * statistics.impacts(counts, sizes[doc])
                found, entries = np.unique(doc, return_counts=True)
                waiting.append((batch.column("doc_id").to_numpy()[found], entries, term, values))
                n += len(found)
            if n >= TREE:
                grow()
                waiting, n = [], 0
        if waiting:
            grow()
        yield best.result()

    return documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(search, "item_id string, doc_id bigint, score bigint")


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 20, part_bytes: int = PART_BYTES) -> DataFrame:
    """The ``k`` best documents for each query: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``documents`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``.
    Terms are runs of digits, letters and characters beyond ASCII, with A-Z lower-cased,
    and told apart by 64-bit hashes.  A term counts for more the fewer documents hold it,
    and the more often it occurs in a document for that document's length: see
    :class:`Statistics`.  A term that a query repeats counts each time.

    Only documents with a score above 0 are returned, all of them if there are fewer than
    ``k``; equal scores are ordered by ascending ``doc_id``.  Null and empty texts match
    nothing.  Each row of ``documents`` is a document, but one without id is only counted.
    An ``item_id`` that repeats is one query, with the first of its texts in their order.
    Further columns are ignored.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = queries.where("text is not null").groupBy(F.col("item_id").cast("string").alias("item_id")).agg(F.min("text").alias("text"))
    parts = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / part_bytes))
    part = F.pmod(F.xxhash64("item_id"), F.lit(parts))
    found = None
    for number in range(parts):
        rows = [tuple(r) for r in items.where(part == number).collect()]
        best = _search(spark, documents, rows, k)
        found = best if found is None else found.union(best)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    item = F.col("item_id").cast(queries.schema["item_id"].dataType).alias("item_id")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(item, "rank", "doc_id", "score")
