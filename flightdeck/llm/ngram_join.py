"""Joining documents whose sets of word n-grams are similar.

Two documents link if their Jaccard similarity is at least ``percent`` in a hundred,
computed exactly.  Four steps, each over all data, narrow the pairs down without
losing one:

1. Equal sets are one class.  A class can only have a partner if at least that share
   of its n-grams occurs in other classes, which most texts fail.
2. Similar sets mostly agree in some band of min-hashes.  In a few turns, each class is
   compared with a few others that it meets there, which joins most groups of copies.
3. Similar sets always share one of the smallest hashes of either.  Where classes of
   different components still meet there, hashes are put into groups, the
   counts by group are points in boxes of an R-tree, and the summed minima of two points or
   boxes bound how many n-grams two documents can share.
4. Pairs that pass the bound are verified on the sets themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.components import connected_components
from flightdeck.llm.words import map_texts, mix, multipliers, pieces, shingle_sets, split_words
from flightdeck.session import scratch_path, stored

#: Words in an n-gram, and the least similarity in a hundred.
WORDS, PERCENT = 5, 80

#: Groups that n-grams are counted in.
GROUPS = 128

#: Turns in which each class is compared with others that it meets, with how many, the
#: parts of a group of classes that offer two each, and how many of these a class looks at.
TURNS, PARTNERS, PARTS, OFFERS = 2, 3, 16, 4

#: Bands of min-hashes by which partners are met, and min-hashes in a band.
BANDS, BAND = 8, 3

#: Bits of the filter for texts that may have a partner.
FILTER_BITS = 1 << 24

SALTS = multipliers(BANDS * BAND, 19)

#: Pieces of text whose n-grams travel together, and entries of a tree node.
PACK, FAN = 16, 16

#: Points of a component that are compared with those of another at a time.
BLOCK = 256


def _digest(shingles: np.ndarray) -> int:
    """The same for equal sets."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _profile(batch: pa.RecordBatch, words: int) -> list[pa.Array]:
    sets = shingle_sets(split_words(batch.column("text")), words)
    return [pa.array([len(s) for s in sets], pa.int64()), pa.array([_digest(s) if len(s) else None for s in sets], pa.int64())]


def _shared(documents: DataFrame, words: int) -> DataFrame:
    """``digest`` and ``shared``: how many n-grams of a class occur in others too.

    N-grams go to buckets by hash, packed: 32 bits of each hash, in the order of their
    documents, and how many each document has there.  Two n-grams of equal bits only make
    the count too high."""
    buckets = 2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack: dict[int, np.ndarray] = {}
        for k, batch in enumerate(pieces(batches, "text")):
            pack |= {_digest(s): s for s in shingle_sets(split_words(batch.column("text")), words) if len(s)}
            if k % PACK == PACK - 1:
                yield from _dealt(pack, buckets)
                pack = {}
        yield from _dealt(pack, buckets)

    def count(rows: pa.Table) -> pa.Table:
        digests, keys, docs, base = [], [], [], 0
        for own, key, held in zip(*(rows.column(c).to_pylist() for c in ("digests", "keys", "held"))):
            digests.append(np.frombuffer(own, np.int64))
            keys.append(np.frombuffer(key, np.uint32))
            docs.append(np.repeat(np.arange(len(digests[-1])) + base, np.frombuffer(held, f"u{len(held) // len(digests[-1])}")))
            base += len(digests[-1])
        digest, key, doc = map(np.concatenate, (digests, keys, docs))
        classes, number = np.unique(digest, return_inverse=True)
        pairs = np.unique(key.astype(np.uint64) << np.uint64(32) | number[doc].astype(np.uint64))
        held = pairs >> np.uint64(32)
        again = np.unique(held[1:][held[1:] == held[:-1]])
        common = (pairs & np.uint64(0xFFFFFFFF))[np.isin(held, again)].astype(np.int64)
        total = np.bincount(common, minlength=len(classes))
        return pa.table({"digest": classes[total > 0], "shared": total[total > 0]})

    dealt = documents.select("text").mapInArrow(deal, "bucket int, digests binary, keys binary, held binary")
    counts = dealt.groupBy("bucket").applyInArrow(count, "digest bigint, shared bigint")
    return counts.groupBy("digest").agg(F.sum("shared").alias("shared"))


def _dealt(pack: dict[int, np.ndarray], buckets: int) -> Iterator[pa.RecordBatch]:
    if not pack:
        return
    digests = np.array(list(pack), np.int64)
    hashes = np.concatenate(list(pack.values()))
    doc = np.repeat(np.arange(len(pack), dtype=np.uint16), [len(s) for s in pack.values()])
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    keys, doc = hashes[order].astype(np.uint32), doc[order]
    for k in np.flatnonzero(np.diff(cuts)):
        own, held = np.unique(doc[cuts[k] : cuts[k + 1]], return_counts=True)
        row = [digests[own], keys[cuts[k] : cuts[k + 1]], held.astype(np.min_scalar_type(held.max()))]
        yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), *(pa.array([c.tobytes()], pa.binary()) for c in row)], ["bucket", "digests", "keys", "held"])


def prefix_length(n: int, percent: int) -> int:
    """So many smallest hashes of a set of ``n`` hold one of every similar set's."""
    return n - -(-n * percent // 100) + 1


def _group_counts(shingles: np.ndarray) -> np.ndarray:
    return np.bincount((shingles >> np.uint64(57)).astype(np.int64), minlength=GROUPS).astype(np.int32)


def _bands(shingles: np.ndarray) -> np.ndarray:
    """A hash for each band, equal for many similar sets."""
    least = np.array([mix(shingles ^ salt).min() for salt in SALTS]).reshape(BANDS, BAND)
    return mix(least * multipliers(BAND, 23)).sum(1) + np.arange(BANDS, dtype=np.uint64)


class CountTree:
    """An R-tree over count vectors, packed in the order given.

    A box keeps the largest count of each group and the smallest set size."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, marks: np.ndarray):
        counts = counts.astype(np.min_scalar_type(counts.max()))
        self.levels = [(counts, sizes, marks)]
        while len(counts) > FAN:
            starts = np.arange(0, len(counts), FAN)
            least, most = np.minimum.reduceat(marks, starts), np.maximum.reduceat(marks, starts)
            counts, sizes = np.maximum.reduceat(counts, starts), np.minimum.reduceat(sizes, starts)
            marks = np.where(least == most, least, -1)  # -1: of several components
            self.levels.append((counts, sizes, marks))

    def pairs(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Points of different components that can be similar, each pair once."""
        points, sizes, marks = self.levels[0]
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for first in range(0, len(points), 1024):
            asked = np.arange(first, min(first + 1024, len(points)))
            top = len(self.levels[-1][0])
            query, node = np.repeat(asked, top), np.tile(np.arange(top), len(asked))
            for level in range(len(self.levels) - 1, -1, -1):
                boxes, least, mark = self.levels[level]
                kept = []
                for at in range(0, len(query), 1 << 16):
                    q, b = query[at : at + (1 << 16)], node[at : at + (1 << 16)]
                    other = marks[q] != mark[b]
                    q, b = q[other], b[other]
                    bound = np.minimum(points[q], boxes[b]).sum(1, dtype=np.uint32).astype(np.int64)
                    # shared >= percent / 100 * (size + size - shared)
                    able = bound * (100 + percent) >= percent * (sizes[q] + least[b])
                    kept.append((q[able], b[able]))
                query, node = (np.concatenate(c) for c in zip(*kept)) if kept else (query[:0], node[:0])
                if level:
                    below = len(self.levels[level - 1][0])
                    query, node = np.repeat(query, FAN), (node[:, None] * FAN + np.arange(FAN)).ravel()
                    query, node = query[node < below], node[node < below]
            found.append((query[query < node], node[query < node]))
        return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def _keys(shingles: np.ndarray) -> np.ndarray:
    """A set in a quarter of its size: the distinct 16-bit parts of its hashes."""
    return np.unique(shingles.astype(np.uint16))


def _joined(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """``pairs`` with ``column`` of both their sets as ``x`` and ``y``, and the sets' sizes."""
    own = sets.select(F.col("id").alias("b"), F.col(column).alias("y"), F.col("n_shingles").alias("n_y"))
    other = sets.select(F.col("id").alias("a"), F.col(column).alias("x"), F.col("n_shingles").alias("n_x"))
    return pairs.join(own, "b").join(other, "a").select("a", "b", "x", "y", "n_x", "n_y")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a`` and ``b`` whose sets are similar.

    Short keys travel first.  Sets share at most as many n-grams as keys, and those that have
    a key in common with another of their own set; most pairs fail that, and only the others
    are compared on the sets themselves."""

    def verify(kind: type) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = []
                for x, y, n_x, n_y in zip(*(batch.column(c) for c in ("x", "y", "n_x", "n_y"))):
                    x, y, n_x, n_y = np.frombuffer(x.as_buffer(), kind), np.frombuffer(y.as_buffer(), kind), n_x.as_py(), n_y.as_py()
                    both = len(np.intersect1d(x, y, assume_unique=True)) + min(n_x - len(x), n_y - len(y))
                    keep.append(100 * both >= percent * (n_x + n_y - both))
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

        return work

    able = _joined(pairs, sets, "keys").mapInArrow(verify(np.uint16), "a bigint, b bigint")
    return _joined(stored(able, "ngram-pairs"), sets, "shingles").mapInArrow(verify(np.uint64), "a bigint, b bigint")


def _suspect_sets(documents: DataFrame, suspects: DataFrame, words: int) -> DataFrame:
    """``id``, ``n_shingles``, ``shingles``, ``counts`` and ``bands`` of the suspects.

    A bitmap of fixed size tells most other texts and copies apart where they lie, so that
    they are not shuffled; the join takes out the rest."""
    cell = F.pmod(F.col("digest").bitwiseXOR(F.col("id")), F.lit(FILTER_BITS)) + 1
    bits = suspects.groupBy(F.bitmap_bucket_number(cell).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits")).collect()
    filled = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for row in bits:
        filled[row.k - 1] = np.frombuffer(row.bits, np.uint8)
    known = documents.sparkSession.sparkContext.broadcast(filled.ravel())

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets = shingle_sets(split_words(batch.column("text")), words)
            digests = np.array([_digest(s) if len(s) else 0 for s in sets], np.int64)
            place = (digests ^ batch.column("doc_id").fill_null(0).to_numpy()) % FILTER_BITS
            hit = [k for k in np.flatnonzero(known.value[place // 8] >> (place % 8).astype(np.uint8) & 1) if len(sets[k])]
            own = [pa.array([len(sets[k]) for k in hit], pa.int64()), *(pa.array([f(sets[k]).tobytes() for k in hit], pa.binary()) for f in (np.asarray, _keys, _group_counts, _bands))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(hit, pa.int64())), pa.array(digests[hit]), *own], ["id", "digest", "n_shingles", "shingles", "keys", "counts", "bands"])

    sets = documents.select("doc_id", "text").mapInArrow(keep, "id bigint, digest bigint, n_shingles bigint, shingles binary, keys binary, counts binary, bands binary")
    # Sets are large, so they travel once, by id; whatever follows joins them by id alone.
    known_digests = suspects.groupBy("id").agg(F.collect_set("digest").alias("digests"))
    sets = sets.repartition(_set_buckets(documents.sparkSession), "id").join(known_digests, "id")
    return sets.where(F.array_contains("digests", F.col("digest"))).drop("digest", "digests").dropDuplicates(["id"])


def _set_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _stored_by_id(sets: DataFrame) -> DataFrame:
    """``sets``, which are dealt by id, written to the shared folder in buckets by id.  Joins by id then bring the
    other side to the sets, which are much larger, and leave them where they lie."""
    spark = sets.sparkSession
    path = scratch_path(spark, "ngram-sets")
    name = path.rsplit("/", 1)[-1].replace("-", "_")
    sets.write.bucketBy(_set_buckets(spark), "id").option("path", path).format("parquet").saveAsTable(name)
    return spark.table(name)


def _hashes(sets: DataFrame, column: str, percent: int | None = None) -> DataFrame:
    """``hash`` and ``id``: the hashes in a column, or those that a similar set must share."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [np.frombuffer(h.as_buffer(), np.int64) for h in batch.column(column)]
            if percent:
                hashes = [h[: prefix_length(len(h), percent)] for h in hashes]
            own = np.repeat(batch.column("id").to_numpy(), [len(h) for h in hashes])
            if len(own):
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(hashes)), pa.array(own)], ["hash", "id"])

    return sets.select("id", column).mapInArrow(spread, "hash bigint, id bigint")


def _sampled(met: DataFrame, components: DataFrame | None, turn: int) -> DataFrame:
    """For each class, those that it meets most often of other components.

    Each hash offers the two ends of an order of its classes in each of its parts, others
    in each turn, so that a class looks at a bounded number however many share a hash."""
    if components is None:
        marked = met.withColumn("component", F.col("id"))
    else:
        marked = met.join(components.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    one, draw = F.struct("id", "component"), F.xxhash64("id", F.lit(turn))
    ends = marked.groupBy("hash", F.pmod(draw, F.lit(PARTS)).alias("part")).agg(F.array(F.min_by(one, draw), F.max_by(one, draw)).alias("ends"), F.min("component").alias("a"), F.max("component").alias("b"))
    ends = ends.groupBy("hash").agg(F.array_distinct(F.flatten(F.collect_list("ends"))).alias("ends"), F.min("a").alias("a"), F.max("b").alias("b"))
    # A class draws the same of them wherever it meets them, so that those it meets often count up.
    others = F.filter("ends", lambda end: end["component"] != F.col("component"))
    drawn = F.array_sort(F.transform(others, lambda end: F.struct(F.xxhash64("id", end["id"], F.lit(turn)).alias("draw"), end["id"].alias("id"))))
    near = marked.join(ends.where("a < b").select("hash", "ends"), "hash").select("id", F.explode(F.slice(drawn, 1, OFFERS)["id"]).alias("end"))
    near = near.groupBy("id", "end").count()
    best = F.sort_array(F.collect_list(F.struct("count", F.xxhash64("end", F.lit(turn)).alias("draw"), "end")), asc=False)
    pairs = near.groupBy("id").agg(F.slice(best, 1, PARTNERS).alias("best")).select("id", F.explode("best.end").alias("end"))
    return pairs.select(F.least("id", "end").alias("a"), F.greatest("id", "end").alias("b")).distinct()


def _boxes(points: DataFrame) -> DataFrame:
    """``component``, the largest count of each group, and the smallest set size."""

    def enclose(rows: pa.Table) -> pa.Table:
        most = np.frombuffer(b"".join(rows.column("counts").to_pylist()), np.int32).reshape(-1, GROUPS).max(0)
        least = int(rows.column("n_shingles").to_numpy().min())
        return pa.table({"component": rows.column("component")[:1], "n_shingles": pa.array([least]), "counts": pa.array([most.tobytes()], pa.binary())})

    schema = "component bigint, n_shingles bigint, counts binary"
    columns = ["component", "n_shingles", "counts"]
    some = points.select(*columns, F.pmod(F.xxhash64("id"), F.lit(64)).alias("some"))  # a large component is enclosed in parts first
    return some.groupBy("component", "some").applyInArrow(enclose, schema).groupBy("component").applyInArrow(enclose, schema)


def _left_over(met: DataFrame, sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that can be similar by their counts.

    Components that meet in a hash are compared by their boxes first, and only the members
    of two that are close enough with each other, in blocks."""
    components = components.withColumnRenamed("node", "id")
    own = F.coalesce("component", "id").alias("component")
    points = stored(sets.join(components, "id", "left").select("id", own, "n_shingles", "counts"), "ngram-points")
    marked = met.join(components, "id", "left").select("hash", own).distinct()
    several = marked.groupBy("hash").count().where("count > 1").select("hash")
    buckets = 4 * int(met.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = marked.join(several, "hash").join(_boxes(points), "component").withColumn("bucket", F.pmod("hash", F.lit(buckets)).cast("int"))

    def search(rows: pa.Table) -> pa.Table:
        hashes, marks, sizes = (rows.column(c).to_numpy() for c in ("hash", "component", "n_shingles"))
        counts = np.frombuffer(b"".join(rows.column("counts").to_pylist()), np.int32).reshape(-1, GROUPS)
        order = np.lexsort((marks, sizes, hashes))
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(hashes[order])) + 1, [len(order)]])
        found = []
        for first, last in zip(cuts[:-1], cuts[1:]):
            one = order[first:last]
            a, b = CountTree(counts[one], sizes[one], np.arange(len(one))).pairs(percent)
            found.append(np.stack([marks[one[a]], marks[one[b]]]))
        pairs = np.unique(np.sort(np.concatenate(found, 1), 0), axis=1)
        return pa.table({"low": pairs[0], "high": pairs[1]})

    close = rows.select("bucket", "hash", "component", "n_shingles", "counts").groupBy("bucket").applyInArrow(search, "low bigint, high bigint").distinct()
    close = stored(close, "ngram-close")

    # The members of the smaller component are held against those of the larger one.
    members = points.groupBy("component").agg(F.count("*").alias("members"))
    one, other = (members.select(F.col("component").alias(c), F.struct("members", F.col("component").alias("name")).alias(f"{c}_size")) for c in ("low", "high"))
    ends = close.join(one, "low").join(other, "high")
    ends = ends.select(F.least("low_size", "high_size")["name"].alias("component"), F.greatest("low_size", "high_size")["name"].alias("target"))
    asked = _blocks(points.join(ends, "component").drop("component").withColumnRenamed("target", "component"))
    held = _blocks(points.join(ends.select(F.col("target").alias("component")).distinct(), "component"))
    return _close_members(asked.withColumnRenamed("rows", "x").join(held.withColumnRenamed("rows", "y"), "component"), percent)


def _blocks(points: DataFrame) -> DataFrame:
    """``component`` and ``rows``: its points, about ``BLOCK`` of them in a row.

    The key is one struct, so that the blocks of a large component are packed in many tasks."""
    parts = points.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    block = F.struct("component", F.pmod(F.xxhash64("id"), "parts").alias("part")).alias("block")
    packed = points.join(parts, "component").groupBy(block).agg(F.collect_list(F.struct("id", "n_shingles", "counts")).alias("rows"))
    return packed.select("block.component", "rows")


def _close_members(blocks: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` and ``b`` of a point in ``x`` and one in ``y`` that can be similar by their counts."""

    def unpack(rows: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, sizes, counts = rows.values.flatten()
        return ids.to_numpy(), sizes.to_numpy(), np.frombuffer(b"".join(counts.to_pylist()), np.int32).reshape(-1, GROUPS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in zip(batch.column("x"), batch.column("y")):
                (ids, sizes, counts), (others, other_sizes, other_counts) = unpack(x), unpack(y)
                bound = np.stack([np.minimum(c, other_counts).sum(1, dtype=np.int64) for c in counts])
                a, b = np.nonzero(bound * (100 + percent) >= percent * (sizes[:, None] + other_sizes))
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(others[b])], ["a", "b"])

    return blocks.select("x", "y").mapInArrow(compare, "a bigint, b bigint")


def similar_documents(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``documents``.

    Texts are lower-cased (A-Z) and split at ASCII white space.  A document's set has
    its distinct runs of ``words`` words; one with fewer words is a single run, and one
    without words, or with a null text, has none and links with nothing.
    ``component_id`` is the smallest ``doc_id`` that can be reached over links, the
    document's own included.  Rows without ``doc_id`` get the component of an equal set,
    or null, and link no others.  Further columns are ignored."""
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = stored(map_texts(documents, ["doc_id"], "n_shingles bigint, digest bigint", lambda b: _profile(b, words)), "ngram-profiles")
    classes = profiles.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"))
    able = F.col("shared") * 100 >= F.col("n_shingles") * percent
    suspects = stored(classes.join(_shared(documents, words), "digest").where(able & F.col("id").isNotNull()).select("id", "digest"), "ngram-suspects")

    sets = _stored_by_id(_suspect_sets(documents, suspects, words))

    bands = stored(_hashes(sets, "bands"), "ngram-bands")
    links, components = None, None
    for turn in range(TURNS):
        found = _verified(_sampled(bands, components, turn), sets, percent)
        links = stored(found if links is None else links.unionByName(found), "ngram-links")
        components = connected_components(links)
    met = stored(_hashes(sets, "shingles", percent), "ngram-prefixes")
    more = _verified(_left_over(met, sets, components, percent), sets, percent)
    components = connected_components(links.unionByName(more))

    known = classes.join(components.withColumnRenamed("node", "id"), "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return profiles.join(known, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_similar(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One document of each component, that with the smallest id, in the columns of
    ``documents``.  Rows without an id stay."""
    found = similar_documents(documents, words, percent)
    return documents.join(found.where("component_id <> doc_id").select("doc_id").distinct(), "doc_id", "left_anti")
