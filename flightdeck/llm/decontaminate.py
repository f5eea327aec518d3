"""Finding and removing benchmark passages in training text.

The windows of a benchmark are a hash set that every task holds; the documents
are scanned where they lie, without a shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.words import ALPHANUMERIC, Words, document_windows, map_texts, split_words, text_bytes

#: Words in a window; a shorter benchmark item is one window.
WINDOW = 10

#: UTF-8 bytes of benchmark text that a task holds at once.  A larger benchmark
#: is compared in several such parts, one after the other.
PART_BYTES = 16 << 20

OVERLAP_TYPE = "struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: array<struct<start: int, end: int>>>"


def _joined(words: Words, first: int, size: int) -> bytes:
    return b" ".join(words.data[words.start[k] : words.end[k]].tobytes() for k in range(first, first + size))


def window_index(items: list[tuple[str | None, str | None]], size: int) -> dict[int, tuple[np.ndarray, dict]]:
    """By window length: the sorted hashes, and the ids of the items by window text."""
    words = split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
    counts = np.diff(words.first)
    index = {}
    for length in {min(size, int(n)) for n in counts if n}:
        at, hashes = document_windows(words, length)
        own = (counts[words.doc[at]] == length) | (length == size)
        texts = defaultdict(set)
        for k in at[own]:
            texts[_joined(words, k, length)].add(items[words.doc[k]][0])
        index[length] = np.unique(hashes[own]), dict(texts)
    return index


def _scan(words: Words, index: dict) -> tuple[np.ndarray, list[set]]:
    """Which words lie in a window of the benchmark, and the items per document."""
    edges = np.zeros(len(words.hash) + 1, np.int64)
    items: list[set] = [set() for _ in range(len(words.first) - 1)]
    for length, (known, texts) in index.items():
        at, hashes = document_windows(words, length)
        place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        for k in at[known[place] == hashes]:
            if found := texts.get(_joined(words, k, length)):
                items[words.doc[k]] |= found
                edges[k] += 1
                edges[k + length] -= 1
    return np.cumsum(edges)[:-1] > 0, items


def _spans(hit: np.ndarray, words: Words, bounds: np.ndarray, doc: int) -> list[dict]:
    """Byte ranges of the runs of hit words in one document."""
    first, last = words.first[doc], words.first[doc + 1]
    own = np.concatenate([[False], hit[first:last], [False]]).astype(np.int8)
    begins, ends = np.flatnonzero(np.diff(own) == 1), np.flatnonzero(np.diff(own) == -1)
    return [
        {"start": int(words.start[first + a] - bounds[doc]), "end": int(words.end[first + b - 1] - bounds[doc])}
        for a, b in zip(begins, ends)
    ]


def _union(old: list[dict], new: list[dict]) -> list[dict]:
    out: list[dict] = []
    for span in sorted([*old, *new], key=lambda s: s["start"]):
        if out and span["start"] <= out[-1]["end"]:
            out[-1] = {"start": out[-1]["start"], "end": max(out[-1]["end"], span["end"])}
        else:
            out.append(span)
    return out


def _n_hit(words: Words, bounds: np.ndarray, doc: int, spans: list[dict]) -> int:
    start = words.start[words.first[doc] : words.first[doc + 1]] - bounds[doc]
    return int(sum(np.searchsorted(start, s["end"]) - np.searchsorted(start, s["start"]) for s in spans))


def mark_overlaps(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, keep: list[str] | None = None, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Add a column ``overlap`` that tells how much of each text the benchmark holds.

    ``benchmark`` has ``item_id`` and ``text``.  Both sides are lower-cased (A-Z)
    and split into runs of digits, letters and characters beyond ASCII.  A word
    counts as hit if it lies in a run of ``window`` words that an item has too; an
    item with fewer words matches as a whole.  Every match of hashes is verified
    on the words themselves.

    ``overlap`` holds ``n_words``, ``n_hit``, ``items`` (ids with a match, sorted as
    text; items without an id mark words but are not listed) and ``spans`` (byte
    ranges of the hit words in the UTF-8 text).  A null or empty text, and an empty
    benchmark, give zeros and empty lists.  An existing column of that name is
    replaced, and rows that repeat are treated alike.  ``keep`` names the columns
    to return, all by default.
    """
    keep = [c for c in (documents.columns if keep is None else keep) if c.lower() != "overlap"]
    size = benchmark.select(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / part_bytes))
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    out = documents.drop("overlap")
    for k in range(parts):
        part = items if parts == 1 else items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == k)
        index = documents.sparkSession.sparkContext.broadcast(window_index([tuple(r) for r in part.collect()], window))

        def scan(batch: pa.RecordBatch, index=index) -> list[pa.Array]:
            before = batch.column("_before").to_pylist() if "_before" in batch.schema.names else []
            return [pa.array(_overlaps(batch.column("text"), index.value, before), _OVERLAP_ARROW)]

        reads = ["text", "_before"] if k else ["text"]
        carried = list(dict.fromkeys([*keep, "text"])) if k < parts - 1 else keep
        out = map_texts(out.withColumnRenamed("overlap", "_before"), carried, f"overlap {OVERLAP_TYPE}", scan, reads)
    return out


def _overlaps(texts: pa.Array, index: dict, before: list[dict]) -> list[dict]:
    """``overlap`` of each text, joined with what an earlier part has found."""
    words = split_words(texts, ALPHANUMERIC)
    _, bounds = text_bytes(texts)
    hit, found = _scan(words, index)
    rows = []
    for doc, items in enumerate(found):
        spans = _spans(hit, words, bounds, doc) if items else []
        if before and before[doc]["spans"]:
            items, spans = items | set(before[doc]["items"]), _union(before[doc]["spans"], spans)
        listed = sorted((i for i in items if i is not None), key=str.encode)
        count = int(words.first[doc + 1] - words.first[doc])
        rows.append({"n_words": count, "n_hit": _n_hit(words, bounds, doc, spans), "items": listed, "spans": spans})
    return rows


_OVERLAP_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ]
)


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the byte ranges ``spans``, a line feed in place of each."""
    data = F.encode(text, "UTF-8")
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length(text)))
    kept = F.zip_with(starts, ends, lambda a, b: F.decode(F.substring(data, a + 1, b - a), "UTF-8"))
    return F.when(F.size(spans) > 0, F.array_join(kept, "\n")).otherwise(text)


def decontaminate(documents: DataFrame, benchmark: DataFrame, remove: str = "documents", window: int = WINDOW) -> DataFrame:
    """Documents without benchmark passages, in the columns of ``documents``.

    ``remove`` is ``documents``, which leaves out every document with a hit word,
    or ``spans``, which cuts out the hit words and keeps the rest of the text.
    Nulls and odd rows are treated as in :func:`mark_overlaps`.
    """
    marked = mark_overlaps(documents, benchmark, window)
    if remove == "documents":
        return marked.where("overlap.n_hit = 0").drop("overlap")
    if remove != "spans":
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    return marked.withColumn("text", without_spans(F.col("text"), F.col("overlap.spans"))).drop("overlap")
