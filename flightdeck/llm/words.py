"""Words of whole texts as 64-bit hashes, a batch of documents at a time.

Tasks receive Arrow batches.  The functions here look at the UTF-8 bytes of a
text column directly, so that splitting and hashing a document costs a few
vector operations and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Text bytes and rows that are looked at together; a longer document forms a piece alone.
PIECE_BYTES, PIECE_ROWS = 1 << 20, 1 << 12

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of a word that ends at ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of a word made of ASCII digits and letters and of everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def multipliers(n: int, salt: int = 0) -> np.ndarray:
    """``n`` odd pseudo-random 64-bit numbers, the same in every process."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(salt)) | np.uint64(1)


BYTE_CODES = multipliers(256, 7)
_places = multipliers(1 << 10, 11)


def _place_codes(longest: int) -> np.ndarray:
    global _places
    if longest > len(_places):
        _places = multipliers(1 << int(longest - 1).bit_length(), 11)
    return _places


@dataclass
class Words:
    """The words of some documents, in text order."""

    doc: np.ndarray  #: index of each word's document
    hash: np.ndarray  #: 64-bit hash of each word
    start: np.ndarray  #: first byte of each word in ``data``
    end: np.ndarray  #: byte after each word
    data: np.ndarray  #: lower-cased bytes of all texts
    first: np.ndarray  #: index of the first word of each document, and the number of words


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each starts; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of at most ``PIECE_ROWS`` whole rows with about
    ``size`` bytes of text, so that a task needs as much memory for any batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
            upto = min(upto, at + PIECE_ROWS)
            yield batch.slice(at, upto - at)
            at = upto


def split_words(texts: pa.Array, letters: np.ndarray = NOT_SPACE) -> Words:
    """Lower-case A-Z and find the runs of bytes that ``letters`` marks."""
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    inside = letters[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]  # a word never goes on in the next document
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    size = end - start
    if len(start):
        own = np.cumsum(size) - size
        place = np.arange(int(size.sum())) - np.repeat(own, size)
        hashes = mix(np.add.reduceat(BYTE_CODES[data[inside]] * _place_codes(int(size.max()))[place], own))
    else:
        hashes = np.zeros(0, np.uint64)
    first = np.searchsorted(start, bounds)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    return Words(doc, hashes, start, end, data, first)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words, document edges ignored."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    codes = multipliers(size, 13 + size)
    total = hashes[:n] * codes[0]
    for k in range(1, size):
        total += hashes[k : n + k] * codes[k]
    return mix(total)


def document_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each window that lies within one document."""
    hashes = window_hashes(words.hash, size)
    whole = np.flatnonzero(words.doc[: len(hashes)] == words.doc[size - 1 :]) if len(hashes) else np.zeros(0, np.int64)
    return whole, hashes[whole]


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """The sorted distinct ``size``-word shingles of each document; a shorter
    document is one shingle, one without words has none."""
    at, hashes = document_windows(words, size)
    cuts = np.searchsorted(at, words.first)
    sets = []
    for k in range(len(words.first) - 1):
        own = hashes[cuts[k] : cuts[k + 1]]
        if not len(own) and words.first[k + 1] > words.first[k]:
            whole = words.hash[words.first[k] : words.first[k + 1]]
            own = window_hashes(whole, len(whole))
        sets.append(np.unique(own))
    return sets


def map_texts(
    rows: DataFrame, keep: Sequence[str] | None, added: str, run: Callable[[pa.RecordBatch], list[pa.Array]], reads: Sequence[str] = ("text",)
) -> DataFrame:
    """The columns ``keep`` of ``rows`` (all by default) and the columns ``added``,
    a DDL string, that ``run`` computes from pieces with the columns ``reads``.

    The first of ``reads`` is the text that sizes the pieces.  Columns of ``rows``
    that have the name of an added one are replaced."""
    new = StructType.fromDDL(added)
    clash = {f.name.lower() for f in new}
    keep = [c for c in (rows.columns if keep is None else keep) if c.lower() not in clash]
    chosen = rows.select(*(F.col(f"`{c}`") for c in dict.fromkeys([*keep, *reads])))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, reads[0]):
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *run(batch)], [*keep, *new.names])

    return chosen.mapInArrow(work, StructType([*(chosen.schema[c] for c in keep), *new]))
