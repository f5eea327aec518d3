"""Scoring texts with an n-gram language model as a weighted backoff automaton.

A state of the automaton is the longest run of words read last, of two words at most, that
the corpus has.  It has an arc for each word that followed there in the corpus.  If the next
word has none, the failure arc leads to the state of one word less, and in the end to the start
state, which has an arc for each word of the corpus and one for all others.  The automaton
grows with the corpus, so it is never in one place: the texts are scored in blocks, and each
block gets just the part of the automaton that its own words can reach, as counts that buckets
of word runs have summed over the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.words import Words, map_texts, mix, pieces, split_words
from flightdeck.session import stored

#: Pieces of text that form a block.
BLOCK = 8

#: Weight of the failure arc of a state of one word and of two, counted like words that followed.
FAILURES = (1000.0, 10.0)

#: Bytes of text for each bucket of word runs, which a task counts in memory.
BUCKET_BYTES = 8 << 20

#: Tokens whose weights are computed together.
STEP = 1 << 16

#: Stands for the end of a text, which no word hashes to but by chance.
END = np.uint64(0x656E64)

MODEL_TYPE = "n_tokens bigint, n_known bigint, base_score double, score double"


def _text_key(words: Words) -> np.ndarray:
    """A hash of the words of each text in order; equal texts have equal scores."""
    place = np.arange(len(words.hash)) - np.repeat(words.first[:-1], np.diff(words.first))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.hash ^ mix(place.astype(np.uint64) + np.uint64(1))))])
    return mix(total[words.first[1:]] - total[words.first[:-1]] + np.diff(words.first).astype(np.uint64)).view(np.int64)


@dataclass
class Block:
    """The tokens of some texts, an end behind each."""

    key: np.ndarray  #: by text
    size: np.ndarray  #: tokens by text
    tokens: np.ndarray  #: hashes, text after text

    @classmethod
    def of(cls, words: Words) -> Block:
        return cls(_text_key(words), np.diff(words.first) + 1, np.insert(words.hash, words.first[1:], END))

    @classmethod
    def joined(cls, blocks: list[Block]) -> Block:
        return cls(*(np.concatenate([getattr(b, name) for b in blocks]) for name in ("key", "size", "tokens")))

    def name(self) -> int:
        """The same whenever the block is computed again."""
        return int(mix(mix(self.key.view(np.uint64)).sum(keepdims=True) + np.uint64(len(self.key))).view(np.int64)[0])

    def places(self, before: int) -> np.ndarray:
        """The tokens with at least ``before`` others ahead of them in their text."""
        starts, inner = np.cumsum(self.size) - self.size, np.ones(len(self.tokens), bool)
        for k in range(before):
            inner[starts[self.size > k] + k] = False
        return np.flatnonzero(inner)

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For runs of one, two and three tokens in one text: the place of the last token, and a hash."""
        run = self.tokens
        for before in range(len(FAILURES) + 1):
            if before:
                run = np.concatenate([run[:1], mix(mix(run[:-1]) + self.tokens[1:])])
            place = self.places(before)
            yield place, run[place]


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers as all their first bytes, then all second ones and so on: those that hardly vary compress well.
    The first byte tells how many bytes the largest number needs; each number has no more."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + numbers.view(np.uint8).reshape(-1, numbers.itemsize)[:, :width].T.tobytes()


def _numbers(planes: bytes, kind: type) -> np.ndarray:
    given = np.frombuffer(planes, np.uint8, offset=1).reshape(planes[0], -1)
    whole = np.zeros((given.shape[1], np.dtype(kind).itemsize), np.uint8)
    whole[:, : len(given)] = given.T
    return whole.view(kind).ravel()


def _sorted(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the hashes, and where in it each distinct one begins."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    return order, np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Block, np.ndarray]]:
    """Blocks, and which of their texts to learn from."""
    held: list[tuple[Block, np.ndarray]] = []
    for k, batch in enumerate(pieces(batches, "text")):
        held.append((Block.of(split_words(batch.column("text"))), batch.column("_learn").to_numpy(zero_copy_only=False)))
        if k % BLOCK == BLOCK - 1:
            yield Block.joined([b for b, _ in held]), np.concatenate([x for _, x in held])
            held = []
    if held:
        yield Block.joined([b for b, _ in held]), np.concatenate([x for _, x in held])


def _questions(block: Block, learn: np.ndarray, buckets: int) -> Iterator[tuple]:
    """The distinct runs of one word (kind 0), two and three of a block by bucket, each with
    the number of times that the texts to learn from have it."""
    own = np.repeat(learn, block.size)
    for kind, (place, hashes) in enumerate(block.runs()):
        order, begins = _sorted(hashes)
        known = hashes[order[begins]]
        counts = np.add.reduceat(own[place[order]], begins, dtype=np.uint32)
        bucket = ((known >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        cuts = np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets)))
        for a, b in zip(cuts, [*cuts[1:], len(known)]):
            yield block.name(), kind, int(bucket[a]), _planes(known[a:b]), _planes(counts[a:b])


_QUESTION = "block bigint, kind int, bucket int, keys binary, counts binary"
_ANSWER = "block bigint, kind int, bucket int, counts binary, tokens bigint, distinct bigint, once bigint, twice bigint"


def _answer(rows: pa.Table) -> pa.Table:
    """For each block the counts in the whole corpus, and figures about the bucket."""
    keys = [_numbers(k, np.uint64) for k in rows.column("keys").to_pylist()]
    counts = [_numbers(c, np.uint32) for c in rows.column("counts").to_pylist()]
    known, number = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(number, np.concatenate(counts), minlength=len(known)).astype(np.int64)
    ends = np.cumsum([len(k) for k in keys])
    answers = [_planes(total[number[e - len(k) : e]]) for k, e in zip(keys, ends)]
    figures = [[int(x)] + [0] * (len(keys) - 1) for x in (total.sum(), (total > 0).sum(), (total == 1).sum(), (total == 2).sum())]
    columns = [rows.column("block"), rows.column("kind"), rows.column("bucket"), pa.array(answers, pa.binary()), *(pa.array(f, pa.int64()) for f in figures)]
    return pa.table(columns, [c.split()[0] for c in _ANSWER.split(", ")])


@dataclass
class Corpus:
    """Figures about the words of the corpus."""

    tokens: int
    distinct: int
    once: int
    twice: int

    def baseline(self, count: np.ndarray) -> np.ndarray:
        """Log10 probability of a token by its count, one added to each."""
        return np.log10((count + 1.0) / (self.tokens + self.distinct + 1))

    def start_arcs(self, count: np.ndarray) -> np.ndarray:
        """Weights of the start state's arcs: a discount on each count, estimated from the words
        seen once and twice, makes up the arc for all other words."""
        discount = self.once / (self.once + 2 * self.twice) if self.once and self.twice else 0.5
        if not self.tokens:
            return np.ones(len(count))
        return np.where(count > 0, count - discount, discount * self.distinct) / self.tokens


def traverse(block: Block, counts: Iterator[np.ndarray], corpus: Corpus) -> tuple[np.ndarray, np.ndarray]:
    """How often the corpus has each token, and the log10 weight of the way to it, from left to right.

    ``counts`` tells how often the corpus has the run of one, two and three tokens that ends at
    each token; they are taken one after another, so that no more than two are in memory.  The state carried to a token is the longest run before it that the corpus has.
    A state seen n times with a failure arc of weight f leaves f / (n + f) to that arc; a word that
    followed c times has an arc of (c + f * p) / (n + f), where p is its weight one state down.
    So the words behind every state add up to one, and a word without an arc costs the failure
    arc and the way from there."""
    single = seen = next(counts)
    weight = corpus.start_arcs(seen)
    for before, failure, followed in zip((1, 2), FAILURES, counts):
        places = block.places(before)
        for place in np.array_split(places, len(places) // STEP + 1):
            state, down = seen[place - 1], weight[place]
            arc = (followed[place] + failure * down) / (state + failure)
            weight[place] = np.where(state == 0, down, np.where(followed[place] > 0, arc, failure / (state + failure) * down))
        seen = followed
    return single, np.log10(weight, out=weight)


def _told(block: Block, answers: list[list[pa.Scalar]]) -> Iterator[np.ndarray]:
    """For runs of one, two and three tokens: how often the corpus has the run that ends at each token."""
    runs = block.runs()
    for own in answers:
        place, hashes = next(runs)
        order, begins = _sorted(hashes)
        del hashes  # the arrays are as long as the block
        total = np.concatenate([np.zeros(0, np.int64), *(_numbers(c.as_buffer(), np.int64) for c in own)])
        if len(total) != len(begins):
            raise ValueError("a block of texts changed between two reads: store the documents before they are scored")
        total = np.repeat(total, np.diff(begins, append=len(order)))
        counts = np.zeros(len(block.tokens))
        counts[place[order]] = total
        del place, order, begins, total
        yield counts


def _scores(rows: pa.Table, corpus: Corpus) -> pa.Table:
    """Score the texts of one block with the counts that came back for it."""
    # In order of kind and bucket the block's own row comes first.  Of rows that came twice, one is read.
    (kinds, _), first = np.unique(np.stack([rows.column(c).to_numpy() for c in ("kind", "bucket")]), axis=1, return_index=True)
    keys, counts = rows.column("keys"), rows.column("counts")
    sizes, texts, number = (np.frombuffer(x, t) for x, t in zip(_unpacked(keys[int(first[0])].as_py()), (np.int64, np.int64, np.uint8)))
    words = np.frombuffer(counts[int(first[0])].as_buffer(), np.uint64)
    block = Block(texts, sizes, words[_numbers(number, np.uint32)])
    answers = [[counts[int(k)] for k in first[kinds == kind]] for kind in range(len(FAILURES) + 1)]
    single, weight = traverse(block, _told(block, answers), corpus)
    starts = np.cumsum(sizes) - sizes
    sums = [np.add.reduceat(x, starts) for x in ((single > 0).astype(np.int64), corpus.baseline(single), weight)]
    return pa.table([texts, sizes, *sums], ["text_key", "n_tokens", "n_known", "base_score", "score"])


def _packed_block(block: Block) -> tuple:
    """A block with its words numbered by frequency: small numbers compress well."""
    words, number, times = np.unique(block.tokens, return_inverse=True, return_counts=True)
    order = np.argsort(-times, kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    parts = [block.size.astype(np.int64).tobytes(), block.key.tobytes(), _planes(rank[number])]
    return block.name(), -1, 0, np.array([len(p) for p in parts], np.int64).tobytes() + b"".join(parts), words[order].tobytes()


def _unpacked(packed: bytes) -> list[bytes]:
    ends = np.cumsum([24, *np.frombuffer(packed, np.int64, 3)])
    return [packed[a:b] for a, b in zip(ends[:-1], ends[1:])]


def _rows(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
    for row in rows:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds)], ["block", "kind", "bucket", "keys", "counts"])


def text_model(documents: DataFrame, learn: str) -> DataFrame:
    """``text_key``, ``train_tokens`` and the columns ``MODEL_TYPE`` for each distinct text."""
    size = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    rows = documents.select("text", F.coalesce(F.col(learn), F.lit(False)).alias("_learn"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, chosen in _read(batches):
            yield from _rows(_questions(block, chosen, buckets))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _rows(_packed_block(block) for block, _ in _read(batches))

    answers = stored(rows.mapInArrow(ask, _QUESTION).groupBy("kind", "bucket").applyInArrow(_answer, _ANSWER), "word-counts")
    figures = [F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "distinct", "once", "twice")]
    corpus = Corpus(*answers.where("kind = 0").agg(*figures).first())
    told = answers.select("block", "kind", "bucket", F.lit(None).cast("binary").alias("keys"), "counts")
    # Blocks with the same texts have the same name, ask the same and are told the same.
    both = rows.mapInArrow(send, _QUESTION).unionByName(told)

    def score(rows: pa.Table) -> pa.Table:
        scores = _scores(rows, corpus)
        pa.default_memory_pool().release_unused()  # a task goes through many blocks
        return scores

    scored = both.groupBy("block").applyInArrow(score, f"text_key bigint, {MODEL_TYPE}")
    return scored.dropDuplicates(["text_key"]).withColumn("train_tokens", F.lit(corpus.tokens).cast("long"))


def score_texts(documents: DataFrame, learn: str, keep: list[str] | None = None) -> DataFrame:
    """Add the log10 probability of each whole text under a model of the same corpus.

    Words are lower-cased (A-Z) and end at ASCII white space; each text ends with one more
    token.  The model learns from the rows in which the boolean column ``learn`` is true
    (null is false).  New columns: ``n_tokens``, ``n_known`` (tokens that the model has seen),
    ``train_tokens``, ``base_score`` (a unigram baseline that adds one to each count) and
    ``score``, that of the automaton.  A null text is empty: its one token is the end.
    Existing columns of these names are replaced; ``keep`` names the columns to return, all
    by default.

    ``documents`` are read four times and have to give the same rows in the same
    partitions, as stored tables do; the job stops if they don't."""
    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    keep = [c for c in (documents.columns if keep is None else keep) if c.lower() not in new]
    keyed = map_texts(documents, keep, "text_key bigint", lambda b: [pa.array(_text_key(split_words(b.column("text"))))])
    return keyed.join(text_model(documents, learn), "text_key").select(*keep, *new)
