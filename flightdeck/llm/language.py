"""Language identification by cross-parsing against labelled text.

For each language a sample of its text is kept as a suffix automaton.  A text is
cut into phrases, each the longest match that goes on from where the last one
ended; text parses into few long phrases against its own language and into many
short ones against another.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.llm.words import map_texts, text_bytes

#: Excerpts of labelled text that an automaton is built from, for each language,
#: and the characters in each.  An automaton takes up to 150 bytes a character
#: and letter of the alphabets.
EXCERPTS, EXCERPT_CHARS = 160, 250

#: Parts of a language that excerpts are chosen in before they are chosen from all.
PARTS = 16

#: A parse starts anew after so many symbols, so that long texts parse side by side.
RUN = 256

#: Value of a text in which there is no letter.
UNDETERMINED = "und"

_PAD, _SPACE, _OTHER = 0, 1, 2
_DEAD, _VOID = 0, 1


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts each substring; state 0 is the start."""
    arcs: list[dict[int, int]] = [{}]
    longest, link = [0], [-1]
    last = 0
    for symbol in symbols:
        state = len(arcs)
        arcs.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in arcs[at]:
            arcs[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = arcs[at][symbol]
            if longest[at] + 1 != longest[target]:
                copy = len(arcs)
                arcs.append(dict(arcs[target]))
                longest.append(longest[at] + 1)
                link.append(link[target])
                while at >= 0 and arcs[at].get(symbol) == target:
                    arcs[at][symbol] = copy
                    at = link[at]
                link[target] = copy
                target = copy
            link[state] = target
        last = state
    return arcs


@dataclass
class LanguageParser:
    """Suffix automata of all languages in one transition table.

    ``symbol`` maps bytes to symbols; ``table`` holds the next state by state and
    symbol; ``restart`` holds, by language and symbol, the state of a new phrase."""

    languages: list[str]
    symbol: np.ndarray
    table: np.ndarray
    restart: np.ndarray
    weight: np.ndarray

    @classmethod
    def build(cls, samples: dict[str, list[str]]) -> LanguageParser:
        """Learn from excerpts by language."""
        languages = sorted(samples)
        data = {k: text_bytes(pa.array([" ".join(sorted(samples[k]))]))[0] for k in languages}
        known = np.zeros(256, bool)
        for own in data.values():
            known[own] = True
        letters = [b for b in range(256) if known[b] and (97 <= b < 123 or b >= 128)]
        symbol = np.full(256, _SPACE, np.uint8)
        symbol[97:123] = symbol[128:] = _OTHER
        symbol[letters] = np.arange(3, 3 + len(letters))
        width = 3 + len(letters)
        arcs = {k: suffix_automaton(_folded(symbol[data[k]]).tolist()) for k in languages}
        table = np.zeros((2 + sum(map(len, arcs.values())), width), np.int32)
        restart = np.full((len(languages), width), _VOID, np.int32)
        base = 2
        for k, language in enumerate(languages):
            for state, out in enumerate(arcs[language]):
                for own, target in out.items():
                    table[base + state, own] = base + target
            restart[k] = np.where(table[base] == _DEAD, _VOID, table[base])
            base += len(arcs[language])
        table[:, _PAD] = np.arange(len(table))
        sizes = np.array([max(len(data[k]), 2) for k in languages], np.float64)
        return cls(languages, symbol, table.ravel(), restart, np.log2(sizes))

    def phrases(self, texts: pa.Array) -> np.ndarray:
        """Phrases of each lower-cased text (rows) against each language, times the
        bits that a phrase costs, for each symbol."""
        data, bounds = text_bytes(texts)
        symbols = self.symbol[data]
        wanted = symbols != _SPACE
        after_letter = np.concatenate([[False], wanted[:-1]])
        kept = wanted | after_letter  # a run of other characters is one space
        total = np.concatenate([[0], np.cumsum(kept)])
        bounds, symbols = total[bounds], symbols[kept]
        sizes = np.diff(bounds)
        runs = -(-sizes // RUN)
        doc = np.repeat(np.arange(len(sizes)), runs)
        place = np.arange(len(doc)) - np.repeat(np.cumsum(runs) - runs, runs)
        first = bounds[doc] + place * RUN
        length = np.minimum(RUN, bounds[doc + 1] - first)
        grid = np.zeros((RUN, len(doc)), np.uint8)
        lane = np.repeat(np.arange(len(doc)), length)
        grid[np.arange(len(symbols)) - np.repeat(first, length), lane] = symbols
        width = self.restart.shape[1]
        count = np.zeros((len(self.languages), len(doc)), np.int32)
        for k in range(len(self.languages)):
            state = np.full(len(doc), _VOID, np.int32)
            again = self.restart[k]
            for own in grid:
                state = self.table[state * width + own]
                ended = np.flatnonzero(state == _DEAD)
                count[k, ended] += 1
                state[ended] = again[own[ended]]
        out = np.zeros((len(sizes), len(self.languages)))
        np.add.at(out, doc, count.T)
        return out * self.weight / np.maximum(sizes, 1)[:, None]


def _folded(symbols: np.ndarray) -> np.ndarray:
    """Without the spaces that follow another."""
    space = symbols == _SPACE
    return symbols[~(space & np.concatenate([[True], space[:-1]]))]


def fit_languages(documents: DataFrame, excerpts: int = EXCERPTS, chars: int = EXCERPT_CHARS) -> LanguageParser:
    """Learn from ``text`` and ``lang`` of the documents in which neither is null.

    Each language gives ``excerpts`` excerpts at most, from the texts with the
    smallest hashes, each from a place that the hash names.  They are chosen in parts
    of each language first, so that a frequent language isn't ranked in one task."""
    place = F.xxhash64("text")
    room = F.greatest(F.length("text") - chars, F.lit(0)) + 1
    part_rank, rank = (F.row_number().over(Window.partitionBy(*by).orderBy("h", "excerpt")) for by in (["lang", "part"], ["lang"]))
    found = (
        documents.where("lang is not null and text is not null and text rlike '\\\\p{L}'")
        .select("lang", place.alias("h"), F.lower(F.substring("text", F.pmod(place, room).cast("int") + 1, F.lit(chars))).alias("excerpt"))
        .distinct()
        .withColumn("part", F.pmod("h", F.lit(PARTS)))
        .withColumn("rank", part_rank)
        .where(F.col("rank") <= excerpts)
        .withColumn("rank", rank)
        .where(F.col("rank") <= excerpts)
        .select("lang", "excerpt")
        .collect()
    )
    samples: dict[str, list[str]] = {}
    for lang, excerpt in found:
        samples.setdefault(lang, []).append(excerpt)
    return LanguageParser.build(samples)


def identify_language(documents: DataFrame, parser: LanguageParser, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, a learned language, and ``score``, 0 to 1.

    The whole text is parsed.  The language with the fewest phrases, each weighted
    by the size of its sample, wins; of equals, the first by name.  ``score`` is the
    runner-up's cost as a share of both, so 0.5 is a tie, and it is 1 if only one
    language is known.  A text that is null or has no letter is ``und`` with score 0,
    as is every text if nothing was learned.  Columns with the names of the new ones
    are replaced; ``keep`` names the columns to return, all by default."""
    model = documents.sparkSession.sparkContext.broadcast(parser)
    rows = documents.withColumns({"_lower": F.lower("text"), "_lettered": F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))})
    keep = documents.columns if keep is None else keep

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        names = model.value.languages
        lettered = batch.column("_lettered").to_numpy(zero_copy_only=False)
        if not names:
            return [pa.array([UNDETERMINED] * len(batch)), pa.array(np.zeros(len(batch)))]
        cost = model.value.phrases(batch.column("_lower"))
        best = cost.argmin(1)
        ordered = np.sort(cost, 1)
        score = np.ones(len(cost))
        if len(names) > 1:
            both = ordered[:, 0] + ordered[:, 1]
            score = np.where(both > 0, ordered[:, 1] / np.where(both > 0, both, 1), 0.5)
        return [
            pa.array([names[k] if ok else UNDETERMINED for k, ok in zip(best, lettered)], pa.string()),
            pa.array(np.where(lettered, score, 0.0)),
        ]

    return map_texts(rows, keep, "lang_pred string, score double", run, ("_lower", "_lettered"))
