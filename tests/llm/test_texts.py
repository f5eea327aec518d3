"""Word scans, benchmark overlap, languages, quality and scores against plain versions.

All texts are made up for the tests."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flightdeck.llm.decontaminate import decontaminate, mark_overlaps
from flightdeck.llm.language import fit_languages, identify_language, suffix_automaton
from flightdeck.llm.mixing import mix_sources, plan_mix, source_targets
from flightdeck.llm.ngram_join import _dealt, _suspect_sets, drop_similar, similar_documents
from flightdeck.llm.quality import FactorisationMachine, fit_quality, score_quality
from flightdeck.llm.scoring import FAILURES, Block, Corpus, _answer, _numbers, _packed_block, _questions, _rows, _scores, score_texts
from flightdeck.llm.stages import keep_known_languages
from flightdeck.llm.words import ALPHANUMERIC, split_words

ODD = [None, "", "  \t\n", "One", "one two", "É Ü! x-y 12", "a\x00b c", "word " * 3000, "    z"]
DOCUMENTS = "doc_id long, text string, lang string, source string"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def documents(spark, texts, lang=None, source=None):
    rows = [(k, t, (lang or {}).get(k, "aa"), (source or {}).get(k, "s")) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def prose(rng, words, kinds="abcdefgh"):
    return " ".join("".join(rng.choice(kinds) for _ in range(rng.randint(2, 6))) for _ in range(words))


def test_words_are_those_of_the_pattern():
    for letters, pattern in ((None, r"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        words = split_words(pa.array(ODD), *([letters] if letters is not None else []))
        found = [words.data[a:b].tobytes().decode() for a, b in zip(words.start, words.end)]
        assert found == [w for t in ODD for w in re.findall(pattern, lowered(t))]
        assert len({h: w for h, w in zip(words.hash, found)}) == len(set(found))


@pytest.mark.parametrize("part_bytes", [1 << 20, 60])
def test_overlaps_match_a_plain_scan(spark, part_bytes):
    rng = random.Random(3)
    items = [(1, prose(rng, 14)), (20, "Short item, here"), (3, prose(rng, 10)), (4, None), (5, " .. ")]
    texts = [*ODD, f"x {items[0][1]} y", "a SHORT item here short item here", f"{items[2][1]}", prose(rng, 40), items[0][1][:-2] + " q"]
    word, windows = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), {}
    for item, text in items:
        own = word.findall(lowered(text))
        size = min(10, len(own))
        for k in range(len(own) - size + 1 if size else 0):
            windows.setdefault(tuple(own[k : k + size]), set()).add(str(item))
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r.overlap for r in mark_overlaps(docs, benchmark, part_bytes=part_bytes).collect()}
    for k, text in enumerate(texts):
        own, hit, ids = word.findall(lowered(text)), set(), set()
        for window, of in windows.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    ids |= of
        assert (found[k].n_words, found[k].n_hit, found[k].items) == (len(own), len(hit), sorted(ids)), text
    clean = {r.doc_id: r.text for r in decontaminate(docs, benchmark).collect()}
    assert clean == {k: t for k, t in enumerate(texts) if not found[k].n_hit}
    cut = {r.doc_id: r.text for r in decontaminate(docs, benchmark, remove="spans").collect()}
    assert cut[len(ODD)] == "x \n y" and cut[0] is None and cut[5] == texts[5]


def test_suffix_automaton_accepts_just_the_substrings():
    text = [1, 2, 1, 1, 2, 3, 1]
    arcs = suffix_automaton(text)
    inside = {tuple(text[a:b]) for a in range(7) for b in range(a, 8)}
    for a in range(1, 4):
        for b in range(1, 4):
            for c in range(1, 4):
                state = 0
                for symbol in (a, b, c):
                    state = arcs[state].get(symbol) if state is not None else None
                assert (state is not None) == ((a, b, c) in inside)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    alphabets = {"aa": "abcdeé", "bb": "defghß", "cc": "ghijkl"}
    texts = {k: (lang, prose(rng, 30, alphabets[lang])) for k, lang in enumerate(["aa", "bb", "cc"] * 20)}
    docs = documents(spark, [t for _, t in texts.values()], {k: lang for k, (lang, _) in texts.items()})
    parser = fit_languages(docs.where("doc_id % 4 > 0"))
    asked = docs.where("doc_id % 4 = 0").unionByName(documents(spark, ODD)).withColumnRenamed("source", "SCORE")
    rows = identify_language(asked, parser).collect()
    assert all(r.lang_pred == r.lang for r in rows if len(r.text or "") > 60 and r.text != ODD[7])
    assert all((r.lang_pred == "und") == (r.text is None or not any(c.isalpha() for c in r.text)) for r in rows)
    assert all(0 <= r.score <= 1 for r in rows)
    nothing = identify_language(docs, fit_languages(docs.limit(0))).select("lang_pred").distinct().collect()
    assert [r.lang_pred for r in nothing] == ["und"]


def test_texts_in_languages_never_learned_go(spark):
    rng = random.Random(17)
    alphabets = {"aa": "abcdeé", "bb": "defghß"}
    known = [prose(rng, 30, alphabets[("aa", "bb")[k % 2]]) for k in range(40)]
    docs = documents(spark, [*known, *(prose(rng, 30, "жзийкл") for _ in range(5)), "d"], {k: ("aa", "bb")[k % 2] if k < 36 or k == 45 else None for k in range(46)})
    assert {r.doc_id: r.lang for r in keep_known_languages(spark, docs.withColumn("lang_pred", F.lit("x")), "").collect()} == {k: ("aa", "bb")[k % 2] for k in [*range(40), 45]}


def test_sum_of_squares_equals_all_pairs():
    rng = np.random.default_rng(1)
    machine = FactorisationMachine(0.0, 1.0, 0.3, rng.normal(size=7), rng.normal(size=(7, 3)))
    z = rng.normal(size=(5, 7))
    pairs = [sum(machine.factors[i] @ machine.factors[j] * x[i] * x[j] for i in range(7) for j in range(i)) for x in z]
    assert np.allclose(machine.margin(z), 0.3 + z @ machine.linear + pairs)


def test_quality_of_held_out_texts(spark):
    rng = random.Random(7)
    texts = [prose(rng, 60) if k % 3 else " ".join([prose(rng, 1).upper() + "!!"] * 60) for k in range(300)]
    docs = documents(spark, [*texts, *ODD])
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(200)] + [(None, 1), (3, None)], "doc_id long, quality int")
    rows = score_quality(docs, fit_quality(docs, labels)).collect()
    assert len(rows) == len(texts) + len(ODD) and all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if 200 <= r.doc_id < 300]
    assert all((r.score >= 0.7) == (r.doc_id % 3 > 0) for r in held_out)
    assert {r.score for r in score_quality(docs, fit_quality(docs, labels.limit(0))).collect()} == {0.5}


def test_scores_match_a_plain_model(spark):
    rng = random.Random(9)
    texts = [*ODD, *(prose(rng, 30, "ab") for _ in range(40))]
    texts.append(texts[-1])
    docs = documents(spark, texts).selectExpr("*", "doc_id % 3 > 0 as learn")
    rows = {r.doc_id: r for r in score_texts(docs, "learn").collect()}
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", lowered(t)) + ["\n"] for t in texts]
    one, runs = Counter(), Counter()
    for k, own in enumerate(tokens):
        if k % 3:
            one.update(own)
            runs.update(tuple(own[a:b]) for b in range(len(own) + 1) for a in range(max(0, b - 3), b))
    n, kinds = sum(one.values()), len(one)
    once, twice = (sum(c == k for c in one.values()) for k in (1, 2))
    discount = once / (once + 2 * twice)
    start = lambda w: (one[w] - discount if one[w] else discount * kinds) / n

    def step(state, word):
        """Follow failure arcs until a state has an arc for the word."""
        if not state:
            return start(word)
        if not runs[state]:
            return step(state[1:], word)
        failure = FAILURES[len(state) - 1]
        return (runs[*state, word] + failure * step(state[1:], word)) / (runs[state] + failure)

    for state in [(), *(r for r in list(runs) if len(r) < 3 and r[-1] != "\n")]:
        assert math.isclose(sum(step(state, w) for w in one) + step(state, "unseen"), 1)
    for k, own in enumerate(tokens):
        assert (rows[k].n_tokens, rows[k].n_known, rows[k].train_tokens) == (len(own), sum(one[w] > 0 for w in own), n)
        assert math.isclose(rows[k].base_score, sum(math.log10((one[w] + 1) / (n + kinds + 1)) for w in own))
        wanted = sum(math.log10(step(tuple(own[max(0, i - 2) : i]), w)) for i, w in enumerate(own))
        assert math.isclose(rows[k].score, wanted, rel_tol=1e-6)


def test_scoring_a_block_takes_little_memory():
    words = np.random.default_rng(16).integers(0, 1000, 400_000).astype(np.uint64)
    block = Block(np.zeros(1, np.int64), np.array([len(words)]), words)
    asked = pa.Table.from_batches(_rows(_questions(block, np.ones(1, bool), 1)))
    told = pa.concat_tables(_answer(asked.slice(k, 1)).select(["block", "kind", "bucket", "counts"]) for k in range(3))
    own = pa.Table.from_batches(_rows([_packed_block(block)]))
    rows = pa.concat_tables([told.add_column(3, "keys", pa.nulls(3, pa.binary())), own])
    tracemalloc.start()
    scores = _scores(rows, Corpus(len(words), 1000, 0, 0))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scores.column("n_known").to_pylist() == [len(words)]
    assert peak < 15 * words.nbytes


def test_counts_of_many_word_pairs_are_exact():
    words = np.random.default_rng(15).integers(0, 1000, 400_000).astype(np.uint64)
    block = Block(np.zeros(1, np.int64), np.array([len(words)]), words)
    asked = [row for row in _questions(block, np.ones(1, bool), 1) if row[1] == 1]
    counts = _numbers(_answer(pa.Table.from_batches(_rows(asked))).column("counts")[0].as_py(), np.int64)
    wanted = np.unique(words[:-1] * np.uint64(1000) + words[1:], return_counts=True)[1]
    assert sorted(counts.tolist()) == sorted(wanted.tolist())


def test_similar_documents_match_all_pairs(spark):
    rng = random.Random(11)
    texts = list(ODD)
    for size in (6, 30, 200, 900):
        base = prose(rng, size).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 40))):
                copy[rng.randrange(size)] = prose(rng, 1)
            texts.append(" ".join(copy))
        texts.append(" ".join(base[: size * 4 // 5]))
    texts += [texts[-1].upper(), "one", "ONE  two"]
    sets = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets.append({tuple(own[k : k + 5]) for k in range(len(own) - 4)} or ({tuple(own)} if own else set()))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in similar_documents(docs).collect()}
    assert {k: (r.n_shingles, r.component_id) for k, r in rows.items()} == {k: (len(s), g) for k, (s, g) in enumerate(zip(sets, group))}
    assert {r.doc_id for r in drop_similar(docs).collect()} == set(group)
    assert similar_documents(docs.limit(0)).count() == 0


def test_ngram_sets_travel_once(spark, capsys):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        suspects = spark.createDataFrame([(1, 5)], "id long, digest long")
        _suspect_sets(documents(spark, ["a b c"]).select("doc_id", "text"), suspects, 5).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert capsys.readouterr().out.count("hashpartitioning(id") == 2  # the sets, and the suspects


def test_dealt_ngrams_take_little_more_than_their_hashes():
    rng = np.random.default_rng(3)
    pack = {k: np.unique(rng.integers(0, 1 << 63, 400).astype(np.uint64) << np.uint64(1)) for k in range(50)}
    rows = [row for batch in _dealt(pack, 4) for row in batch.to_pylist()]
    assert sum(len(row["keys"]) for row in rows) == 4 * sum(map(len, pack.values()))
    assert sum(len(v) for row in rows for v in row.values() if isinstance(v, bytes)) < 4.2 * sum(map(len, pack.values()))


def test_targets_by_weight_and_size(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 10), (None, 500), ("d", 0)], "source string, source_size long")
    targets = {r.source: r.target for r in source_targets(sizes).collect()}
    assert math.isclose(sum(targets.values()), 1.5 * 1610)
    assert targets["a"] == 200 and targets["c"] == 20 and targets["d"] == 0 and targets[None] == 1000


def test_mix_takes_what_the_targets_ask(spark):
    rng = random.Random(13)
    texts = [*ODD, *("w " * rng.randint(1, 40) for _ in range(600))]
    docs = documents(spark, texts, source={k: [None, "a", "b", "b", "b"][k % 5] for k in range(len(texts))})
    rows = plan_mix(docs).collect()
    assert sorted((r.doc_id, r.size) for r in rows) == [(k, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for k, t in enumerate(texts)]
    assert all(r.taken in (0, r.size, 2 * r.size) for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 3001
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, plan_mix(docs).collect()), key=str)
    assert plan_mix(docs.limit(0)).count() == 0


def test_mix_has_the_chosen_documents(spark):
    texts = [*ODD, *(f"w{k} " * (k % 40) for k in range(600)), "twin text", "twin text"]
    docs = documents(spark, texts, source={k: [None, "a", "b", "b", "b"][k % 5] for k in range(len(texts))})
    docs = docs.withColumn("doc_id", F.expr("if(doc_id % 7 = 0, null, doc_id)"))
    rows = mix_sources(docs).collect()
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text))
    wanted = Counter((r.doc_id, r.source, r.size, r.taken) for r in plan_mix(docs).collect() if r.taken)
    assert Counter((r.doc_id, r.source, size(r.text), size(r.text) * r.passes) for r in rows) == wanted
    assert not Counter(tuple(r)[:4] for r in rows) - Counter(map(tuple, docs.collect()))
    assert 0 < len(rows) < len(texts) and mix_sources(docs.limit(0)).count() == 0

