"""Searches and proofs, compared with plain versions on small tables."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flightdeck.llm import jobs
from flightdeck.llm.merkle import BLOCK, fold_path, path_digest, prove_rows, row_digest
from flightdeck.llm.nearest import top_matches
from flightdeck.llm.ranked_search import rank_documents

NAN, INF = float("nan"), float("inf")


def plain_matches(rows, asked, k):
    """By query id: the ids and scores of the best others, by comparing all pairs."""
    sound = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = {}
    for q, a in sound:
        if asked(q):
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in sound if i != q)
            out[q] = [(i, -s) for s, i in scores[:k]]
    return out


def found_matches(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


@pytest.mark.parametrize("scale_up", [1.0, 1e5, 1e6])
def test_best_vectors_equal_a_comparison_of_all_pairs(spark, scale_up):
    pick = random.Random(7)
    rows = [(k, [pick.gauss(0, 1) * scale_up for _ in range(5)]) for k in range(300)]
    rows += [(k, rows[10][1]) for k in range(300, 400)]  # many equal vectors, and so many ties
    rows += [(400, None), (410, [NAN] * 5), (420, [INF, 0.0, 0.0, 0.0, 0.0]), (430, [None, 1.0]), (440, [1.0, 2.0]), (450, []), (None, [1.0] * 5)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("rank", F.lit("x")).repartition(5)
    wanted = plain_matches(rows, lambda i: i % 10 == 0, 5)
    assert {300, 440, 450} <= set(wanted)
    for limits in ({}, {"slab_bytes": 400, "stripe": 50}):  # one slab and stripe, and many
        assert found_matches(top_matches(vectors, F.col("vec_id") % 10 == 0, **limits).collect()) == wanted


def test_best_vectors_of_few_or_none(spark):
    vectors = spark.createDataFrame([(0, [0.5]), (1, [-0.001]), (2, [0.5])], "vec_id long, embedding array<float>")
    assert found_matches(top_matches(vectors, F.col("vec_id") == 0).collect()) == {0: [(2, 128 * 128), (1, -128)]}
    assert top_matches(vectors.limit(0), F.lit(True)).count() == 0
    assert top_matches(vectors.withColumn("embedding", F.lit(None).cast("array<float>")), F.lit(True)).count() == 0


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root over ``nodes``, and for each of them the siblings on its way up."""
    paths, under = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 8, len(nodes))) for a in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    paths[leaf] += [nodes[s] for s in run if s != k]
        nodes, under = [digest(*(nodes[k] for k in run)) for run in runs], [sum((under[k] for k in run), []) for run in runs]
    return nodes[0], paths


def test_proofs_equal_those_of_a_plain_tree(spark):
    sizes = {None: 1, "": 2, "a": 8, "b": 9, "B": 65, "é": BLOCK, "z": BLOCK + 1}
    rows = [(len(part or "") * 10000 + k, part) for part, n in sizes.items() for k in range(n)]
    random.Random(3).shuffle(rows)
    table = spark.createDataFrame(rows, "id long, part string").withColumn("root", F.lit(1))
    table = table.withColumn("leaf", row_digest(F.col("id"), F.col("part")))
    proven = prove_rows(table, "leaf", "part", "id")
    changed = F.when(F.col("id") % 7 == 0, F.sha2("leaf", 256)).otherwise(F.col("leaf"))
    found = proven.select("id", "part", "leaf", "part_root", "root", path_digest(F.col("path")).alias("path"), fold_path(changed, F.col("path")).alias("folded")).collect()
    assert len(found) == len(rows)

    parts = sorted(sizes, key=lambda p: (p is not None, (p or "").encode()))
    leaves = {p: {i: digest(f"{len(str(i))}:{i}", "-" if p is None else f"{len(p.encode())}:{p}") for i, q in sorted(rows, key=lambda r: r[0]) if q == p} for p in parts}
    trees = {p: plain_tree(list(leaves[p].values())) for p in parts}
    root, last = plain_tree([trees[p][0] for p in parts])
    paths = {(p, i): digest(*path, *end) for p, end in zip(parts, last) for i, path in zip(leaves[p], trees[p][1])}
    for r in found:
        assert (r.leaf, r.part_root, r.root, r.path) == (leaves[r.part][r.id], trees[r.part][0], root, paths[r.part, r.id])
        assert (r.folded == root) == (r.id % 7 != 0)


def test_proofs_of_one_row_none_and_repeated_rows(spark):
    table = spark.createDataFrame([(5, "a"), (5, "a"), (None, "a")], "id long, part string").withColumn("leaf", row_digest(F.col("id"), F.col("part")))
    single = prove_rows(table.limit(1), "leaf", "part", "id").first()
    assert single.root == single.part_root == single.leaf and single.path == []
    assert prove_rows(table.limit(0), "leaf", "part", "id").count() == 0
    checked = prove_rows(table, "leaf", "part", "id").withColumn("folded", fold_path(F.col("leaf"), F.col("path"))).collect()
    null, five = digest("-", "1:a"), digest("1:5", "1:a")
    assert [r.folded for r in checked] == [digest(null, five, five)] * 3


def plain_ranking(documents, items, k):
    words = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = {c: c + 32 for c in range(65, 91)}

    def terms(text):
        return words.findall((text or "").translate(lower))

    held = [(i, Counter(terms(t)), len(terms(t))) for i, t in documents]
    n, length = sum(size > 0 for *_, size in held), sum(size for *_, size in held)
    df = Counter(t for _, own, _ in held for t in own)
    out = set()
    for item, text in items:
        scores = []
        for i, own, size in held:
            score = 0
            for t in terms(text):
                if own[t]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                    score += weight * (1000000000 * own[t] // (1000 * own[t] + 12 * (75 + 25 * size * n // length)))
            if score > 0 and i is not None:
                scores.append((-score, i))
        out |= {(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])}
    return out


def test_ranking_equals_scores_of_all_documents(spark):
    pick = random.Random(11)
    vocabulary = ["the", "Ärger", "x1", *(f"w{k}" for k in range(200))]

    def text(n):
        return " ".join(pick.choices(vocabulary, [300 / (k + 1) for k in range(len(vocabulary))], k=n))

    documents = [(k, text(pick.choice([1, 5, 40, 300]))) for k in range(700)]
    documents += [(k, documents[3][1].upper()) for k in range(700, 760)]  # copies tie
    documents += [(800, None), (801, ""), (802, "?! _"), (None, text(9)), (803, text(20000)), (5, documents[5][1])]
    items = [(k, text(pick.choice([1, 8, 60]))) for k in range(12)] + [(20, "unheard of"), (21, None), (22, ""), (23, documents[3][1])]
    table = spark.createDataFrame(documents, "doc_id long, text string").withColumn("item_id", F.lit(9)).repartition(3)
    queries = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit(9))
    wanted = plain_ranking(documents, items, 20)
    for limits in ({}, {"part_bytes": 300}):
        assert {tuple(r) for r in rank_documents(table, queries, **limits).collect()} == wanted
    assert rank_documents(table.limit(0), queries).count() == 0
    assert rank_documents(table, queries.limit(0)).count() == 0


def test_jobs_over_stored_tables(spark, sf001, odd_dir):
    """The jobs apply the operators to whole tables, ids and digests included."""
    for folder in (sf001, odd_dir):
        documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        items = spark.read.parquet(f"{folder}/benchmark.parquet").groupBy("item_id").agg(F.min("text")).collect()
        assert {tuple(r) for r in jobs.benchmark_matches(spark, folder).collect()} == plain_ranking(documents, items, 20)
        vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
        assert found_matches(jobs.nearest_vectors(spark, folder).collect()) == plain_matches(vectors, lambda i: i % 50 == 0, 5)

        documents = spark.read.parquet(f"{folder}/documents.parquet").withColumn("chosen", jobs.fold(3, 0))
        changed = F.when(F.col("chosen"), F.regexp_replace("text", "[A-Z]", "x")).otherwise(F.col("text"))
        audited = jobs.audit_documents(documents.withColumn("delivered", changed)).join(documents, "doc_id")
        for r in audited.collect():
            fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.source, r.lang, r.n_chars, r.text)]
            assert r.leaf == digest(*fields)
            assert r.verified == (not (r.chosen and re.search("[A-Z]", r.text or "")))
