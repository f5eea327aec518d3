import random

import pytest
from pyspark.sql import functions as F

from flightdeck.operators import ensemble as B
from flightdeck.operators import evaluation as E
from flightdeck.plans import evaluation as P
from tests.conftest import assert_same_rows

CASES = [
    (P.confusion_matrix, P.CONFUSION_MATRIX_SQL),
    (P.binary_metrics, P.BINARY_METRICS_SQL),
    (P.classification_report, P.CLASSIFICATION_REPORT_SQL),
    (P.roc_curve, P.ROC_CURVE_SQL),
    (P.roc_auc, P.ROC_AUC_SQL),
    (P.precision_recall_curve, P.PRECISION_RECALL_CURVE_SQL),
    (P.best_threshold, P.BEST_THRESHOLD_SQL),
    (P.compare_models, P.COMPARE_MODELS_SQL),
    (P.blend_equal, P.BLEND_EQUAL_SQL),
    (P.blend_by_auc, P.BLEND_BY_AUC_SQL),
    (P.blend_comparison, P.BLEND_COMPARISON_SQL),
    (P.early_stopping_round, P.EARLY_STOPPING_ROUND_SQL),
    (P.training_round_times, P.TRAINING_ROUND_TIMES_SQL),
    (P.model_calibration, P.MODEL_CALIBRATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def _scored(spark, scores, labels, model="m"):
    rows = [(f"k{i}", model, lab, s) for i, (s, lab) in enumerate(zip(scores, labels))]
    return spark.createDataFrame(rows, "row_key string, model string, label int, score double")


def test_auc_and_best_threshold_small_examples(spark):
    df = _scored(spark, [0.9, 0.8, 0.8, 0.4, 0.3, 0.1], [1, 1, 0, 1, 0, 0])
    assert E.roc_auc(df).first().auc == pytest.approx(5 / 6)
    b = E.best_threshold(df).first()
    assert b.threshold == 0.4 and b.best_f1 == pytest.approx(6 / 7)
    tie = _scored(spark, [0.9, 0.7, 0.5, 0.3], [1, 0, 0, 1])
    assert E.best_threshold(tie).first().threshold == 0.3


def test_auc_reversed_scores_complement(spark, sf01):
    scores = spark.read.parquet(f"{sf01}/model_scores.parquet")
    auc = {r.model: r.auc for r in E.roc_auc(scores).collect()}
    rev = {r.model: r.auc for r in E.roc_auc(scores.withColumn("score", -F.col("score"))).collect()}
    for m in auc:
        assert auc[m] + rev[m] == pytest.approx(1.0)


def test_running_totals_do_not_depend_on_bucket_count(spark, sf01):
    scores = spark.read.parquet(f"{sf01}/model_scores.parquet")
    from flightdeck.operators.ranking import running_totals

    counts = E.score_counts(scores)
    a = running_totals(counts, ["model"], "score", ["pos", "neg"], n_buckets=1)
    b = running_totals(counts.repartition(7), ["model"], "score", ["pos", "neg"], n_buckets=97)
    assert sorted(a.collect()) == sorted(b.collect())


def test_approx_auc_within_tolerance(spark, sf01):
    scores = spark.read.parquet(f"{sf01}/model_scores.parquet")
    exact = {r.model: r.auc for r in E.roc_auc(scores).collect()}
    approx = {r.model: r.auc for r in E.approx_roc_auc(scores).collect()}
    for m in exact:
        assert abs(approx[m] - exact[m]) <= 0.005


def test_approx_auc_of_packed_tied_and_few_scores(spark):
    rng = random.Random(5)
    packed = [(0.5 + 1e-9 * (rng.random() + 0.5 * (k % 3 == 0)), int(k % 3 == 0)) for k in range(4000)]
    tied = [(round(rng.random() + 0.3 * (k % 2), 1), k % 2) for k in range(3000)]
    cases = {"packed": [*packed, (1e6, 0), (-1e6, 1)], "tied": tied, "few": [(0.1, 0), (0.4, 1), (0.35, 0), (0.35, 1)]}
    for name, rows in {**cases, "one label": [(0.1, 1), (0.2, 1)], "other label": [(0.1, 0)]}.items():
        scored = _scored(spark, *zip(*rows), model=name)
        exact, approx = E.roc_auc(scored).first(), E.approx_roc_auc(scored).first()
        assert approx.n_rows == len(rows)
        assert approx.auc == exact.auc is None if name not in cases else abs(approx.auc - exact.auc) <= 0.005


def test_auc_weighted_blend_example(spark):
    # Two models with AUCs 0.6 and 0.9 get weights 0.4 and 0.6.
    wide = spark.createDataFrame([("k", 1, 0.2, 0.7)], "row_key string, label int, score_a double, score_b double")
    out = B.blend_weighted(wide, {"a": 0.4, "b": 0.6}).first()
    assert out.blend_score == pytest.approx(0.5)
