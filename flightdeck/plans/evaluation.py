"""Evaluation jobs over the ``model_scores`` and ``train_log`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.operators import ensemble as B
from flightdeck.operators import evaluation as E
from flightdeck.operators import training_log as T
from flightdeck.plans.sql_common import sql_round_even
from flightdeck.sources import read_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores").select("row_key", "model", "label", "score")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.confusion_matrix(_scores(spark, data_dir), 0.5)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.binary_metrics(_scores(spark, data_dir), 0.5)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.classification_report(_scores(spark, data_dir), 0.5)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.roc_curve(_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.roc_auc(_scores(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.approx_roc_auc(_scores(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.precision_recall_curve(_scores(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.best_threshold(_scores(spark, data_dir)).select("model", "threshold", "best_f1", "tp", "fp")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.compare_models(_scores(spark, data_dir))


def blend_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.blend_equal(_scores(spark, data_dir))


def blend_by_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.blend_by_auc(_scores(spark, data_dir))


def blend_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    candidates = B.blend_candidates(_scores(spark, data_dir))
    return E.compare_models(candidates).withColumnRenamed("model", "candidate")


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.calibration(_scores(spark, data_dir))


def early_stopping_round(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.early_stopping_round(read_table(spark, data_dir, "train_log"))


def training_round_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.training_round_times(read_table(spark, data_dir, "train_log"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

_CONFUSION = """SELECT model,
       count(*) FILTER (WHERE label = 0 AND score < 0.5) AS tn,
       count(*) FILTER (WHERE label = 0 AND score >= 0.5) AS fp,
       count(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn,
       count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp
FROM model_scores GROUP BY model"""

CONFUSION_MATRIX_SQL = _CONFUSION


def _d(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) <> 0 THEN CAST({num} AS DOUBLE) / ({den}) ELSE 0.0 END"


BINARY_METRICS_SQL = f"""WITH c AS ({_CONFUSION})
SELECT model, {_d('tp + tn', 'tp + fp + fn + tn')} AS accuracy, {_d('tp', 'tp + fp')} AS precision,
       {_d('tp', 'tp + fn')} AS recall, {_d('2 * tp', '2 * tp + fp + fn')} AS f1
FROM c"""

CLASSIFICATION_REPORT_SQL = f"""WITH c AS ({_CONFUSION}),
k AS (
  SELECT model, {_d('tn', 'tn + fn')} AS p0, {_d('tn', 'tn + fp')} AS r0, {_d('2 * tn', '2 * tn + fn + fp')} AS f0,
         tn + fp AS s0, {_d('tp', 'tp + fp')} AS p1, {_d('tp', 'tp + fn')} AS r1,
         {_d('2 * tp', '2 * tp + fp + fn')} AS f1, tp + fn AS s1, {_d('tp + tn', 'tp + fp + fn + tn')} AS acc,
         tp + fp + fn + tn AS n
  FROM c
)
SELECT model, 'On Time (0)' AS class_name, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM k
UNION ALL SELECT model, 'Delayed (1)', p1, r1, f1, s1 FROM k
UNION ALL SELECT model, 'accuracy', NULL, NULL, acc, n FROM k
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM k
UNION ALL SELECT model, 'weighted avg', {_d('p0 * s0 + p1 * s1', 'n')}, {_d('r0 * s0 + r1 * s1', 'n')},
                 {_d('f0 * s0 + f1 * s1', 'n')}, n FROM k"""

_THRESHOLDS = """t AS (
  SELECT model, score, pos, neg,
         sum(pos) OVER (PARTITION BY model ORDER BY score DESC) AS tp,
         sum(neg) OVER (PARTITION BY model ORDER BY score DESC) AS fp,
         sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N
  FROM (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
        FROM {src} GROUP BY model, score)
)"""

ROC_CURVE_SQL = "WITH " + _THRESHOLDS.format(src="model_scores") + """
SELECT model, score AS threshold, CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr FROM t
UNION ALL SELECT DISTINCT model, NULL, 0.0, 0.0 FROM model_scores"""


def _auc_sql(src: str) -> str:
    return "WITH " + _THRESHOLDS.format(src=src) + """
SELECT model, CAST(any_value(P) AS BIGINT) AS n_pos, CAST(any_value(N) AS BIGINT) AS n_neg,
       CASE WHEN any_value(P) > 0 AND any_value(N) > 0
            THEN sum(pos * ((N - fp) + neg / 2.0)) / (any_value(P) * any_value(N)) END AS auc
FROM t GROUP BY model"""


ROC_AUC_SQL = _auc_sql("model_scores")

PRECISION_RECALL_CURVE_SQL = "WITH " + _THRESHOLDS.format(src="model_scores") + """
SELECT model, score AS threshold, CAST(tp + fp AS BIGINT) AS n_predicted, CAST(tp AS BIGINT) AS tp,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, CASE WHEN P > 0 THEN tp / P END AS recall
FROM t"""


def _best_sql(src: str) -> str:
    return "WITH " + _THRESHOLDS.format(src=src) + f""",
f AS (SELECT *, {_d('2 * tp', 'tp + fp + P')} AS f1 FROM t),
b AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY f1 DESC, score ASC) AS rn FROM f)
SELECT model, score AS threshold, f1 AS best_f1, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, P, N
FROM b WHERE rn = 1"""


BEST_THRESHOLD_SQL = f"SELECT model, threshold, best_f1, tp, fp FROM ({_best_sql('model_scores')})"


def _compare_sql(src: str, key: str = "model") -> str:
    r = sql_round_even
    return f"""WITH best AS ({_best_sql(src)}), auc AS ({_auc_sql(src)})
SELECT b.model AS {key}, b.threshold,
       {r(_d('tp + (N - fp)', 'P + N'), 4)} AS accuracy, {r(_d('tp', 'tp + fp'), 4)} AS precision,
       {r(_d('tp', 'P'), 4)} AS recall, {r(_d('2 * tp', 'tp + fp + P'), 4)} AS f1, {r('a.auc', 4)} AS auc
FROM best b JOIN auc a USING (model)"""


COMPARE_MODELS_SQL = _compare_sql("model_scores")

_WIDE = """wide AS (
  SELECT row_key, max(label) AS label,
         max(score) FILTER (WHERE model = 'boost_hist') AS h,
         max(score) FILTER (WHERE model = 'boost_leaf') AS l,
         max(score) FILTER (WHERE model = 'boost_cat') AS c
  FROM model_scores WHERE model IN ('boost_hist', 'boost_leaf', 'boost_cat') GROUP BY row_key
)"""

BLEND_EQUAL_SQL = f"WITH {_WIDE} SELECT row_key, label, (h + l + c) / 3.0 AS blend_score FROM wide"

_AUCS = f"""aucs AS ({_auc_sql("(SELECT * FROM model_scores WHERE model IN ('boost_hist', 'boost_leaf', 'boost_cat'))")}),
weights AS (
  SELECT max(auc) FILTER (WHERE model = 'boost_hist') / sum(auc) AS wh,
         max(auc) FILTER (WHERE model = 'boost_leaf') / sum(auc) AS wl,
         max(auc) FILTER (WHERE model = 'boost_cat') / sum(auc) AS wc
  FROM aucs
)"""

BLEND_BY_AUC_SQL = f"""WITH {_WIDE}, {_AUCS}
SELECT row_key, label, wh AS w_boost_hist, wl AS w_boost_leaf, wc AS w_boost_cat,
       wh * h + wl * l + wc * c AS blend_score
FROM wide, weights"""

BLEND_COMPARISON_SQL = f"""WITH {_WIDE}, {_AUCS},
complete AS (SELECT * FROM wide, weights WHERE h IS NOT NULL AND l IS NOT NULL AND c IS NOT NULL),
cands AS (
  SELECT 'boost_hist' AS model, label, h AS score FROM complete
  UNION ALL SELECT 'boost_leaf', label, l FROM complete
  UNION ALL SELECT 'boost_cat', label, c FROM complete
  UNION ALL SELECT 'blend_equal', label, (h + l + c) / 3.0 FROM complete
  UNION ALL SELECT 'blend_auc', label, wh * h + wl * l + wc * c FROM complete
),
cmp AS ({_compare_sql('cands', 'candidate')})
SELECT * FROM cmp"""

_LOG = """log AS (SELECT DISTINCT ON (run_id, iter) * FROM train_log ORDER BY run_id, iter)"""

EARLY_STOPPING_ROUND_SQL = f"""WITH {_LOG},
g AS (
  SELECT *, eval_auc IS NOT NULL AND (prev_best IS NULL OR eval_auc > prev_best) AS gain
  FROM (SELECT *, max(eval_auc) OVER (PARTITION BY run_id ORDER BY iter
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best FROM log)
),
h AS (SELECT *, max(CASE WHEN gain THEN iter END) OVER (PARTITION BY run_id ORDER BY iter
                                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_gain
      FROM g),
s AS (SELECT *, min(CASE WHEN last_gain IS NOT NULL AND iter - last_gain >= 50 THEN iter END)
                  OVER (PARTITION BY run_id) AS stop_run FROM h),
best AS (SELECT run_id, iter AS best_iter, eval_auc AS best_auc FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY eval_auc DESC, iter ASC) AS rn FROM log
  WHERE eval_auc IS NOT NULL) WHERE rn = 1),
kept AS (SELECT run_id, iter AS kept_iter, eval_auc AS kept_auc FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY iter DESC) AS rn FROM s
  WHERE gain AND (stop_run IS NULL OR iter <= stop_run)) WHERE rn = 1),
runs AS (SELECT run_id, any_value(model) AS model, count(*) AS n_rounds, CAST(min(stop_run) AS INTEGER) AS stop_iter
         FROM s GROUP BY run_id)
SELECT r.run_id, r.model, r.n_rounds, r.stop_iter, CAST(k.kept_iter AS INTEGER) AS kept_iter, k.kept_auc,
       CAST(b.best_iter AS INTEGER) AS best_iter, b.best_auc
FROM runs r LEFT JOIN kept k USING (run_id) LEFT JOIN best b USING (run_id)"""

TRAINING_ROUND_TIMES_SQL = f"""WITH {_LOG},
runs AS (
  SELECT run_id, any_value(model) AS model, count(*) AS n_rounds, max(iter) AS last_iter,
         arg_max(passed_ms, iter) AS total_ms, arg_max(remaining_ms, iter) AS remaining,
         max(CASE WHEN iter = 0 THEN learn_logloss END) AS first_logloss,
         arg_max(learn_logloss, iter) AS last_logloss
  FROM log GROUP BY run_id
)
SELECT run_id, model, n_rounds, CAST(last_iter AS INTEGER) AS last_iter, total_ms,
       total_ms / (last_iter + 1) AS ms_per_round, first_logloss, last_logloss,
       CAST(round((last_iter + 1) + remaining / (total_ms / (last_iter + 1))) AS BIGINT) AS implied_budget
FROM runs"""

MODEL_CALIBRATION_SQL = """
SELECT model, CAST(greatest(least(floor(score * 10), 9), 0) AS INTEGER) AS bin, count(*) AS n_rows,
       avg(score) AS mean_score, avg(CAST(label AS DOUBLE)) AS observed_rate
FROM model_scores GROUP BY 1, 2"""
