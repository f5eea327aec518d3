"""Evaluation of scored tables ``(model, label, score)``.

Everything starts from one aggregate: positive and negative counts per model
and distinct score.  Curves, the exact AUC and the best-F1 threshold are
running sums over those distinct scores (``ranking.running_totals``), so no
model's rows are ever gathered into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import round_half_even
from flightdeck.operators.ranking import DEFAULT_VALUE_BUCKETS, running_totals


def _div(num, den):
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def _div_null(num, den):
    return F.when(den != 0, num / den)


def score_counts(scored: DataFrame, by: str = "model") -> DataFrame:
    """Positives and negatives per model and distinct score."""
    return scored.groupBy(by, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )


def class_totals(scored: DataFrame, by: str = "model") -> DataFrame:
    return scored.groupBy(by).agg(
        F.count_if(F.col("label") == 1).alias("P"), F.count_if(F.col("label") == 0).alias("N"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def threshold_table(scored: DataFrame, by: str = "model", n_buckets: int = DEFAULT_VALUE_BUCKETS) -> DataFrame:
    """Per model and distinct score t: ``tp`` and ``fp`` of predicting 1 for
    ``score >= t``, with the model's ``P`` and ``N``."""
    counts = score_counts(scored, by)
    cum = running_totals(counts, [by], "score", ["pos", "neg"], descending=True, n_buckets=n_buckets)
    # Class totals from the per-score counts: a small table, and the planner
    # reuses the counts' exchange instead of scanning the scores again.
    totals = counts.groupBy(by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.join(totals, by, "inner").select(
        by, "score", "pos", "neg", F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"), "P", "N"
    )


def confusion_matrix(scored: DataFrame, threshold: float = 0.5, by: str = "model") -> DataFrame:
    pred = F.col("score") >= threshold
    pos = F.col("label") == 1
    neg = F.col("label") == 0
    return scored.groupBy(by).agg(
        F.count_if(neg & ~pred).alias("tn"),
        F.count_if(neg & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"),
        F.count_if(pos & pred).alias("tp"),
    )


def binary_metrics(scored: DataFrame, threshold: float = 0.5, by: str = "model") -> DataFrame:
    """Accuracy, and precision, recall and F1 of the positive class; 0 on a
    zero denominator."""
    c = confusion_matrix(scored, threshold, by)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    return c.select(
        by,
        _div(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        _div(tp, tp + fp).alias("precision"),
        _div(tp, tp + fn).alias("recall"),
        _div(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def classification_report(scored: DataFrame, threshold: float = 0.5, by: str = "model") -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, and the macro and
    support-weighted averages."""
    c = confusion_matrix(scored, threshold, by)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = _div(tp, tp + fp), _div(tp, tp + fn)
    p0, r0 = _div(tn, tn + fn), _div(tn, tn + fp)
    f1_1 = _div(2 * tp, 2 * tp + fp + fn)
    f1_0 = _div(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    wide = c.select(
        by,
        p0.alias("p0"), r0.alias("r0"), f1_0.alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1_1.alias("f1"), s1.alias("s1"),
        _div(tp + tn, n).alias("acc"), n.alias("n"),
    )

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("class_name"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("long").alias("support"),
        )

    def weighted(a, b):
        return _div(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    rows = F.array(
        row("On Time (0)", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("Delayed (1)", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", F.lit(None), F.lit(None), F.col("acc"), F.col("n")),
        row(
            "macro avg",
            (F.col("p0") + F.col("p1")) / 2,
            (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2,
            F.col("n"),
        ),
        row("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"), F.col("n")),
    )
    return wide.select(by, F.inline(rows))


def roc_curve(scored: DataFrame, by: str = "model") -> DataFrame:
    """False and true positive rate at every distinct score, plus the origin
    (null threshold).  Collinear points are kept."""
    t = threshold_table(scored, by)
    points = t.select(
        by,
        F.col("score").alias("threshold"),
        _div_null(F.col("fp").cast("double"), F.col("N")).alias("fpr"),
        _div_null(F.col("tp").cast("double"), F.col("P")).alias("tpr"),
    )
    origin = scored.select(by).distinct().select(
        by, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return origin.unionByName(points)


def roc_auc(scored: DataFrame, by: str = "model", n_buckets: int = DEFAULT_VALUE_BUCKETS) -> DataFrame:
    """Exact area under the ROC curve: the share of (positive, negative) pairs
    where the positive scores higher, ties counting one half."""
    t = threshold_table(scored, by, n_buckets)
    # Negatives strictly below t are N - fp(t); ties add half their negatives.
    part = F.col("pos") * ((F.col("N") - F.col("fp")).cast("double") + F.col("neg") / 2.0)
    per = t.groupBy(by).agg(F.sum(part).alias("_area"), F.first("P").alias("n_pos"), F.first("N").alias("n_neg"))
    return per.select(
        by,
        F.col("n_pos").cast("long").alias("n_pos"),
        F.col("n_neg").cast("long").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_area") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"),
    )


def approx_roc_auc(scored: DataFrame, by: str = "model", depth: int = 10) -> DataFrame:
    """ROC AUC within 0.005 of the exact value, without sorting the scores.

    The area is the mean, over positives, of the share of negatives that score lower, ties
    counting one half.  That share is read off ``2 ** depth - 1`` quantiles of the negatives,
    which come from a mergeable sketch: one partial aggregate for them and one for the mean.
    Each quantile stands for equally many negatives, so scores may be packed as tightly as
    they like."""
    points = 2**depth - 1
    at = F.array(*[F.lit((k + 0.5) / points) for k in range(points)])
    quantiles = scored.where("label = 0").groupBy(by).agg(F.percentile_approx("score", at, 10_000).alias("_q"))
    steps = F.array(*[F.lit(2**k) for k in reversed(range(depth))])

    def found(below) -> Column:
        """How many quantiles are ``below`` the score, by halving."""
        return F.aggregate(steps, F.lit(0), lambda n, step: n + F.when(below(F.get("_q", n + step - 1)), step).otherwise(0))

    lower, upper = found(lambda q: q < F.col("score")), found(lambda q: q <= F.col("score"))
    share = F.when((F.col("label") == 1) & F.col("_q").isNotNull(), (lower + upper) / (2.0 * points))
    return scored.join(quantiles, by, "left").groupBy(by).agg(F.count(F.lit(1)).alias("n_rows"), F.avg(share).alias("auc"))


def precision_recall_curve(scored: DataFrame, by: str = "model") -> DataFrame:
    t = threshold_table(scored, by)
    n_pred = F.col("tp") + F.col("fp")
    return t.select(
        by,
        F.col("score").alias("threshold"),
        n_pred.cast("long").alias("n_predicted"),
        F.col("tp").cast("long").alias("tp"),
        _div_null(F.col("tp").cast("double"), n_pred).alias("precision"),
        _div_null(F.col("tp").cast("double"), F.col("P")).alias("recall"),
    )


def best_threshold(scored: DataFrame, by: str = "model") -> DataFrame:
    """The distinct score whose ``score >= t`` rule maximises
    ``F1 = 2tp / (tp + fp + P)``, the lowest such score on ties, with its F1,
    tp, fp and the class totals."""
    t = threshold_table(scored, by)
    f1 = _div((2 * F.col("tp")).cast("double"), F.col("tp") + F.col("fp") + F.col("P"))
    t = t.withColumn("f1", f1)
    best = F.max_by(
        F.struct("score", "f1", "tp", "fp", "P", "N"), F.struct(F.col("f1"), -F.col("score"))
    )
    return t.groupBy(by).agg(best.alias("b")).select(
        by,
        F.col("b.score").alias("threshold"),
        F.col("b.f1").alias("best_f1"),
        F.col("b.tp").cast("long").alias("tp"),
        F.col("b.fp").cast("long").alias("fp"),
        F.col("b.P").alias("P"),
        F.col("b.N").alias("N"),
    )


def evaluate(scored: DataFrame, by: str = "model", digits: int | None = 4, threshold: float | None = None) -> DataFrame:
    """Threshold, accuracy, precision, recall, F1 and the exact AUC per model, at
    the given ``threshold`` or else at the one with the best F1.  Metrics are
    rounded to ``digits`` (halves to even) unless it is None; the threshold is
    never rounded."""
    if threshold is None:
        b = best_threshold(scored, by)
    else:
        fixed = confusion_matrix(scored, threshold, by)
        b = fixed.select(by, F.lit(threshold).alias("threshold"), "tp", "fp", (F.col("tp") + F.col("fn")).alias("P"), (F.col("tn") + F.col("fp")).alias("N"))
    tp, fp, P, N = (F.col(c) for c in ("tp", "fp", "P", "N"))
    tn = N - fp
    metrics = {
        "accuracy": _div((tp + tn).cast("double"), P + N),
        "precision": _div(tp.cast("double"), tp + fp),
        "recall": _div(tp.cast("double"), P),
        "f1": _div((2 * tp).cast("double"), tp + fp + P),
    }
    out = b.select(by, "threshold", *[v.alias(k) for k, v in metrics.items()]).join(
        roc_auc(scored, by).select(by, "auc"), by, "inner"
    )
    if digits is not None:
        for k in [*metrics, "auc"]:
            out = out.withColumn(k, round_half_even(k, digits))
    return out


def compare_models(scored: DataFrame, by: str = "model") -> DataFrame:
    return evaluate(scored, by, 4).select(by, "threshold", "accuracy", "precision", "recall", "f1", "auc")


def union_scores(frames: dict[str, DataFrame], label: str = "label") -> DataFrame:
    """Stack ``{name: frame with score}`` into one ``(model, label, score)``
    table."""
    parts = [df.select(F.lit(n).alias("model"), F.col(label).alias("label"), F.col("score")) for n, df in frames.items()]
    return reduce(DataFrame.unionByName, parts)


def calibration(scored: DataFrame, n_bins: int = 10, by: str = "model") -> DataFrame:
    """Per model and equal-width score bin of [0, 1]: rows, mean predicted
    score and observed positive rate."""
    b = F.least(F.floor(F.col("score") * n_bins), F.lit(n_bins - 1)).cast("int")
    return scored.withColumn("bin", F.greatest(b, F.lit(0))).groupBy(by, "bin").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col("label").cast("double")).alias("observed_rate"),
    )
