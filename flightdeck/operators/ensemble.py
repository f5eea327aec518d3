"""Blending model scores per scored row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.operators.evaluation import roc_auc

BOOSTED_MODELS = ["boost_hist", "boost_leaf", "boost_cat"]


def wide_scores(scored: DataFrame, models: list[str], key: str = "row_key") -> DataFrame:
    """One row per key with its label and one ``score_<model>`` column per
    model (null where the model did not score the key).  A single aggregate on
    the key; the label is the same for a key across models."""
    rows = scored.filter(F.col("model").isin(*models))
    return rows.groupBy(key).agg(
        F.max("label").alias("label"),
        *[F.max(F.when(F.col("model") == m, F.col("score"))).alias(f"score_{m}") for m in models],
    )


def blend_equal(scored: DataFrame, models: list[str] = BOOSTED_MODELS, key: str = "row_key") -> DataFrame:
    """Plain mean of the models' scores per key; null when any is missing."""
    w = wide_scores(scored, models, key)
    total = F.col(f"score_{models[0]}")
    for m in models[1:]:
        total = total + F.col(f"score_{m}")
    return w.select(key, "label", (total / float(len(models))).alias("blend_score"))


def auc_weights(scored: DataFrame, models: list[str] = BOOSTED_MODELS) -> dict[str, float]:
    """Each model's share of the summed exact ROC AUC (one small row per
    model reaches the driver)."""
    aucs = {r.model: r.auc for r in roc_auc(scored.filter(F.col("model").isin(*models))).collect()}
    missing = [m for m in models if aucs.get(m) is None]
    if missing:
        raise ValueError(f"no AUC for models {missing}")
    total = sum(aucs[m] for m in models)
    return {m: aucs[m] / total for m in models}


def blend_weighted(wide: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Add ``blend_score``: the weighted sum of the ``score_<model>`` columns."""
    models = list(weights)
    total = F.lit(weights[models[0]]) * F.col(f"score_{models[0]}")
    for m in models[1:]:
        total = total + F.lit(weights[m]) * F.col(f"score_{m}")
    return wide.withColumn("blend_score", total)


def blend_by_auc(scored: DataFrame, models: list[str] = BOOSTED_MODELS, key: str = "row_key") -> DataFrame:
    """Weights each model by ``auc / sum(auc)`` (AUC over all of its rows)."""
    weights = auc_weights(scored, models)
    out = blend_weighted(wide_scores(scored, models, key), weights)
    return out.select(key, "label", *[F.lit(weights[m]).alias(f"w_{m}") for m in models], "blend_score")


def blend_candidates(scored: DataFrame, models: list[str] = BOOSTED_MODELS, key: str = "row_key") -> DataFrame:
    """``(model, label, score)`` for each model and for the equal and AUC
    blends, over the keys every model scored."""
    weights = auc_weights(scored, models)
    wide = wide_scores(scored, models, key).dropna(subset=[f"score_{m}" for m in models])
    equal = F.col(f"score_{models[0]}")
    for m in models[1:]:
        equal = equal + F.col(f"score_{m}")
    wide = blend_weighted(wide, weights).withColumn("blend_equal", equal / float(len(models)))
    entries = [F.struct(F.lit(m).alias("model"), F.col(f"score_{m}").alias("score")) for m in models]
    entries += [
        F.struct(F.lit("blend_equal").alias("model"), F.col("blend_equal").alias("score")),
        F.struct(F.lit("blend_auc").alias("model"), F.col("blend_score").alias("score")),
    ]
    return wide.select("label", F.inline(F.array(*entries))).select("model", "label", "score")
