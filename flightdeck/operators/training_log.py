"""Boosting training logs: the patience stopping rule and run timings.

A run's rounds are bounded by its tree budget, so windows partitioned by run
hold at most a few thousand rows each; many runs spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedup_rounds(log: DataFrame) -> DataFrame:
    """Rows logged twice are identical copies; keep one per run and round."""
    return log.dropDuplicates(["run_id", "iter"])


def with_gains(log: DataFrame) -> DataFrame:
    """Add ``gain``: the round's evaluation AUC beats every earlier non-null one
    of the run (the first non-null one gains; null never gains), and
    ``last_gain``: the latest gaining round up to this one."""
    earlier = Window.partitionBy("run_id").orderBy("iter").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("run_id").orderBy("iter").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_best = F.max("eval_auc").over(earlier)
    gain = F.col("eval_auc").isNotNull() & (prev_best.isNull() | (F.col("eval_auc") > prev_best))
    with_gain = log.withColumn("gain", gain)
    return with_gain.withColumn("last_gain", F.max(F.when(F.col("gain"), F.col("iter"))).over(upto))


def early_stopping_round(log: DataFrame, patience: int = 50) -> DataFrame:
    """Per run: where a ``patience``-round rule on evaluation AUC stops, the
    round it keeps, and the run's best round."""
    g = with_gains(dedup_rounds(log))
    stops = (F.col("last_gain").isNotNull()) & (F.col("iter") - F.col("last_gain") >= patience)
    run = Window.partitionBy("run_id")
    g = g.withColumn("stop_run", F.min(F.when(stops, F.col("iter"))).over(run))
    keepable = F.col("gain") & (F.col("stop_run").isNull() | (F.col("iter") <= F.col("stop_run")))
    per = g.groupBy("run_id").agg(
        F.first("model").alias("model"),
        F.count(F.lit(1)).alias("n_rounds"),
        F.min("stop_run").alias("stop_iter"),
        F.max_by(F.struct("iter", "eval_auc"), F.when(keepable, F.col("iter"))).alias("kept"),
        F.max_by(F.struct("iter", "eval_auc"), F.struct(F.col("eval_auc"), -F.col("iter"))).alias("best"),
    )
    return per.select(
        "run_id",
        "model",
        "n_rounds",
        F.col("stop_iter").cast("int").alias("stop_iter"),
        F.col("kept.iter").cast("int").alias("kept_iter"),
        F.col("kept.eval_auc").alias("kept_auc"),
        F.when(F.col("best.eval_auc").isNotNull(), F.col("best.iter")).cast("int").alias("best_iter"),
        F.col("best.eval_auc").alias("best_auc"),
    )


def training_round_times(log: DataFrame) -> DataFrame:
    """Per run: rounds, total and per-round time, loss at the first and last
    round, and the round budget implied by the remaining-time estimate."""
    d = dedup_rounds(log)
    per = d.groupBy("run_id").agg(
        F.first("model").alias("model"),
        F.count(F.lit(1)).alias("n_rounds"),
        F.max("iter").alias("last_iter"),
        F.max_by(F.struct("passed_ms", "remaining_ms", "learn_logloss"), F.col("iter")).alias("last"),
        F.max(F.when(F.col("iter") == 0, F.col("learn_logloss"))).alias("first_logloss"),
    )
    ms_per_round = F.col("last.passed_ms") / (F.col("last_iter") + 1)
    return per.select(
        "run_id",
        "model",
        "n_rounds",
        F.col("last_iter").cast("int").alias("last_iter"),
        F.col("last.passed_ms").alias("total_ms"),
        ms_per_round.alias("ms_per_round"),
        "first_logloss",
        F.col("last.learn_logloss").alias("last_logloss"),
        F.round((F.col("last_iter") + 1) + F.try_divide(F.col("last.remaining_ms"), ms_per_round), 0).cast("long").alias(
            "implied_budget"
        ),
    )
