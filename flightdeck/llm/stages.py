"""Stages of a corpus pipeline: ``(spark, docs, data_dir)`` to the documents that stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.decontaminate import decontaminate
from flightdeck.llm.language import UNDETERMINED, fit_languages, identify_language
from flightdeck.llm.mixing import mix_sources
from flightdeck.llm.ngram_join import drop_similar
from flightdeck.llm.quality import fit_quality, score_quality

#: Documents that score less for quality go.
LEAST_QUALITY = 0.7

#: Texts with a lower language score parse about as well against two languages, as texts in
#: languages never learned do.  Of 1,960 held-out texts, 5 score less, 4 of them with 8 characters at most.
LEAST_LANGUAGE = 0.52

#: Shorter texts say too little to doubt the language that they are labelled with.
TELLING_CHARS = 40


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of good quality, as learned from the table ``labels``."""
    scored = score_quality(docs.withColumnRenamed("score", "_score"), fit_quality(docs, _table(spark, data_dir, "labels")))
    return scored.where(F.col("score") >= LEAST_QUALITY).drop("score").withColumnRenamed("_score", "score")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that one learned language parses clearly better than all others; a missing
    ``lang`` is filled in.  Short texts with a ``lang`` stay too."""
    parser = fit_languages(docs)
    found = identify_language(docs.select(*docs.columns, F.struct(*docs.columns).alias("_row")), parser, ["_row"])
    short = F.col("_row.lang").isNotNull() & (F.length("_row.text") < TELLING_CHARS)
    found = found.where((F.col("lang_pred") != UNDETERMINED) & ((F.col("score") >= LEAST_LANGUAGE) | short))
    return found.select(F.col("_row").withField("lang", F.coalesce("_row.lang", "lang_pred")).alias("_row")).select("_row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_similar(docs).select(*docs.columns)


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the table ``benchmark``."""
    return decontaminate(docs, _table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the training mix, and in ``passes`` how often it has each."""
    return mix_sources(docs)
