"""From raw documents to a training mix.

``STAGES`` are applied in order.  Each takes the documents that the one before has
kept, as a stored table, and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.llm import stages
from flightdeck.session import stored

STAGES = [
    ("quality", stages.keep_good),
    ("language", stages.keep_known_languages),
    ("near_copies", stages.keep_one_of_similar),
    ("decontamination", stages.keep_clean_of_benchmark),
    ("mix", stages.mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    documents = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        documents = stored(stage(spark, documents, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, documents, sf_dir)
