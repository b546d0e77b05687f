"""The training-corpus pipeline: five stages from raw documents to a weighted mix.

Each stage takes ``(spark, docs, data_dir)`` and returns documents; ``run``
writes what a stage returns and starts the next one from the files, so a lost
executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm.decontamination import remove_benchmark_text
from nimbus.llm.language import keep_known_languages
from nimbus.llm.mixing import training_mix
from nimbus.llm.near_duplicates import drop_near_duplicates
from nimbus.llm.repeats import remove_repeats
from nimbus.llm.storage import stored
from nimbus.sources.tables import read_table


def _with_length(docs: DataFrame) -> DataFrame:
    """Set ``n_chars`` after texts were cut."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_known_languages(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_duplicates(docs, shingle=5, percent=80)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return _with_length(remove_repeats(docs, size=50))


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return _with_length(remove_benchmark_text(docs, read_table(spark, data_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return training_mix(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", remove_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark items", remove_benchmark_items),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
