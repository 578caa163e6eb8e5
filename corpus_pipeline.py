"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before kept, and the folder of
tables, and returns a DataFrame. Its result is written as Parquet and read back as the next
stage's documents, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.llm import harmonic, jobs, line_rules, simhash, surrogates
from velolake.session import fresh_dir, read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    model = jobs.quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score(F.col("text")) >= jobs.ACCEPTED_QUALITY)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the line rules, without the lines their host repeats everywhere."""
    return _with_length(line_rules.clean_documents(docs))


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_bits=4)


def replace_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with personal data replaced by surrogates."""
    return _with_length(surrogates.replace_private(docs, key="corpus"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of the documents in sequences of 4096 tokens."""
    return harmonic.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good),
    ("quality rules", drop_boilerplate),
    ("near duplicates", keep_one_of_copies),
    ("private data", replace_private),
    ("packing", pack),
]


def _with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if it has that column, following the changed texts."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; every stage's result stays in a new folder."""
    folder = fresh_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
