"""Turn a table of documents into a training corpus, one stage after another.

Each stage takes the session, the documents that the stage before has kept, and
the folder of the input tables. It returns the documents it keeps, with all
their columns; the last returns the mixed corpus in its final order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import credentials, decontaminate, language, mixing, similarity
from ledgerloom.llm.rows import KEY, select_documents
from ledgerloom.session import cut_lineage, new_run_dir, table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share no n-gram, not even a letter, with any language that the labelled documents teach.

    These are texts without letters or in a script of none of these languages. Another language in a known script stays.
    """
    found = language.identify_language(docs, language.train_profiles(docs))
    rejected = found.where((F.col("lang_pred") == language.UNKNOWN) | (F.col("score") <= 0)).select(*KEY).distinct()
    return select_documents(docs, cut_lineage(rejected), "left_anti")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similarity.one_of_each_group(docs)


def benchmark_free(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def secret_free(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold credentials."""
    return credentials.without_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the sources in their target shares, in the order of the mix."""
    return mixing.mix_documents(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", near_duplicates),
    ("benchmark", benchmark_free),
    ("secrets", secret_free),
    ("mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``. Each result is written to the shared work folder and read again."""
    docs, folder = table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
