"""A training corpus from raw documents, in five stages.

Each stage is a function of (spark, docs, folder); `run` writes its result as Parquet in the
cluster's shared folder and gives that to the next one. All but the last return the columns of
`documents`; the last returns packed training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavescan.llm.decontamination import clean_documents
from wavescan.llm.language import fit_languages, identify
from wavescan.llm.line_dedup import without_repeats
from wavescan.llm.ngram_join import one_of_each
from wavescan.llm.packing import pack, tokenizer_path
from wavescan.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the corpus teaches; those without letters or far from all go."""
    return identify(docs, fit_languages(docs)).where("NOT rejected").select(docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that earlier ones hold; those that held nothing else go."""
    cut = without_repeats(docs, removed="_removed")
    cut = cut.withColumn("n_chars", F.when(F.col("_removed") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return cut.where("_removed = 0 OR trim(text) <> ''").select(docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return one_of_each(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no more than traces of the benchmark."""
    return clean_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of at most 2048 ids, none of which crosses documents."""
    return pack(docs, tokenizer_path())


STAGES = [
    ("language", known_language),
    ("line_dedup", repeated_passages),
    ("near_duplicates", near_copies),
    ("decontamination", benchmark_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
