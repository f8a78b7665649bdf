"""Bounded samples of labelled rows on which classifiers are fitted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """A row's fold, from 0 on, by the CRC-32 of its key as text; a null key is in fold 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def one_of_each_key(sample: DataFrame, key: str) -> DataFrame:
    return sample.groupBy(key, "label").agg(*[F.min(c).alias(c) for c in sample.columns if c not in (key, "label")])


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, rows: int, balanced: tuple = ()) -> DataFrame:
    """At most `rows` rows of `docs` with their `label`, from `labels` (key, label).

    Rows are picked by a hash of their key, so the choice is random, the same on every run, and
    independent of how tables are stored. Null keys and labels are left out; a key with several
    labels keeps the smallest. Of rows that share a key, one remains, with the smallest values.
    """
    picked = labels.select(labels.columns[0], labels.columns[1]).toDF(key, "label").dropna().groupBy(key).agg(F.min("label").alias("label"))
    if balanced:
        picked = reduce(DataFrame.union, [picked.where(F.col("label") == v).orderBy(F.xxhash64(key), key).limit(rows // len(balanced)) for v in balanced])
    else:
        picked = picked.orderBy(F.xxhash64(key), key).limit(rows)
    return one_of_each_key(docs.join(F.broadcast(picked), key), key)


def sample_of_each(docs: DataFrame, labels: DataFrame, key: str, rows: int) -> DataFrame:
    """At most `rows` rows of `docs` for each label in `labels` (key, label), with that `label`.

    Rows are picked like those of `labelled_sample`, but each label has its own draw, so that rare
    ones are never left out. Of rows that share a key, one remains, with the smallest values.
    """
    picked = labels.select(labels.columns[0], labels.columns[1]).toDF(key, "label").dropna().groupBy(key).agg(F.min("label").alias("label"))
    # Hashes are spread evenly, so the smallest of a frequent label are found below a bound, and no
    # task ranks all its rows.
    counts = picked.groupBy("label").agg(F.count("*").alias("_n"))
    below = (F.xxhash64(key) / F.lit(2.0**64) + 0.5) * F.col("_n") <= 2 * rows + 100
    picked = picked.join(F.broadcast(counts), "label").where(below).drop("_n")
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64(key), key))
    picked = picked.withColumn("_rank", rank).where(F.col("_rank") <= rows).drop("_rank")
    return one_of_each_key(docs.join(F.broadcast(picked), key), key)
