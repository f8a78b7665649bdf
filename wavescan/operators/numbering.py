"""Numbering the rows of large groups without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, key: Sequence[str], chunk: Column, order: Sequence[Column], name: str) -> DataFrame:
    """`rows` with their place from 1 on within `key`, by `chunk` and then by `order`.

    `chunk` is a whole number, never null, that grows with the order: a day, say. Rows are sorted
    within one chunk of one key, and the counts of a key's chunks give the places where they begin.
    Rows that tie take consecutive places.
    """
    rows = rows.withColumn("_chunk", chunk)
    counts = rows.groupBy(*key, "_chunk").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select(*key, "_chunk", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*key, "_chunk").orderBy(*order))
    placed = rows.withColumn("_within", within).join(begins, [*key, "_chunk"])
    return placed.withColumn(name, (F.col("_before") + F.col("_within")).cast("bigint")).drop("_chunk", "_before", "_within")
