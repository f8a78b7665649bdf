"""A durable record of work done in groups of input files.

Each group's results are written to a private folder and renamed into place once complete. The
folder of finished groups is the record: a rerun skips them, so after a stop at most one group is
read again. A group is known by its files' names, sizes and times and by the job's parameters, so
changed inputs or other parameters are never taken for finished work.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wavescan.plans.storage import Files


class FinishedGroups:
    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.files = spark, Files(spark)
        self.out_dir, self.folder = out_dir, f"{out_dir}/finished_groups"
        self.files.mkdirs(self.folder)
        self.done = set(self.files.children(self.folder))
        self.used: list[str] = []

    def finish(self, inputs: Iterable[tuple], parameters: tuple, write: Callable[[str], None]) -> None:
        """Have `write` put the group's tables into the folder it is given, unless that was done."""
        name = hashlib.sha256(repr((sorted(map(str, inputs)), parameters)).encode()).hexdigest()
        if name not in self.done:
            staging = f"{self.out_dir}/_staging/{uuid.uuid4().hex}"
            self.files.mkdirs(f"{self.out_dir}/_staging")
            write(staging)
            if not self.files.rename(staging, f"{self.folder}/{name}"):
                raise RuntimeError(f"could not commit a group of {self.out_dir}")
        self.used.append(name)

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """The rows of a table over all groups of this run."""
        if not self.used:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.folder}/{name}/{table}" for name in self.used])
