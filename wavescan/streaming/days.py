"""Tables of a streaming job, stored by recording day and replaced day by day.

A recording's messages arrive around its day, so a micro-batch touches few days. It reads the rows
of those days, merges its own into them and publishes the result in their place. The cost of a
micro-batch therefore depends on the days it touches, not on how long the stream has run, and the
published tables hold each key once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavescan.functions.paths import file_date
from wavescan.plans.storage import PublishedTables, Version

_DAY = "_day"


class DailyTables(PublishedTables):
    """All tables have a column `file`; its date is the day a row belongs to.

    `source` names the stream (its checkpoint folder). A version's number is that of the next
    micro-batch, so a micro-batch that is repeated after a restart is known to be finished.
    """

    def __init__(self, spark: SparkSession, out_dir: str, source: str):
        super().__init__(spark, out_dir)
        self.source = source
        self._made: set[str] = set()

    def finished(self, batch_id: int) -> bool:
        current = self.current()
        if current.number and current.source != self.source:
            raise ValueError(f"{self.out_dir} holds the tables of another stream: {current.source}")
        return current.number > batch_id

    def store(self, rows: DataFrame, folder: str) -> dict[str, str]:
        """Write rows by day into `folder`, large days by several tasks; returns each day's folder."""
        dated = rows.withColumn(_DAY, file_date(F.col("file")))
        dated.hint("rebalance", _DAY).write.partitionBy(_DAY).parquet(f"{self.out_dir}/{folder}")
        return {name: f"{folder}/{name}" for name in self.files.children(f"{self.out_dir}/{folder}") if name.startswith(_DAY)}

    def rows(self, parts: dict[str, str], schema: T.StructType) -> DataFrame:
        """The rows that `store` wrote."""
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.out_dir}/{path}" for path in parts.values()])

    def replace(self, batch_id: int, days: set[str], tables: dict[str, dict[str, str]]) -> None:
        """Publish the stored tables of a micro-batch in place of what they held for `days`, then
        remove the parts this made superfluous, as far as this run wrote them."""
        before = self.current()
        after = {}
        for table in before.tables.keys() | tables.keys():
            kept = {day: path for day, path in before.tables.get(table, {}).items() if table not in tables or day not in days}
            after[table] = kept | tables.get(table, {})
        self.publish(Version(batch_id + 1, after, self.source))
        self._made |= {path for parts in tables.values() for path in parts.values()}
        used = {path for parts in after.values() for path in parts.values()}
        for path in self._made - used:
            self.files.remove(f"{self.out_dir}/{path}")
        self._made &= used
