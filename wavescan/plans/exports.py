"""The flagship scan over raw per-file exports listed in a catalogue CSV.

Selected files are read in bounded groups. Each file is read once: its messages, in one form, are
written to a passing copy of the group, which both passes of the summary then read by column; files
that cannot be used are named on the way. The copy is removed when the group's partial results are
complete, so the job needs room for one group. A stopped run continues after the last finished one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wavescan import schema as S
from wavescan.operators.joins import small_side
from wavescan.operators.partial import merged, partial_results, partial_schemas, tables_from_partial
from wavescan.operators.summary import file_summary, rejects
from wavescan.plans.groups import FinishedGroups
from wavescan.plans.scan import ScanOutput, Selection, publish_scan
from wavescan.plans.storage import ensure_checkpoint_dir
from wavescan.sources.exports import PARSED_SCHEMA, existing_exports, read_exports
from wavescan.sources.manifest import read_manifest


def export_scan(
    spark: SparkSession,
    manifest_csv: str,
    out_dir: str,
    selection: Selection | None = None,
    labels: Sequence[str] | None = None,
    lo: float = S.DEFAULT_LO,
    hi: float = S.DEFAULT_HI,
    files_per_group: int = 10_000,
) -> ScanOutput:
    """Scan the selected exports into `out_dir`, or finish a scan of them that was stopped.

    Files may differ in the unit and zone of their times and in their columns' order, and may have
    further columns. Missing files, unreadable ones (not Parquet, truncated, with damaged pages) and
    those that lack a column or have it in another type are rejected by name.
    """
    ensure_checkpoint_dir(spark)
    chosen = small_side((selection or Selection()).apply(read_manifest(spark, manifest_csv)).select("path"))
    found = existing_exports(chosen)
    n = max(1, math.ceil(chosen.count() / files_per_group))
    found = small_side(found.withColumn("group", F.pmod(F.xxhash64("path"), F.lit(n))))
    groups = FinishedGroups(spark, out_dir)
    for k in range(n):
        files = [tuple(r) for r in found.where(F.col("group") == k).drop("group").collect()]

        def write(folder: str, files: list[tuple] = files) -> None:
            copy = f"{folder}/messages"
            read_exports(spark, [path for path, *_ in files]).write.parquet(copy)
            parsed = spark.read.schema(PARSED_SCHEMA).parquet(copy)
            messages = parsed.where("reason IS NULL").drop("reason", "detail")
            for table, rows in partial_results(messages, labels).items():
                rows.write.parquet(f"{folder}/{table}")
            parsed.where("reason IS NOT NULL").select(S.REJECT_SCHEMA.fieldNames()).write.parquet(f"{folder}/damaged")
            groups.files.remove(copy)

        groups.finish(files, (labels and list(labels),), write)
    results = {table: groups.read(table, schema) for table, schema in partial_schemas(spark).items()}
    tables = tables_from_partial(merged(results), labels, lo, hi)
    missing = chosen.join(found, "path", "left_anti").select(
        F.col("path").alias("file"), F.lit(S.MISSING_FILE).alias("reason"), F.lit("no such file").alias("detail")
    )
    rejected = rejects(tables).unionByName(groups.read("damaged", S.REJECT_SCHEMA)).unionByName(missing)
    return publish_scan(file_summary(tables), rejected, out_dir)
