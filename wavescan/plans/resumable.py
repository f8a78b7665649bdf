"""The flagship scan made restartable.

The message table is scanned in groups of its part files. Each group's messages are reduced to
mergeable partial results, which are kept as finished work. When all groups are there, their results
are merged, and summary and rejects are published together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wavescan import schema as S
from wavescan.operators.joins import small_side
from wavescan.operators.partial import merged, partial_results, partial_schemas, tables_from_partial
from wavescan.operators.summary import file_summary, rejects
from wavescan.plans.groups import FinishedGroups
from wavescan.plans.scan import ScanOutput, Selection, publish_scan
from wavescan.plans.storage import ensure_checkpoint_dir
from wavescan.sources.exports import literal_path
from wavescan.sources.tables import of_selected_files


def part_groups(spark: SparkSession, table: str, files_per_group: int) -> list[list[tuple]]:
    """The part files of a Parquet table as (path, length, time), in groups of neighbouring files.

    The reader needs these names on the driver anyway; file contents are not opened.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table)
    parts = sorted(map(tuple, listing.select("path", "length", "modificationTime").collect()))
    return [parts[i : i + files_per_group] for i in range(0, len(parts), files_per_group)]


def resumable_scan(
    manifest: DataFrame,
    message_table: str,
    out_dir: str,
    selection: Selection | None = None,
    labels: Sequence[str] | None = None,
    lo: float = S.DEFAULT_LO,
    hi: float = S.DEFAULT_HI,
    files_per_group: int = 256,
) -> ScanOutput:
    """Run the scan of the Parquet table at `message_table` into `out_dir`, or finish a run of it
    that was stopped, and return what was published."""
    spark = manifest.sparkSession
    ensure_checkpoint_dir(spark)
    selection = selection or Selection()
    paths = small_side(selection.apply(manifest).select("path"))
    # A changed catalogue selects other files, so it makes other groups.
    chosen = paths.selectExpr("count(*)", "bit_xor(xxhash64(path))").first()
    groups = FinishedGroups(spark, out_dir)
    for parts in part_groups(spark, message_table, files_per_group):

        def write(folder: str, parts: list[tuple] = parts) -> None:
            messages = spark.read.schema(S.MESSAGE_SCHEMA).parquet(*[literal_path(part[0]) for part in parts])
            for table, rows in partial_results(of_selected_files(messages, paths), labels).items():
                rows.write.parquet(f"{folder}/{table}")

        groups.finish(parts, (tuple(chosen), labels and list(labels)), write)
    results = {table: groups.read(table, schema) for table, schema in partial_schemas(spark).items()}
    tables = tables_from_partial(merged(results), labels, lo, hi)
    return publish_scan(file_summary(tables), rejects(tables, paths), out_dir)
