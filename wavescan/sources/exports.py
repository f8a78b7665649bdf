"""Reading raw per-file Parquet exports, whatever exporter wrote them.

Export files differ: times come in milliseconds, microseconds or nanoseconds, with or without a zone,
columns stand in any order, and some files have further ones. Some are damaged or missing. Spark's
Parquet reader takes one schema for all files of a scan, cannot read times in nanoseconds, and loses
the rest of a damaged file or the whole job. So each file's bytes are read once, through the
cluster's own file system, and parsed in the task by the file's real schema. The result is one form
of messages, or for a file that cannot be used one row with the reason.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavescan import schema as S
from wavescan.functions.workers import ship_by_value
from wavescan.plans.storage import Files

PARSED_SCHEMA = T.StructType([*S.MESSAGE_SCHEMA.fields, *S.REJECT_SCHEMA.fields[1:]])
# Plain copies of what the parser needs, so it carries no reference to other modules of this package
# when it is shipped to workers.
_COLUMNS = {f.name: isinstance(f.dataType, T.TimestampNTZType) for f in S.EXPORT_SCHEMA.fields}
_NAMES = PARSED_SCHEMA.fieldNames()
_UNREADABLE, _BAD_SCHEMA = S.UNREADABLE, S.BAD_SCHEMA
_BATCH_ROWS = 10_000
#: Tasks that look up the files of one read.
LOOKUP_TASKS = 64


def literal_path(path: str) -> str:
    """A path for Spark's readers that stands for one file, whatever signs its name holds."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def plain_path(path: Column, default_root: str) -> Column:
    """A path without its file system if that is the cluster's default one."""
    root = default_root.rstrip("/")
    return F.regexp_replace(path, f"^{re.escape(root)}(//)?/+", "/")


def _problems(schema: pa.Schema) -> list[str]:
    found = []
    for name, is_time in _COLUMNS.items():
        at = schema.get_field_index(name)
        if at < 0:
            found.append(f"{name} absent")
            continue
        kind = schema.field(at).type
        kind = kind.value_type if pa.types.is_dictionary(kind) else kind
        if not (pa.types.is_timestamp(kind) if is_time else pa.types.is_string(kind) or pa.types.is_large_string(kind)):
            found.append(f"{name} is {kind}, expected {'a timestamp' if is_time else 'text'}")
    return found


def _rejected(path: str, reason: str, detail: str) -> pa.RecordBatch:
    row = {"file": path, "reason": reason, "detail": detail}
    times = {"neuron_time", "measurement_time"}
    return pa.RecordBatch.from_arrays([pa.array([row.get(n)], pa.timestamp("us") if n in times else pa.string()) for n in _NAMES], _NAMES)


def _parsed(path: str, content: pa.Buffer) -> Iterator[pa.RecordBatch]:
    """The messages of one export file, or its reject. Nothing is returned before all is decoded, so
    a file with a damaged page gives no messages."""
    import pyarrow.parquet as pq

    try:
        file = pq.ParquetFile(pa.BufferReader(content))
        problems = _problems(file.schema_arrow)
        if problems:
            yield _rejected(path, _BAD_SCHEMA, "; ".join(problems))
            return
        table = file.read(columns=list(_COLUMNS)).select(list(_COLUMNS))
        # A zoned time becomes its wall-clock time in UTC.
        kinds = [pa.timestamp("us") if is_time else pa.string() for is_time in _COLUMNS.values()]
        columns = [c.cast(kind, safe=False) for c, kind in zip(table.columns, kinds, strict=True)]
    except Exception as exc:  # any damage is reported with the file's name
        yield _rejected(path, _UNREADABLE, f"not a readable Parquet file: {type(exc).__name__}: {exc}")
        return
    n = table.num_rows
    columns = [pa.chunked_array([pa.repeat(pa.scalar(path), n)]), *columns, pa.chunked_array([pa.nulls(n, pa.string())]), pa.chunked_array([pa.nulls(n, pa.string())])]
    yield from pa.table(columns, names=_NAMES).to_batches(_BATCH_ROWS)


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
            yield from _parsed(path.as_py(), content.as_buffer())


def existing_exports(paths: DataFrame) -> DataFrame:
    """The distinct `path`s that name existing files, with each file's `length` and `modified` time.

    The folders they lie in are listed in parallel. The driver holds the names of the folders.
    """
    spark, files = paths.sparkSession, Files(paths.sparkSession)
    folder = F.regexp_replace("path", "/[^/]*$", "/")
    folders = [r[0] for r in paths.select(folder).distinct().collect() if r[0] and files.exists(r[0])]
    if not folders:
        return spark.createDataFrame([], "path string, length long, modified timestamp")
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([literal_path(f) for f in folders])
    found = listing.select(plain_path(F.col("path"), files.default_root()).alias("path"), "length", F.col("modificationTime").alias("modified"))
    return found.distinct().join(paths.select("path").distinct(), "path", "left_semi")


def read_exports(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The messages of existing export files, each with its path as `file`, and one row with `reason`
    and `detail` for every file that is damaged or lacks a column. Each file is read once.

    A file is parsed as a whole in one task, so it must fit into a worker's memory; exports hold one
    monitor's day.
    """
    if not paths:
        return spark.createDataFrame([], PARSED_SCHEMA)
    ship_by_value(sys.modules[__name__])
    # Spark looks the files up before it reads them, by default in a task for each.
    tasks = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(tasks)
    spark.conf.set(tasks, str(min(int(before), LOOKUP_TASKS)))
    try:
        raw = spark.read.format("binaryFile").load([literal_path(p) for p in paths])
    finally:
        spark.conf.set(tasks, before)
    named = raw.select(plain_path(F.col("path"), Files(spark).default_root()).alias("path"), "content")
    return named.mapInArrow(_parse_batches, PARSED_SCHEMA)
