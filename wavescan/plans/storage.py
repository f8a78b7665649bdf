"""Where jobs put their outputs and intermediate tables, and how several tables change at once.

Intermediate and output folders live under the shared folder the cluster names in
`spark.checkpoint.dir`, never on a machine-local temporary folder, so any executor can
read them and they survive the loss of an executor.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        root = current if current else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their tables")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point DataFrame.checkpoint() at the shared folder when the context has none yet."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


class Files:
    """Directory operations through Hadoop's FileSystem, so they work on any cluster
    file system Spark can write to."""

    def __init__(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def rename(self, src: str, dst: str) -> bool:
        """Move a folder in one file-system operation (atomic on HDFS and local disks)."""
        return bool(self._fs(src).rename(self._path(src), self._path(dst)))

    def children(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [str(st.getPath().getName()) for st in self._fs(path).listStatus(self._path(path))]

    def default_root(self) -> str:
        """The file system that paths without a scheme lie on, as a URI."""
        return str(self._jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(self._conf).toString())

    def read_text(self, path: str) -> str:
        stream = self._fs(path).open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs(path).create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def remove(self, path: str) -> None:
        """Delete a folder that the calling run made itself."""
        self._fs(path).delete(self._path(path), True)


@dataclass
class Version:
    """What the tables of an output folder consist of: for each table, its parts by name, as paths
    relative to the folder. Number 0 is the folder before anything was published."""

    number: int = 0
    tables: dict[str, dict[str, str]] = field(default_factory=dict)
    source: str = ""


class PublishedTables:
    """Tables of one output folder that change together.

    A job writes new parts beside the old ones and then publishes a version: one small file that
    names the parts of every table, put in place by a rename. Readers take the newest version, so
    they see either all tables of a finished run or all of the one before it, wherever a run stops.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out_dir, self.files = spark, out_dir, Files(spark)
        self._versions = f"{out_dir}/_versions"

    def current(self) -> Version:
        found = sorted(name for name in self.files.children(self._versions) if name.endswith(".json"))
        if not found:
            return Version()
        return Version(**json.loads(self.files.read_text(f"{self._versions}/{found[-1]}")))

    def new_folder(self) -> str:
        """A fresh folder for parts, relative to the output folder."""
        return f"parts/{uuid.uuid4().hex}"

    def publish(self, version: Version) -> None:
        self.files.mkdirs(self._versions)
        draft = f"{self._versions}/{uuid.uuid4().hex}.draft"
        self.files.write_text(draft, json.dumps(vars(version)))
        if not self.files.rename(draft, f"{self._versions}/{version.number:012d}.json"):
            raise RuntimeError(f"version {version.number} of {self.out_dir} was published by another run")

    def read(self, table: str, schema: T.StructType, parts: set[str] | None = None) -> DataFrame:
        """The current rows of a table, or those of its named `parts` alone."""
        found = self.current().tables.get(table, {})
        paths = [f"{self.out_dir}/{path}" for name, path in sorted(found.items()) if parts is None or name in parts]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
