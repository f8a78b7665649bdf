"""The export catalogue as CSV: label, count, file.

The exporter writes Windows paths, labels with stray spaces and non-ASCII text, so both
directions fix the dialect: RFC 4180 quoting (a quote inside a value is doubled, so
backslashes are ordinary characters), no trimming of white space, and nulls as empty
unquoted fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavescan import schema as S

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue CSV with a header line and the declared schema."""
    # A quoted empty text is read as a control character first, which keeps it apart from a null.
    raw = spark.read.schema(S.MANIFEST_SCHEMA).options(**{**CSV_OPTIONS, "emptyValue": "\x01"}).csv(path)
    texts = [f.name for f in S.MANIFEST_SCHEMA.fields if f.dataType == T.StringType()]
    return raw.withColumns({c: F.when(F.col(c) == "\x01", F.lit("")).otherwise(F.col(c)) for c in texts})


def write_manifest(manifest: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> str:
    """Write a catalogue as CSV (a folder of part files) in the same dialect.

    `single_file` writes one part file, for handing a small catalogue to other tools.
    """
    out = manifest.select(*S.MANIFEST_SCHEMA.fieldNames())
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode(mode)
        .options(**CSV_OPTIONS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return path
