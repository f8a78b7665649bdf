"""Builders for small hand-made inputs used by the tests; all values are made up."""

from __future__ import annotations

from datetime import datetime, timedelta

from wavescan import schema as S

BASE = datetime(2025, 5, 2, 10, 0, 0)
GOLDEN_FILE = "/mnt/icu/a-w-2025-05-02.parquet"


def at(seconds: float | None) -> datetime | None:
    return None if seconds is None else BASE + timedelta(seconds=seconds)


def message(label, wave_id, channel, start, end, data_type, data, file=GOLDEN_FILE, csn="E1", bed="A", poc="ICU"):
    return (file, label, wave_id, channel, csn, poc, "R1", bed, "F1", "dev0", at(start), at(end), data_type, data)


def golden_rows():
    """A made-up export file: pressure label P on three channels and one ECG channel."""
    return [
        message("P", "51920", "1", 1, 2, "int", "80,100"),
        message("P", "51920", "2", 3, 6, "int", "20,40,30,30"),
        message("P", "51920", "2", 2, 3, "int", "10, 20"),
        message("P", "51920", "2", 7, 8, "int", "1,5"),
        message("P", "51920", "3", 2, 4, "int", "25"),
        message("ECG", "100", "1", 0, 10, "float", "-1.5,0.5"),
    ]


def messages_df(spark, rows):
    return spark.createDataFrame(rows, S.MESSAGE_SCHEMA)


def replace(rows, index, **changes):
    """Copy of `rows` with fields of row `index` changed (by message column name)."""
    out = list(rows)
    row = list(out[index])
    for name, value in changes.items():
        row[S.MESSAGE_COLUMNS.index(name)] = value
    out[index] = tuple(row)
    return out


def normalized(value):
    """Row values made comparable: floats rounded to 9 decimals, NaN as text, lists as tuples."""
    import math

    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalized(v) for v in value)
    return value


def sorted_rows(df):
    return sorted((normalized(tuple(r)) for r in df.collect()), key=repr)
