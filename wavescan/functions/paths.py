"""Expressions on export file paths: dates in file names, mount remapping, base names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"^[0-9]+$"


def _date_part(parts: Column, index: int) -> Column:
    token = F.try_element_at(parts, F.lit(index))
    return F.when(token.rlike(_DIGITS), token.try_cast("int"))


def file_date(path: Column) -> Column:
    """Date read from the last three '-' tokens of a file name, as year, month and day.

    Only a trailing '.parquet' is removed. Leading zeros are optional. Null when there are
    fewer than three tokens, a token is not an integer, or the date does not exist.
    """
    stem = F.regexp_replace(path, r"\.parquet$", "")
    parts = F.split(stem, "-")
    y, m, d = _date_part(parts, -3), _date_part(parts, -2), _date_part(parts, -1)
    midnight = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0))
    return midnight.cast("date")


def remap(path: Column, old: str, new: str) -> Column:
    """Replace the first literal occurrence of `old` (anywhere) by `new`, then every
    backslash by '/'. Later occurrences of `old` stay; matching is case sensitive."""
    if old:
        pos = F.locate(old, path)
        replaced = F.when(pos > 0, F.overlay(path, F.lit(new), pos, F.lit(len(old)))).otherwise(path)
    else:
        replaced = path
    return F.translate(replaced, "\\", "/")


def base_name(path: Column) -> Column:
    """Last '/'-separated component of a path."""
    return F.substring_index(path, "/", -1)
