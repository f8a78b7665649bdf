"""Column expressions that decode comma-separated sample payloads.

Everything here is a built-in Spark expression, so decoding runs inside the JVM next to
the Parquet scan and never ships payload text to Python.

The sample type belongs to a group of messages (a file and label, or one signal), not to
one message: a group whose rows declare more than one type (a missing type counts as a
type) decodes as double; otherwise its single declared type must be one of the accepted
names. Each message therefore gets flags for both cases ("bad as double" and "bad as
declared"), and the choice is made after the group has been aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped around each token: the Unicode White_Space characters.
WHITE_SPACE = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# One token of each kind, after stripping.
INTEGER_TOKEN = r"[+-]?[0-9]+"
DECIMAL_TOKEN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?[nN][aA][nN]"

# "Find a token that is not valid": a token start not followed by a whole valid token,
# white space allowed around it. Searching for one bad token keeps the regex flat, so long
# payloads cannot exhaust the matcher's stack the way a repeated group over the whole
# payload can, and the payload needs no normalising pass first. Nearly all tokens are plain numbers
# without white space, so that form is tried first: it costs a fraction of the full one.
BAD_INTEGER_LIST = rf"(?:^|,)(?!-?[0-9]++(?:,|$)|{WHITE_SPACE}*(?:{INTEGER_TOKEN}){WHITE_SPACE}*(?:,|$))"
BAD_DECIMAL_LIST = rf"(?:^|,)(?!-?[0-9]++\.?+[0-9]*+(?:,|$)|{WHITE_SPACE}*(?:{DECIMAL_TOKEN}){WHITE_SPACE}*(?:,|$))"
# Integers of at most 18 digits always fit in 64 bits.
BAD_SHORT_INTEGER_LIST = rf"(?:^|,)(?!-?[0-9]{{1,18}}+(?:,|$)|{WHITE_SPACE}*(?:[+-]?[0-9]{{1,18}}){WHITE_SPACE}*(?:,|$))"

# Declared type names are accepted exactly as 'int' (decoded as int64) and 'float'
# (float64), or as one of these names in any letter case.
CASELESS_TYPES = ["int8", "int16", "int32", "int64", "float32", "float64"]
INTEGER_RANGES = {
    "int8": (-(2**7), 2**7 - 1),
    "int16": (-(2**15), 2**15 - 1),
    "int32": (-(2**31), 2**31 - 1),
    "int64": (-(2**63), 2**63 - 1),
}
FLOAT_TYPES = ["float32", "float64", "double"]


def accepted_type(data_type: Column) -> Column:
    """Canonical decode type of one declared type name, or null when it is not accepted."""
    lowered = F.lower(data_type)
    expr = F.when(data_type == F.lit("int"), F.lit("int64")).when(
        data_type == F.lit("float"), F.lit("float64")
    )
    return expr.when(lowered.isin(CASELESS_TYPES), lowered)


def normalized(data: Column) -> Column:
    """Payload with white space around every token removed; inner white space stays."""
    stripped = F.regexp_replace(data, rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")
    return F.regexp_replace(stripped, rf"{WHITE_SPACE}*,{WHITE_SPACE}*", ",")


def bad_as_decimal(data: Column) -> Column:
    """True when some token is not a decimal number, exponent or NaN; false for null."""
    return F.coalesce(data.rlike(BAD_DECIMAL_LIST), F.lit(False))


def _bound(type_name: Column, index: int) -> Column:
    expr = None
    for name, bounds in INTEGER_RANGES.items():
        value = F.lit(bounds[index]).cast("bigint")
        expr = F.when(type_name == F.lit(name), value) if expr is None else expr.when(type_name == F.lit(name), value)
    return expr


def bad_as_integer(data: Column, type_name: Column) -> Column:
    """True when some token is not a plain integer inside the range of the integer type
    named by `type_name` (int8, int16, int32 or int64).

    For int64 one regex pass decides the common case: tokens of up to 18 digits always
    fit. Only payloads that pattern flags, or of a narrower type, are split and checked
    token by token against the type's bounds.
    """
    lo, hi = _bound(type_name, 0), _bound(type_name, 1)
    as_long = F.transform(F.split(normalized(data), ","), lambda t: t.try_cast("bigint"))
    exact = data.rlike(BAD_INTEGER_LIST) | F.exists(as_long, lambda v: v.isNull() | (v < lo) | (v > hi))
    needed = (type_name != F.lit("int64")) | data.rlike(BAD_SHORT_INTEGER_LIST)
    return F.coalesce(F.when(needed, exact).otherwise(F.lit(False)), F.lit(False))


def bad_under(data: Column, decode_as: Column) -> Column:
    """Whether a payload fails under a decode type given as a column of type names; false
    for a null payload or a type that is not accepted."""
    expr = F.when(decode_as.isin(FLOAT_TYPES), bad_as_decimal(data)).when(
        decode_as.isin(list(INTEGER_RANGES)), bad_as_integer(data, decode_as)
    )
    return F.coalesce(expr, F.lit(False))


def bad_declared(data: Column, own_type: Column) -> Column:
    """Whether a payload fails under its own declared type, given as the canonical name
    from `accepted_type` (false when that type is not accepted)."""
    return bad_under(data, own_type)


def bad_double(data: Column, own_type: Column, declared_bad: Column) -> Column:
    """Whether a payload fails as doubles. A payload valid as integers is valid as
    decimals too, so the decimal pattern only runs when the integer check did not pass."""
    valid_integers = own_type.isin(list(INTEGER_RANGES)) & ~declared_bad
    return F.when(valid_integers, F.lit(False)).otherwise(bad_as_decimal(data))


def parsed_values(data: Column) -> Column:
    """Tokens cast to double in payload order; a token that does not parse gives null.

    Spark's cast ignores ASCII white space around a number, so the common payload needs no
    normalising pass; `decoded_values` falls back to one for other white space.
    """
    return F.transform(F.split(data, ","), _value)


def _value(token: Column) -> Column:
    """One token as double. Spark's cast reads NaN only without a sign."""
    signed_nan = F.when(token.rlike(r"^\s*[+-][nN][aA][nN]\s*$"), F.lit(float("nan")))
    return F.coalesce(token.try_cast("double"), signed_nan)


def decoded_values(data: Column, raw_values: Column) -> Column:
    """`raw_values` (= parsed_values(data)) or, when a token failed to parse, the values of
    the payload with white space of any kind stripped around every token."""
    return F.when(
        F.exists(raw_values, lambda v: v.isNull()), parsed_values(normalized(data))
    ).otherwise(raw_values)


def array_mean(values: Column) -> Column:
    """Mean of an array of doubles, null if any element is null, NaN if one is NaN."""
    total = F.aggregate(values, F.lit(0.0).cast("double"), lambda acc, v: acc + v)
    return F.try_divide(total, F.size(values).cast("double"))


def payload_mean(data: Column) -> Column:
    """Arithmetic mean of a payload's samples, each sample weighted equally."""
    return F.coalesce(
        array_mean(parsed_values(data)),
        F.when(data.isNotNull(), array_mean(parsed_values(normalized(data)))),
    )


def group_decode_type(type_min: Column, type_max: Column, has_null: Column) -> Column:
    """Decode type of a group from its smallest and largest declared type and whether
    some row declares none: 'double' when mixed, else the accepted single type, else null."""
    mixed = (type_min != type_max) | (has_null & type_min.isNotNull())
    return F.when(F.coalesce(mixed, F.lit(False)), F.lit("double")).otherwise(accepted_type(type_min))


def is_int32_text(text: Column) -> Column:
    """True when a channel id is a plain decimal integer that fits in 32 bits."""
    return text.rlike(r"^[+-]?[0-9]+$") & text.try_cast("int").isNotNull()
