"""Format-preserving pseudonyms for personal numbers, dates, addresses and secrets.

Each value that passes its format's check is replaced by another value of the same format, found
by a keyed Feistel permutation of all such values. So a card number stays a valid card number and
a date a date; equal values get equal pseudonyms in every document, different ones stay
different, and who has the key can undo it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

ROUNDS = 8
#: Dates are permuted within these years.
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)
#: The length of an international bank account number (IBAN) by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29,
    "BY": 28, "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29,
    "ES": 24, "FI": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28,
    "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20,
    "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22,
    "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25,
    "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27,
    "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}
DIGITS, LOWER, UPPER, HEX, HEX_UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789abcdef", "0123456789ABCDEF"

#: Where a number may begin, and what it may be there, in the order of trial. Shapes that show where
#: a value ends come first, so that a value next to others is found whole. A card number of any
#: other grouping is all that stands there or, next to more digits, groups of four or more, as
#: shorter ones are mostly tables and thousands.
BEGIN = re.compile(r"(?<![\w.+])(?:[\d+(](?=[\d ()+./-]{6})|[A-Z]{2}\d\d(?=[A-Z\d ]{11}))")
#: A date may be followed by a time; one between slashes is part of a path.
DATE = r"(?:\d{4}-\d\d-\d\d|(?<!/)\d{4}/\d\d?/\d\d?(?!/)|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4})(?!-|(?!T\d\d:\d\d)\w)"
SOCIAL, LOCAL = r"\d{3}-\d\d-\d{4}(?!\w)", r"\d{3}[ .-]\d{3}[ .-]\d{4}(?!\w)"
CARD = r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\w)"
OTHER = rf"{DATE}|{SOCIAL}|{LOCAL}"


def account_shape(country: str, length: int) -> str:
    """An IBAN of the country, in one piece or in groups of four."""
    groups, rest = divmod(length - 4, 4)
    return rf"{country}\d\d(?:[A-Z\d]{{{length - 4}}}|(?: [A-Z\d]{{4}}){{{groups}}}{f' [A-Z0-9]{{{rest}}}' if rest else ''})"


SHAPES = [
    (kind, re.compile(shape))
    for kind, shape in [
        ("account", rf"(?:{'|'.join(account_shape(*c) for c in IBAN_LENGTHS.items())})(?!\w)"),
        ("date", DATE),
        ("address", r"\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"),
        ("social", SOCIAL),
        ("phone", LOCAL),
        ("card", CARD),
        ("card", rf"(?<!\d[ -])\d(?:(?:-| (?!{OTHER}))?\d){{12,18}}(?!\w|[ -]\d)"),
        *[("card", rf"\d(?:(?:(?<=\d{{4}})(?:-| (?!{OTHER}|{CARD})))?\d){{{n - 1}}}(?!\w)") for n in range(19, 12, -1)],
        ("phone", r"(?:\+?\d{1,3}[ -]?|\+ ?)?\(\d{2,4}\) ?\d{3,4}[ -]?\d{3,4}(?!\w)"),
        ("phone", rf"\+\d{{1,3}}[ .-]?\d(?:(?:[.-]| (?!{OTHER}|{CARD}))?\d){{6,11}}(?!\w)"),
        ("phone", r"\+\d{1,3}(?:[ .-]?\d){7,12}(?!\w)"),
    ]
]
MAIL = re.compile(r"(?<![\w.+-])([\w.+-]{1,64})@(?=[A-Za-z0-9-]{1,63}\.[A-Za-z])")
SECRET = re.compile(r"\b(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})\b")


def permuted(value: int, size: int, key: bytes, kind: str, undo: bool = False) -> int:
    """A keyed permutation of the numbers below `size`: a Feistel network over pairs (left, right),
    walked on until it comes back below `size`."""
    wide = isqrt(max(size - 1, 0)) + 1
    tall = -(-size // wide)

    def step(part: int, turn: int) -> int:
        return int.from_bytes(blake2b(f"{kind}:{size}:{turn}:{part}".encode(), key=key, digest_size=32).digest())

    while True:
        left, right = divmod(value, tall)
        for turn in reversed(range(ROUNDS)) if undo else range(ROUNDS):
            sign = -1 if undo else 1
            if turn % 2:
                right = (right + sign * step(left, turn)) % tall
            else:
                left = (left + sign * step(right, turn)) % wide
        value = left * tall + right
        if value < size:
            return value


def spelled(text: str, alphabets: list[str], key: bytes, kind: str, undo: bool) -> str:
    """`text` permuted among the texts with each character from the same of `alphabets`; those
    that are in none stay."""
    own = [next((a for a in alphabets if c in a), "") for c in text]
    size = value = 1
    value = 0
    for c, a in zip(text, own, strict=True):
        if a:
            size, value = size * len(a), value * len(a) + a.index(c)
    value, out = permuted(value, size, key, kind, undo), []
    for c, a in zip(reversed(text), reversed(own), strict=True):
        if a:
            value, at = divmod(value, len(a))
            c = a[at]
        out.append(c)
    return "".join(reversed(out))


def check_digit(digits: str) -> str:
    """The digit that makes `digits` a valid card number."""
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def like(shape: str, digits: str) -> str:
    """`shape` with its digits replaced in turn."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in shape)


def card(found: str, key: bytes, undo: bool) -> str | None:
    digits = re.sub(r"\D", "", found)
    if check_digit(digits[:-1]) != digits[-1]:
        return None
    body = spelled(digits[:-1], [DIGITS], key, "card", undo)
    return like(found, body + check_digit(body))


def address(found: str, key: bytes, undo: bool) -> str | None:
    parts = found.split(".")
    if any(int(p) > 255 or str(int(p)) != p for p in parts):
        return None
    value = permuted(int.from_bytes(bytes(map(int, parts))), 1 << 32, key, "address", undo)
    return ".".join(map(str, value.to_bytes(4)))


@lru_cache(None)
def days_written(of_month: int, month: int, month_first: bool) -> list[int]:
    """The days, counted from FIRST_DAY, whose day of the month and month can be written with so many
    digits; if `month_first`, only those that cannot be read with the day first."""
    every = (FIRST_DAY + timedelta(n) for n in range((LAST_DAY - FIRST_DAY).days + 1))
    return [n for n, d in enumerate(every) if d.day < 10**of_month and d.month < 10**month and (d.day > 12 or not month_first)]


def day(found: str, key: bytes, undo: bool) -> str | None:
    """A date among those written alike: fields in the same order with the same numbers of digits.
    Where day and month could be either way round, the day comes first."""
    fields = re.findall(r"\d+", found)
    year_first = len(fields[0]) == 4
    year, month, of_month = fields if year_first else reversed(fields)
    month_first = not year_first and "/" in found and int(month) > 12
    if month_first:
        month, of_month = of_month, month
    try:
        given = date(int(year), int(month), int(of_month))
    except ValueError:
        return None
    if not FIRST_DAY <= given <= LAST_DAY:
        return None
    days = days_written(len(of_month), len(month), month_first)
    at = permuted(bisect_left(days, (given - FIRST_DAY).days), len(days), key, "date", undo)
    new = FIRST_DAY + timedelta(days[at])
    parts = [f"{new.day:0{len(of_month)}}", f"{new.month:0{len(month)}}"]
    if year_first or month_first:
        parts.reverse()
    return like(found, "".join([f"{new.year}", *parts] if year_first else [*parts, f"{new.year}"]))


def account(found: str, key: bytes, undo: bool) -> str | None:
    """An IBAN of the same country and form, with its two check digits."""

    def checked(body: str) -> str:
        number = "".join(str(int(c, 36)) for c in body + found[:2] + "00")
        return f"{98 - int(number) % 97:02}"

    body = found[4:].replace(" ", "")
    if checked(body) != found[2:4]:
        return None
    body = spelled(body, [DIGITS, UPPER], key, "account", undo)
    rest = iter(body)
    return found[:2] + checked(body) + "".join(c if c == " " else next(rest) for c in found[4:])


def digits_only(kind: str) -> Callable[[str, bytes, bool], str]:
    return lambda found, key, undo: like(found, spelled(re.sub(r"\D", "", found), [DIGITS], key, kind, undo))


KINDS = {"account": account, "date": day, "address": address, "card": card, "social": digits_only("social"), "phone": digits_only("phone")}


def numbers_replaced(text: str, key: bytes, undo: bool) -> tuple[str, int]:
    """`text` with pseudonyms for its numbers, and how many there are. What is no value as a whole
    may still begin with one, or hold one further on."""
    out, done, at = [], 0, 0
    while begin := BEGIN.search(text, at):
        at = begin.start()
        for kind, shape in SHAPES:
            if (m := shape.match(text, at)) and (new := KINDS[kind](m[0], key, undo)) is not None:
                out += [text[done:at], new]
                done = at = m.end()
                break
        else:
            at += 1
    return "".join([*out, text[done:]]), len(out) // 2


def replaced(text: str, key: bytes, undo: bool = False) -> tuple[str, int]:
    """`text` with pseudonyms, and how many there are."""

    def name(m: re.Match) -> str:
        nonlocal n
        n += 1
        return spelled(m[1], [DIGITS, LOWER, UPPER], key, "mail", undo) + "@"

    def secret(m: re.Match) -> str:
        nonlocal n
        n += 1
        return spelled(m[0], [HEX if m[0] == m[0].lower() else HEX_UPPER], key, "secret", undo)

    text, n = numbers_replaced(text, key, undo)
    text = SECRET.sub(secret, text)
    if "@" in text:
        text = MAIL.sub(name, text)
    return text, n


def pseudonymise(docs: DataFrame, key: bytes, text: str = "text", count: str = "n_replaced", undo: bool = False) -> DataFrame:
    """`docs` with personal values in `text` replaced and their number in `count`.

    Found are card and bank account numbers with right check digits, real dates, IPv4 addresses, phone and social
    security numbers, names in mail addresses, and hexadecimal secrets, also side by side. Numbers
    that fail their check stay. Null texts stay null with a count of 0. `undo` turns pseudonyms
    back, as long as `key` (1 to 64 bytes) is the same; only where a card number stands next to
    other groups of digits can chance make a valid number across both, which is then taken for one.
    Rows and other columns stay as they are, but for a column named like `count`, which is replaced.
    """
    docs = docs.drop(count)
    schema = T.StructType([*docs.schema.fields, T.StructField(count, T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(None, 0) if t is None else replaced(t.as_py(), key, undo) if t.is_valid else (None, 0) for t in batch.column(text)]
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns |= {text: pa.array([t for t, _ in found], pa.string()), count: pa.array([n for _, n in found], pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(run, schema)
