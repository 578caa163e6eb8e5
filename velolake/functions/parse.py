"""Strict parsing of CSV text into typed values.

Spark's casts are lenient (``2023`` is a timestamp, ``1d`` a double), so each cast is
guarded by the shape the feed promises. A value that is non-empty but fails its shape is
"bad": the conform step drops the record and the reject tables name the reason.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z"
DECIMAL_SHAPE = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
INTEGER_SHAPE = r"^[+-]?\d+\z"


def empty_to_null(c: Column) -> Column:
    """An empty field is NULL; any other text is kept verbatim."""
    return F.when(c != "", c)


# Parts of a time format: the letter, the ISO text before the part, and the value of an absent part.
TIME_PARTS = [("y", "", "0001"), ("M", "-", "01"), ("d", "-", "01"), ("H", " ", "00"), ("m", ":", "00"), ("s", ":", "00")]


def parse_timestamp(c: Column, formats: Sequence[str] = ()) -> Column:
    """``YYYY-MM-DD HH:MM:SS[.fraction]`` to a zone-less timestamp, else NULL.

    Any other value is read in the first of ``formats`` that fits it as a whole; see
    :func:`parse_formatted`.
    """
    parsed = F.when(c.rlike(TIMESTAMP_SHAPE), c.try_cast("timestamp_ntz"))
    for pattern in formats:
        parsed = parsed.when(c.rlike(format_shape(pattern)), parse_formatted(c, pattern))
    return parsed


def _format_parts(pattern: str) -> list[str]:
    """Runs of one letter, and the signs between them."""
    parts = re.findall(r"([A-Za-z])(\1*)|([^A-Za-z]+)", pattern)
    runs = [letter + more or signs for letter, more, signs in parts]
    letters = [r[0] for r in runs if r[0].isalpha()]
    if not letters or len(set(letters)) < len(letters) or set(letters) - {letter for letter, *_ in TIME_PARTS}:
        raise ValueError(f"a time format holds each of y, M, d, H, m and s at most once, not {pattern!r}")
    return runs


def format_shape(pattern: str) -> str:
    """Regular expression for whole values in a format such as ``M/d/yyyy H:mm``.

    A single letter stands for one or two digits, so leading zeros are allowed; a longer run for
    exactly that many. Each part is a group.
    """
    digits = {1: r"(\d{1,2})"}
    return "^" + "".join(digits.get(len(r), rf"(\d{{{len(r)}}})") if r[0].isalpha() else re.escape(r) for r in _format_parts(pattern)) + r"\z"


def parse_formatted(c: Column, pattern: str) -> Column:
    """Zone-less timestamp of a value that fits ``pattern``, NULL for an impossible date or time.

    The value is put into ISO order and cast, so no time zone has a say in it.
    """
    letters = [r[0] for r in _format_parts(pattern) if r[0].isalpha()]
    iso = []
    for letter, before, absent in TIME_PARTS:
        part = F.lit(absent)
        if letter in letters:
            part = F.lpad(F.regexp_extract(c, format_shape(pattern), letters.index(letter) + 1), len(absent), "0")
        iso += [F.lit(before), part]
    return F.concat(*iso).try_cast("timestamp_ntz")


def parse_compact_date(c: Column) -> Column:
    """``YYYYMMDD`` to a date, else NULL."""
    return F.when(c.rlike(r"^\d{8}\z"), F.regexp_replace(c, r"^(\d{4})(\d{2})(\d{2})$", "$1-$2-$3").try_cast("date"))


def parse_double(c: Column) -> Column:
    """A plain decimal number to double, else NULL."""
    return F.when(c.rlike(DECIMAL_SHAPE), c.try_cast("double"))


def parse_long(c: Column) -> Column:
    """An integer within 64 bits to bigint, else NULL."""
    return F.when(c.rlike(INTEGER_SHAPE), c.try_cast("bigint"))


PARSERS = {
    "timestamp_ntz": parse_timestamp,
    "double": parse_double,
    "bigint": parse_long,
    "date": parse_compact_date,
}


def parse_as(c: Column, type_name: str, time_formats: Sequence[str] = ()) -> Column:
    """Typed value of a text column; ``string`` passes the text through verbatim."""
    if type_name == "string":
        return c
    if type_name == "timestamp_ntz":
        return parse_timestamp(c, time_formats)
    return PARSERS[type_name](c)


def is_bad(text: Column, typed: Column) -> Column:
    """True when a non-empty value did not parse."""
    return text.isNotNull() & typed.isNull()
