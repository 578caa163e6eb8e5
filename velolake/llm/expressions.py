"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = r"[\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it inside lambdas."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a string column, in order."""
    return F.array_remove(F.split(text, BLANKS, -1), "")


def free_name(base: str, *tables: DataFrame) -> str:
    """``base``, with underscores before it until none of the tables has a column of that name."""
    taken = {column.lower() for table in tables for column in table.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base
