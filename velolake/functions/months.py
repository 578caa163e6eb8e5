"""Month keys (``YYYYMM`` text) and the plan of months a run loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_of(ts: Column) -> Column:
    """Calendar month of a timestamp as ``YYYYMM``."""
    return F.date_format(ts, "yyyyMM")


def month_plan(start: str, as_of: dt.date | str | None = None, cap: int | None = 2) -> list[str]:
    """Months from ``start`` through the month before ``as_of``, keeping the last ``cap``.

    The plan depends only on its parameters, never on data. ``cap`` 0 or None keeps every
    month; a negative cap is an error. Empty when the start is later than the last
    complete month. Ascending ``YYYYMM`` strings.
    """
    if cap is not None and cap < 0:
        raise ValueError(f"month cap must be 0 (no cap) or positive, got {cap}")
    if not (len(start) == 6 and start.isdigit() and 1 <= int(start[4:]) <= 12):
        raise ValueError(f"start month must be YYYYMM, got {start!r}")
    if as_of is None:
        as_of = dt.date.today()
    elif isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    y, m = int(start[:4]), int(start[4:])
    end_y, end_m = (as_of.year, as_of.month - 1) if as_of.month > 1 else (as_of.year - 1, 12)
    months = []
    while (y, m) <= (end_y, end_m):
        months.append(f"{y:04d}{m:02d}")
        y, m = (y, m + 1) if m < 12 else (y + 1, 1)
    return months[-cap:] if cap else months


def months_column(months: list[str]) -> Column:
    """The planned months as an array literal, to explode against a small table."""
    return F.array(*[F.lit(m) for m in months]) if months else F.array().cast("array<string>")
