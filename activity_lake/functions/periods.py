"""Monthly periods: names, ranges and the period a file path belongs to.

A period is one calendar month written ``yyyy-MMM`` with an English
three-letter month, first letter upper case (``2019-Oct``). Month range
parameters may also be written in any case or as ``yyyy-MM``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from activity_lake.functions.event_time import MONTH_ABBREVIATIONS

_NAMED = re.compile(r"^\s*(\d{4})-([A-Za-z]{3})\s*$")
_NUMBERED = re.compile(r"^\s*(\d{4})-(\d{1,2})\s*$")


def parse_month(text: str) -> tuple[int, int]:
    """Return (year, month) of a month parameter, raising on unknown months."""
    if text is None:
        raise ValueError("month is required")
    m = _NAMED.match(str(text))
    if m:
        name = m.group(2).capitalize()
        if name not in MONTH_ABBREVIATIONS:
            raise ValueError(f"unknown month {text!r}")
        return int(m.group(1)), MONTH_ABBREVIATIONS.index(name) + 1
    m = _NUMBERED.match(str(text))
    if m and 1 <= int(m.group(2)) <= 12:
        return int(m.group(1)), int(m.group(2))
    raise ValueError(f"unknown month {text!r}; expected yyyy-MMM or yyyy-MM")


def period_name(year: int, month: int) -> str:
    """Normalised period name, e.g. ``2019-Oct``."""
    return f"{year:04d}-{MONTH_ABBREVIATIONS[month - 1]}"


def normalise_month(text: str) -> str:
    """Normalise a month parameter to the ``yyyy-MMM`` period name."""
    return period_name(*parse_month(text))


def month_range(start: str, end: str) -> list[str]:
    """Periods from ``start`` to ``end`` inclusive, in calendar order.

    Runs across year ends; a reversed range raises ``ValueError``.
    """
    y0, m0 = parse_month(start)
    y1, m1 = parse_month(end)
    first, last = y0 * 12 + m0 - 1, y1 * 12 + m1 - 1
    if last < first:
        raise ValueError(f"reversed month range {start!r}..{end!r}")
    return [period_name(i // 12, i % 12 + 1) for i in range(first, last + 1)]


def period_order(period: str) -> int:
    """Sort key of a period name: months since year 0."""
    y, m = parse_month(period)
    return y * 12 + m - 1


def file_period(source_file) -> Column:
    """Period of a landing path: the text before the first ``.csv``."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.substring_index(c, ".csv", 1)


def period_month_index(period) -> Column:
    """Months since year 0 of a ``yyyy-MMM`` period column; null if not a period."""
    c = F.col(period) if isinstance(period, str) else period
    year = F.regexp_extract(c, r"^(\d{4})-([A-Z][a-z]{2})$", 1)
    name = F.regexp_extract(c, r"^(\d{4})-([A-Z][a-z]{2})$", 2)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), name)
    return F.when(month > 0, year.try_cast("int") * 12 + month.cast("int") - 1)


def belongs_to_period(path, period) -> Column:
    """True when landing ``path`` is a data file of ``period``.

    A path belongs to period P when it is exactly ``P.csv``, or lies below
    ``P.csv/``, ends in ``.csv`` and has no path segment below ``P.csv/``
    starting with ``.`` or ``_``.
    """
    p = F.col(path) if isinstance(path, str) else path
    per = F.col(period) if isinstance(period, str) else (period if isinstance(period, Column) else F.lit(period))
    prefix = F.concat(per, F.lit(".csv/"))
    rest = F.substr(p, F.length(prefix) + 1)
    below = (
        p.startswith(prefix)
        & p.endswith(".csv")
        & (F.length(rest) > 0)
        & ~rest.rlike(r"(^|/)[._]")
    )
    return (p == F.concat(per, F.lit(".csv"))) | below


def path_period(path) -> Column:
    """Period named by the first segment of a landing path; empty if it names no real month."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, rf"^(\d{{4}}-({'|'.join(MONTH_ABBREVIATIONS)}))\.csv(/|$)", 1)
