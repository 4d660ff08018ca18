"""Helpers for long Spark expressions over whole texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def computed(df: DataFrame, keep: list[str], values: Column) -> DataFrame:
    """Columns ``keep`` of ``df`` with the fields of the struct ``values``.

    The fields pass through a generator, which later filters do not cross; the
    optimizer would otherwise compute the whole expression again for a filter.
    """
    return df.select(*keep, F.inline(F.array(values)))
