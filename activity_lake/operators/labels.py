"""Parsing event times and labelling rows with local-time partitions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_lake.functions.event_time import (
    local_label,
    local_time_column_name,
    local_wall_clock,
    parse_event_time_col,
)
from activity_lake.schema import LABEL_COL, TIME_COL, normalise_grain
from activity_lake.sources.store import label_filter


def parse_event_time(df: DataFrame, time_col: str = TIME_COL) -> DataFrame:
    """Replace the event time text with the UTC instant it names.

    Unreadable text gives null and the row is kept; other columns pass
    through unchanged. Already-parsed timestamps are left as they are.
    """
    if dict(df.dtypes)[time_col] != "string":
        return df
    return df.withColumn(time_col, parse_event_time_col(time_col))


def with_local_time(df: DataFrame, zone: str, time_col: str = TIME_COL) -> DataFrame:
    """Add ``<time_col>_<zone>``: the local wall clock at the instant, to the second."""
    return df.withColumn(local_time_column_name(zone, time_col), local_wall_clock(time_col, zone))


def with_partition(
    df: DataFrame, zone: str, grain: str, time_col: str = TIME_COL, label_col: str = LABEL_COL
) -> DataFrame:
    """Add the local-time label of ``grain`` in ``zone`` as ``partition_date``."""
    return df.withColumn(label_col, local_label(time_col, zone, normalise_grain(grain)))


def filter_partitions(df: DataFrame, labels: Iterable[str | None], label_col: str = LABEL_COL) -> DataFrame:
    """Keep rows whose label is one of ``labels``; a None label keeps null labels."""
    return df.where(label_filter(labels, label_col))


def touched_partitions(df: DataFrame, label_col: str = LABEL_COL) -> DataFrame:
    """Distinct labels of a batch, null included as one row."""
    return df.select(label_col).distinct()


def batch_of_period(raw: DataFrame, period: str, source_col: str = "source_file") -> DataFrame:
    """Rows of a raw table whose source file lies in ``<period>.csv/``."""
    return raw.where(F.col(source_col).startswith(f"{period}.csv/"))
