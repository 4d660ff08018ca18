"""Reading monthly activity CSV files.

Files bind their columns by header name, case-insensitively, so a file that
swaps two columns is still read right. Headers are peeked first (a bounded
read per file); files are then grouped by column layout and each group is
read in one CSV scan with the declared types, so the data is read once and
no type-inference pass is made. Nothing per event passes through Python.
"""

from __future__ import annotations

import csv
import re
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from activity_lake.functions.event_time import parse_event_time_col
from activity_lake.functions.periods import month_range
from activity_lake.schema import EVENT_SCHEMA, LABEL_COL, TIME_COL
from activity_lake.sources.landing import (
    check_file_headers,
    clean_header,
    list_data_files,
    peek_headers,
    select_period_files,
)
from activity_lake.session import list_files, qualify

# Reader options for RFC 4180 style files: doubled quotes inside quoted
# values, outer spaces kept, empty fields read as null.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Names that a file cannot use for its columns: the stored label and helper columns of a load.
_RESERVED = (LABEL_COL, "_tag", "_rank", "_priority", "_survivor")


class HeaderError(ValueError):
    """A CSV file whose header does not name the declared columns."""


class MissingPeriodError(FileNotFoundError):
    """A period of the month range with no data file in the landing folder."""


def _layout_of(header: str, schema: StructType, time_col: str, any_columns: bool) -> tuple[StructField, ...] | None:
    """The columns of a file as its header names them, or None if the header will not do."""
    cleaned = header.lstrip("\ufeff").rstrip("\r ")
    names = [name.lower() for name in next(csv.reader([cleaned]), [])]
    declared = {f.name.lower(): f for f in schema.fields}
    fits = time_col.lower() in names if any_columns else set(names) == set(declared)
    if not fits or len(set(names)) < len(names) or {"", *_RESERVED} & set(names):
        return None
    fields = [declared.get(name, StructField(name, StringType())) for name in names]
    return tuple(StructField(f.name, StringType()) if f.name == time_col else f for f in fields)


def read_layout_groups(
    spark: SparkSession,
    files: list[tuple[str, str, str | None]],
    schema: StructType = EVENT_SCHEMA,
    time_col: str = TIME_COL,
    any_columns: bool = False,
) -> DataFrame:
    """Read (tag, uri, header_line) files into the stored form plus ``_tag``.

    ``schema`` declares the columns; ``time_col`` is the one parsed as event time.

    Files are grouped by (tag, column layout) and each group becomes one CSV
    scan; the groups are stacked with ``unionByName``. Header-only and empty
    files add no rows. A header that does not name the declared columns
    raises ``HeaderError``. With ``any_columns`` a file needs only ``time_col``:
    declared columns that it lacks are null, and its further columns follow the
    declared ones as text, under their lower-case names.
    """
    groups: dict[tuple[str, tuple[StructField, ...]], list[str]] = {}
    for tag, uri, header in files:
        if header is None:
            continue
        layout = _layout_of(header, schema, time_col, any_columns)
        if layout is None:
            raise HeaderError(f"header of {uri} does not name the columns needed: {header!r}")
        groups.setdefault((tag, layout), []).append(uri)
    out = spark.createDataFrame([], StructType([StructField("_tag", StringType()), *schema.fields]))
    parts = []
    for (tag, layout), uris in groups.items():
        part = spark.read.options(**CSV_OPTIONS).schema(StructType(list(layout))).csv(sorted(uris))
        part = part.withColumn(time_col, parse_event_time_col(time_col)).withColumn("_tag", F.lit(tag))
        absent = {f.name: F.lit(None).cast(f.dataType) for f in schema.fields if f.name not in part.columns}
        part = part.withColumns(absent)
        parts.append(part.select("_tag", *schema.names, *(c for c in part.columns if c not in ("_tag", *schema.names))))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts) if parts else out


def _data_files(spark: SparkSession, path: str) -> list[tuple[str, str, str | None]]:
    """Data files at ``path``: the file itself, or the visible ``.csv`` files below it."""
    parent, _, name = path.rstrip("/").rpartition("/")
    listing = list_data_files(spark, parent or ".", [name])
    below = F.substr(F.col("path"), F.lit(len(name) + 2))
    chosen = listing.where((F.col("path") == name) | ~below.rlike(r"(^|/)[._]"))
    rows = chosen.select("uri", "size_bytes").collect()
    heads = peek_headers(spark, [r["uri"] for r in rows if r["size_bytes"] > 0])
    return [("", r["uri"], heads.get(r["uri"])) for r in rows]


def read_csv(spark: SparkSession, path: str, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Read one monthly CSV file, or a folder of part files, in the stored form.

    Part files whose names start with ``.`` or ``_`` and files not ending in
    ``.csv`` are ignored. Columns bind by header name; the event time text
    is parsed by the parse rule and every other column keeps its text.
    """
    files = _data_files(spark, path)
    if not files:
        raise MissingPeriodError(f"no data file at {path}")
    return read_layout_groups(spark, files, schema).drop("_tag")


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with types inferred from its content.

    This costs an extra pass over the file and binds columns by position;
    the loaders use ``read_csv`` instead.
    """
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(path)


def period_files(
    spark: SparkSession,
    landing_root: str,
    start: str,
    end: str,
    periods: list[str] | None = None,
) -> dict[str, list[tuple[str, str | None]]]:
    """Data files of each period of a month range, as {period: [(uri, header)]}.

    Only the files of ``periods`` (default: the whole range) are opened, to
    peek at their header lines. Only file metadata is collected: one row per
    file.
    """
    wanted = month_range(start, end) if periods is None else list(periods)
    listing = list_data_files(spark, landing_root, [f"{p}.csv" for p in wanted])
    chosen = select_period_files(listing, start, end).where(F.col("period").isin(wanted))
    rows = chosen.select("period", "path", "uri", "size_bytes").collect()
    heads = peek_headers(spark, [r["uri"] for r in rows if r["path"].endswith(".csv") and r["size_bytes"] > 0])
    out: dict[str, list[tuple[str, str | None]]] = {p: [] for p in wanted}
    for r in rows:
        out[r["period"]].append((r["uri"], heads.get(r["uri"])))
    for period in wanted:
        if not out[period]:
            # Spark's listing leaves out files of 0 bytes, which are files all the same.
            inside = qualify(spark, f"{landing_root.rstrip('/')}/{period}.csv")
            found = [uri for uri, size, _ in list_files(spark, inside) if size == 0 and uri.endswith(".csv")]
            out[period] = [(uri, None) for uri in found if not re.search(r"/[._]", uri.removeprefix(inside))]
    return out


def read_months(
    spark: SparkSession,
    landing_root: str,
    start: str,
    end: str,
    schema: StructType = EVENT_SCHEMA,
    time_col: str = TIME_COL,
    any_columns: bool = False,
) -> DataFrame:
    """Read every data file of the periods ``start``..``end``, tagged with ``period``.

    ``period`` is the period of the file a line came from, so late rows
    keep their file's period. A period without a data file raises
    ``MissingPeriodError`` naming it. ``any_columns`` is as in ``read_layout_groups``.
    """
    files = period_files(spark, landing_root, start, end)
    missing = [p for p, fs in files.items() if not fs]
    if missing:
        raise MissingPeriodError(f"no data file for period(s) {', '.join(missing)} under {landing_root}")
    flat = [(p, uri, head) for p, fs in files.items() for uri, head in fs]
    return read_layout_groups(spark, flat, schema, time_col, any_columns).withColumnRenamed("_tag", "period")


__all__ = [
    "CSV_OPTIONS",
    "HeaderError",
    "MissingPeriodError",
    "check_file_headers",
    "clean_header",
    "period_files",
    "read_csv",
    "read_csv_inferred",
    "read_layout_groups",
    "read_months",
]
