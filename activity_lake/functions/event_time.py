"""Column expressions for event times, local wall clocks and partition labels.

Every expression here is built from JVM built-ins, so it stays inside
whole-stage code generation, and none of them reads the session time zone:
instants are handled as epoch seconds, calendar fields come from zone-less
``DateType`` values, and the only zone conversion is ``from_utc_timestamp``,
which takes its zone as an argument.
"""

from __future__ import annotations

from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column
from pyspark.sql import functions as F

from activity_lake.schema import normalise_grain

# Readable event time text: a date, a space or 'T', a clock time, then
# nothing, ' UTC', 'Z' or a +hh:mm / -hh:mm offset.
EVENT_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}( UTC|Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\z"
)

_SECONDS_PER_DAY = 86400


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_epoch_seconds(text) -> Column:
    """Epoch seconds named by event time text, or null when it is unreadable.

    One regular-expression test checks the shape; Spark's own cast then reads
    the date and clock time as UTC, and a written offset is taken off.
    """
    t = F.trim(_as_col(text))
    clock = F.unix_seconds(F.concat(F.substring(t, 1, 19), F.lit("Z")).try_cast("timestamp"))
    minutes = F.substring(t, 21, 2).cast("int") * 60 + F.substring(t, 24, 2).cast("int")
    ahead = F.when(F.substring(t, 20, 1) == "-", -minutes).otherwise(minutes)
    offset = F.when(F.length(t) == 25, ahead * 60).otherwise(F.lit(0))
    return F.when(t.rlike(EVENT_TIME_PATTERN), clock - offset)


def parse_event_time_col(text) -> Column:
    """UTC instant named by event time text; null for unreadable text."""
    return F.timestamp_seconds(event_epoch_seconds(text))


def check_zone(zone: str) -> str:
    """Return ``zone`` when it is a known IANA zone name, else raise."""
    if not zone or not isinstance(zone, str):
        raise ValueError("zone is required")
    try:
        ZoneInfo(zone)
    except (ZoneInfoNotFoundError, ValueError) as exc:
        raise ValueError(f"unknown time zone {zone!r}") from exc
    return zone


def local_epoch_seconds(ts, zone: str) -> Column:
    """Wall-clock seconds of ``zone`` at instant ``ts``, counted like epoch seconds."""
    return F.unix_seconds(F.from_utc_timestamp(_as_col(ts), check_zone(zone)))


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def local_label(ts, zone: str, grain: str) -> Column:
    """Partition label of instant ``ts`` in ``zone`` at ``grain``.

    Labels are ``yyyy``, ``yyyy-MM``, ``yyyy-MM-dd``, ``yyyy-MM-dd-HH``,
    ``yyyy-MM-dd-HH-mm`` or ``yyyy-MM-dd-HH-mm-ss`` of the local wall clock,
    each a prefix of the next. A null instant gives a null label.
    """
    g = normalise_grain(grain)
    secs = local_epoch_seconds(ts, zone)
    day = F.date_from_unix_date(F.floor(secs / _SECONDS_PER_DAY).cast("int"))
    sod = secs - F.floor(secs / _SECONDS_PER_DAY) * _SECONDS_PER_DAY
    parts = [F.substring(day.cast("string"), 1, {"year": 4, "month": 7}.get(g, 10))]
    if g in ("hour", "minute", "second"):
        parts.append(_two(F.floor(sod / 3600)))
    if g in ("minute", "second"):
        parts.append(_two(F.floor(sod / 60) % 60))
    if g == "second":
        parts.append(_two(sod % 60))
    # concat_ws skips nulls, so guard the null instant explicitly.
    return F.when(secs.isNotNull(), F.concat_ws("-", *parts))


def local_wall_clock(ts, zone: str) -> Column:
    """Local date and time of instant ``ts`` in ``zone`` as a ``timestamp_ntz``."""
    secs = local_epoch_seconds(ts, zone)
    day = F.date_from_unix_date(F.floor(secs / _SECONDS_PER_DAY).cast("int"))
    sod = secs - F.floor(secs / _SECONDS_PER_DAY) * _SECONDS_PER_DAY
    return F.make_timestamp_ntz(
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        F.floor(sod / 3600).cast("int"),
        (F.floor(sod / 60) % 60).cast("int"),
        (sod % 60).cast("decimal(18,6)"),
    )


def local_time_column_name(zone: str, time_col: str = "event_time") -> str:
    """Name of the local wall-clock column, e.g. ``event_time_Asia_Seoul``."""
    return f"{time_col}_{check_zone(zone).replace('/', '_')}"


def utc_month_name(ts) -> Column:
    """UTC month of instant ``ts`` written like ``2019-Oct``."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(_as_col(ts)) / _SECONDS_PER_DAY).cast("int"))
    return F.when(day.isNotNull(), F.concat_ws("-", F.year(day).cast("string"), month_abbrev(F.month(day))))


# English three-letter month names, January to December.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def month_abbrev(month_number: Column) -> Column:
    """Three-letter English month name of a month number 1..12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), month_number.cast("int"))
