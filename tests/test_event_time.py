"""The parse rule, local wall clocks and partition labels."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from activity_lake.functions.event_time import (
    local_label,
    local_time_column_name,
    local_wall_clock,
    parse_event_time_col,
)

UTC = dt.timezone.utc


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(F.unix_seconds(parse_event_time_col("t"))).collect()]


def _epoch(y, mo, d, h=0, mi=0, s=0):
    return int(dt.datetime(y, mo, d, h, mi, s, tzinfo=UTC).timestamp())


def test_parse_rule_accepts_the_four_zone_forms(utc):
    got = _parse(utc, [
        "2019-10-01 00:12:46 UTC",
        "2019-10-01 00:12:46",
        "2019-10-01T00:12:46Z",
        "2019-10-01T09:12:46+09:00",
        "2019-10-01T00:12:46-01:30",
        "  2019-10-01 00:12:46 UTC  ",
    ])
    base = _epoch(2019, 10, 1, 0, 12, 46)
    assert got == [base, base, base, base, base + 5400, base]


def test_parse_rule_rejects_everything_else(utc):
    bad = [None, "", "   ", "not-a-time", "N/A", "0000-00-00 00:00:00", "Oct 31 2019", "2019-02-29 10:00:00",
           "2019-10-01 24:00:00", "2019-10-01 23:60:00", "2019-10-01 23:59:60", "2019-10-01 10:00:00 -05:30",
           "2019-10-01 10:00:00 utc", "2019-10-01 10:00", "2019-13-01 00:00:00", "2019-10-01 10:00:00+9:00"]
    assert _parse(utc, bad) == [None] * len(bad)


def test_leap_day_is_readable(utc):
    assert _parse(utc, ["2020-02-29 10:00:00"]) == [_epoch(2020, 2, 29, 10)]


BOUNDARIES = [
    # (UTC time, zone, second label)
    ("2019-10-31 14:59:59", "Asia/Seoul", "2019-10-31-23-59-59"),
    ("2019-10-31 15:00:00", "Asia/Seoul", "2019-11-01-00-00-00"),
    ("2019-12-31 15:00:00", "Asia/Seoul", "2020-01-01-00-00-00"),
    ("2020-02-28 15:00:00", "Asia/Seoul", "2020-02-29-00-00-00"),
    ("2024-01-01 18:15:00", "Asia/Kathmandu", "2024-01-02-00-00-00"),
    ("2024-01-01 00:00:00", "America/New_York", "2023-12-31-19-00-00"),
    ("2024-03-10 07:00:00", "America/New_York", "2024-03-10-03-00-00"),
    ("2024-11-03 05:30:00", "America/New_York", "2024-11-03-01-30-00"),
    ("2024-11-03 06:30:00", "America/New_York", "2024-11-03-01-30-00"),
]
GRAIN_LENGTHS = {"year": 4, "month": 7, "day": 10, "hour": 13, "minute": 16, "second": 19}


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Seoul", "Australia/Lord_Howe"])
def test_labels_at_boundaries_do_not_depend_on_session_zone(spark, session_zone):
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        for text, zone, second in BOUNDARIES:
            df = spark.createDataFrame([(text,)], "t string").select(parse_event_time_col("t").alias("ts"))
            labels = df.select(*[local_label("ts", zone, g).alias(g) for g in GRAIN_LENGTHS]).first()
            for grain, n in GRAIN_LENGTHS.items():
                assert labels[grain] == second[:n], (text, zone, grain)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_null_time_gives_null_label_and_wall_clock(utc):
    df = utc.createDataFrame([(None,)], "t string").select(parse_event_time_col("t").alias("ts"))
    row = df.select(local_label("ts", "Asia/Seoul", "day"), local_wall_clock("ts", "Asia/Seoul")).first()
    assert tuple(row) == (None, None)


def test_wall_clock_is_nine_hours_ahead_in_seoul(utc):
    df = utc.createDataFrame([("2019-10-31 15:00:00",)], "t string").select(parse_event_time_col("t").alias("ts"))
    assert df.select(local_wall_clock("ts", "Asia/Seoul")).first()[0] == dt.datetime(2019, 11, 1, 0, 0, 0)
    assert local_time_column_name("Asia/Seoul") == "event_time_Asia_Seoul"


def test_unknown_zone_and_grain_are_rejected():
    with pytest.raises(ValueError):
        local_label("ts", "Mars/Olympus", "day")
    with pytest.raises(ValueError):
        local_label("ts", "Asia/Seoul", "week")


ZONES = ["Asia/Seoul", "America/New_York", "Asia/Kathmandu", "Europe/Berlin", "Australia/Lord_Howe"]


@settings(max_examples=25, deadline=None)
@given(
    st.lists(st.integers(min_value=_epoch(1990, 1, 1), max_value=_epoch(2040, 1, 1)), min_size=1, max_size=30),
    st.sampled_from(ZONES),
)
def test_labels_agree_with_zoneinfo(spark, seconds, zone):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(s,) for s in seconds], "s long").select(
        "s", F.timestamp_seconds("s").alias("ts")
    )
    got = {r[0]: r[1] for r in df.select("s", local_label("ts", zone, "second")).collect()}
    for s in seconds:
        want = dt.datetime.fromtimestamp(s, ZoneInfo(zone)).strftime("%Y-%m-%d-%H-%M-%S")
        assert got[s] == want


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_rule_never_raises_in_either_sql_mode(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = _parse(spark, ["2019-1x-01 00:00:00", "abcd-ef-gh ij:kl:mn", "2019-10-01 1a:00:00 UTC",
                             "2019-10-01T00:00:00+xx:yy", "2019-10-01 00:00:00"])
        assert got == [None, None, None, None, _epoch(2019, 10, 1)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_grain_labels_are_prefixes_of_the_second_label_on_real_rows(utc, sf001):
    from activity_lake import queries as Q

    raw = Q.parse_event_time(utc, sf001)
    labels = raw.select(*[local_label("event_time", "Asia/Seoul", g).alias(g) for g in GRAIN_LENGTHS])
    bad = labels.where(
        F.col("second").isNotNull()
        & ~F.expr(" AND ".join(f"{g} = substring(second, 1, {n})" for g, n in GRAIN_LENGTHS.items()))
    )
    assert bad.count() == 0
    assert labels.where(F.col("second").isNull() & F.col("year").isNotNull()).count() == 0


def test_seoul_wall_clock_is_nine_hours_ahead_on_real_rows(utc, sf001):
    from activity_lake import queries as Q

    df = Q.with_local_time(utc, sf001).where(F.col("event_time").isNotNull())
    gap = F.unix_seconds(F.to_utc_timestamp(F.col("event_time_Asia_Seoul").cast("timestamp"), "UTC")) - F.unix_seconds("event_time")
    assert {r[0] for r in df.select(gap).distinct().collect()} == {9 * 3600}
