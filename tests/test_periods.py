"""Month ranges and the period a landing path belongs to."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from activity_lake.functions.periods import belongs_to_period, month_range, normalise_month, path_period


@pytest.mark.parametrize(
    "start,end,want",
    [
        ("2019-Oct", "2019-Nov", ["2019-Oct", "2019-Nov"]),
        ("2019-oct", "2019-OCT", ["2019-Oct"]),
        ("2019-Nov", "2020-Feb", ["2019-Nov", "2019-Dec", "2020-Jan", "2020-Feb"]),
        ("2019-Oct", "2019-Dec", ["2019-Oct", "2019-Nov", "2019-Dec"]),
        ("2019-10", "2019-11", ["2019-Oct", "2019-Nov"]),
    ],
)
def test_month_range(start, end, want):
    assert month_range(start, end) == want


def test_whole_year_range():
    assert len(month_range("2019-Jan", "2019-Dec")) == 12


@pytest.mark.parametrize("start,end", [("2019-Nov", "2019-Oct"), ("2019-Foo", "2019-Nov"), ("2019-13", "2020-01")])
def test_bad_ranges_raise(start, end):
    with pytest.raises(ValueError):
        month_range(start, end)


def test_normalise_month():
    assert normalise_month("2019-nov") == "2019-Nov"
    assert normalise_month("2020-02") == "2020-Feb"


def test_paths_belong_to_periods_by_exact_spelling(utc):
    paths = {
        "2019-Nov.csv": "2019-Nov",
        "2019-Nov.csv/part-00000-000.csv": "2019-Nov",
        "2019-Nov.csv/sub/part-1.csv": "2019-Nov",
        "2019-Nov.csv/.part-00000-000.csv.crc": None,
        "2019-Nov.csv/_temporary/0/part-1.csv": None,
        "2019-Nov.csv/_SUCCESS": None,
        "2019-Nov.csv/part.txt": None,
        "2019-11.csv": None,
        "2019-nov.csv": None,
        "2020-apr.csv": None,
        "notes/README.txt": None,
    }
    df = utc.createDataFrame([(p,) for p in paths], "path string")
    got = {
        r["path"]: (r["p"] if r["ok"] else None)
        for r in df.select("path", path_period("path").alias("p"),
                           belongs_to_period(F.col("path"), path_period("path")).alias("ok")).collect()
    }
    assert got == paths
