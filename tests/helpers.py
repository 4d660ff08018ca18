"""Small inputs built by the tests themselves."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

from activity_lake.schema import STORE_SCHEMA

HEADER = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def store_rows(spark: SparkSession, rows):
    """A DataFrame in the stored form from tuples of the ten stored columns."""
    return spark.createDataFrame(
        [(ts(r[0]) if isinstance(r[0], str) else r[0], *r[1:]) for r in rows], STORE_SCHEMA
    )


def write_file(path: str, text: str, newline: str = "\n") -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline=newline) as f:
        f.write(text)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="lake-case-")


def multiset(df, cols=None):
    from collections import Counter

    cols = cols or df.columns
    return Counter(tuple(r) for r in df.select(*cols).collect())
