"""Schemas, key columns and grains shared by every job.

The event schema is the nine columns of a monthly activity file. The stored
table adds the local-time label ``partition_date``. The ledger records the
outcome of every period load and catalog step.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TIME_COL = "event_time"
LABEL_COL = "partition_date"

# Declared columns of a monthly activity file, in file order.
EVENT_COLUMNS = [
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
]

EVENT_SCHEMA = StructType(
    [
        StructField("event_time", TimestampType()),
        StructField("event_type", StringType()),
        StructField("product_id", IntegerType()),
        StructField("category_id", LongType()),
        StructField("category_code", StringType()),
        StructField("brand", StringType()),
        StructField("price", DoubleType()),
        StructField("user_id", IntegerType()),
        StructField("user_session", StringType()),
    ]
)

# The same columns as they appear in the text of a CSV file.
EVENT_TEXT_SCHEMA = StructType([StructField(c, StringType()) for c in EVENT_COLUMNS])

STORE_SCHEMA = StructType(EVENT_SCHEMA.fields + [StructField(LABEL_COL, StringType())])
STORE_COLUMNS = [f.name for f in STORE_SCHEMA.fields]

# The five columns that identify one event when batches are merged.
MERGE_KEY = ["event_time", "user_id", "product_id", "event_type", "user_session"]

# Columns that pick the surviving row among rows sharing a merge key,
# each ascending with nulls last.
SURVIVOR_ORDER = ["category_id", "category_code", "brand", "price"]

LEDGER_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("partition_key", StringType()),
        StructField("process_name", StringType()),
        StructField("status", StringType()),
        StructField("error_message", StringType()),
        StructField("last_updated", TimestampType()),
        StructField("timezone", StringType()),
        StructField("type", StringType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

# Ledger status values and row types.
SUCCESS = "success"
FAILURE = "failure"
STARTED = "started"
WITHDRAWN = "withdrawn"
TYPE_FILE = "file"
TYPE_HIVE = "hive"

# Partition grains and the Java-style date patterns of their labels.
GRAIN_PATTERNS = {
    "year": "yyyy",
    "month": "yyyy-MM",
    "day": "yyyy-MM-dd",
    "hour": "yyyy-MM-dd-HH",
    "minute": "yyyy-MM-dd-HH-mm",
    "second": "yyyy-MM-dd-HH-mm-ss",
}

DEFAULT_TABLE = "ecommerce_activity_log"


def normalise_grain(grain: str) -> str:
    """Return the lower-case grain name, rejecting unknown grains."""
    if grain is None:
        raise ValueError("grain is required")
    g = str(grain).strip().lower()
    if g not in GRAIN_PATTERNS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {sorted(GRAIN_PATTERNS)}")
    return g
