"""The load ledger: an append-only Parquet table of load outcomes.

One row per recorded outcome of a period load (type ``file``) or catalog
step (type ``hive``). Rows are only ever appended; the current outcome of a
load is its latest row by ``id``. The ledger lives beside the data, so a
load to a new output root starts from an empty history. One writer per
output root is assumed, which lets ``id`` continue from the stored maximum.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from activity_lake.schema import (
    FAILURE,
    LEDGER_COLUMNS,
    LEDGER_SCHEMA,
    STARTED,
    SUCCESS,
    TYPE_FILE,
    WITHDRAWN,
)
from activity_lake.session import path_exists

GROUP_COLUMNS = ["type", "partition_key", "process_name", "timezone"]


def ledger_path(output_root: str) -> str:
    """Where the ledger of an output root is kept."""
    return f"{output_root.rstrip('/')}/process_status"


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; an absent ledger reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def next_ledger_id(spark: SparkSession, path: str) -> int:
    """The id the next recorded outcome gets: stored maximum plus one."""
    current = read_ledger(spark, path).agg(F.max("id")).first()[0]
    return (current or 0) + 1


def record_loads(
    spark: SparkSession,
    path: str,
    outcomes: Iterable[Sequence],
    first_id: int | None = None,
) -> DataFrame:
    """Append outcomes to the ledger at ``path``, creating it when absent.

    Each outcome is ``(partition_key, process_name, status, error_message,
    timezone, type)``. Ids continue from the stored maximum in the given
    order, or from ``first_id`` when the caller tracks them; ``last_updated``
    is the time of recording. Returns the rows written. Any failure to
    write raises.
    """
    outcomes = [tuple(o) for o in outcomes]
    if not outcomes:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    if first_id is None:
        first_id = next_ledger_id(spark, path)
    rows = [(first_id + i, *o) for i, o in enumerate(outcomes)]
    df = spark.createDataFrame(
        rows,
        "id bigint, partition_key string, process_name string, status string, "
        "error_message string, timezone string, type string",
    ).withColumn("last_updated", F.current_timestamp())
    df = df.select(*LEDGER_COLUMNS)
    df.coalesce(1).write.mode("append").parquet(path)
    return df


def current_load_status(ledger: DataFrame) -> DataFrame:
    """Latest row (largest ``id``) of every (type, grain, period, zone) group.

    Groups compare exactly: case and spaces count, null equals null and
    differs from empty text. ``last_updated`` does not decide.
    """
    rest = [c for c in LEDGER_COLUMNS if c not in GROUP_COLUMNS]
    latest = ledger.groupBy(*GROUP_COLUMNS).agg(
        F.max_by(F.struct(*[F.col(c) for c in rest]), F.col("id")).alias("_row")
    )
    return latest.select(*GROUP_COLUMNS, *[F.col(f"_row.{c}").alias(c) for c in rest])


def standing_outcomes(ledger: DataFrame) -> DataFrame:
    """Ledger rows that no later withdrawal of the same load has taken back."""
    taken_back = F.max(F.when(F.col("status") == WITHDRAWN, F.col("id"))).over(Window.partitionBy(*GROUP_COLUMNS))
    return ledger.withColumn("_taken_back", taken_back).where("_taken_back is null or id > _taken_back").drop("_taken_back")


def failed_loads(ledger: DataFrame) -> DataFrame:
    """Period loads whose current outcome is a failure or an unfinished start.

    Groups with a success anywhere in their history, since the last withdrawal, are not listed.
    """
    ledger = standing_outcomes(ledger)
    succeeded = ledger.where(F.col("status") == SUCCESS).select(*GROUP_COLUMNS).distinct()
    current = current_load_status(ledger).where(
        (F.col("type") == TYPE_FILE) & F.col("status").isin(FAILURE, STARTED)
    )
    cond = [current[c].eqNullSafe(succeeded[c]) for c in GROUP_COLUMNS]
    return current.join(succeeded, cond, "left_anti").select(
        "partition_key", "process_name", "timezone", "id", "status", "error_message"
    )


def exclude_loaded(ledger: DataFrame, periods: Sequence[str], zone: str, grain: str) -> DataFrame:
    """Periods still to load, with whether a ``started`` row exists for them.

    A period is skipped when a ``success`` row matches the exact (grain,
    period, zone) that was not withdrawn; failure rows never block. The ledger side is reduced to
    one row per period before the join, so the join input is tiny.
    """
    spark = ledger.sparkSession
    wanted = spark.createDataFrame([(p, i) for i, p in enumerate(periods)], "period string, _ord int")
    mine = standing_outcomes(ledger).where((F.col("partition_key") == grain) & (F.col("timezone") == zone))
    marks = mine.groupBy(F.col("process_name").alias("period")).agg(
        F.max(F.col("status") == SUCCESS).alias("_done"),
        F.max(F.col("status") == STARTED).alias("_started"),
    )
    return (
        wanted.join(marks, "period", "left")
        .where(~F.coalesce(F.col("_done"), F.lit(False)))
        .select("period", F.coalesce(F.col("_started"), F.lit(False)).alias("started"), "_ord")
        .orderBy("_ord")
        .drop("_ord")
    )
