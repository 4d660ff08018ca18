"""End-to-end jobs: normal load, recovery load, publishing, and the entry point.

A job turns the monthly CSV files of a landing folder into the partitioned
store ``<output>/<zone>/<grain>``, one period at a time in calendar order,
recording every outcome in the ledger beside the data:

* ``load_months`` skips periods with a recorded success, appends each other
  period as read (repeats kept), and merges a period whose earlier load
  was started but never finished, so nothing is doubled.
* ``recover_months`` merges every period not yet loaded with whatever
  earlier failed runs left behind.
* ``publish_table`` makes the stored data queryable as an external table.

Each period's files are read once, with the declared schema. Only period
names, file metadata, labels and outcomes reach the Spark driver.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from activity_lake.catalog.tables import add_columns, create_external_table, repair_partitions
from activity_lake.functions.event_time import check_zone
from activity_lake.functions.periods import month_range, period_order
from activity_lake.ledger.ledger import (
    exclude_loaded,
    ledger_path,
    next_ledger_id,
    read_ledger,
    record_loads,
)
from activity_lake.operators.labels import with_partition
from activity_lake.schema import (
    DEFAULT_TABLE,
    EVENT_SCHEMA,
    FAILURE,
    LABEL_COL,
    MERGE_KEY,
    STARTED,
    SUCCESS,
    TIME_COL,
    TYPE_FILE,
    TYPE_HIVE,
    normalise_grain,
)
from activity_lake.session import require_utc
from activity_lake.sinks.parquet import added_columns, append_partitions, merge_partitions
from activity_lake.sources.csv import period_files, read_layout_groups
from activity_lake.sources.store import store_root

log = logging.getLogger(__name__)

SKIPPED = "skipped"


@dataclass
class Job:
    """Parameters of a load.

    ``start`` and ``end`` are inclusive months (``2019-Oct`` or ``2019-10``,
    any case); ``grain`` is ``year`` .. ``second`` in any case; ``retry``
    chooses the recovery load. The ledger defaults to
    ``<output_root>/process_status``. ``schema`` declares the columns of the
    monthly files, ``time_col`` the one that holds the event time, and ``key``
    the columns that identify an event when batches are merged. A file needs only
    ``time_col``: other declared columns may be absent (null), and further ones are
    stored as text and added to the table when it is published.
    """

    landing_root: str
    output_root: str
    start: str
    end: str
    zone: str = "Asia/Seoul"
    grain: str = "day"
    retry: bool = False
    table: str = DEFAULT_TABLE
    ledger: str | None = None
    schema: StructType = field(default_factory=lambda: EVENT_SCHEMA)
    time_col: str = TIME_COL
    key: Sequence[str] = tuple(MERGE_KEY)
    periods: list[str] = field(init=False, default_factory=list)

    def __post_init__(self) -> None:
        self.validate()

    def validate(self) -> None:
        """Reject unknown zones, grains and months and reversed ranges."""
        check_zone(self.zone)
        self.grain = normalise_grain(self.grain)
        self.periods = month_range(self.start, self.end)
        unknown = {self.time_col, *self.key} - set(self.schema.names)
        if unknown:
            raise ValueError(f"schema lacks {sorted(unknown)}")
        if self.ledger is None:
            self.ledger = ledger_path(self.output_root)

    @property
    def root(self) -> str:
        return store_root(self.output_root, self.zone, self.grain)

    @property
    def stored(self) -> StructType:
        """Columns of the stored table: those of the files and the label."""
        return StructType([*self.schema.fields, StructField(LABEL_COL, StringType())])


@dataclass
class Outcome:
    period: str
    status: str
    n_rows_read: int = 0
    error_message: str | None = None


OUTCOME_SCHEMA = "period string, status string, n_rows_read bigint, error_message string"


def outcomes_frame(spark: SparkSession, outcomes: list[Outcome]) -> DataFrame:
    return spark.createDataFrame(
        [(o.period, o.status, o.n_rows_read, o.error_message) for o in outcomes], OUTCOME_SCHEMA
    )


class _Recorder:
    """Appends a job's outcomes to its ledger, numbering them as it goes.

    Outcomes are held until ``flush``. A job flushes right before each write,
    so that a period's ``started`` row is stored before its data, and right
    after it, so that a stop later on does not make the next run load the
    period again.
    """

    def __init__(self, spark: SparkSession, job: Job) -> None:
        self.spark, self.job = spark, job
        self.next_id = next_ledger_id(spark, job.ledger)
        self.pending: list[tuple] = []

    def __call__(self, period: str, status: str, message: str | None) -> None:
        job = self.job
        self.pending.append((job.grain, period, status, message, job.zone, TYPE_FILE))

    def flush(self) -> None:
        if self.pending:
            record_loads(self.spark, self.job.ledger, self.pending, self.next_id)
            self.next_id += len(self.pending)
            self.pending = []


def _batch(spark: SparkSession, job: Job, period: str, files, seen: Observation) -> DataFrame:
    tagged = [(period, uri, header) for uri, header in files]
    rows = read_layout_groups(spark, tagged, job.schema, job.time_col, any_columns=True).drop("_tag")
    return with_partition(rows.observe(seen, F.count(F.lit(1)).alias("n")), job.zone, job.grain, job.time_col)


def _count(seen: Observation, files: list) -> int:
    """Rows observed in a period's files; Spark observes nothing where all files are empty."""
    if all(header is None for _, header in files):
        return 0
    got = seen.get
    return int(got["n"]) if got else 0


def _failure(exc: Exception, period: str) -> str:
    return f"{period}: {type(exc).__name__}: {exc}"


def _plan(spark: SparkSession, job: Job):
    """Periods to load as (period, started), outcomes so far, and a recorder."""
    require_utc(spark)
    job.validate()
    ledger = read_ledger(spark, job.ledger)
    todo = [
        (r["period"], bool(r["started"]))
        for r in exclude_loaded(ledger, job.periods, job.zone, job.grain).collect()
    ]
    outcomes = {p: Outcome(p, SKIPPED) for p in job.periods}
    if not todo:
        return todo, outcomes, None
    return todo, outcomes, _Recorder(spark, job)


def _listed(spark: SparkSession, job: Job, periods: list[str]) -> dict[str, list]:
    """Files of ``periods`` with their headers from one listing; nothing if any of them cannot be read."""
    try:
        return period_files(spark, job.landing_root, job.start, job.end, periods)
    except Exception:
        log.warning("a file cannot be read; listing the periods one by one", exc_info=True)
        return {}


def _files(spark: SparkSession, job: Job, period: str, record, outcomes, listed: dict[str, list] | None = None) -> list:
    """Files of a period with their headers; without any, records the failure.

    A period that is not ``listed`` yet is looked up by itself, so an unreadable
    file fails its own period only.
    """
    try:
        found = listed if listed else period_files(spark, job.landing_root, period, period)
        files = found[period]
        message = "" if files else f"no data file for period {period} under {job.landing_root}"
    except Exception as exc:
        files, message = [], _failure(exc, period)
    if not files:
        log.error(message)
        record(period, FAILURE, message)
        outcomes[period] = Outcome(period, FAILURE, 0, message)
    return files


def load_months(spark: SparkSession, job: Job) -> list[Outcome]:
    """Normal incremental load; returns one outcome per period of the range.

    Periods run in calendar order. A period with a recorded success is
    skipped without opening its files. A period whose earlier load was
    started but never finished is merged, so what that load wrote is not
    doubled (this also removes source repeats from the partitions it
    touches); every other period is appended as read, repeats kept. A
    period without a data file, or whose load fails, is recorded as a
    failure and the other periods continue.
    """
    todo, outcomes, record = _plan(spark, job)
    for period, started in todo:
        files = _files(spark, job, period, record, outcomes)
        if not files:
            continue
        record(period, STARTED, None)
        record.flush()
        try:
            seen = Observation(f"rows_{period}")
            batch = _batch(spark, job, period, files, seen)
            if started:
                merge_partitions(spark, batch, job.root, job.key, schema=batch.schema)
            else:
                append_partitions(batch, job.root, columns=batch.columns)
            n = _count(seen, files)
        except Exception as exc:
            message = _failure(exc, period)
            log.exception("load of %s failed", period)
            record(period, FAILURE, message)
            outcomes[period] = Outcome(period, FAILURE, 0, message)
            continue
        record(period, SUCCESS, "")
        record.flush()
        outcomes[period] = Outcome(period, SUCCESS, n)
    if record is not None:
        record.flush()
    return list(outcomes.values())


def recover_months(spark: SparkSession, job: Job) -> list[Outcome]:
    """Recovery load: merge every period without a recorded success.

    All periods to recover are merged in one pass: a key's survivor comes
    from the latest period holding it, stored rows last, which is what
    merging the periods one by one in calendar order gives, but every
    touched partition is read and rewritten once. A period without files
    or with an unreadable header is recorded as a failure and left out. If the
    joint merge fails, the periods are merged one by one, so that only those
    that cannot be read fail.
    """
    todo, outcomes, record = _plan(spark, job)
    if record is None:
        return list(outcomes.values())
    batches, seen, files_of = [], {}, {}
    listed = _listed(spark, job, [period for period, _ in todo])
    for period, _ in todo:
        files = _files(spark, job, period, record, outcomes, listed)
        if not files:
            continue
        try:
            seen[period] = Observation(f"rows_{period}")
            batch = _batch(spark, job, period, files, seen[period])
        except Exception as exc:
            message = _failure(exc, period)
            record(period, FAILURE, message)
            outcomes[period] = Outcome(period, FAILURE, 0, message)
            continue
        record(period, STARTED, None)
        files_of[period] = files
        batches.append((period, batch.withColumn("_priority", F.lit(-period_order(period)))))
    if not batches:
        record.flush()
        return list(outcomes.values())
    record.flush()
    union = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), [batch for _, batch in batches])
    columns = StructType([f for f in union.schema.fields if f.name != "_priority"])
    failed: dict[str, str] = {}
    try:
        merge_partitions(spark, union, job.root, job.key, priority="_priority", schema=columns)
    except Exception:
        log.exception("joint recovery merge failed; merging the periods one by one")
        for period, _ in batches:
            try:
                seen[period] = Observation(f"rows_{period}_alone")
                again = _batch(spark, job, period, files_of[period], seen[period])
                merge_partitions(spark, again, job.root, job.key, schema=again.schema)
            except Exception as exc:
                log.exception("recovery of %s failed", period)
                failed[period] = _failure(exc, period)
    for period, _ in batches:
        if period in failed:
            record(period, FAILURE, failed[period])
            outcomes[period] = Outcome(period, FAILURE, 0, failed[period])
        else:
            record(period, SUCCESS, "")
            outcomes[period] = Outcome(period, SUCCESS, _count(seen[period], files_of[period]))
    record.flush()
    return list(outcomes.values())


def publish_table(spark: SparkSession, job: Job) -> DataFrame:
    """Create the table if absent, register every partition, and return it.

    Idempotent: running it again, or after the table was dropped, restores
    the same table. Columns that loads have added since are added to it, and
    partitions that merges have replaced are switched to their new contents. A failed catalog step appends a ``hive`` failure row to
    the ledger, then raises.
    """
    require_utc(spark)
    step = "HiveOperation"
    try:
        create_external_table(spark, job.table, job.root, job.stored)
        add_columns(spark, job.table, added_columns(spark, job.root))
        step = "HiveMetadataRepair"
        repair_partitions(spark, job.table)
    except Exception as exc:
        record_loads(spark, job.ledger, [("", step, FAILURE, f"{type(exc).__name__}: {exc}", "", TYPE_HIVE)])
        raise
    return spark.table(job.table)


def run_activity_job(spark: SparkSession, job: Job) -> DataFrame:
    """Run the normal (or, with ``retry``, the recovery) load, then publish."""
    require_utc(spark)
    job.validate()
    if job.retry:
        recover_months(spark, job)
    else:
        load_months(spark, job)
    return publish_table(spark, job)
