"""Changes to data already stored: erasing users, withdrawing months, rebuilding damaged partitions.

All first find the partitions concerned, then write only those anew, so their
cost follows the change and not the size of the store.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_lake.catalog.tables import repair_partitions
from activity_lake.ledger.ledger import exclude_loaded, read_ledger, record_loads, standing_outcomes
from activity_lake.operators.labels import with_partition
from activity_lake.plans.jobs import Job
from activity_lake.schema import LABEL_COL, SUCCESS, TYPE_FILE, WITHDRAWN
from activity_lake.session import require_utc
from activity_lake.sinks.parquet import clear_replaced, replace_partitions, was_replaced
from activity_lake.sources.csv import MissingPeriodError, period_files, read_layout_groups, read_months
from activity_lake.sources.store import files_schema, label_filter, partition_folders, read_folders, read_store
from activity_lake.streaming.ingest import unfinished_arrivals


def erase_users(
    spark: SparkSession, root: str, users: DataFrame, table: str | None = None, user_col: str = "user_id"
) -> list[str | None]:
    """Erase the rows of ``users`` (column ``user_col``) from the store at ``root``.

    Only partitions that hold such users are written anew; rows of others, also
    those without a user, stay as they are, repeats included. Afterwards every
    replaced or unfinished copy of a partition is blanked, so no erased row is left
    beside the store. ``table`` names a published table to switch. A stream that
    was stopped while it moved rows in has to be restarted first: those rows could
    bring an erased user back. Returns the labels rewritten.
    """
    waiting = unfinished_arrivals(spark, root)
    if waiting:
        raise RuntimeError(f"restart the stream first: rows still wait in {', '.join(waiting)}")
    listed = users.select(user_col).distinct()
    held = read_store(spark, root).join(listed, user_col, "left_semi").select(LABEL_COL).distinct()
    labels = [row[0] for row in held.collect()]
    if labels:
        current = partition_folders(spark, root)
        folders = [current[label] for label in labels]
        rows = read_folders(spark, folders, files_schema(spark, folders))
        kept = rows.join(listed, user_col, "left_anti").select(*rows.columns)
        replace_partitions(kept, root, labels, table)
    clear_replaced(spark, root)
    return labels


def _digests(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per label, the number of rows and two sums of row hashes: equal for equal rows in any order."""
    values: list[Column] = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    hashes = [F.xxhash64(*values), F.xxhash64(F.lit(1), *values)]
    sums = [F.sum(h.cast("decimal(20,0)")) for h in hashes]
    return rows.groupBy(LABEL_COL).agg(F.struct(F.count(F.lit(1)), *sums).alias("digest"))


def damaged_partitions(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Labels whose stored rows are not exactly the source's rows, repeats counted.

    Each side is reduced to one digest per label before the two meet, so no row
    is shuffled. Digests hold 128 bits of hashes; different rows could only agree
    in all of them by a chance too small to matter.
    """
    columns = [c for c in stored.columns if c != LABEL_COL]
    there = _digests(stored, columns).select(F.col(LABEL_COL).alias("_label"), F.col("digest").alias("_digest"))
    both = _digests(source, columns).join(there, F.col(LABEL_COL).eqNullSafe(F.col("_label")), "full")
    # A label of one side only has a null digest on the other.
    differs = ~F.col("digest").eqNullSafe(F.col("_digest"))
    return both.where(differs).select(F.when(F.col("digest").isNotNull(), F.col(LABEL_COL)).otherwise(F.col("_label")).alias(LABEL_COL))


def rebuild_damaged_days(spark: SparkSession, job: Job) -> list[str | None]:
    """Make the store agree with the monthly files of the job's range again.

    A partition is damaged if it lacks rows of the files, holds some too often or
    changed, or holds rows that no file has. Damaged ones get exactly the rows of the
    files, repeats kept, and are empty if no file has rows for them; others keep their
    files. The range must cover all periods that the store is meant to hold, and each
    needs its data files (else ``MissingPeriodError``), since absent files would look
    like damage. Periods of the range without a recorded success get one. Returns the
    labels rebuilt; a second run finds none.

    If a period has no success yet, its days are damaged as good as surely. The rows of
    the files then stay on the executors' disks, so that finding the damage and mending
    it read the files once.
    """
    require_utc(spark)
    job.validate()
    rows = read_months(spark, job.landing_root, job.start, job.end, job.schema, job.time_col, any_columns=True)
    source = with_partition(rows.drop("period"), job.zone, job.grain, job.time_col)
    todo = exclude_loaded(read_ledger(spark, job.ledger), job.periods, job.zone, job.grain).collect()
    if todo:
        source.persist(StorageLevel.DISK_ONLY)
    try:
        found = damaged_partitions(source, read_store(spark, job.root, job.stored))
        labels = [row[0] for row in found.collect()]
        if labels:
            replace_partitions(source.where(label_filter(labels)), job.root, labels)
    finally:
        source.unpersist()
    record_loads(spark, job.ledger, [(job.grain, row["period"], SUCCESS, "", job.zone, TYPE_FILE) for row in todo])
    return labels


def withdraw_month(spark: SparkSession, job: Job, period: str, table: str | None = None) -> list[str | None]:
    """Take the rows of one loaded month (``2020-Jan``) out of the store of ``job`` again.

    The files of the month must still lie in the landing folder as they were loaded:
    each of their rows is removed from the store once, so equal rows that other months
    brought stay. Only days that the month has rows for are written anew. Its load is
    recorded as withdrawn, and the next normal load reads it again. A month that is
    not loaded changes nothing. A run that stopped halfway is finished by the next
    one, which does not remove rows twice. ``table`` names a published table to
    switch. Returns the labels rewritten.
    """
    require_utc(spark)
    job.validate()
    loads = standing_outcomes(read_ledger(spark, job.ledger)).where(
        (F.col("partition_key") == job.grain)
        & (F.col("timezone") == job.zone)
        & (F.col("process_name") == period)
        & (F.col("status") == SUCCESS)
    )
    load = loads.agg(F.max("id")).first()[0]
    if load is None:
        return []
    labels: list[str | None] = []
    mark = f"withdrawn-{period}-{load}"
    if not was_replaced(spark, job.root, mark):
        files = period_files(spark, job.landing_root, period, period)[period]
        if not files:
            raise MissingPeriodError(f"no data file for period {period} under {job.landing_root}")
        tagged = [(period, uri, header) for uri, header in files]
        rows = read_layout_groups(spark, tagged, job.schema, job.time_col, any_columns=True).drop("_tag")
        month = with_partition(rows, job.zone, job.grain, job.time_col)
        current = partition_folders(spark, job.root)
        labels = [row[0] for row in month.select(LABEL_COL).distinct().collect() if row[0] in current]
        folders = [current[label] for label in labels]
        stored = read_folders(spark, folders, files_schema(spark, folders)) if folders else None
        if stored is not None:
            same = [F.col(c) if c in month.columns else F.lit(None).alias(c) for c in stored.columns]
            replace_partitions(stored.exceptAll(month.select(*same)), job.root, labels, mark=mark)
    if table is not None:
        repair_partitions(spark, table)
    record_loads(spark, job.ledger, [(job.grain, period, WITHDRAWN, "", job.zone, TYPE_FILE)])
    return labels
