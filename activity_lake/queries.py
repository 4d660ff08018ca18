"""Ready-made queries over a folder of activity tables.

Each function takes a ``SparkSession`` and a folder holding the Parquet
tables ``activity_raw`` (rows of the monthly files with their
``source_file``), ``activity_store`` (the stored table), ``load_ledger``
(the load history) and ``input_files`` (the landing folder listing), and
returns a DataFrame. The constants below are the parameters of the daily
checks a data team runs: the zone and grain of the store, the December
batch it reloads, and so on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_lake.functions.periods import month_range
from activity_lake.ledger import ledger as ledger_ops
from activity_lake.operators import labels as label_ops
from activity_lake.operators import quality, recommend, reports, sessions, shop
from activity_lake.operators.dedup import deduplicate as dedup_rows
from activity_lake.schema import EVENT_COLUMNS, LABEL_COL, STORE_COLUMNS
from activity_lake.session import require_utc, shared_scratch
from activity_lake.sinks import parquet as sinks
from activity_lake.sources import landing
from activity_lake.sources.store import label_filter, read_store

ZONE = "Asia/Seoul"
GRAIN = "day"
BATCH_PERIOD = "2019-Dec"
CHECKED_PERIODS = ("2019-Oct", "2019-Nov", "2019-Dec")
FORECAST_START = dt.date(2019, 12, 15)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored_form(raw: DataFrame) -> DataFrame:
    """Raw rows with the event time parsed (the nine stored columns, plus any others)."""
    return label_ops.parse_event_time(raw)


def labelled_raw(spark: SparkSession, tables_dir: str, zone: str = ZONE, grain: str = GRAIN) -> DataFrame:
    """Raw rows, parsed, with the local-time label of ``grain`` in ``zone``."""
    require_utc(spark)
    return label_ops.with_partition(stored_form(table(spark, tables_dir, "activity_raw")), zone, grain)


def period_batch(spark: SparkSession, tables_dir: str, period: str = BATCH_PERIOD) -> DataFrame:
    """The labelled rows of one period's files, in the stored columns."""
    raw = label_ops.batch_of_period(table(spark, tables_dir, "activity_raw"), period)
    return label_ops.with_partition(stored_form(raw), ZONE, GRAIN).select(*STORE_COLUMNS)


def stored_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table in its ten stored columns."""
    return table(spark, tables_dir, "activity_store").select(*STORE_COLUMNS)


# Projections of the raw rows -------------------------------------------------

def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its event time as a UTC instant (null when unreadable)."""
    require_utc(spark)
    return stored_form(table(spark, tables_dir, "activity_raw"))


def with_local_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed raw row with its Seoul wall-clock time."""
    require_utc(spark)
    return label_ops.with_local_time(stored_form(table(spark, tables_dir, "activity_raw")), ZONE)


def with_partition_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows labelled with their Seoul local year, the coarsest grain."""
    return labelled_raw(spark, tables_dir, ZONE, "year")


def with_partition_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows labelled with their Seoul local month."""
    return labelled_raw(spark, tables_dir, ZONE, "month")


def with_partition_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows labelled with their Seoul local day, the label the store is partitioned by."""
    return labelled_raw(spark, tables_dir, ZONE, "day")


def with_partition_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows labelled with their Seoul local hour."""
    return labelled_raw(spark, tables_dir, ZONE, "hour")


def with_partition_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows labelled with their Seoul local minute (a projection, never written)."""
    return labelled_raw(spark, tables_dir, ZONE, "minute")


def with_partition_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows labelled with their Seoul local second, the finest grain (a projection)."""
    return labelled_raw(spark, tables_dir, ZONE, "second")


def with_partition_hour_new_york(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows labelled with their New York local hour, where daylight saving shifts the offset."""
    return labelled_raw(spark, tables_dir, "America/New_York", "hour")


def filter_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled raw rows of 2019-11-01, 2019-12-14 and the null label."""
    return label_ops.filter_partitions(labelled_raw(spark, tables_dir), ["2019-11-01", "2019-12-14", None])


def touched_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct Seoul days the December batch writes to."""
    return label_ops.touched_partitions(period_batch(spark, tables_dir))


def deduplicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled raw rows, one per merge key, by the survivor order."""
    return dedup_rows(labelled_raw(spark, tables_dir).select(*STORE_COLUMNS))


# The December batch against the stored table ---------------------------------

def partition_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the store already holds rows for each label the December batch touches."""
    return partition_presence_of(period_batch(spark, tables_dir), stored_table(spark, tables_dir))


def partition_presence_of(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """(label, present) for each distinct incoming label, null matching null.

    Both sides are reduced to distinct labels first, so the join holds one
    row per label on each side.
    """
    inc = incoming.select(LABEL_COL).distinct()
    have = stored.select(F.col(LABEL_COL).alias("_l")).distinct().withColumn("present", F.lit(True))
    return inc.join(have, inc[LABEL_COL].eqNullSafe(have["_l"]), "left").select(
        LABEL_COL, F.coalesce("present", F.lit(False)).alias("present")
    )


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The December batch stacked on every stored row, by column name."""
    return period_batch(spark, tables_dir).unionByName(stored_table(spark, tables_dir))


def merge_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label the December batch touches: stored, arriving, remaining, new and changed."""
    batch = period_batch(spark, tables_dir)
    labels = [r[0] for r in batch.select(LABEL_COL).distinct().collect()]
    stored = stored_table(spark, tables_dir).where(label_filter(labels))
    return quality.merge_preview(batch, stored)


# Ledger -------------------------------------------------------------------------

def current_load_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current outcome of every load and catalog step: the latest ledger row of each."""
    return ledger_ops.current_load_status(table(spark, tables_dir, "load_ledger"))


def failed_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period loads whose current outcome is a failure or an unfinished start: a recovery work list."""
    return ledger_ops.failed_loads(table(spark, tables_dir, "load_ledger"))


def exclude_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of 2019-Oct..2020-Mar still to load for the day grain in Seoul."""
    periods = month_range("2019-Oct", "2020-Mar")
    return ledger_ops.exclude_loaded(table(spark, tables_dir, "load_ledger"), periods, ZONE, GRAIN)


# Landing listing ---------------------------------------------------------------

def select_period_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data files of the periods 2019-Nov..2020-Feb in the landing listing."""
    return landing.select_period_files(table(spark, tables_dir, "input_files"), "2019-Nov", "2020-Feb").select(
        "period", "path", "size_bytes"
    )


def missing_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of 2019-Sep..2020-Apr without a data file, which a load records as failures."""
    return landing.missing_periods(table(spark, tables_dir, "input_files"), "2019-Sep", "2020-Apr")


def check_file_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header check of every CSV file of the landing listing before loading."""
    return landing.check_file_headers(table(spark, tables_dir, "input_files"))


# Quality checks and reports ----------------------------------------------------

def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with unreadable event times, written to a quarantine folder and read back."""
    bad = quality.quarantine_bad_rows(table(spark, tables_dir, "activity_raw"))
    path = f"{shared_scratch(spark)}/quarantine"
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event keys repeated in the raw files, with row and distinct-version counts."""
    return quality.duplicate_keys(stored_form(table(spark, tables_dir, "activity_raw")).select(*EVENT_COLUMNS))


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose event falls in another UTC month than the file carrying it."""
    return quality.late_rows(table(spark, tables_dir, "activity_raw"))


def shared_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seoul days fed by two or more monthly file periods, which a reload must merge."""
    return quality.shared_partitions(labelled_raw(spark, tables_dir))


def period_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly file period: files, rows, unreadable times, late rows and days fed."""
    require_utc(spark)
    return quality.period_load_report(table(spark, tables_dir, "activity_raw"), ZONE)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column and monthly file period, as a check before loading."""
    return quality.null_profile(table(spark, tables_dir, "activity_raw"))


def check_store_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows filed under a label other than their Seoul day, such as old UTC-day labels."""
    require_utc(spark)
    return quality.check_store_labels(stored_table(spark, tables_dir), ZONE, GRAIN)


def _checked_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows of the October-December files, the periods the store should hold."""
    raw = table(spark, tables_dir, "activity_raw")
    cond = F.lit(False)
    for p in CHECKED_PERIODS:
        cond = cond | F.col("source_file").startswith(f"{p}.csv/")
    return label_ops.with_partition(stored_form(raw.where(cond)), ZONE, GRAIN).select(*STORE_COLUMNS)


def reconcile_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Seoul day: rows in the October-December files against rows stored."""
    return quality.reconcile_partition_counts(_checked_source(spark, tables_dir), stored_table(spark, tables_dir))


def reconcile_store_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows lost, doubled or changed between the October-December files and the store."""
    return quality.reconcile_store_rows(_checked_source(spark, tables_dir), stored_table(spark, tables_dir))


def hourly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw events per Seoul local hour and event type as written."""
    return reports.hourly_event_counts(labelled_raw(spark, tables_dir, ZONE, "hour"))


def partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored Seoul day: rows and the share of the busiest user, to plan file splits."""
    return reports.partition_skew(stored_table(spark, tables_dir))


def relabel_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table copied to a New York hourly store, read back."""
    require_utc(spark)
    rows = stored_table(spark, tables_dir)
    target = sinks.relabel_store(rows, f"{shared_scratch(spark)}/store", "America/New_York", "hour")
    return read_store(spark, target)


def funnel_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored Seoul day: sessions that viewed, carted and purchased."""
    return reports.funnel_by_day(stored_table(spark, tables_dir))


def category_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored Seoul day and top-level category: purchases and revenue in cents."""
    return reports.category_daily_revenue(stored_table(spark, tables_dir))


def sessions_across_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sessions spread over two or more Seoul days or monthly file periods."""
    return quality.sessions_across_days(labelled_raw(spark, tables_dir))


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose prices differ between the October-December files and the store."""
    return quality.price_changes(_checked_source(spark, tables_dir), stored_table(spark, tables_dir))


def crawler_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored Seoul day: rows of users making at least 5% of the day with views only."""
    return reports.crawler_share_by_day(stored_table(spark, tables_dir))


def build_session_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shopping sessions, written as a table partitioned by Seoul day and read back."""
    require_utc(spark)
    rows = sessions.session_table(stored_table(spark, tables_dir), ZONE)
    path = f"{shared_scratch(spark)}/sessions"
    rows.hint("rebalance", LABEL_COL).write.partitionBy(LABEL_COL).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def session_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Seoul day, how common each path of views, carts and purchases is."""
    require_utc(spark)
    return sessions.session_paths(stored_table(spark, tables_dir), ZONE)


def also_viewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product, the five others most often viewed in the same sessions."""
    return sessions.also_viewed(stored_table(spark, tables_dir))


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest known category, brand and price of each product."""
    return reports.product_catalog(stored_table(spark, tables_dir))


def weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week of first activity, how many users come back in each later week."""
    require_utc(spark)
    return reports.weekly_retention(stored_table(spark, tables_dir), ZONE)


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products left in users' carts, for reminder mails."""
    return shop.abandoned_carts(stored_table(spark, tables_dir))


def best_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling products of each week and top-level category."""
    require_utc(spark)
    return shop.best_sellers(stored_table(spark, tables_dir), ZONE)


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price of each product with the time span in which it applied."""
    return shop.price_history(stored_table(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers scored by how recently, how often and for how much they bought."""
    found = shop.buyers(stored_table(spark, tables_dir))
    path = f"{shared_scratch(spark)}/buyers"
    found.write.parquet(path)
    return shop.score_buyers(spark.read.schema(found.schema).parquet(path))


def forecast_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases expected per category and day in the two weeks after the stored data."""
    require_utc(spark)
    return shop.forecast_demand(stored_table(spark, tables_dir), ZONE, FORECAST_START)


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products that each user is likely to want next."""
    return recommend.recommend_products(stored_table(spark, tables_dir))
