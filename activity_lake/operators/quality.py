"""Data-quality checks on raw activity rows and on the store.

Every check is an aggregation with partial (map-side) aggregation, or a
union of both sides followed by one grouping, so no group of rows is ever
gathered in one task and no join pairs rows within a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_lake.functions.event_time import local_label, parse_event_time_col, utc_month_name
from activity_lake.functions.periods import file_period, period_month_index
from activity_lake.operators.dedup import survivor_struct
from activity_lake.schema import (
    EVENT_COLUMNS,
    LABEL_COL,
    MERGE_KEY,
    STORE_COLUMNS,
    SURVIVOR_ORDER,
    TIME_COL,
)


def quarantine_bad_rows(raw: DataFrame, time_col: str = TIME_COL) -> DataFrame:
    """Raw rows whose event time the parse rule cannot read, with a reason.

    ``reason`` is ``missing`` for null or blank text, else ``unreadable``.
    All raw columns are returned untouched.
    """
    text = F.col(time_col)
    blank = text.isNull() | (F.trim(text) == "")
    return raw.where(parse_event_time_col(time_col).isNull()).withColumn(
        "reason", F.when(blank, "missing").otherwise("unreadable")
    )


def duplicate_keys(events: DataFrame, key: Sequence[str] = MERGE_KEY) -> DataFrame:
    """Event keys held by two or more rows, with row and distinct-version counts.

    Rows are first counted per distinct version (all event columns), then
    versions are counted per key: two partial aggregations, so a key with
    many repeats is reduced before any shuffle.
    """
    key = list(key)
    versions = events.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(*key)
        .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") > 1)
        .select(*key, F.col("n_rows").cast("bigint"), F.col("n_versions").cast("bigint"))
    )


def late_rows(raw: DataFrame, source_col: str = "source_file", time_col: str = TIME_COL) -> DataFrame:
    """Rows per (file period, event period) pair that differ; unreadable times left out."""
    parsed = raw.select(file_period(source_col).alias("file_period"), parse_event_time_col(time_col).alias("_ts"))
    rows = parsed.select("file_period", utc_month_name("_ts").alias("event_period")).where(F.col("event_period").isNotNull() & (F.col("file_period") != F.col("event_period")))
    return rows.groupBy("file_period", "event_period").agg(F.count(F.lit(1)).alias("n_rows"))


def shared_partitions(labelled: DataFrame, source_col: str = "source_file") -> DataFrame:
    """Non-null labels fed by two or more file periods, periods in calendar order."""
    per = labelled.where(F.col(LABEL_COL).isNotNull()).groupBy(
        LABEL_COL, file_period(source_col).alias("period")
    ).agg(F.count(F.lit(1)).alias("_n"))
    ordered = F.sort_array(F.collect_list(F.struct(period_month_index("period").alias("o"), F.col("period").alias("p"))))
    return (
        per.groupBy(LABEL_COL)
        .agg(ordered.alias("_ps"), F.sum("_n").alias("n_rows"))
        .where(F.size("_ps") >= 2)
        .select(LABEL_COL, F.transform("_ps", lambda s: s["p"]).alias("periods"), F.col("n_rows").cast("bigint"))
    )


def period_load_report(raw: DataFrame, zone: str = "Asia/Seoul", source_col: str = "source_file") -> DataFrame:
    """Per file period: files, rows, unreadable times, late rows and Seoul days fed.

    A first aggregation reduces the rows to one per (period, file, label);
    the distinct counts run on that small result.
    """
    parsed = parse_event_time_col(TIME_COL)
    base = raw.select(
        file_period(source_col).alias("period"),
        F.col(source_col).alias("_file"),
        parsed.alias("_ts"),
    ).select(
        "period",
        "_file",
        local_label("_ts", zone, "day").alias("_label"),
        F.col("_ts").isNull().alias("_bad"),
        (F.col("_ts").isNotNull() & (utc_month_name("_ts") != F.col("period"))).alias("_other"),
    )
    step = base.groupBy("period", "_file", "_label").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if("_bad").alias("_nb"),
        F.count_if("_other").alias("_no"),
    )
    return step.groupBy("period").agg(
        F.countDistinct("_file").alias("n_files"),
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.sum("_nb").cast("bigint").alias("n_bad_time"),
        F.sum("_no").cast("bigint").alias("n_other_month"),
        F.countDistinct("_label").alias("n_labels"),
        F.min("_label").alias("first_label"),
        F.max("_label").alias("last_label"),
    )


def null_profile(raw: DataFrame, columns: Sequence[str] = EVENT_COLUMNS, source_col: str = "source_file") -> DataFrame:
    """Per file period and column: rows and null values. Empty text is not null."""
    columns = list(columns)
    counts = raw.groupBy(file_period(source_col).alias("period")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    )
    return counts.unpivot(["period", "n_rows"], columns, "column_name", "n_null").select(
        "period", "column_name", F.col("n_rows").cast("bigint"), F.col("n_null").cast("bigint")
    )


def check_store_labels(store: DataFrame, zone: str = "Asia/Seoul", grain: str = "day") -> DataFrame:
    """Stored rows whose label differs from the label of their event time."""
    expected = local_label(TIME_COL, zone, grain)
    return store.withColumn("expected_label", expected).where(
        ~F.col(LABEL_COL).eqNullSafe(F.col("expected_label"))
    )


def reconcile_partition_counts(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Per label on either side: source rows, stored rows and their difference."""
    both = source.select(LABEL_COL, F.lit(1).alias("_s"), F.lit(0).alias("_t")).unionByName(
        stored.select(LABEL_COL, F.lit(0).alias("_s"), F.lit(1).alias("_t"))
    )
    return both.groupBy(LABEL_COL).agg(
        F.sum("_s").cast("bigint").alias("n_source"), F.sum("_t").cast("bigint").alias("n_stored")
    ).withColumn("diff", F.col("n_stored") - F.col("n_source"))


def reconcile_store_rows(source: DataFrame, stored: DataFrame, columns: Sequence[str] = STORE_COLUMNS) -> DataFrame:
    """Distinct rows whose count differs between the two sides, nulls equal.

    Both sides are stacked and grouped once on all columns, which Spark
    pre-aggregates on the map side; no join is needed.
    """
    columns = list(columns)
    both = source.select(*columns, F.lit(1).alias("_s"), F.lit(0).alias("_t")).unionByName(
        stored.select(*columns, F.lit(0).alias("_s"), F.lit(1).alias("_t"))
    )
    return (
        both.groupBy(*columns)
        .agg(F.sum("_s").cast("bigint").alias("n_source"), F.sum("_t").cast("bigint").alias("n_stored"))
        .where(F.col("n_source") != F.col("n_stored"))
    )


def merge_preview(
    incoming: DataFrame,
    stored: DataFrame,
    key: Sequence[str] = MERGE_KEY,
    order: Sequence[str] = SURVIVOR_ORDER,
) -> DataFrame:
    """Per touched label: rows stored, arriving, remaining, and new or changed events.

    ``stored`` should already be limited to the labels ``incoming`` touches.
    A key is changed when it is on both sides and its survivor (incoming
    first, then the survivor order) equals none of its stored rows.

    Rows are first grouped into distinct versions, remembering which side
    holds each; the survivor of a key is then the least version, incoming
    versions first. Two aggregations, no join.
    """
    keyed = list(key) + [LABEL_COL]
    both = incoming.select(*STORE_COLUMNS, F.lit(True).alias("_in")).unionByName(
        stored.select(*STORE_COLUMNS, F.lit(False).alias("_in"))
    )
    versions = both.groupBy(*STORE_COLUMNS).agg(
        F.count_if("_in").alias("_ni"),
        F.count_if(~F.col("_in")).alias("_ns"),
    ).withColumn("_vrank", F.when(F.col("_ni") > 0, 0).otherwise(1)).withColumn(
        "_stored", F.col("_ns") > 0
    )
    per_key = versions.groupBy(*keyed).agg(
        F.sum("_ni").alias("_ni"),
        F.sum("_ns").alias("_ns"),
        F.min(survivor_struct(order, ["_stored"], "_vrank")).alias("_best"),
    )
    both_sides = (F.col("_ni") > 0) & (F.col("_ns") > 0)
    return per_key.groupBy(LABEL_COL).agg(
        F.sum("_ns").cast("bigint").alias("n_stored"),
        F.sum("_ni").cast("bigint").alias("n_incoming"),
        F.count(F.lit(1)).alias("n_after"),
        F.count_if(F.col("_ns") == 0).alias("n_new"),
        F.count_if(both_sides & ~F.col("_best._row._stored")).alias("n_changed"),
    )


def sessions_across_days(labelled: DataFrame, source_col: str = "source_file") -> DataFrame:
    """Sessions whose rows fall on two or more labels or come from two or more file periods.

    Per non-null session: rows, distinct non-null labels, distinct file
    periods, and the first and last label. Rows are first reduced per
    (session, label, period), so a session with millions of rows is
    pre-aggregated before its own group is formed.
    """
    step = (
        labelled.where(F.col("user_session").isNotNull())
        .groupBy("user_session", LABEL_COL, file_period(source_col).alias("_period"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per = step.groupBy("user_session").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.countDistinct(LABEL_COL).alias("n_days"),
        F.countDistinct("_period").alias("n_periods"),
        F.min(LABEL_COL).alias("first_label"),
        F.max(LABEL_COL).alias("last_label"),
    )
    return per.where((F.col("n_days") >= 2) | (F.col("n_periods") >= 2))


def price_changes(source: DataFrame, stored: DataFrame, key: Sequence[str] = MERGE_KEY) -> DataFrame:
    """Events on both sides whose set of prices differs between the files and the store.

    Per merge key and label present on both sides: row counts, price range
    on each side, and how many price values only one side has (null counts
    as a value). Rows are grouped by (key, label, price) first and then by
    key, so no price list is ever gathered.
    """
    keyed = list(key) + [LABEL_COL]
    both = source.select(*keyed, "price", F.lit(1).alias("_s"), F.lit(0).alias("_t")).unionByName(
        stored.select(*keyed, "price", F.lit(0).alias("_s"), F.lit(1).alias("_t"))
    )
    per_price = both.groupBy(*keyed, "price").agg(F.sum("_s").alias("_s"), F.sum("_t").alias("_t"))
    src_price = F.when(F.col("_s") > 0, F.col("price"))
    sto_price = F.when(F.col("_t") > 0, F.col("price"))
    per_key = per_price.groupBy(*keyed).agg(
        F.sum("_s").cast("bigint").alias("n_source"),
        F.sum("_t").cast("bigint").alias("n_stored"),
        F.min(src_price).alias("source_min_price"),
        F.max(src_price).alias("source_max_price"),
        F.min(sto_price).alias("stored_min_price"),
        F.max(sto_price).alias("stored_max_price"),
        F.count_if((F.col("_s") > 0) & (F.col("_t") == 0)).alias("n_prices_only_source"),
        F.count_if((F.col("_t") > 0) & (F.col("_s") == 0)).alias("n_prices_only_stored"),
    )
    return per_key.where(
        (F.col("n_source") > 0)
        & (F.col("n_stored") > 0)
        & ((F.col("n_prices_only_source") > 0) | (F.col("n_prices_only_stored") > 0))
    )
