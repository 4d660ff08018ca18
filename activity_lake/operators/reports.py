"""Reports over stored activity: daily totals, users, hourly counts, skew, products, retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from activity_lake.functions.event_time import local_wall_clock
from activity_lake.schema import LABEL_COL


def daily_activity_summary(table: DataFrame) -> DataFrame:
    """Per label: events, distinct non-null users, and purchase revenue in cents.

    Revenue sums ``round(price * 100)`` over rows whose ``event_type`` is
    exactly ``purchase``; null prices add nothing.
    """
    cents = F.when(F.col("event_type") == "purchase", F.round(F.col("price") * 100).cast("bigint"))
    return table.groupBy(LABEL_COL).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("user_id").alias("n_users"),
        F.coalesce(F.sum(cents), F.lit(0)).cast("bigint").alias("revenue_cents"),
    )


def approx_daily_users(table: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per label: estimated distinct non-null users from a mergeable HLL sketch.

    Sketches are built per task and merged, so the cost does not depend on
    how many rows one user makes. With ``lg_config_k=14`` the relative
    standard error is under 1%; small counts are kept as exact coupon lists.
    """
    return table.groupBy(LABEL_COL).agg(
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user_id"), lg_config_k)), F.lit(0)
        ).cast("double").alias("users_estimate")
    )


def hourly_event_counts(labelled: DataFrame) -> DataFrame:
    """Events per (label, event_type) as written; nulls form their own groups."""
    return labelled.groupBy(LABEL_COL, "event_type").agg(F.count(F.lit(1)).alias("n_events"))


def partition_skew(store: DataFrame) -> DataFrame:
    """Per label: rows, the user with most rows (smallest id on ties), and its share.

    Counted per (label, user) first, so the heaviest user is reduced on the
    map side before the per-label pick.
    """
    per_user = store.groupBy(LABEL_COL, "user_id").agg(F.count(F.lit(1)).alias("_n"))
    best = F.max(
        F.when(F.col("user_id").isNotNull(), F.struct(F.col("_n").alias("n"), (-F.col("user_id").cast("bigint")).alias("neg")))
    )
    per_label = per_user.groupBy(LABEL_COL).agg(F.sum("_n").alias("n_rows"), best.alias("_top"))
    return per_label.select(
        LABEL_COL,
        F.col("n_rows").cast("bigint"),
        (-F.col("_top.neg")).cast("int").alias("top_user_id"),
        F.coalesce(F.col("_top.n"), F.lit(0)).cast("bigint").alias("top_user_rows"),
        (F.coalesce(F.col("_top.n"), F.lit(0)) / F.col("n_rows")).cast("double").alias("top_share"),
    )


def funnel_by_day(store: DataFrame) -> DataFrame:
    """Per label: sessions, and sessions that viewed, carted and purchased.

    Event types count as written, so only exact ``view``, ``cart`` and
    ``purchase`` mark a stage. Rows without a session are left out. A
    session that spans two labels counts on each. Sessions are reduced
    first (partial aggregation per label and session), then counted.
    """
    per_session = (
        store.where(F.col("user_session").isNotNull())
        .groupBy(LABEL_COL, "user_session")
        .agg(
            F.max((F.col("event_type") == "view").cast("int")).alias("_v"),
            F.max((F.col("event_type") == "cart").cast("int")).alias("_c"),
            F.max((F.col("event_type") == "purchase").cast("int")).alias("_p"),
        )
    )
    counts = per_session.groupBy(LABEL_COL).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.sum(F.coalesce("_v", F.lit(0))).cast("bigint").alias("n_viewed"),
        F.sum(F.coalesce("_c", F.lit(0))).cast("bigint").alias("n_carted"),
        F.sum(F.coalesce("_p", F.lit(0))).cast("bigint").alias("n_purchased"),
    )
    return counts.withColumn(
        "purchase_rate",
        F.when(F.col("n_viewed") > 0, F.col("n_purchased") / F.col("n_viewed")).cast("double"),
    )


def category_daily_revenue(store: DataFrame) -> DataFrame:
    """Per label and top-level category: purchases and their revenue in cents.

    The top-level category is the text of ``category_code`` before the first
    dot; a null code is its own group. Only rows whose ``event_type`` is
    exactly ``purchase`` count; null prices add no revenue.
    """
    purchases = store.where(F.col("event_type") == "purchase")
    top = F.substring_index(F.col("category_code"), ".", 1)
    return purchases.groupBy(LABEL_COL, top.alias("top_category")).agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.coalesce(F.sum(F.round(F.col("price") * 100).cast("bigint")), F.lit(0)).cast("bigint").alias("revenue_cents"),
    )


def crawler_share_by_day(store: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Per label: rows made by heavy view-only users, to set bot traffic apart.

    A heavy view-only user of a label makes at least ``min_share`` of the
    label's rows and has no row there other than an exact ``view``. Rows
    are counted per (label, user) first; the per-label totals (one row per
    label) are then joined back, so no label's users are gathered in one
    task. Rows without a user never count as heavy.
    """
    per_user = store.groupBy(LABEL_COL, "user_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.coalesce(F.col("event_type") != "view", F.lit(True))).alias("_other"),
    )
    totals = per_user.groupBy(LABEL_COL).agg(F.sum("_n").alias("n_rows"))
    bounds = totals.select(F.col(LABEL_COL).alias("_label"), F.col("n_rows").alias("_total"))
    heavy = (
        per_user.join(bounds, per_user[LABEL_COL].eqNullSafe(bounds["_label"]))
        .where(
            F.col("user_id").isNotNull()
            & (F.col("_other") == 0)
            & (F.col("_n") >= F.lit(min_share) * F.col("_total"))
        )
        .groupBy(F.col(LABEL_COL).alias("_heavy_label"))
        .agg(F.count(F.lit(1)).alias("n_heavy_users"), F.sum("_n").alias("heavy_rows"))
    )
    return (
        totals.join(heavy, totals[LABEL_COL].eqNullSafe(heavy["_heavy_label"]), "left")
        .select(
            LABEL_COL,
            F.col("n_rows").cast("bigint"),
            F.coalesce("n_heavy_users", F.lit(0)).cast("bigint").alias("n_heavy_users"),
            F.coalesce("heavy_rows", F.lit(0)).cast("bigint").alias("heavy_rows"),
            (F.coalesce("heavy_rows", F.lit(0)) / F.col("n_rows")).cast("double").alias("heavy_share"),
        )
    )


def product_catalog(store: DataFrame) -> DataFrame:
    """The latest known category, brand and price of each product, each found on its own.

    A null in a newer row does not hide an older value. Values without a time are
    older than all others; of several values at the latest time the smallest counts.
    """
    age = F.coalesce(-F.unix_micros("event_time"), F.lit(2**63 - 1))

    def latest(column: str):
        known = F.when(F.col(column).isNotNull(), F.struct(age.alias("age"), F.col(column).alias("value")))
        return F.min(known)["value"].alias(column)

    return store.where("product_id is not null").groupBy("product_id").agg(
        *map(latest, ["category_id", "category_code", "brand", "price"]),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def weekly_retention(store: DataFrame, zone: str) -> DataFrame:
    """Of the users first seen in each local week, how many are active in each later week.

    Each user is reduced to the set of their active weeks, so no self-join is needed
    and repeated rows change nothing.
    """
    week = F.trunc(local_wall_clock("event_time", zone).cast("date"), "week")
    users = (
        store.where("user_id is not null and event_time is not null")
        .groupBy("user_id")
        .agg(F.collect_set(week).alias("weeks"))
        .select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week"))
    )
    counts = users.groupBy("cohort", (F.datediff("week", "cohort") / 7).cast("int").alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("n_users")
    )
    # Every user of a cohort is active in its first week.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("n_users"))).over(Window.partitionBy("cohort"))
    return counts.select(
        F.date_format("cohort", "yyyy-MM-dd").alias("cohort_week"), "weeks_later", "n_users", (F.col("n_users") / size).alias("share")
    )
