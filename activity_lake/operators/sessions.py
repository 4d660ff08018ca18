"""Shopping sessions: one row per session, their paths, and products viewed together.

A crawler can keep one session open for a third of all rows. Every function
here first reduces such a session over many tasks, by time or by product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from activity_lake.functions.event_time import local_label
from activity_lake.operators.dedup import deduplicate
from activity_lake.schema import LABEL_COL

# Steps of a session path, in the order in which steps at the same instant count.
PATH_STEPS = ["view", "cart", "purchase"]

# Products of one session that one task pairs with as many others.
_PRODUCTS_AT_ONCE = 1000


def session_table(store: DataFrame, zone: str) -> DataFrame:
    """One row per session of the stored events, each event counted once.

    Repeated and resent events are reduced to one row first. A session is all
    rows of one ``user_session``, so one that crosses midnight stays whole;
    ``partition_date`` is the local day of its first event. Rows without a
    session are left out.
    """
    events = deduplicate(store.drop(LABEL_COL)).where("user_session is not null")
    bought = F.col("event_type") == "purchase"
    sessions = events.groupBy("user_session").agg(
        F.min("user_id").alias("user_id"),
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("product_id").alias("n_products"),
        F.count_if(bought).alias("n_purchases"),
        F.coalesce(F.sum(F.when(bought, F.round(F.col("price") * 100).cast("bigint"))), F.lit(0)).alias("revenue_cents"),
    )
    return sessions.withColumn(LABEL_COL, local_label("started_at", zone, "day"))


def _without_equal_neighbours(steps: Column) -> Column:
    return F.filter(steps, lambda step, i: (i == 0) | (step != F.get(steps, i - 1)))


def session_paths(store: DataFrame, zone: str) -> DataFrame:
    """Per local day, how many sessions took each path of views, carts and purchases.

    A path is a session's event types in time order, equal neighbours written
    once. A session is put together hour by hour: the steps of an hour are at most
    one per second and type, and shrink to their changes before the hours meet.
    """
    rank = F.array_position(F.array(*map(F.lit, PATH_STEPS)), F.col("event_type"))
    steps = store.where(F.col("event_type").isin(PATH_STEPS)).where("user_session is not null and event_time is not null")
    hours = steps.groupBy("user_session", F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.min("event_time").alias("first"),
        F.array_sort(F.collect_set(F.struct("event_time", rank.alias("rank"), "event_type"))).alias("steps"),
    )
    changes = _without_equal_neighbours(F.col("steps.event_type"))
    sessions = hours.select("user_session", "first", F.struct("hour", changes.alias("types")).alias("part"))
    sessions = sessions.groupBy("user_session").agg(
        F.min("first").alias("first"), F.flatten(F.array_sort(F.collect_list("part"))["types"]).alias("types")
    )
    path = F.array_join(_without_equal_neighbours(F.col("types")), ">")
    counts = (
        sessions.select(local_label("first", zone, "day").alias(LABEL_COL), path.alias("path"))
        .groupBy(LABEL_COL, "path")
        .agg(F.count(F.lit(1)).alias("n_sessions"))
    )
    day = Window.partitionBy(LABEL_COL)
    return counts.select(
        LABEL_COL,
        "path",
        "n_sessions",
        (F.col("n_sessions") / F.sum("n_sessions").over(day)).alias("share"),
        F.row_number().over(day.orderBy(F.desc("n_sessions"), "path")).alias("path_rank"),
    )


def also_viewed(store: DataFrame, top: int = 5) -> DataFrame:
    """For each product, the ``top`` others viewed in most of the same sessions.

    All sessions count, however long. The products of a session are dealt into
    blocks by hash, and each pair of blocks is joined on its own, so a session with
    many thousand products is spread over many tasks. Every pair is counted once and
    then turned both ways.
    """
    views = store.where("event_type = 'view' and user_session is not null and product_id is not null")
    seen = views.select("user_session", "product_id").distinct()
    long = (
        seen.groupBy("user_session")
        .agg(F.ceil(F.count(F.lit(1)) / _PRODUCTS_AT_ONCE).cast("int").alias("blocks"))
        .where("blocks > 1")
    )
    dealt = seen.join(long, "user_session", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("product_id"), "blocks").cast("int"))
    one = dealt.select(
        "user_session", F.col("block").alias("i"), F.explode(F.expr("sequence(block, blocks - 1)")).alias("j"),
        F.col("product_id").alias("a"),
    )
    other = dealt.select(
        "user_session", F.explode(F.expr("sequence(0, block)")).alias("i"), F.col("block").alias("j"),
        F.col("product_id").alias("b"),
    )
    pairs = one.join(other, ["user_session", "i", "j"]).where("i < j or a < b")
    counts = pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(
        F.count(F.lit(1)).alias("n_sessions")
    )
    turns = F.array(F.struct(F.col("a").alias("p"), F.col("b").alias("q")), F.struct(F.col("b").alias("p"), F.col("a").alias("q")))
    both = counts.select(F.inline(turns), "n_sessions")
    rank = F.row_number().over(Window.partitionBy("p").orderBy(F.desc("n_sessions"), "q"))
    return both.withColumn("position", rank).where(F.col("position") <= top).select(
        F.col("p").alias("product_id"), "position", F.col("q").alias("related_product_id"), "n_sessions"
    )
