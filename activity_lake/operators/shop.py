"""Reports for the shop: open carts, best sellers, price history, buyer segments and expected demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from activity_lake.functions.event_time import local_wall_clock
from activity_lake.operators.dedup import deduplicate
from activity_lake.schema import LABEL_COL

#: Scores of a buyer run from 1 to this number.
TOP_SCORE = 5

# Buckets per measure into which the values of buyers are cut for counting.
_BUCKETS = 200


def _purchases(store: DataFrame) -> DataFrame:
    """Purchases with a time, each event once, whatever partitions its copies lie in."""
    bought = store.drop(LABEL_COL).where("event_type = 'purchase' and event_time is not null")
    return deduplicate(bought)


def _top_category() -> Column:
    return F.substring_index("category_code", ".", 1).alias("category")


def abandoned_carts(store: DataFrame) -> DataFrame:
    """Products that users put into their cart and neither bought nor removed since.

    A purchase or removal at the instant of the latest cart event closes the cart
    too. ``price`` is that of the latest cart event; of several at that instant the
    smallest, and null only if all are null. Each user and product is reduced in one
    partial aggregation, so repeated rows change nothing.
    """
    price = F.struct((-F.unix_micros("event_time")).alias("age"), F.col("price").isNull().alias("unknown"), "price", "event_time")
    closing = F.col("event_type").isin("remove_from_cart", "purchase")
    return (
        store.where(F.col("event_type").isin("cart", "remove_from_cart", "purchase"))
        .where("user_id is not null and product_id is not null and event_time is not null")
        .groupBy("user_id", "product_id")
        .agg(
            F.min(F.when(F.col("event_type") == "cart", price)).alias("cart"),
            F.max(F.when(closing, F.col("event_time"))).alias("closed_at"),
        )
        .where("cart is not null and (closed_at is null or closed_at < cart.event_time)")
        .select("user_id", "product_id", F.col("cart.event_time").alias("carted_at"), "cart.price")
    )


def best_sellers(store: DataFrame, zone: str, top: int = 10) -> DataFrame:
    """The ``top`` products of each local week and top-level category by number of purchases.

    Weeks start on Monday. Ties go to the smaller product id; purchases without a
    category form a group of their own.
    """
    week = F.date_format(F.trunc(local_wall_clock("event_time", zone).cast("date"), "week"), "yyyy-MM-dd")
    counts = (
        _purchases(store)
        .where("product_id is not null")
        .groupBy(week.alias("week"), _top_category(), "product_id")
        .agg(F.count(F.lit(1)).alias("n_purchases"))
    )
    rank = F.row_number().over(Window.partitionBy("week", "category").orderBy(F.desc("n_purchases"), "product_id"))
    ranked = counts.withColumn("position", rank).where(F.col("position") <= top)
    return ranked.select("week", "category", "position", "product_id", "n_purchases")


def price_history(store: DataFrame) -> DataFrame:
    """The prices of each product with the span of time in which each applied.

    Every event with a price counts; of several prices at one instant the smallest
    does. A span ends where the next one starts, the last one is open. A day of a
    product shrinks to its price changes before the days meet, so a product with a
    third of all events is spread over many tasks.
    """
    prices = (
        store.where("product_id is not null and event_time is not null and price is not null and not isnan(price)")
        .groupBy("product_id", "event_time")
        .agg(F.min("price").alias("price"))
        .withColumn("day", F.to_date("event_time"))
    )

    def changes(rows: DataFrame, *group: str) -> DataFrame:
        before = F.lag("price").over(Window.partitionBy(*group).orderBy("event_time"))
        return rows.withColumn("before", before).where("before is null or before <> price")

    spans = changes(changes(prices, "product_id", "day"), "product_id")
    until = F.lead("event_time").over(Window.partitionBy("product_id").orderBy("event_time"))
    return spans.select("product_id", "price", F.col("event_time").alias("valid_from"), until.alias("valid_to"))


def buyers(store: DataFrame) -> DataFrame:
    """Per user with a purchase: the last one, how many, and their revenue in cents."""
    cents = F.when(~F.isnan("price"), F.round(F.col("price") * 100).cast("bigint"))
    return (
        _purchases(store)
        .where("user_id is not null")
        .groupBy("user_id")
        .agg(
            F.max("event_time").alias("last_purchase"),
            F.count(F.lit(1)).alias("n_purchases"),
            F.coalesce(F.sum(cents), F.lit(0)).alias("revenue_cents"),
        )
    )


def score_buyers(found: DataFrame) -> DataFrame:
    """``found`` (see ``buyers``) with scores for recency, frequency and monetary value.

    A score is 1 plus the whole part of ``5 * b / n``, with ``b`` of the ``n`` buyers
    below the buyer's value, so equal values score equally. It follows from the four
    values at which each score starts. These are exact: values are counted, cut into
    buckets at approximate quantiles, and summed up within each bucket, so no task
    sorts all buyers. ``found`` is read three times and should be a written table.
    """
    measures = {
        "recency": F.unix_micros("last_purchase"),
        "frequency": F.col("n_purchases"),
        "monetary": F.col("revenue_cents"),
    }
    each = F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()])
    counts = found.select(F.inline(each)).groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    cuts = [i / _BUCKETS for i in range(1, _BUCKETS)]
    # At most one row per measure. Any cuts give the right result; they only share out the work.
    bounds = counts.groupBy("measure").agg(F.percentile_approx("value", cuts).alias("cuts")).collect()
    spark = found.sparkSession
    bounds = F.broadcast(spark.createDataFrame([tuple(row) for row in bounds], "measure string, cuts array<bigint>"))
    cut = counts.join(bounds, "measure").withColumn("bucket", F.size(F.filter("cuts", lambda c: c < F.col("value"))))
    totals = cut.groupBy("measure", "bucket").agg(F.sum("n").alias("held"))
    in_order = Window.partitionBy("measure").orderBy("bucket")
    totals = totals.select(
        "measure", "bucket", (F.sum("held").over(in_order) - F.col("held")).alias("before"),
        F.sum("held").over(Window.partitionBy("measure")).alias("all"),
    )
    upto = F.sum("n").over(Window.partitionBy("measure", "bucket").orderBy("value"))
    placed = cut.withColumn("upto", upto).join(totals, ["measure", "bucket"]).withColumn("upto", F.col("before") + F.col("upto"))

    def last_below(score: int) -> Column:
        """The greatest value that does not reach ``score``."""
        place = F.ceil(F.lit(score - 1) * F.col("all") / TOP_SCORE)
        return F.max(F.when((F.col("upto") - F.col("n") < place) & (place <= F.col("upto")), F.col("value")))

    steps = [last_below(score).alias(str(score)) for score in range(2, TOP_SCORE + 1)]
    starts = {row["measure"]: row[1:] for row in placed.groupBy("measure").agg(*steps).collect()}
    scores = [
        sum(((value > below).cast("int") for below in starts.get(name, ())), F.lit(1)).alias(name)
        for name, value in measures.items()
    ]
    return found.select("*", *scores)


def forecast_demand(store: DataFrame, zone: str, first_day: dt.date, days: int = 14, weeks: int = 8) -> DataFrame:
    """Purchases to expect per top-level category on each of ``days`` days from ``first_day``.

    A category's level is its median week among the last ``weeks`` ones before
    ``first_day``, so that a week of sales does not raise it. A day gets half of its share
    of the week from all purchases of its weekday in that time and half evenly.
    Categories without recent purchases are expected to have none.
    """
    day = local_wall_clock("event_time", zone).cast("date")
    age = F.datediff(F.lit(first_day), day)
    sold = _purchases(store).select(_top_category(), age.alias("age")).where("age > 0")
    recent = F.col("age") <= 7 * weeks
    by_week = F.array(*[F.count_if(F.col("age").between(7 * k + 1, 7 * k + 7)) for k in range(weeks)])
    # The first day forecast is a multiple of 7 days after its own weekday.
    by_weekday = F.array(*[F.count_if(recent & (F.pmod(-F.col("age"), F.lit(7)) == i)) for i in range(7)])
    level = (F.get("by_week", F.lit((weeks - 1) // 2)) + F.get("by_week", F.lit(weeks // 2))) / 14
    own = F.get("by_weekday", F.pmod("ahead", F.lit(7)))
    share = F.when(F.col("total") > 0, 0.5 + 3.5 * own / F.col("total")).otherwise(1.0)
    return (
        sold.groupBy("category")
        .agg(F.array_sort(by_week).alias("by_week"), by_weekday.alias("by_weekday"), F.count_if(recent).alias("total"))
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .select(
            "category",
            F.date_format(F.date_add(F.lit(first_day), F.col("ahead")), "yyyy-MM-dd").alias("forecast_date"),
            (level * share).alias("n_purchases"),
        )
    )
