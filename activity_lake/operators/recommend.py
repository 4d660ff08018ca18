"""Product recommendations learned from what users view, put into their carts and buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from activity_lake.operators.dedup import deduplicate
from activity_lake.operators.reports import product_catalog
from activity_lake.schema import LABEL_COL

#: How much each kind of event tells about a user's interest in a product.
INTEREST = {"view": 1.0, "cart": 3.0, "purchase": 5.0}


def interests(store: DataFrame) -> DataFrame:
    """Per user and product, the summed ``INTEREST`` of their events, each event counted once.

    The sum counts by its logarithm, so that a crawler's thousand views of a product
    do not outweigh everybody else.
    """
    events = store.drop(LABEL_COL).where("user_id is not null and product_id is not null")
    events = deduplicate(events.where(F.col("event_type").isin(*INTEREST)))
    weight = F.create_map(*[F.lit(x) for pair in INTEREST.items() for x in pair])[F.col("event_type")]
    return events.groupBy("user_id", "product_id").agg(F.log1p(F.sum(weight)).alias("interest"))


def taste_prior(touched: DataFrame) -> float:
    """How many products of an average user a user's own ones have to outweigh.

    ``touched`` holds per user and category the number of products (``own``), that of
    the user (``all``) and the category's usual share. The less users differ beyond
    chance, the larger the prior; it is the moment estimate for a Dirichlet
    distribution of tastes. Where they do not differ at all it is practically endless.
    """
    endless = 1e9
    # Over all categories of a user: (own - all * usual) ** 2, less the part that every user has.
    spread = F.col("own") * (F.col("own") - 2 * F.col("all") * F.col("usual"))
    shares = touched.groupBy("category").agg(F.first("usual").alias("usual")).agg(F.sum(F.col("usual") ** 2)).first()[0]
    users = touched.groupBy("user_id").agg(F.sum(spread).alias("spread"), F.first("all").alias("all"))
    found = users.agg(F.sum("spread"), F.sum("all"), F.sum(F.col("all") ** 2)).first()
    if found[0] is None:
        return endless
    spread, once, squared = found[0] + found[2] * shares, found[1] * (1 - shares), found[2] * (1 - shares)
    return min(endless, max(0.0, squared - spread) / (spread - once)) if spread > once else endless


def recommend_products(store: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products that each user is likely to want next, best first.

    The score is the probability that the user's next interest is the product: that of
    its category for the user times that of the product within the category. A user's
    categories start from those of all users, which weigh as much as ``taste_prior``
    finds right, so users get what fits them where tastes differ and what sells where
    they do not. A category gains for users who have touched it. The best products of
    these categories and of all together therefore hold every user's best, and no other
    pair of user and product is looked at. Products that a user knows may come again.
    """
    categories = product_catalog(store).select("product_id", F.coalesce("category_id", F.lit(-1)).alias("category"))
    known = interests(store).join(categories, "product_id")
    products = known.groupBy("category", "product_id").agg(F.sum("interest").alias("interest"), F.count(F.lit(1)).alias("n"))
    sums = products.groupBy("category").agg(F.sum("interest").alias("sum"), F.sum("n").alias("n"))
    total = sums.agg(F.sum("n")).first()[0]
    if total is None:
        return store.sparkSession.createDataFrame([], "user_id int, position int, product_id int, score double")
    sums = sums.select("category", "sum", (F.col("n") / total).alias("usual"))
    place = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("interest"), "product_id"))
    best = products.withColumn("place", place).where(F.col("place") <= top).join(sums, "category")
    best = best.select("category", "product_id", (F.col("interest") / F.col("sum")).alias("within"), "usual")

    counts = known.groupBy("user_id", "category").agg(F.count(F.lit(1)).alias("own"))
    users = counts.groupBy("user_id").agg(F.sum("own").alias("all"))
    touched = counts.join(users, "user_id")
    prior = taste_prior(touched.join(sums, "category"))
    # As many rows as are recommended to one user.
    overall = best.orderBy(F.desc(F.col("within") * F.col("usual")), "product_id").limit(top).collect()
    listed = F.array(*[F.struct(*[F.lit(row[c]).alias(c) for c in ("product_id", "within", "usual")]) for row in overall])
    everywhere = users.select("user_id", F.lit(0).cast("bigint").alias("own"), "all", F.inline(listed))
    fitting = touched.join(best, "category").select("user_id", "own", "all", "product_id", "within", "usual")
    score = F.col("within") * (F.col("own") + prior * F.col("usual")) / (F.col("all") + prior)
    # A product found both ways has its higher score from the user's own category.
    scored = fitting.unionByName(everywhere).groupBy("user_id", "product_id").agg(F.max(score).alias("score"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id"))
    return scored.withColumn("position", rank).where(F.col("position") <= top).select("user_id", "position", "product_id", "score")
