"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. A budget above the source's size is spent
on complete epochs first; the rest buys a fraction of the source, chosen by
Efraimidis-Spirakis sampling: every document draws an exponential key whose
rate is its quality weight, and documents are taken in key order until their
prefix sum of words reaches the budget. Keys come from a hash, so reruns agree.

The prefix sum needs no source in one task: the n documents of a source fall into
about sqrt(n) ordered buckets of sqrt(n) keys, bucket totals locate the bucket in
which the budget runs out, and only that bucket is sorted.

Where the next document is too large for what is left of the budget, sampling goes
on in rounds among the documents that still bring the sum nearer to the target, until
there are none. A round leaves at most half a document of the one before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from activity_lake.llm.intermediate import saved

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3


def quality_weight(text: Column) -> Column:
    """Share of a text's characters that are letters or spaces, at least 0.1."""
    plain = F.char_length(F.regexp_replace(text, r"[^\p{L}\s]+", ""))
    return F.greatest(F.lit(0.1), F.coalesce(F.try_divide(plain, F.char_length(text)), F.lit(0.1)))


def word_count(text: Column) -> Column:
    """Words of a text, as parted by space, tab and line breaks; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``, each source's budget in words.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the words of all sources. A target stops at ``MOST_EPOCHS`` times its source;
    what it cannot take is shared by the others by weight. Sources that reach
    their stop first are those with the least size per weight, so one pass in
    that order settles all of them. The table has a row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_stop = Window.orderBy("stop_level", F.col("source").asc_nulls_last())
    before = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    after = by_stop.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("stop", MOST_EPOCHS * F.col("source_size"))
        .withColumn("stop_level", F.col("stop") / F.col("weight"))
        # Words per unit of weight if every source from this one on is below its stop.
        .withColumn(
            "level",
            (F.sum("source_size").over(everything) - F.coalesce(F.sum("stop").over(before), F.lit(0)))
            / F.sum("weight").over(after),
        )
        # The first source that stays below its stop sets the level for all that do.
        .withColumn("open", F.when(F.col("level") <= F.col("stop_level"), F.col("stop_level")))
        .withColumn("shared", F.min_by("level", "open").over(everything))
        .withColumn("target", F.least(F.col("stop").cast("double"), F.col("shared") * F.col("weight")))
        .select("source", "source_size", "target")
    )


#: What each round took of a source: documents below a size, up to a key.
_ROUNDS = "array<struct<below:double,last_key:double>>"


def _chosen() -> Column:
    """Whether some round took the document with this ``size`` and ``key``."""
    return F.exists("rounds", lambda one: (F.col("size") < one["below"]) & (F.col("key") <= one["last_key"]))


def _next_round(slim: DataFrame, plan: DataFrame) -> DataFrame | None:
    """``plan`` after one more round of sampling, or None if no document brings a source nearer to its target.

    ``slim`` has source, size and key of all documents; ``plan`` a row per source with
    its remaining ``budget`` and the ``rounds`` so far.
    """
    # Exponential keys of rate 1 spread evenly over the buckets.
    bucket = F.floor((1 - F.exp(-F.col("key"))) * F.col("buckets"))
    open_ = slim.filter("size > 0").join(plan, F.col("source").eqNullSafe(F.col("of"))).filter("size < 2 * budget")
    placed = open_.filter(~_chosen()).select("of", "budget", "size", "key", bucket.alias("bucket"))
    in_order = Window.partitionBy("of").orderBy("bucket")
    totals = placed.groupBy("of", "budget", "bucket").agg(F.sum("size").alias("words"), F.max("key").alias("highest"))
    totals = saved(totals.withColumn("before", F.sum("words").over(in_order) - F.col("words")).filter("before <= budget"))
    if totals.isEmpty():
        return None
    # The last bucket that begins within the budget is the one in which it runs out, if it does.
    cut = totals.groupBy(F.col("of").alias("cut_of")).agg(
        F.max_by(F.struct("bucket", "before"), "bucket").alias("cut"), F.max("bucket").alias("cut_bucket")
    )
    by_key = Window.partitionBy("of").orderBy("key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    alike = Window.partitionBy("of", "key")
    edge = (
        placed.join(cut, F.col("of").eqNullSafe(F.col("cut_of")) & (F.col("bucket") == F.col("cut_bucket")))
        .withColumn("reached", F.col("cut.before") + F.sum("size").over(by_key))
        .withColumn("nearer", F.col("reached") - F.sum("size").over(alike) / 2 <= F.col("budget"))
        .groupBy("of")
        .agg(F.max(F.when(F.col("nearer"), F.struct("key", F.col("reached").alias("taken")))).alias("inside"))
    )
    # Where not even the first document of that bucket is taken, the round ends with the bucket before.
    whole = totals.join(cut.select("cut_of", "cut_bucket"), F.col("of").eqNullSafe(F.col("cut_of"))).filter("bucket < cut_bucket")
    whole = whole.groupBy("of").agg(F.max(F.struct(F.col("highest").alias("key"), (F.col("before") + F.col("words")).alias("taken"))).alias("full"))
    ends = edge.join(whole.withColumnRenamed("of", "full_of"), F.col("of").eqNullSafe(F.col("full_of")), "left")
    ends = ends.select(F.col("of").alias("end_of"), F.coalesce("inside", "full").alias("end"))
    taken = F.struct((2 * F.col("budget")).alias("below"), F.col("end.key").alias("last_key"))
    # A source from which a round takes nothing, as repeated rows go together, is done.
    left = F.when(F.col("end").isNotNull(), F.col("budget") - F.col("end.taken")).otherwise(0.0)
    return saved(
        plan.join(ends, F.col("of").eqNullSafe(F.col("end_of")), "left").select(
            *(name for name in plan.columns if name not in ("budget", "rounds")),
            left.alias("budget"),
            F.when(F.col("end").isNotNull(), F.array_append("rounds", taken)).otherwise(F.col("rounds")).alias("rounds"),
        )
    )


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 1,
) -> DataFrame:
    """Every row of ``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` says how often the mix takes the document, 0 to ``MOST_EPOCHS``
    times. A null source is a source of its own. Null and blank texts have no
    words and are never taken. No document that the mix leaves out would bring its
    source nearer to the target. Repeated rows share their key and are taken together.
    A column of ``docs`` that is named like a result column, in any case, is replaced.
    """
    text = F.col(f"`{text_column}`").cast("string")
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(f"`{id_column}`"), text), F.lit(1 << 52))
    key = -F.log((draw + 0.5) / (1 << 52)) / quality_weight(text)
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    keyed = docs.select(
        row.alias("row"), F.col(f"`{source_column}`").alias("source"), word_count(text).alias("size"), key.alias("key")
    )
    slim = saved(keyed.select("source", "size", "key"))

    # Sources without words have their turn in the weights too.
    sources = slim.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("rows"))
    targets = source_targets(sources.select("source", "source_size")).withColumnRenamed("source", "of")
    plan = saved(
        sources.filter("source_size > 0")
        .join(targets.drop("source_size"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("epochs", F.floor(F.col("target") / F.col("source_size")))
        .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumn("buckets", F.ceil(F.sqrt("rows")))
        .withColumn("rounds", F.array().cast(_ROUNDS))
        .drop("rows", "source")
    )
    while (further := _next_round(slim, plan)) is not None:
        plan = further
    copies = F.when(F.col("size") > 0, F.col("epochs") + F.coalesce(_chosen(), F.lit(False)).cast("long"))
    results = {
        "size": F.col("size"),
        "source_size": F.coalesce("source_size", F.lit(0)),
        "target": F.coalesce("target", F.lit(0.0)),
        "copies": F.coalesce(copies, F.lit(0)),
    }
    own = [F.col(f"row.`{name}`") for name in docs.columns if name.lower() not in results]
    return keyed.join(plan, F.col("source").eqNullSafe(F.col("of")), "left").select(
        *own, *[column.alias(name) for name, column in results.items()]
    )
