"""A stored daily report that follows the store at the cost of what has changed.

Each row of the report keeps a digest of the data files that it was computed from.
A refresh lists the files of the store, without opening them, and computes only the
labels anew whose files are others now. Every refresh writes the whole report, one row
per label, to a new version folder; readers see the last complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_lake.operators.reports import daily_activity_summary
from activity_lake.schema import LABEL_COL
from activity_lake.sources.store import complete_versions, partition_files, partition_folders, read_partitions, versions_root

_ROW = f"{LABEL_COL} string, n_events bigint, n_users bigint, revenue_cents bigint, files bigint"


def _stored_report(spark: SparkSession, report: str) -> DataFrame:
    versions = complete_versions(spark, report)
    return spark.read.schema(_ROW).parquet(versions[-1]) if versions else spark.createDataFrame([], _ROW)


def read_daily_report(spark: SparkSession, report: str) -> DataFrame:
    """The report at ``report`` as last refreshed; empty before the first time."""
    return _stored_report(spark, report).drop("files")


def refresh_daily_report(spark: SparkSession, root: str, report: str) -> list[str | None]:
    """Bring the daily summary at ``report`` up to date with the store at ``root``.

    Returns the labels computed anew; a refresh without a change of the store finds
    none and writes nothing. Rows of labels that are no longer stored go. One refresh
    runs at a time.
    """
    old = _stored_report(spark, report)
    files = partition_files(spark, partition_folders(spark, root).values())
    now = files.groupBy("label").agg(F.bit_xor(F.xxhash64("path", "length")).alias("now"))
    both = now.join(old, F.col("label").eqNullSafe(F.col(LABEL_COL)), "full")
    # The digests are taken before the rows are read: files added in between count as changed next time.
    changed = both.where("not (now <=> files)").select("label", "now", LABEL_COL).collect()
    if not changed:
        return []
    fresh = [(row["label"], row["now"]) for row in changed if row["now"] is not None]
    labels = [label for label, _ in fresh]
    digests = spark.createDataFrame(fresh, "label string, files bigint")
    computed = daily_activity_summary(read_partitions(spark, root, labels))
    computed = computed.join(digests, F.col(LABEL_COL).eqNullSafe(F.col("label"))).drop("label")
    replaced = spark.createDataFrame([(row["label"] if row["now"] is not None else row[LABEL_COL],) for row in changed], "label string")
    kept = old.join(replaced, F.col(LABEL_COL).eqNullSafe(F.col("label")), "left_anti")
    number = max((int(path.rpartition("/")[2]) for path in complete_versions(spark, report)), default=0) + 1
    target = f"{versions_root(report)}/{number:09d}"
    kept.unionByName(computed).hint("rebalance").write.mode("overwrite").parquet(target)
    return labels
