"""Intermediate tables that several later steps read."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from activity_lake.session import remove_path, shared_scratch

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the cluster's shared scratch folder and read back.

    Later steps then neither repeat the work nor depend on executors that may
    be lost. The shuffle files of the finished step are freed at once. The
    table stays in the folder that ``spark.checkpoint.dir`` names, to be
    cleared with the checkpoints there.
    """
    return saved_for_now(df)[0]


def saved_for_now(df: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
    """As ``saved``, with a function that removes the table once nothing reads it any more."""
    spark = df.sparkSession
    path = f"{shared_scratch(spark)}/table"
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path), lambda: remove_path(spark, path)
