"""Keeping one row per event key with a fixed survivor.

The survivor of a key is the first row ordered by an optional rank (for
example incoming before stored rows), then ``category_id``,
``category_code``, ``brand`` and ``price``, each ascending with nulls last.
Rows still tied are identical, so the result never depends on input order.

The survivor is the first row of ``row_number()`` over the key, ordered as
above. Spark plans this as a window group limit: each map task keeps only
the first row per key before the shuffle, so a key held by millions of
rows is reduced on the map side and never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from activity_lake.schema import MERGE_KEY, SURVIVOR_ORDER


def survivor_struct(order: Sequence[str], payload: Sequence[str], rank: str | None = None) -> Column:
    """Struct whose minimum is the survivor: rank, then each order column nulls last."""
    fields = []
    if rank is not None:
        fields.append(F.col(rank).alias("_rank"))
    for i, c in enumerate(order):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    fields.append(F.struct(*[F.col(c) for c in payload]).alias("_row"))
    return F.struct(*fields)


def deduplicate(
    df: DataFrame,
    key: Sequence[str] = MERGE_KEY,
    order: Sequence[str] = SURVIVOR_ORDER,
    rank: str | None = None,
) -> DataFrame:
    """One row per ``key`` (null parts equal), the survivor chosen as documented.

    ``rank`` names an optional column sorted before ``order``; it is dropped
    from the result. Columns keep their input order.
    """
    cols = [c for c in df.columns if c != rank]
    sort = ([F.col(rank).asc()] if rank is not None else []) + [F.col(c).asc_nulls_last() for c in order]
    first = Window.partitionBy(*[F.col(c) for c in key]).orderBy(*sort)
    return df.withColumn("_survivor", F.row_number().over(first)).where(F.col("_survivor") == 1).select(*cols)
