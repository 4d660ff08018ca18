"""Writing the partitioned Parquet store.

Every write is Snappy Parquet partitioned by ``partition_date``. Batches are
spread with Spark's ``rebalance`` hint on the label, so adaptive execution
packs small labels together and splits a hot label (one crawler can make a
third of a day) over several tasks instead of one.

Appends add files to the folders of their labels. Everything that replaces
partitions writes the new contents once, to a new version folder beside the
table root (see ``sources.store``). The version counts for all its partitions
as soon as Spark marks it complete, and a table switches to it partition by
partition (``catalog.tables.repair_partitions``), so its readers see old or new
rows and never a gap. A run that stops before that mark changes nothing; one
that stops after it is finished by the next write to the table or by publishing
it. Replaced copies stay for readers that still use them; ``clear_replaced``
empties them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from activity_lake.catalog.tables import create_external_table, quote_ident, repair_partitions
from activity_lake.operators.dedup import deduplicate
from activity_lake.operators.labels import with_partition
from activity_lake.schema import LABEL_COL, MERGE_KEY, STORE_COLUMNS, STORE_SCHEMA, SURVIVOR_ORDER
from activity_lake.session import list_dirs, make_dirs, path_exists, remove_path, write_marker
from activity_lake.sources.store import (
    complete_versions,
    files_schema,
    labelled_dirs,
    partition_dir,
    partition_files,
    partition_folders,
    read_folders,
    store_root,
    versions_root,
)

# Rank of stored rows in a merge: after every incoming batch.
_STORED_RANK = 2**31 - 1


def _writer(df: DataFrame, rebalance: bool):
    out = df.hint("rebalance", LABEL_COL) if rebalance else df
    return out.write.partitionBy(LABEL_COL).option("compression", "snappy")


def _columns_folder(root: str) -> str:
    return f"{root.rstrip('/')}__columns"


def added_columns(spark: SparkSession, root: str) -> list[StructField]:
    """Columns beyond the declared ones that writes to ``root`` have brought."""
    folder = _columns_folder(root)
    if not path_exists(spark, folder):
        return []
    return spark.read.option("mergeSchema", "true").parquet(folder).schema.fields


def _note_columns(df: DataFrame, root: str) -> None:
    """Keep the further columns of ``df`` as an empty file, so that publishing needs no file of the store."""
    further = [f for f in df.schema.fields if f.name not in STORE_COLUMNS]
    if further and not {f.name for f in further} <= {f.name for f in added_columns(df.sparkSession, root)}:
        df.sparkSession.createDataFrame([], StructType(further)).write.mode("append").parquet(_columns_folder(root))


@contextmanager
def _table_over(spark: SparkSession, root: str, schema: StructType) -> Iterator[str]:
    """A table definition over the store, made for one write and dropped after it."""
    name = f"store_{uuid.uuid4().hex}"
    create_external_table(spark, name, root, schema)
    try:
        repair_partitions(spark, name)
        yield name
    finally:
        spark.sql(f"DROP TABLE {quote_ident(name)}")


def append_partitions(
    df: DataFrame, root: str, rebalance: bool = True, columns: Sequence[str] = STORE_COLUMNS
) -> None:
    """Append ``columns`` of a labelled batch to the store at ``root``, keeping repeats.

    New files are added beside the existing ones, which are never rewritten.
    Where some partitions have been replaced, the rows go through a table
    definition, by which Spark finds the current folder of each label.
    """
    rows = df.select(*columns)
    spark = rows.sparkSession
    _note_columns(rows, root)
    if path_exists(spark, versions_root(root)):
        with _table_over(spark, root, rows.schema) as name:
            by_position = rows.select(*(c for c in rows.columns if c != LABEL_COL), LABEL_COL)
            by_position.hint("rebalance", LABEL_COL).write.insertInto(name)
    else:
        _writer(rows, rebalance).mode("append").parquet(root)


def _write_version(
    rows: DataFrame, root: str, labels: Iterable[str | None], rebalance: bool = True, mark: str | None = None
) -> str:
    """Write a new version folder and return it; ``labels`` without rows in it become empty."""
    spark, base = rows.sparkSession, versions_root(root)
    _note_columns(rows, root)
    number = max((int(name) for name in list_dirs(spark, base)), default=0) + 1
    version = f"{base}/{number:09d}"
    try:
        for label in labels:
            make_dirs(spark, partition_dir(version, label))
        if mark is not None:
            write_marker(spark, f"{version}/_{mark}")
        _writer(rows, rebalance).mode("append").parquet(version)
    except Exception:
        remove_path(spark, version)
        raise
    return version


def replace_partitions(
    rows: DataFrame, root: str, labels: Iterable[str | None] = (), table: str | None = None, mark: str | None = None
) -> list[str | None]:
    """Make ``rows`` the full contents of their partitions; leave all others.

    Partitions of ``labels`` without rows end up empty. ``table`` names a
    published table to switch to the new contents; without it, the next
    ``publish_table`` does so. ``mark`` names the change, so that ``was_replaced``
    can tell a restarted run that it is done. Returns the labels replaced.
    """
    spark = rows.sparkSession
    version = _write_version(rows, root, labels, mark=mark)
    if table is not None:
        repair_partitions(spark, table)
    return list(labelled_dirs(spark, version))


def was_replaced(spark: SparkSession, root: str, mark: str) -> bool:
    """Whether a change of partitions with this ``mark`` is in force."""
    return any(path_exists(spark, f"{version}/_{mark}") for version in complete_versions(spark, root))


def overwrite_partitions(df: DataFrame, root: str, table: str | None = None) -> list[str | None]:
    """Replace exactly the partitions a labelled batch has rows for with those rows."""
    return replace_partitions(df.select(*STORE_COLUMNS), root, table=table)


def merge_partitions(
    spark: SparkSession,
    incoming: DataFrame,
    root: str,
    key: Sequence[str] = MERGE_KEY,
    order: Sequence[str] | None = None,
    priority: str | None = None,
    schema: StructType = STORE_SCHEMA,
    table: str | None = None,
) -> list[str | None]:
    """Upsert a labelled batch into the store under ``root``.

    Each partition the batch touches (null included) becomes one row per
    merge key among its stored rows and the incoming rows, incoming rows
    winning, then the smallest values in ``order`` (by default all columns outside
    the key). ``schema`` declares the stored columns; further columns of stored
    rows are kept. ``priority`` optionally names an
    integer column of ``incoming`` ranking several batches merged at once
    (lower wins), so merging periods together equals merging them one by
    one in order. Other partitions keep their files.

    The incoming batch is read once: Spark keeps it on the executors' disks
    (and reads it anew where one is lost) while its labels tell which stored
    partitions to read. Where nothing is stored yet, no labels are needed and the
    batch is not kept. Merged rows are written once. Returns the labels replaced.
    """
    rank = F.col(priority).cast("int") if priority else F.lit(0)
    batch = incoming.select(*schema.names, rank.alias("_rank"))
    keyed = [*key, LABEL_COL]
    current = partition_folders(spark, root)
    # Further columns are noted before a write, which a batch without rows must not cause.
    if not current and set(schema.names) <= set(STORE_COLUMNS):
        merged = deduplicate(batch, keyed, order or [c for c in schema.names if c not in keyed], rank="_rank")
        return replace_partitions(merged, root, table=table)
    batch.persist()
    try:
        labels = [r[0] for r in batch.select(LABEL_COL).distinct().collect()]
        if not labels:
            return []
        folders = [current[label] for label in labels if label in current]
        stored = StructType([*schema.fields, *(f for f in files_schema(spark, folders) if f.name not in schema.names)])
        rows = read_folders(spark, folders, stored).withColumn("_rank", F.lit(_STORED_RANK))
        union = batch.unionByName(rows, allowMissingColumns=True)
        merged = deduplicate(union, keyed, order or [c for c in stored.names if c not in keyed], rank="_rank")
        return replace_partitions(merged, root, table=table)
    finally:
        batch.unpersist()


def deduplicate_store(
    spark: SparkSession,
    root: str,
    key: Sequence[str] = MERGE_KEY,
    order: Sequence[str] = SURVIVOR_ORDER,
    table: str | None = None,
) -> list[str | None]:
    """Remove repeated events from the store, rewriting only partitions with repeats.

    Returns the labels rewritten.
    """
    folders = partition_folders(spark, root)
    keyed = list(key) + [LABEL_COL]
    repeated = read_folders(spark, folders.values(), STORE_SCHEMA).groupBy(*keyed).count().where("count > 1")
    labels = [r[0] for r in repeated.select(LABEL_COL).distinct().collect()]
    if not labels:
        return []
    chosen = [folders[label] for label in labels]
    schema = files_schema(spark, chosen)
    last = [c for c in schema.names if c not in (*keyed, *order)]
    kept = deduplicate(read_folders(spark, chosen, schema), keyed, [*order, *last])
    return replace_partitions(kept, root, table=table)


def _partition_files(spark: SparkSession, folders: Iterable[str], target_file_bytes: int) -> DataFrame:
    """(label, files, needed) of each partition folder: its data files and how many its size needs."""
    needed = F.ceil(F.sum("length") / target_file_bytes)
    return partition_files(spark, folders).groupBy("label").agg(F.count(F.lit(1)).alias("files"), needed.alias("needed"))


def _dealt_to_files(rows: DataFrame, needed: dict[str | None, int]) -> DataFrame:
    """``rows`` in as many Spark partitions as files are ``needed``, each holding rows of one label.

    Every file is the output of one task, whatever the session's shuffle settings.
    """
    places, total = [], 0
    for label, files in needed.items():
        places.append((label, total, files))
        total += files
    plan = rows.sparkSession.createDataFrame(places, "_label string, _first int, _files int")
    file = F.col("_first") + F.pmod(F.xxhash64(*rows.columns), F.col("_files"))
    placed = rows.join(plan, F.col(LABEL_COL).eqNullSafe(F.col("_label"))).withColumn("_file", file.cast("int"))
    return placed.repartitionById(total, "_file").select(*rows.columns)


def compact_partitions(
    spark: SparkSession, root: str, target_file_bytes: int = 128 << 20, table: str | None = None
) -> list[str | None]:
    """Rewrite fragmented partitions into few files of about ``target_file_bytes``.

    Only partitions with more files than their size needs are read and
    rewritten; rows are unchanged. Rows packed into fewer files may take less
    room; a partition that then needs still fewer files is written again, so a
    second run finds nothing to do. Returns the labels rewritten.
    """
    labels: dict[str | None, None] = {}
    while folders := partition_folders(spark, root):
        found = _partition_files(spark, folders.values(), target_file_bytes).where("files > needed").collect()
        if not found:
            break
        needed = {r["label"]: r["needed"] for r in found}
        chosen = [folders[label] for label in needed]
        rows = read_folders(spark, chosen, files_schema(spark, chosen))
        _write_version(_dealt_to_files(rows, needed), root, (), rebalance=False)
        labels |= dict.fromkeys(needed)
    if table is not None and labels:
        repair_partitions(spark, table)
    return list(labels)


def _blank(spark: SparkSession, labels: Iterable[str | None], base: str, mode: str) -> None:
    """Overwrite the partitions of ``labels`` below ``base`` with one row of nulls each."""
    rows = spark.createDataFrame([(label,) for label in labels], f"{LABEL_COL} string")
    rows = rows.select(F.lit(None).cast("boolean").alias("cleared"), LABEL_COL).coalesce(1)
    # Without Spark's mark, an unfinished version stays out of force.
    unmarked = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").mode("overwrite")
    unmarked.option("partitionOverwriteMode", mode).partitionBy(LABEL_COL).parquet(base)


def clear_replaced(spark: SparkSession, root: str) -> int:
    """Blank every copy of a partition that is no longer in force; returns how many there were.

    Each copy is overwritten with a single row of nulls, in one Spark job per
    version. What a stopped run left of an unfinished version goes altogether.
    Call it when no reader uses the copies any more, or when their rows must not stay.
    """
    current, complete = set(partition_folders(spark, root).values()), complete_versions(spark, root)
    cleared = 0
    for base in [root, *complete]:
        old = [label for label, folder in labelled_dirs(spark, base).items() if folder not in current]
        if old:
            _blank(spark, old, base, "dynamic")
            cleared += len(old)
    versions = versions_root(root)
    for unfinished in {f"{versions}/{name}" for name in list_dirs(spark, versions)} - set(complete):
        _blank(spark, [None], unfinished, "static")
        cleared += 1
    return cleared


def relabel_store(rows: DataFrame, output_root: str, zone: str, grain: str) -> str:
    """Copy stored rows into ``<output_root>/<zone>/<grain>`` with labels recomputed.

    Every row is kept, repeats included; null event times get the null
    label. Returns the new store root.
    """
    target = store_root(output_root, zone, grain)
    append_partitions(with_partition(rows.drop(LABEL_COL), zone, grain), target)
    return target
