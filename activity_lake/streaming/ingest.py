"""Continuous ingest of monthly part files as they land.

Structured Streaming's file source watches the landing folder and passes on the
paths of new CSV files. Each micro-batch reads its files as a monthly load does:
columns bind by header name, large files are split over tasks, and a file whose
header lacks a column fails the batch instead of being passed over. Hidden files
(``.`` or ``_`` prefixes) and files outside the period naming rule are skipped.

* ``start_ingest`` appends the rows. They are written beside the store and moved
  in, so a batch replayed after a restart adds nothing twice.
* ``start_upsert`` merges each micro-batch into the store; a merge is
  idempotent, so a replayed batch changes nothing.

Progress of both lives in the checkpoint folder passed in, which must be
on shared storage on a cluster. Appended micro-batches take at most 1000 new
files by default, so a backlog is worked off in bounded steps. An upsert takes
all new files at once: each of its micro-batches rewrites the partitions it
touches, so many small steps would write the same stored rows again and again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from activity_lake.functions.periods import belongs_to_period, path_period
from activity_lake.operators.labels import with_partition
from activity_lake.schema import LABEL_COL, STORE_COLUMNS
from activity_lake.session import list_dirs, list_files, move_file, path_exists, qualify, write_marker
from activity_lake.sinks.parquet import merge_partitions
from activity_lake.sources.csv import read_layout_groups
from activity_lake.sources.landing import peek_headers
from activity_lake.sources.store import partition_folders

#: Ending of the folder beside a store that holds streamed rows until they move in.
_ARRIVALS = "_arrivals"


def landing_stream(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the paths of new ``.csv`` files below ``landing_root``; contents are not read."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_root).select("path", "length")


def read_arrivals(files: DataFrame, landing_root: str, zone: str, grain: str) -> DataFrame | None:
    """Labelled rows of a micro-batch of files, or None if it has no data file of a period.

    Files are read as in a monthly load: columns bind by header, and a header
    that lacks a column is an error. The micro-batch then fails and is tried
    again, so the file is not lost.
    """
    spark = files.sparkSession
    base = qualify(spark, landing_root).rstrip("/") + "/"
    path = F.when(F.col("path").startswith(base), F.substr("path", F.lit(len(base) + 1))).otherwise(F.col("path"))
    named = files.where("length > 0").withColumn("name", path).withColumn("period", path_period("name"))
    found = named.where(belongs_to_period("name", F.col("period"))).select("period", "path").collect()
    if not found:
        return None
    headers = peek_headers(spark, [row["path"] for row in found])
    rows = read_layout_groups(spark, [(r["period"], r["path"], headers.get(r["path"])) for r in found])
    return with_partition(rows, zone, grain).select(*STORE_COLUMNS)


def append_once(rows: DataFrame, store: str, batch: str) -> None:
    """Append ``rows`` to the store, once however often this is tried for ``batch``.

    The rows are written beside the store and their files moved in. A second try
    finds them written and moves the files that are left.
    """
    spark = rows.sparkSession
    arrivals = f"{store.rstrip('/')}{_ARRIVALS}/{batch}"
    if path_exists(spark, f"{arrivals}/_MOVED"):
        return
    if not path_exists(spark, f"{arrivals}/rows/_SUCCESS"):
        by_label = rows.hint("rebalance", LABEL_COL).write.partitionBy(LABEL_COL).mode("overwrite")
        by_label.option("compression", "snappy").parquet(f"{arrivals}/rows")
    inside = qualify(spark, f"{arrivals}/rows").rstrip("/") + "/"
    replaced = {folder.rpartition("/")[2]: folder for folder in partition_folders(spark, store).values()}
    for path, _, _ in list_files(spark, f"{arrivals}/rows"):
        folder, _, name = path.removeprefix(inside).rpartition("/")
        if folder:
            target = replaced.get(folder, f"{store.rstrip('/')}/{folder}")
            move_file(spark, path, f"{target}/{name}")
    write_marker(spark, f"{arrivals}/_MOVED")


def unfinished_arrivals(spark: SparkSession, store: str) -> list[str]:
    """Folders of streamed rows that a stopped stream has not moved into the store yet."""
    base = f"{store.rstrip('/')}{_ARRIVALS}"
    return [f"{base}/{name}" for name in list_dirs(spark, base) if not path_exists(spark, f"{base}/{name}/_MOVED")]


def _start(files: DataFrame, take, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = files.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_ingest(
    spark: SparkSession,
    landing_root: str,
    store: str,
    checkpoint: str,
    zone: str = "Asia/Seoul",
    grain: str = "day",
    available_now: bool = True,
    max_files_per_trigger: int | None = 1000,
) -> StreamingQuery:
    """Append every new landing file's rows, labelled, to the store at ``store``.

    The store stays an ordinary one: rows stored before remain visible, and
    loads and merges may write to it in turn with the stream.
    """
    run = hashlib.sha256(qualify(spark, checkpoint).encode()).hexdigest()[:12]

    def append(files: DataFrame, batch_id: int) -> None:
        rows = read_arrivals(files, landing_root, zone, grain)
        if rows is not None:
            append_once(rows, store, f"{run}-{batch_id}")

    return _start(landing_stream(spark, landing_root, max_files_per_trigger), append, checkpoint, available_now)


def start_upsert(
    spark: SparkSession,
    landing_root: str,
    store: str,
    checkpoint: str,
    zone: str = "Asia/Seoul",
    grain: str = "day",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Merge every new landing file's rows into the store, one micro-batch at a time."""

    def merge(files: DataFrame, batch_id: int) -> None:
        rows = read_arrivals(files, landing_root, zone, grain)
        if rows is not None:
            merge_partitions(rows.sparkSession, rows, store)

    return _start(landing_stream(spark, landing_root, max_files_per_trigger), merge, checkpoint, available_now)
