"""The landing folder: its listing, file headers and the files of each period.

A landing folder holds one ``<period>.csv`` per month, either a single CSV
file or a folder of part files, next to markers, checksums, temporary files
and stray names that belong to no period. The listing is metadata: one row
per file, never per event.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from activity_lake.functions.periods import belongs_to_period, month_range, path_period, period_month_index
from activity_lake.schema import EVENT_COLUMNS
from activity_lake.session import first_line, list_files, path_exists, qualify

LISTING_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("size_bytes", LongType()),
        StructField("modified_at", TimestampType()),
        StructField("header_line", StringType()),
    ]
)

_HEADER_SCHEMA = StructType([StructField("uri", StringType()), StructField("header_line", StringType())])

# Files whose headers are read at the same time.
_PEEKS_AT_ONCE = 32


def peek_headers(spark: SparkSession, uris: list[str]) -> dict[str, str | None]:
    """First line of each file, by URI; None for empty files.

    At most the first 64 KiB of a file are read, through the Hadoop file system
    of its scheme, so every store that Spark reads will do. The result is one
    short entry per file, like the listing itself.
    """
    with ThreadPoolExecutor(_PEEKS_AT_ONCE) as pool:
        return dict(zip(uris, pool.map(partial(first_line, spark), uris), strict=True))


def read_file_headers(spark: SparkSession, uris: DataFrame) -> DataFrame:
    """(uri, header_line) for the files in column ``uri``; see ``peek_headers``."""
    heads = peek_headers(spark, [r["uri"] for r in uris.select("uri").collect()])
    return spark.createDataFrame(list(heads.items()), _HEADER_SCHEMA)


def list_landing(spark: SparkSession, root: str, headers: bool = True) -> DataFrame:
    """Listing of a landing folder: path below ``root``, size, change time, header.

    Every file is listed, hidden ones (markers, checksums, ``_temporary``)
    included, so this is an audit tool: it walks the folder from the Spark
    driver. Loaders use ``list_data_files``, which lets Spark's file index
    list only the folders of the periods wanted.

    ``header_line`` is the first line of each non-empty ``.csv`` file and
    null for every other file; with ``headers=False`` no file is opened and
    the column is null. ``uri`` is the full file URI.
    """
    base = qualify(spark, root).rstrip("/") + "/"
    rows = [
        (uri, uri[len(base):] if uri.startswith(base) else uri, size, mtime)
        for uri, size, mtime in list_files(spark, root)
    ]
    schema = "uri string, path string, size_bytes bigint, modified_ms bigint"
    files = spark.createDataFrame(rows, schema).select(
        "path",
        "size_bytes",
        F.timestamp_millis("modified_ms").alias("modified_at"),
        "uri",
    )
    if not headers:
        return files.select("path", "size_bytes", "modified_at", F.lit(None).cast("string").alias("header_line"), "uri")
    return with_headers(spark, files).select("path", "size_bytes", "modified_at", "header_line", "uri")


def list_data_files(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """(path, size_bytes, modified_at, uri) of the ``.csv`` files at ``root/<name>``.

    Each name is a file or a folder; folders are searched recursively.
    Spark's file index does the listing (in parallel when there are many
    folders) and skips hidden names; only file metadata is read, never
    content. ``path`` is relative to ``root``.
    """
    base = qualify(spark, root).rstrip("/") + "/"
    targets = [t for t in (f"{root.rstrip('/')}/{n}" for n in names) if path_exists(spark, t)]
    schema = "path string, size_bytes bigint, modified_at timestamp, uri string"
    if not targets:
        return spark.createDataFrame([], schema)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "true")
        .load(targets)
        .select(F.col("path").alias("uri"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
    )
    rel = F.when(F.col("uri").startswith(base), F.substr("uri", F.lit(len(base) + 1))).otherwise(F.col("uri"))
    return files.select(rel.alias("path"), "size_bytes", "modified_at", "uri")


def with_headers(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Add ``header_line`` to a listing with ``uri``, ``path`` and ``size_bytes``.

    Other columns of ``files`` are kept.
    """
    csv = files.where(F.col("path").endswith(".csv") & (F.col("size_bytes") > 0))
    heads = read_file_headers(spark, csv)
    kept = [c for c in files.columns if c != "header_line"]
    return files.select(*kept).join(heads, "uri", "left")


def select_period_files(listing: DataFrame, start: str, end: str) -> DataFrame:
    """Data files of every period from ``start`` to ``end`` inclusive.

    Returns (period, path, size_bytes), one row per matching path. Names
    must use the normalised spelling exactly, so ``2019-11.csv`` and
    ``2020-apr.csv`` belong to no period. The range is a handful of months,
    so it is broadcast to the listing.
    """
    spark = listing.sparkSession
    periods = spark.createDataFrame([(p,) for p in month_range(start, end)], "period string")
    extra = [c for c in ("header_line", "uri") if c in listing.columns]
    named = path_period(listing["path"])
    return listing.join(
        F.broadcast(periods), (named == periods["period"]) & belongs_to_period(listing["path"], named), "inner"
    ).select("period", "path", "size_bytes", *extra)


def missing_periods(listing: DataFrame, start: str, end: str) -> DataFrame:
    """Per period of the range, how many files it has and whether none exist."""
    spark = listing.sparkSession
    periods = spark.createDataFrame([(p,) for p in month_range(start, end)], "period string")
    counts = select_period_files(listing, start, end).groupBy("period").agg(F.count("*").alias("n_files"))
    return (
        periods.join(counts, "period", "left")
        .select(
            "period",
            F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
            (F.coalesce("n_files", F.lit(0)) == 0).alias("missing"),
        )
        .orderBy(period_month_index("period"))
    )


def clean_header(header) -> "F.Column":
    """Header text without one leading byte-order mark and trailing CRs and spaces."""
    h = F.col(header) if isinstance(header, str) else header
    return F.regexp_replace(F.regexp_replace(h, "^\ufeff", ""), "[\r ]+$", "")


def header_status(cleaned) -> "F.Column":
    """``ok``, ``reordered`` or ``bad`` for a cleaned header line."""
    names = F.split(F.lower(cleaned), ",")
    declared = F.array(*[F.lit(c) for c in EVENT_COLUMNS])
    same_set = (F.size(names) == len(EVENT_COLUMNS)) & (
        F.array_sort(names) == F.array_sort(declared)
    )
    return F.when(names == declared, "ok").when(same_set, "reordered").otherwise("bad")


def check_file_headers(listing: DataFrame) -> DataFrame:
    """Validate the header line of every CSV file of a landing listing."""
    cleaned = clean_header("header_line")
    return listing.where(F.col("path").endswith(".csv") & F.col("header_line").isNotNull()).select(
        "path", header_status(cleaned).alias("status"), cleaned.alias("columns")
    )
