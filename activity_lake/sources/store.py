"""Reading the partitioned Parquet store.

The store lives under ``<output>/<zone>/<grain>`` with one directory
``partition_date=<label>`` per label and null labels in Spark's default
partition. It is always read with the declared schema, so labels stay
strings instead of being inferred as dates or numbers.

Replaced partitions are not changed in place. Their new contents lie in a
version folder ``<root>__versions/<number>`` with the same directories; it
counts from the moment Spark marks it complete (``_SUCCESS``), for all its
labels at once. A label's rows are in its newest complete version, else under
the root. The catalog table points each partition at that folder, so analysts
read the table; ``read_store`` and ``read_partitions`` read the same rows by path.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from activity_lake.schema import LABEL_COL, STORE_SCHEMA, normalise_grain
from activity_lake.session import list_dirs, path_exists

DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def store_root(output_root: str, zone: str, grain: str) -> str:
    """Store folder of one (zone, grain) copy: ``<output>/<zone>/<grain>``.

    The grain is always lower case, so the table and the writers agree on
    case-sensitive file systems.
    """
    return f"{output_root.rstrip('/')}/{zone}/{normalise_grain(grain)}"


def empty_store(spark: SparkSession, schema: StructType = STORE_SCHEMA) -> DataFrame:
    return spark.createDataFrame([], schema)


def versions_root(root: str) -> str:
    """Folder beside the table root that holds the new contents of replaced partitions."""
    return f"{root.rstrip('/')}__versions"


def labelled_dirs(spark: SparkSession, folder: str) -> dict[str | None, str]:
    """The partition directories directly below ``folder``, by label."""
    found = {}
    for name in list_dirs(spark, folder):
        if name.startswith(LABEL_COL + "="):
            value = unquote(name[len(LABEL_COL) + 1:])
            found[None if value == DEFAULT_PARTITION else value] = f"{folder.rstrip('/')}/{name}"
    return found


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Version folders in force, oldest first; those of stopped runs are left out."""
    base = versions_root(root)
    return [f"{base}/{name}" for name in sorted(list_dirs(spark, base)) if path_exists(spark, f"{base}/{name}/_SUCCESS")]


def partition_folders(spark: SparkSession, root: str) -> dict[str | None, str]:
    """The folder that holds the rows of each stored label. Only directories are listed."""
    folders = labelled_dirs(spark, root)
    for version in complete_versions(spark, root):
        folders |= labelled_dirs(spark, version)
    return folders


def files_schema(spark: SparkSession, folders: Iterable[str]) -> StructType:
    """Every column that some file in ``folders`` has, and the label as text.

    Only the ends of the files are read, by Spark tasks.
    """
    label = StructField(LABEL_COL, StringType())
    reader = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true")
    try:
        return StructType([*reader.parquet(*folders).schema.fields, label])
    except AnalysisException as exc:
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return StructType([label])  # The folders hold no file.


def read_folders(spark: SparkSession, folders: Iterable[str], schema: StructType) -> DataFrame:
    """Rows of partition directories, with their labels; one scan per version they lie in."""
    by_base = defaultdict(list)
    for folder in folders:
        by_base[folder.rpartition("/")[0]].append(folder)
    reader = spark.read.schema(schema)
    scans = [reader.option("basePath", base).parquet(*dirs) for base, dirs in sorted(by_base.items())]
    return reduce(DataFrame.unionByName, scans) if scans else empty_store(spark, schema)


def partition_files(spark: SparkSession, folders: Iterable[str]) -> DataFrame:
    """``label``, ``path`` and ``length`` of every data file in partition directories; none is opened."""
    folders = list(folders)
    if not folders:
        return spark.createDataFrame([], "label string, path string, length bigint")
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
    name = F.url_decode(F.regexp_extract("path", f"/{LABEL_COL}=([^/]*)/[^/]*$", 1))
    return reader.load(folders).select(F.nullif(name, F.lit(DEFAULT_PARTITION)).alias("label"), "path", "length")


def read_store(spark: SparkSession, root: str, schema: StructType = STORE_SCHEMA) -> DataFrame:
    """Every stored row of the store at ``root``; empty when nothing was written yet."""
    if path_exists(spark, versions_root(root)):
        return read_folders(spark, partition_folders(spark, root).values(), schema)
    if not path_exists(spark, root):
        return empty_store(spark, schema)
    return spark.read.schema(schema).parquet(root)


def partition_dir(root: str, label: str | None) -> str:
    value = DEFAULT_PARTITION if label is None else label
    return f"{root.rstrip('/')}/{LABEL_COL}={value}"


def label_filter(labels: Iterable[str | None], col: str = LABEL_COL):
    """Null-safe membership test: equal to a label, or null when null is listed."""
    labels = list(labels)
    values = [v for v in labels if v is not None]
    cond = F.col(col).isin(values) if values else F.lit(False)
    if any(v is None for v in labels):
        cond = cond | F.col(col).isNull()
    return cond


def read_partitions(
    spark: SparkSession, root: str, labels: Iterable[str | None], schema: StructType = STORE_SCHEMA
) -> DataFrame:
    """Stored rows of the given labels, null included, with ``partition_date``.

    Only the requested partition directories are opened: the store's folders are
    listed once and the directories of the labels are read by path, so other
    partitions are not scanned; a label without a directory adds nothing.
    """
    folders = partition_folders(spark, root)
    return read_folders(spark, [folders[label] for label in dict.fromkeys(labels) if label in folders], schema)
