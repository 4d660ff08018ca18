"""Publishing the store as a partitioned external table.

The table is generated from the declared schema, points at the store root
and is external: dropping it keeps the files. Partitions are registered
from the directories present, each at the folder that holds its current rows;
inserts register their own.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from activity_lake.schema import LABEL_COL, STORE_SCHEMA
from activity_lake.session import path_exists
from activity_lake.sources.store import DEFAULT_PARTITION, complete_versions, labelled_dirs, partition_folders, versions_root


def quote_ident(name: str) -> str:
    """Back-quote each part of a possibly qualified name."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def quote_literal(value: str) -> str:
    """A SQL string literal that no value can break out of."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_ddl(name: str, root: str, schema: StructType = STORE_SCHEMA, label_col: str = LABEL_COL) -> str:
    """CREATE TABLE statement generated from ``schema``."""
    cols = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString().upper()}" for f in schema.fields)
    return (
        f"CREATE TABLE IF NOT EXISTS {quote_ident(name)} ({cols}) USING parquet "
        f"OPTIONS (partitionOverwriteMode 'dynamic') "
        f"PARTITIONED BY ({quote_ident(label_col)}) LOCATION {quote_literal(root)}"
    )


def create_external_table(spark: SparkSession, name: str, root: str, schema: StructType = STORE_SCHEMA) -> bool:
    """Register ``root`` as table ``name`` unless it exists. Returns True when created."""
    if spark.catalog.tableExists(name):
        return False
    spark.sql(table_ddl(name, root, schema))
    return True


def add_columns(spark: SparkSession, name: str, fields: Iterable[StructField]) -> list[str]:
    """Add those ``fields`` that table ``name`` lacks; rows stored before have null there.

    No file is rewritten. Returns the names added.
    """
    present = {c.name.lower() for c in spark.catalog.listColumns(name)}
    new = [f for f in fields if f.name.lower() not in present]
    if new:
        columns = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {quote_ident(name)} ADD COLUMNS ({columns})")
    return [f.name for f in new]


def describe_columns(spark: SparkSession, name: str) -> DataFrame:
    """(position, col_name, data_type, is_partition) of every table column."""
    rows = [
        (i + 1, c.name, c.dataType, bool(c.isPartition))
        for i, c in enumerate(spark.catalog.listColumns(name))
    ]
    return spark.createDataFrame(rows, "position int, col_name string, data_type string, is_partition boolean")


def _partition_spec(label: str | None) -> str:
    return f"PARTITION ({quote_ident(LABEL_COL)} = {'null' if label is None else quote_literal(label)})"


def repair_partitions(spark: SparkSession, name: str) -> None:
    """Make the catalog list exactly the partitions stored, each where its current rows are.

    A partition that a merge or another replacement wrote anew is switched by one
    change of its location, so readers see its old or its new rows.
    """
    root = table_location(spark, name)
    if not path_exists(spark, versions_root(root)):
        spark.sql(f"MSCK REPAIR TABLE {quote_ident(name)} SYNC PARTITIONS")
        spark.catalog.refreshTable(name)
        return
    alter = f"ALTER TABLE {quote_ident(name)}"
    stored = partition_folders(spark, root)
    listed = {row[0] for row in list_partitions(spark, name).collect()}
    new = [f"{_partition_spec(label)} LOCATION {quote_literal(stored[label])}" for label in stored if label not in listed]
    if new:
        spark.sql(f"{alter} ADD IF NOT EXISTS {' '.join(new)}")
    replaced = {label for version in complete_versions(spark, root) for label in labelled_dirs(spark, version)}
    for label in replaced & listed:
        spark.sql(f"{alter} {_partition_spec(label)} SET LOCATION {quote_literal(stored[label])}")
    for label in listed - stored.keys():
        spark.sql(f"{alter} DROP IF EXISTS {_partition_spec(label)}")
    spark.catalog.refreshTable(name)


def list_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Registered labels of a table; the default partition is null."""
    parts = spark.sql(f"SHOW PARTITIONS {quote_ident(name)}")
    value = F.regexp_extract("partition", f"^{LABEL_COL}=(.*)$", 1)
    label = F.when(value != DEFAULT_PARTITION, value)
    return parts.select(label.cast("string").alias(LABEL_COL))


def add_partition(spark: SparkSession, name: str, labels: Iterable[str]) -> None:
    """Register the given labels' partitions; registering one again is no error."""
    stored = partition_folders(spark, table_location(spark, name))
    for label in labels:
        place = f" LOCATION {quote_literal(stored[label])}" if label in stored else ""
        spark.sql(f"ALTER TABLE {quote_ident(name)} ADD IF NOT EXISTS {_partition_spec(label)}{place}")
    spark.catalog.refreshTable(name)


def table_location(spark: SparkSession, name: str) -> str:
    """Folder that holds the table's partitions."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_ident(name)}")
    return details.where("col_name = 'Location'").select("data_type").first()[0]


def insert_dynamic(df: DataFrame, name: str) -> None:
    """Append a labelled batch to the table; each row goes to its label's partition.

    Columns are matched to the table's order; new partitions are registered
    by the insert itself. Rows are spread with the ``rebalance`` hint on the
    label, so a hot day is split over several tasks.
    """
    spark = df.sparkSession
    if path_exists(spark, versions_root(table_location(spark, name))):
        repair_partitions(spark, name)  # Rows must go to the folders in force.
    cols = [c.name for c in spark.catalog.listColumns(name)]
    df.select(*cols).hint("rebalance", LABEL_COL).write.insertInto(name)
    spark.catalog.refreshTable(name)


def read_table(spark: SparkSession, name: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Rows of the table whose label lies in [first, last] as text.

    The bounds become partition filters, so other partitions are pruned from
    the catalog listing and never scanned. Null labels are excluded when a
    bound is given.
    """
    df = spark.table(name)
    if first is not None:
        df = df.where(F.col(LABEL_COL) >= first)
    if last is not None:
        df = df.where(F.col(LABEL_COL) <= last)
    return df
