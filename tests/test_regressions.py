"""Merges by column name, the configured grain, recorded outcomes, catalog failures and injected faults."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from activity_lake.catalog.tables import table_ddl
from activity_lake.ledger import ledger as L
from activity_lake.plans import jobs
from activity_lake.schema import STORE_SCHEMA
from activity_lake.sinks import parquet as sinks
from activity_lake.sources.store import read_store
from helpers import HEADER, multiset, scratch, store_rows, write_file

# Made-up events of one month.
ROWS = [
    "2019-10-01 00:00:00 UTC,view,1,11,a.b,acme,1.0,7,s1",
    "2019-10-31 15:30:00 UTC,cart,2,12,a.c,acme,2.0,8,s2",
    "2019-10-31 16:30:00 UTC,cart,2,12,a.c,acme,2.5,8,s2",
]


def _landing(rows=ROWS, period="2019-Oct"):
    root = os.path.join(scratch(), "landing")
    write_file(f"{root}/{period}.csv/part-00000.csv", "\n".join([HEADER] + rows) + "\n")
    return root


def _job(landing, **kw):
    args = dict(start="2019-Oct", end="2019-Oct")
    args.update(kw)
    return jobs.Job(landing, os.path.join(scratch(), "out"), **args)


def test_merge_matches_columns_by_name(utc):
    root = os.path.join(scratch(), "store")
    sinks.append_partitions(store_rows(utc, [("2019-10-01 00:00:00", "view", 1, 1, "a", "b", 1.0, 7, "s", "2019-10-01")]), root)
    incoming = store_rows(utc, [("2019-10-01 00:00:00", "view", 1, 1, "a", "b", 0.5, 7, "s", "2019-10-01")])
    reordered = incoming.select(*reversed(incoming.columns))
    sinks.merge_partitions(utc, reordered, root)
    assert [r["price"] for r in read_store(utc, root).collect()] == [0.5]


def test_recovery_uses_the_configured_grain_and_one_schema(utc):
    job = _job(_landing(), grain="hour", retry=True)
    jobs.run_activity_job(utc, job)
    got = read_store(utc, job.root)
    assert job.root.endswith("/hour")
    assert got.schema == STORE_SCHEMA
    assert sorted(r["partition_date"] for r in got.collect()) == ["2019-10-01-09", "2019-11-01-00", "2019-11-01-01"]


def test_recovery_records_its_outcome(utc):
    job = _job(_landing(), retry=True)
    jobs.recover_months(utc, job)
    statuses = [r["status"] for r in L.read_ledger(utc, job.ledger).orderBy("id").collect()]
    assert statuses == ["started", "success"]


def test_recovery_deduplicates_new_partitions_too(utc):
    job = _job(_landing(ROWS + ROWS[:1]), retry=True)
    jobs.recover_months(utc, job)
    assert read_store(utc, job.root).count() == 3


def test_unreadable_stored_partition_is_an_error_not_absent(utc):
    job = _job(_landing(), retry=True)
    os.makedirs(os.path.join(job.root, "partition_date=2019-10-01"))
    # A deliberately corrupted data file, made up for the test.
    write_file(os.path.join(job.root, "partition_date=2019-10-01", "part-0.snappy.parquet"), "not parquet")
    outcomes = jobs.recover_months(utc, job)
    assert outcomes[0].status == "failure"
    assert L.read_ledger(utc, job.ledger).where("status = 'failure'").count() == 1


def test_table_ddl_comes_from_the_schema():
    ddl = table_ddl("db.t", "/data/it's")
    assert ddl.startswith("CREATE TABLE IF NOT EXISTS `db`.`t` (`event_time` TIMESTAMP, ")
    assert "`partition_date` STRING) USING parquet" in ddl
    assert "PARTITIONED BY (`partition_date`) LOCATION '/data/it\\'s'" in ddl


def test_catalog_failure_is_recorded_then_raised(utc):
    job = _job(_landing(), table="no_such_database_xyz.t")
    with pytest.raises(Exception):
        jobs.publish_table(utc, job)
    rows = L.read_ledger(utc, job.ledger).collect()
    assert [(r["type"], r["status"], r["partition_key"]) for r in rows] == [("hive", "failure", "")]
    assert rows[0]["process_name"] == "HiveOperation" and rows[0]["error_message"]


def test_a_new_output_root_starts_a_new_history(utc):
    landing = _landing()
    first = _job(landing)
    jobs.load_months(utc, first)
    second = _job(landing)
    assert [o.status for o in jobs.load_months(utc, second)] == ["success"]
    assert read_store(utc, second.root).count() == 3


def test_failure_before_the_write_is_retried_by_the_next_run(utc):
    landing = os.path.join(scratch(), "landing")
    # A file with a wrong header, made up for the test.
    write_file(f"{landing}/2019-Oct.csv/part-00000.csv", "a;b;c\n1;2;3\n")
    job = _job(landing)
    assert [o.status for o in jobs.load_months(utc, job)] == ["failure"]
    assert not os.path.exists(job.root) or read_store(utc, job.root).count() == 0
    write_file(f"{landing}/2019-Oct.csv/part-00000.csv", "\n".join([HEADER] + ROWS) + "\n")
    assert [o.status for o in jobs.load_months(utc, job)] == ["success"]
    assert read_store(utc, job.root).count() == 3


def test_append_conserves_rows(utc):
    root = os.path.join(scratch(), "store")
    batch = store_rows(utc, [("2019-10-01 00:00:00", "view", i, 1, None, None, 1.0, 7, "s", "2019-10-01") for i in range(5)])
    sinks.append_partitions(batch, root)
    sinks.append_partitions(batch, root)
    assert read_store(utc, root).count() == 10
    assert multiset(read_store(utc, root).where(F.col("product_id") == 0)) == multiset(batch.where("product_id = 0").union(batch.where("product_id = 0")))


def test_recovery_keeps_the_latest_periods_row_for_a_key(utc):
    landing = os.path.join(scratch(), "landing")
    # The same made-up event resent in the next month's file with another price.
    late = "2019-10-31 15:30:00 UTC,cart,2,12,a.c,acme,9.0,8,s2"
    write_file(f"{landing}/2019-Oct.csv/part-00000.csv", "\n".join([HEADER] + ROWS) + "\n")
    write_file(f"{landing}/2019-Nov.csv/part-00000.csv", "\n".join([HEADER, late]) + "\n")
    job = _job(landing, end="2019-Nov", retry=True)
    jobs.recover_months(utc, job)
    prices = sorted(r["price"] for r in read_store(utc, job.root).collect())
    assert prices == [1.0, 2.5, 9.0]
