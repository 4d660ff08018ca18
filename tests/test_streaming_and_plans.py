"""Streaming ingest with restarts, and the shape of the physical plans."""

from __future__ import annotations

import os

from activity_lake import queries as Q
from activity_lake.catalog import tables as catalog
from activity_lake.session import first_line
from activity_lake.sinks.parquet import append_partitions
from activity_lake.sources.store import complete_versions, read_partitions, read_store
from activity_lake.streaming import ingest
from helpers import HEADER, multiset, scratch, write_file

# Made-up events for the stream; the second file swaps the last two columns.
FILE_A = HEADER + "\n" + "2019-10-01 00:00:00 UTC,view,1,1,a,b,1.0,7,s1\n" * 2
FILE_B = (
    "event_time,event_type,product_id,category_id,category_code,brand,price,user_session,user_id\n"
    "2019-10-01 00:00:00 UTC,view,1,1,a,b,2.0,s1,7\n"
    "2019-10-31 15:00:00 UTC,cart,2,1,a,b,3.0,s2,8\n"
)


def _run(spark, start):
    base = scratch()
    landing, store, ck = f"{base}/landing", f"{base}/store", f"{base}/ck"
    write_file(f"{landing}/2019-Oct.csv/part-00000.csv", FILE_A)
    write_file(f"{landing}/2019-Oct.csv/.part-00000.csv.crc", "junk")
    write_file(f"{landing}/2019-Oct.csv/_temporary/0/part-9.csv", HEADER + "\nbad\n")
    write_file(f"{landing}/2019-11.csv", HEADER + "\n2019-11-01 00:00:00,view,9,9,a,b,9.0,9,s9\n")
    start(spark, landing, store, ck).awaitTermination()
    write_file(f"{landing}/2019-Oct.csv/part-00001.csv", FILE_B)
    start(spark, landing, store, ck).awaitTermination()
    start(spark, landing, store, ck).awaitTermination()
    return read_store(spark, store)


def test_stream_ingest_counts_each_line_once_across_restarts(utc):
    got = _run(utc, ingest.start_ingest)
    rows = sorted((r["product_id"], r["user_id"], r["user_session"], r["price"], r["partition_date"]) for r in got.collect())
    assert rows == [
        (1, 7, "s1", 1.0, "2019-10-01"),
        (1, 7, "s1", 1.0, "2019-10-01"),
        (1, 7, "s1", 2.0, "2019-10-01"),
        (2, 8, "s2", 3.0, "2019-11-01"),
    ]


def test_stream_upsert_keeps_one_row_per_key(utc):
    got = _run(utc, ingest.start_upsert)
    rows = sorted((r["product_id"], r["user_id"], r["price"]) for r in got.collect())
    assert len(rows) == 2
    assert rows[0][:2] == (1, 7) and rows[0][2] in (1.0, 2.0)
    assert rows[1] == (2, 8, 3.0)


def test_upsert_rewrites_partitions_once_for_a_backlog_of_any_size(utc):
    base = scratch()
    # Made-up events, one in each of more than a thousand files.
    for i in range(1001):
        line = f"2019-10-01 00:00:00 UTC,view,{i},1,a,b,1.0,7,s1\n"
        write_file(f"{base}/landing/2019-Oct.csv/part-{i:05d}.csv", f"{HEADER}\n{line}")
    ingest.start_upsert(utc, f"{base}/landing", f"{base}/store", f"{base}/ck").awaitTermination()
    assert read_store(utc, f"{base}/store").count() == 1001
    assert len(complete_versions(utc, f"{base}/store")) == 1


def test_header_lines_of_any_length_are_read_whole(utc):
    base = scratch()
    for length in (1, 1023, 1024, 1025, 5000):
        write_file(f"{base}/{length}.csv", "é" * length + "\r\nrow\n")
        assert first_line(utc, f"{base}/{length}.csv") == "é" * length + "\r"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_table_range_reads_only_its_partitions(utc, sf001):
    root = os.path.join(scratch(), "store")
    append_partitions(Q.stored_table(utc, sf001), root)
    utc.sql("CREATE DATABASE IF NOT EXISTS case_plan")
    catalog.create_external_table(utc, "case_plan.t", root)
    catalog.repair_partitions(utc, "case_plan.t")
    df = catalog.read_table(utc, "case_plan.t", "2019-11-28", "2019-12-01")
    plan = _plan(df)
    assert "PartitionFilters" in plan and "2019-11-28" in plan
    files = df.inputFiles()
    assert files and all(any(f"partition_date={d}" in f for d in
                             ("2019-11-28", "2019-11-29", "2019-11-30", "2019-12-01")) for f in files)


def test_read_partitions_opens_only_requested_directories(utc, sf001):
    root = os.path.join(scratch(), "store")
    append_partitions(Q.stored_table(utc, sf001), root)
    df = read_partitions(utc, root, ["2019-11-01", None])
    assert all("2019-11-01" in f or "__HIVE_DEFAULT_PARTITION__" in f for f in df.inputFiles())
    assert dict(df.groupBy("partition_date").count().collect()).keys() <= {"2019-11-01", None}


def test_projections_stay_in_the_jvm_and_prune_columns(utc, sf001):
    plan = _plan(Q.with_partition_day(utc, sf001))
    assert "Python" not in plan
    assert "*(1) Project" in plan  # inside whole-stage code generation
    counts = _plan(Q.hourly_event_counts(utc, sf001))
    assert "ReadSchema: struct<event_time:string,event_type:string>" in counts


def test_store_round_trip_keeps_labels_as_text(utc, sf001):
    root = os.path.join(scratch(), "store")
    src = Q.stored_table(utc, sf001)
    append_partitions(src, root)
    back = read_store(utc, root)
    assert dict(back.dtypes)["partition_date"] == "string"
    assert multiset(back) == multiset(src)
