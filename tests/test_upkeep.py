"""Erasing users, rebuilding damaged days, files with other columns and long sessions; all events are made up."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from activity_lake.ledger.ledger import read_ledger
from activity_lake.operators import sessions
from activity_lake.operators.reports import daily_activity_summary
from activity_lake.plans import jobs, upkeep
from activity_lake.plans.daily_report import read_daily_report, refresh_daily_report
from activity_lake.sinks import parquet as sinks
from activity_lake.sources.csv import MissingPeriodError
from activity_lake.sources.store import partition_folders, read_store, versions_root
from helpers import HEADER, multiset, scratch, store_rows, write_file


def _event(day, user, price=1.0):
    time = None if day is None else f"{day} 01:00:00"
    return (time, "view", 1, 1, "a.b", "acme", price, user, "s", day)


def test_no_copy_of_an_erased_user_stays(utc):
    root = f"{scratch()}/store"
    rows = [_event("2019-10-01", 7), _event("2019-10-01", 7), _event("2019-10-01", 8), _event("2019-10-02", 8),
            _event("2019-10-03", 7), _event(None, 7), _event(None, None)]
    sinks.append_partitions(store_rows(utc, rows), root)
    sinks.merge_partitions(utc, store_rows(utc, rows[:1]), root)
    users = utc.createDataFrame([(7,), (7,), (None,), (99,)], "user_id int")
    untouched = partition_folders(utc, root)["2019-10-02"]
    assert set(upkeep.erase_users(utc, root, users)) == {"2019-10-01", "2019-10-03", None}
    assert multiset(read_store(utc, root)) == multiset(store_rows(utc, [rows[2], rows[3], rows[6]]))
    assert partition_folders(utc, root)["2019-10-02"] == untouched
    for folder in (root, versions_root(root)):
        copies = utc.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(folder)
        assert copies.where("user_id = 7").isEmpty()
    assert upkeep.erase_users(utc, root, users) == []
    assert read_store(utc, root).count() == 3


def test_erasing_waits_for_a_stopped_stream(utc):
    root = f"{scratch()}/store"
    sinks.append_partitions(store_rows(utc, [_event("2019-10-01", 7)]), root)
    os.makedirs(f"{root}_arrivals/run-0/rows")
    with pytest.raises(RuntimeError, match="restart the stream"):
        upkeep.erase_users(utc, root, utc.createDataFrame([(7,)], "user_id int"))


def _months(lines: dict[str, list[str]], header: str = HEADER) -> str:
    root = f"{scratch()}/landing"
    for month, rows in lines.items():
        write_file(f"{root}/{month}.csv/part-0.csv", "\n".join([header, *rows]) + "\n")
    return root


def _line(time, price="1.0", category="1"):
    return f"{time},view,1,{category},a.b,acme,{price},7,s"


def test_only_damaged_days_are_rebuilt(utc):
    landing = _months({"2019-Oct": [_line("2019-10-01 01:00:00"), _line("2019-10-01 01:00:00"), _line("2019-10-02 01:00:00"),
                                    _line("2019-10-03 01:00:00", "", "5"), _line("no time")]})
    job = jobs.Job(landing, f"{scratch()}/out", "2019-Oct", "2019-Oct")
    jobs.load_months(utc, job)
    whole = multiset(read_store(utc, job.root))
    stored = {row["partition_date"]: row for row in read_store(utc, job.root).collect()}
    assert upkeep.rebuild_damaged_days(utc, job) == []
    # A lost repeat, a value that moved to another column, and a day that no file has.
    swapped = utc.createDataFrame([stored["2019-10-03"]], read_store(utc, job.root).schema)
    swapped = swapped.withColumn("price", F.lit(5.0)).withColumn("category_id", F.lit(None).cast("long"))
    sinks.overwrite_partitions(swapped, job.root)
    sinks.overwrite_partitions(store_rows(utc, [_event("2019-10-01", 7), _event("2019-12-24", 7)]), job.root)
    kept = partition_folders(utc, job.root)["2019-10-02"]
    assert set(upkeep.rebuild_damaged_days(utc, job)) == {"2019-10-01", "2019-10-03", "2019-12-24"}
    assert multiset(read_store(utc, job.root)) == whole
    assert partition_folders(utc, job.root)["2019-10-02"] == kept
    assert upkeep.rebuild_damaged_days(utc, job) == []


def test_rebuilding_records_a_success_and_needs_all_files(utc):
    landing = _months({"2019-Oct": [_line("2019-10-01 01:00:00")]})
    job = jobs.Job(landing, f"{scratch()}/out", "2019-Oct", "2019-Oct")
    assert upkeep.rebuild_damaged_days(utc, job) == ["2019-10-01"]
    assert [row["status"] for row in read_ledger(utc, job.ledger).collect()] == ["success"]
    with pytest.raises(MissingPeriodError):
        upkeep.rebuild_damaged_days(utc, jobs.Job(landing, job.output_root, "2019-Oct", "2019-Nov"))
    assert read_store(utc, job.root).count() == 1


def test_a_rebuild_reads_files_of_a_month_never_loaded_once(utc, monkeypatch):
    repeated, no_time = _line("2019-10-01 01:00:00"), _line("no time", "", "")
    landing = _months({"2019-Oct": [repeated, repeated, no_time], "2019-Nov": [_line("2019-11-02 01:00:00")]})
    jobs.load_months(utc, jobs.Job(landing, output := f"{scratch()}/out", "2019-Oct", "2019-Oct"))
    job = jobs.Job(landing, output, "2019-Oct", "2019-Nov")
    sinks.overwrite_partitions(store_rows(utc, [_event("2019-10-01", 7), _event(None, 7)]), job.root)
    read, read_months = utc.sparkContext.accumulator(0), upkeep.read_months

    def counted(*args, **options):
        rows = read_months(*args, **options)
        return utc.createDataFrame(rows.rdd.map(lambda row: read.add(1) or row), rows.schema)

    monkeypatch.setattr(upkeep, "read_months", counted)
    assert set(upkeep.rebuild_damaged_days(utc, job)) == {"2019-10-01", "2019-11-02", None}
    assert read.value == 4
    rows = read_store(utc, job.root).collect()
    assert Counter((r["partition_date"], r["price"]) for r in rows) == {("2019-10-01", 1.0): 2, ("2019-11-02", 1.0): 1, (None, None): 1}


def test_new_columns_reach_a_table_published_before(utc):
    landing = _months({"2019-Oct": [_line("2019-10-01 01:00:00")]})
    output = f"{scratch()}/out"
    first = jobs.Job(landing, output, "2019-Oct", "2019-Oct", table="growing_log")
    assert "campaign" not in jobs.run_activity_job(utc, first).columns
    old = {f for d, _, fs in os.walk(first.root) for f in fs}
    write_file(f"{landing}/2019-Nov.csv", 'Price,"Campaign",event_time,period\n2.5,mail,2019-11-01 01:00:00,x\n')
    write_file(f"{landing}/2019-Dec.csv", "price,campaign\n3.5,web\n")
    write_file(f"{landing}/2020-Jan.csv", "event_time,price\n2019-10-01 01:00:00,4.5\n")
    wider = jobs.Job(landing, output, "2019-Oct", "2020-Jan", table="growing_log")
    assert [o.status for o in jobs.load_months(utc, wider)] == ["skipped", "success", "failure", "success"]
    rows = jobs.publish_table(utc, wider).orderBy("price").collect()
    assert [(r["price"], r["campaign"], r["period"], r["brand"]) for r in rows] == [
        (1.0, None, None, "acme"), (2.5, "mail", "x", None), (4.5, None, None, None)]
    assert old <= {f for d, _, fs in os.walk(first.root) for f in fs}
    # Merging keeps columns that the batch lacks and prefers rows by them last.
    sinks.merge_partitions(utc, store_rows(utc, [_event("2019-11-01", 7)]), wider.root)
    assert {r["campaign"] for r in jobs.publish_table(utc, wider).where("partition_date = '2019-11-01'").collect()} == {None, "mail"}
    utc.sql("DROP TABLE growing_log")


def test_a_long_session_is_paired_in_blocks(utc, monkeypatch):
    monkeypatch.setattr(sessions, "_PRODUCTS_AT_ONCE", 3)
    viewed = {"crawl": range(20), "a": [1, 2, 3], "b": [2, 3], "c": [2, 19], "d": [5]}
    rows = [("2019-10-01 01:00:00", "view", p, 1, None, None, 1.0, 7, s, None) for s, ps in viewed.items() for p in ps]
    together = defaultdict(Counter)
    for products in viewed.values():
        for p in products:
            together[p].update(q for q in products if q != p)
    want = {(p, i, q, n) for p, others in together.items()
            for i, (q, n) in enumerate(sorted(others.items(), key=lambda item: (-item[1], item[0]))[:5], 1)}
    assert set(map(tuple, sessions.also_viewed(store_rows(utc, rows + rows)).collect())) == want


def test_a_withdrawn_month_leaves_equal_rows_of_others_and_can_be_loaded_again(utc, monkeypatch):
    shared, own = _line("2019-11-01 01:00:00"), _line("2019-11-02 01:00:00")
    landing = _months({"2019-Oct": [shared, _line("2019-10-05 01:00:00"), _line("no time")],
                       "2019-Nov": [shared, own, own, _line("no time")]})
    job = jobs.Job(landing, f"{scratch()}/out", "2019-Oct", "2019-Nov")
    jobs.load_months(utc, job)
    whole = multiset(read_store(utc, job.root))
    untouched = partition_folders(utc, job.root)["2019-10-05"]

    # The first run stops after it has changed the store and before it records that.
    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(upkeep, "record_loads", stop)
        with pytest.raises(KeyboardInterrupt):
            upkeep.withdraw_month(utc, job, "2019-Nov")
    upkeep.withdraw_month(utc, job, "2019-Nov")
    left = Counter(row["partition_date"] for row in read_store(utc, job.root).collect())
    assert left == {"2019-11-01": 1, "2019-10-05": 1, None: 1}
    assert partition_folders(utc, job.root)["2019-10-05"] == untouched
    assert upkeep.withdraw_month(utc, job, "2019-Nov") == []
    assert [o.status for o in jobs.load_months(utc, job)] == ["skipped", "success"]
    assert multiset(read_store(utc, job.root)) == whole
    assert set(upkeep.withdraw_month(utc, job, "2019-Nov")) == {"2019-11-01", "2019-11-02", None}


def test_the_daily_report_follows_the_store(utc):
    root, report = f"{scratch()}/store", f"{scratch()}/report"
    assert read_daily_report(utc, report).count() == 0 and refresh_daily_report(utc, root, report) == []
    sinks.append_partitions(store_rows(utc, [_event("2019-10-01", 7), _event("2019-10-02", 8), _event(None, 7)]), root)
    assert set(refresh_daily_report(utc, root, report)) == {"2019-10-01", "2019-10-02", None}
    sinks.append_partitions(store_rows(utc, [_event("2019-10-01", 7), _event("2019-10-03", 9)]), root)
    assert set(refresh_daily_report(utc, root, report)) == {"2019-10-01", "2019-10-03"}
    sinks.merge_partitions(utc, store_rows(utc, [_event(None, 7)]), root)
    sinks.replace_partitions(store_rows(utc, []), root, ["2019-10-02"])
    assert refresh_daily_report(utc, root, report) == [None]
    assert multiset(read_daily_report(utc, report)) == multiset(daily_activity_summary(read_store(utc, root)))
    assert refresh_daily_report(utc, root, report) == []
