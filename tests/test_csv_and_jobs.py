"""Reading landing files, the ledger, and the end-to-end jobs on small landing folders."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from activity_lake.catalog import tables as catalog
from activity_lake.ledger import ledger as L
from activity_lake.plans import jobs
from activity_lake.schema import LEDGER_SCHEMA
from activity_lake.sinks import parquet as sinks
from activity_lake.sources import csv as csv_source
from activity_lake.sources.landing import list_landing
from activity_lake.sources.store import read_store
from helpers import HEADER, multiset, scratch, write_file

# Monthly files of made-up events: zone name, no zone, offset, unreadable,
# an exact repeat, a comma inside quotes, outer spaces.
OCT_ROWS = [
    "2019-10-01 00:00:00 UTC,view,1,2000000000000000001,home.lamp,acme,10.5,7,s1",
    "2019-10-01 00:00:00 UTC,view,1,2000000000000000001,home.lamp,acme,10.5,7,s1",
    "2019-10-31 14:59:59,cart,2,2000000000000000002,,,3.25,8,",
    '2019-11-01T00:00:00+09:00,purchase,2,2000000000000000002,,"bolt, inc",3.25,8,s2',
    "not-a-time,view,3,2000000000000000003,toys.kite, acme ,1.0,9,s3",
]
NOV_ROWS = [
    "2019-11-01 00:00:00 UTC,view,4,2000000000000000004,home.lamp,acme,2.0,9,s4",
    "2019-11-02 03:00:00 UTC,purchase,5,2000000000000000005,home.lamp,\"say \"\"hi\"\"\",2.0,10,s5",
]
SWAPPED = "event_time,event_type,product_id,category_id,category_code,brand,price,user_session,user_id"


def _landing():
    root = os.path.join(scratch(), "landing")
    write_file(f"{root}/2019-Oct.csv/part-00000.csv", "\n".join([HEADER] + OCT_ROWS) + "\n")
    write_file(f"{root}/2019-Oct.csv/_SUCCESS", "")
    write_file(f"{root}/2019-Oct.csv/.part-00000.csv.crc", "junk")
    # A CRLF file with a byte-order mark and upper-case header.
    write_file(f"{root}/2019-Nov.csv/part-00000.csv", "\ufeff" + HEADER.upper() + "\r\n" + NOV_ROWS[0] + "\r\n", "")
    # A file that swaps the last two columns.
    swapped = NOV_ROWS[1].rsplit(",", 2)
    write_file(f"{root}/2019-Nov.csv/part-00001.csv", SWAPPED + "\n" + f"{swapped[0]},{swapped[2]},{swapped[1]}\n")
    write_file(f"{root}/2019-Nov.csv/part-00002.csv", HEADER + "\n")
    write_file(f"{root}/2019-11.csv", HEADER + "\n" + NOV_ROWS[0] + "\n")
    return root


def test_read_csv_binds_columns_by_header_name(utc):
    root = _landing()
    nov = csv_source.read_csv(utc, f"{root}/2019-Nov.csv").orderBy("product_id").collect()
    assert [(r["product_id"], r["user_id"], r["user_session"], r["brand"]) for r in nov] == [
        (4, 9, "s4", "acme"),
        (5, 10, "s5", 'say "hi"'),
    ]
    assert nov[0]["event_time"] == dt.datetime(2019, 11, 1, 0, 0, 0)


def test_read_csv_keeps_text_and_repeats(utc):
    root = _landing()
    oct_ = csv_source.read_csv(utc, f"{root}/2019-Oct.csv")
    assert oct_.count() == 5
    brands = {r["brand"] for r in oct_.collect()}
    assert {"bolt, inc", " acme ", None, "acme"} == brands
    assert oct_.where(F.col("event_time").isNull()).count() == 1


def test_read_csv_reads_once_with_declared_schema(utc):
    root = _landing()
    plan = csv_source.read_csv(utc, f"{root}/2019-Oct.csv")._jdf.queryExecution().executedPlan().toString()
    assert "FileScan csv" in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_read_months_tags_file_period_and_rejects_missing(utc):
    root = _landing()
    got = csv_source.read_months(utc, root, "2019-oct", "2019-11")
    assert dict(got.groupBy("period").count().collect()) == {"2019-Oct": 5, "2019-Nov": 2}
    with pytest.raises(csv_source.MissingPeriodError, match="2019-Dec"):
        csv_source.read_months(utc, root, "2019-Nov", "2019-Dec")


def test_listing_peeks_headers(utc):
    root = _landing()
    listing = {r["path"]: r["header_line"] for r in list_landing(utc, root).collect()}
    assert listing["2019-Oct.csv/_SUCCESS"] is None
    assert listing["2019-Nov.csv/part-00000.csv"] == "\ufeff" + HEADER.upper() + "\r"


# The ledger rows of a made-up load history.
LEDGER = [
    (1, "day", "2024-Jan", "failure", "missing file", "2024-04-01 00:00:01", "Asia/Seoul", "file"),
    (2, "day", "2024-Jan", "success", "", "2024-04-01 00:00:02", "Asia/Seoul", "file"),
    (3, "day", "2024-Feb", "failure", "disk full", "2024-04-01 00:00:03", "Asia/Seoul", "file"),
    (4, "hour", "2024-Feb", "success", "", "2024-04-01 00:00:04", "Asia/Seoul", "file"),
    (5, "day", "2024-Feb", "success", "", "2024-04-01 00:00:05", "UTC", "file"),
    (6, "day", "2024-Mar", "started", None, "2024-04-01 00:00:06", "Asia/Seoul", "file"),
    (7, "", "publish_table", "failure", "catalog unavailable", "2024-04-01 00:00:07", "", "hive"),
]


def _ledger(spark):
    rows = [(*r[:5], dt.datetime.fromisoformat(r[5]), *r[6:]) for r in LEDGER]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def test_exclude_loaded_and_current_status(utc):
    led = _ledger(utc)
    todo = L.exclude_loaded(led, ["2024-Jan", "2024-Feb", "2024-Mar", "2024-Apr"], "Asia/Seoul", "day").collect()
    assert [(r["period"], r["started"]) for r in todo] == [("2024-Feb", False), ("2024-Mar", True), ("2024-Apr", False)]
    assert sorted(r["id"] for r in L.current_load_status(led).collect()) == [2, 3, 4, 5, 6, 7]
    assert sorted(r["id"] for r in L.failed_loads(led).collect()) == [3, 6]


def test_record_loads_appends_with_continuing_ids(utc):
    path = os.path.join(scratch(), "ledger")
    L.record_loads(utc, path, [("day", "2024-Jan", "started", None, "Asia/Seoul", "file")])
    L.record_loads(utc, path, [("day", "2024-Jan", "success", "", "Asia/Seoul", "file"),
                               ("day", "2024-Feb", "failure", "missing file", "Asia/Seoul", "file")])
    got = L.read_ledger(utc, path).orderBy("id").collect()
    assert [(r["id"], r["status"], r["error_message"]) for r in got] == [
        (1, "started", None), (2, "success", ""), (3, "failure", "missing file")
    ]


def _job(landing, output, **kw):
    args = dict(start="2019-Oct", end="2019-Nov", zone="Asia/Seoul", grain="day")
    args.update(kw)
    return jobs.Job(landing, output, **args)


def test_load_twice_writes_once_and_records_outcomes(utc):
    landing, output = _landing(), os.path.join(scratch(), "out")
    job = _job(landing, output)
    first = jobs.load_months(utc, job)
    assert [(o.period, o.status, o.n_rows_read) for o in first] == [("2019-Oct", "success", 5), ("2019-Nov", "success", 2)]
    stored = multiset(read_store(utc, job.root))
    files = sorted(f for _, _, fs in os.walk(job.root) for f in fs)
    ledger_rows = L.read_ledger(utc, job.ledger).count()
    second = jobs.load_months(utc, job)
    assert [o.status for o in second] == ["skipped", "skipped"]
    assert multiset(read_store(utc, job.root)) == stored
    assert sorted(f for _, _, fs in os.walk(job.root) for f in fs) == files
    assert L.read_ledger(utc, job.ledger).count() == ledger_rows == 4
    labels = {r[0]: r[1] for r in read_store(utc, job.root).groupBy("partition_date").count().collect()}
    assert labels == {"2019-10-01": 2, "2019-10-31": 1, "2019-11-01": 2, "2019-11-02": 1, None: 1}


def test_missing_period_is_recorded_and_others_load(utc):
    landing, output = _landing(), os.path.join(scratch(), "out")
    job = _job(landing, output, start="2019-Sep", end="2019-Nov")
    outcomes = {o.period: o for o in jobs.load_months(utc, job)}
    assert outcomes["2019-Sep"].status == "failure" and "2019-Sep" in outcomes["2019-Sep"].error_message
    assert outcomes["2019-Nov"].status == "success"
    failed = L.read_ledger(utc, job.ledger).where("status = 'failure'").collect()
    assert [r["process_name"] for r in failed] == ["2019-Sep"]


def test_started_period_is_merged_without_doubling(utc):
    landing, output = _landing(), os.path.join(scratch(), "out")
    job = _job(landing, output, end="2019-Oct")
    jobs.load_months(utc, job)
    # Simulate a stop after writing: drop the success row, keep 'started'.
    led = L.read_ledger(utc, job.ledger).where("status <> 'success'")
    path2 = job.ledger + "_restarted"
    led.write.parquet(path2)
    job2 = _job(landing, output, end="2019-Oct", ledger=path2)
    jobs.load_months(utc, job2)
    got = read_store(utc, job.root)
    assert got.count() == 4  # the exact repeat is merged away, nothing doubled
    assert L.read_ledger(utc, path2).where("status = 'success'").count() == 1


def test_recovery_equals_clean_load_on_duplicate_free_input(utc):
    landing, output = _landing(), os.path.join(scratch(), "out")
    clean = _job(landing, output, start="2019-Nov", end="2019-Nov")
    jobs.load_months(utc, clean)
    want = multiset(read_store(utc, clean.root))
    out2 = os.path.join(scratch(), "out")
    half = _job(landing, out2, start="2019-Nov", end="2019-Nov", retry=True)
    # A half-written earlier attempt: one of the two rows is already stored.
    jobs.load_months(utc, half)
    store = read_store(utc, half.root)
    keep = store.limit(1).collect()
    utc.createDataFrame(keep, store.schema).write.mode("overwrite").parquet(half.root + "_half")
    half2 = _job(landing, os.path.join(scratch(), "out"), start="2019-Nov", end="2019-Nov", retry=True)
    from activity_lake.sinks.parquet import append_partitions

    append_partitions(utc.read.parquet(half.root + "_half"), half2.root)
    jobs.recover_months(utc, half2)
    assert multiset(read_store(utc, half2.root)) == want
    jobs.recover_months(utc, half2)
    assert multiset(read_store(utc, half2.root)) == want


def test_publish_restores_a_dropped_table(utc):
    landing, output = _landing(), os.path.join(scratch(), "out")
    utc.sql("CREATE DATABASE IF NOT EXISTS case_publish")
    job = _job(landing, output, table="case_publish.activity")
    table = jobs.run_activity_job(utc, job)
    n = table.count()
    assert n == 7
    utc.sql("DROP TABLE case_publish.activity")
    assert read_store(utc, job.root).count() == 7
    assert jobs.publish_table(utc, job).count() == 7
    parts = {r[0] for r in catalog.list_partitions(utc, "case_publish.activity").collect()}
    assert parts == {"2019-10-01", "2019-10-31", "2019-11-01", "2019-11-02", None}


def test_add_partition_quotes_labels(utc):
    landing, output = _landing(), os.path.join(scratch(), "out")
    job = _job(landing, output)
    jobs.load_months(utc, job)
    utc.sql("CREATE DATABASE IF NOT EXISTS case_add")
    catalog.create_external_table(utc, "case_add.t", job.root)
    assert utc.table("case_add.t").count() == 0
    catalog.add_partition(utc, "case_add.t", ["2019-10-01", "2019-10-01"])
    # A label crafted to break out of the statement, made up for the test.
    catalog.add_partition(utc, "case_add.t", ["x') , PARTITION (partition_date='y"])
    assert utc.table("case_add.t").count() == 2
    assert "'" not in catalog.quote_literal("it's").strip("'").replace("\\'", "")


def test_parameters_are_validated_before_any_read():
    with pytest.raises(ValueError):
        jobs.Job("/nowhere", "/nowhere", "2019-Oct", "2019-Nov", zone="Mars/Base")
    with pytest.raises(ValueError):
        jobs.Job("/nowhere", "/nowhere", "2019-Oct", "2019-Nov", grain="fortnight")
    with pytest.raises(ValueError):
        jobs.Job("/nowhere", "/nowhere", "2019-Nov", "2019-Oct")
    assert jobs.Job("/n", "/out", "2019-Oct", "2019-Nov", grain="DAY").root == "/out/Asia/Seoul/day"


def test_headers_are_peeked_for_many_files(utc):
    root = _landing()
    for part in range(40):
        with open(f"{root}/2020-Jan-{part}.csv", "w") as file:
            file.write(f"column_{part}\nvalue\n")
    listing = {r["path"]: r["header_line"] for r in list_landing(utc, root).collect()}
    assert listing["2019-Nov.csv/part-00000.csv"] == "\ufeff" + HEADER.upper() + "\r"
    assert listing["2019-Nov.csv/part-00001.csv"] == SWAPPED
    assert all(listing[f"2020-Jan-{part}.csv"] == f"column_{part}" for part in range(40))
    nov = csv_source.read_csv(utc, f"{root}/2019-Nov.csv")
    assert sorted(r["user_id"] for r in nov.collect()) == [9, 10]


def test_ledger_marks_each_period_started_before_its_outcome(utc):
    landing, output = _landing(), os.path.join(scratch(), "out")
    job = _job(landing, output, start="2019-Sep", end="2019-Nov")
    jobs.load_months(utc, job)
    got = [(r["process_name"], r["status"]) for r in L.read_ledger(utc, job.ledger).orderBy("id").collect()]
    assert got == [("2019-Sep", "failure"), ("2019-Oct", "started"), ("2019-Oct", "success"),
                   ("2019-Nov", "started"), ("2019-Nov", "success")]


def test_command_line_loads_and_reports(utc, capsys):
    from activity_lake.__main__ import main

    landing, output = _landing(), os.path.join(scratch(), "out")
    code = main(["--landing-root", landing, "--output-root", output, "--start", "2019-Sep", "--end", "2019-nov",
                 "--grain", "DAY", "--no-publish"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert code == 1
    assert [line.split("\t")[:3] for line in lines] == [
        ["2019-Sep", "failure", "0"], ["2019-Oct", "success", "5"], ["2019-Nov", "success", "2"]]
    assert read_store(utc, f"{output}/Asia/Seoul/day").count() == 7


def test_period_files_skip_hidden_and_misnamed_files(utc):
    root = _landing()
    write_file(f"{root}/2019-Oct.csv/_part=1/part-9.csv", HEADER + "\n")
    write_file(f"{root}/2019-Oct.csv/.hidden/part-8.csv", HEADER + "\n")
    write_file(f"{root}/2019-Oct.csv/part-7.txt", "not a data file\n")
    write_file(f"{root}/2019-Oct.csv/sub/part-6.csv", HEADER + "\n")
    files = csv_source.period_files(utc, root, "2019-Oct", "2019-Nov")
    names = {p: sorted(u.split(f"{p}.csv/")[-1] for u, _ in fs) for p, fs in files.items()}
    assert names == {
        "2019-Oct": ["part-00000.csv", "sub/part-6.csv"],
        "2019-Nov": ["part-00000.csv", "part-00001.csv", "part-00002.csv"],
    }


def test_files_with_other_columns_load_merge_and_publish(utc):
    landing, output = scratch(), os.path.join(scratch(), "out")
    for month, rows in {"2019-Oct": "1,2019-10-01 00:00:00,web\n1,2019-10-01 00:00:00,app\n",
                        "2019-Nov": "2,2019-11-01 00:00:00 UTC,web\n"}.items():
        with open(f"{landing}/{month}.csv", "w") as file:
            file.write("Visit,seen_at,channel\n" + rows)
    schema = StructType.fromDDL("visit int, seen_at timestamp, channel string")
    options = {"schema": schema, "time_col": "seen_at", "key": ["visit", "seen_at"], "table": "visits_by_day"}
    loaded = jobs.run_activity_job(utc, _job(landing, output, start="2019-Oct", end="2019-Nov", **options))
    assert sorted((r["visit"], r["channel"]) for r in loaded.collect()) == [(1, "app"), (1, "web"), (2, "web")]
    root = _job(landing, output, start="2019-Oct", end="2019-Nov", **options).root
    rows = loaded.where("visit = 1 and channel = 'web'").select(*schema.names, "partition_date")
    sinks.merge_partitions(utc, rows, root, options["key"], schema=loaded.schema)
    sinks.compact_partitions(utc, root)
    stored = read_store(utc, root, loaded.schema)
    assert sorted((r["visit"], r["channel"]) for r in stored.collect()) == [(1, "web"), (2, "web")]


def test_a_period_with_only_an_empty_file_loads_no_rows(utc):
    landing, output = scratch(), os.path.join(scratch(), "out")
    os.makedirs(f"{landing}/2019-Nov.csv/_temporary")
    for name in ("2019-Oct.csv", "2019-Nov.csv/_temporary/part-0.csv"):
        open(f"{landing}/{name}", "w").close()
    got = jobs.load_months(utc, _job(landing, output, start="2019-Oct", end="2019-Nov"))
    assert [(o.period, o.status, o.n_rows_read) for o in got] == [("2019-Oct", "success", 0), ("2019-Nov", "failure", 0)]
