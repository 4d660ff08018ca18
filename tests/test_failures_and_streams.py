"""Loads, inserts and streams around failures; all events are made up."""

from __future__ import annotations

import os

import pytest

from activity_lake.catalog import tables as catalog
from activity_lake.functions.event_time import parse_event_time_col
from activity_lake.plans import jobs
from activity_lake.sinks import parquet as sinks
from activity_lake.sources.store import read_store
from activity_lake.streaming import ingest
from helpers import HEADER, scratch, write_file


def _line(day: str, product: int) -> str:
    return f"{day} 03:00:00 UTC,view,{product},1,a,b,1.0,7,s1\n"


def _products(df) -> list[int]:
    return sorted(row["product_id"] for row in df.collect())


def _copied(df):
    """The rows of ``df``, independent of the store they come from."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def _landing(months: dict[str, str]) -> str:
    root = f"{scratch()}/landing"
    for product, (month, day) in enumerate(months.items(), 1):
        write_file(f"{root}/{month}.csv/part-0.csv", HEADER + "\n" + _line(day, product))
    return root


def _damage(path: str) -> None:
    """Give a file a checksum that it does not have, so that reading it fails."""
    folder, name = os.path.split(path)
    with open(f"{folder}/.{name}.crc", "wb") as out:
        out.write(b"crc\0" + (512).to_bytes(4, "big") + b"\1\2\3\4")


@pytest.mark.parametrize("load", [jobs.load_months, jobs.recover_months])
def test_an_unreadable_file_fails_only_its_period(utc, load):
    landing = _landing({"2019-Oct": "2019-10-05", "2019-Nov": "2019-11-05", "2019-Dec": "2019-12-05"})
    _damage(f"{landing}/2019-Nov.csv/part-0.csv")
    job = jobs.Job(landing, f"{scratch()}/out", start="2019-Oct", end="2019-Dec", zone="Asia/Seoul", grain="day")
    assert [o.status for o in load(utc, job)] == ["success", "failure", "success"]
    assert _products(read_store(utc, job.root)) == [1, 3]


def test_a_recovery_lists_the_files_of_all_its_months_together(utc, monkeypatch):
    landing = _landing({"2019-Oct": "2019-10-05", "2019-Nov": "2019-11-05", "2020-Jan": "2020-01-05"})
    write_file(f"{landing}/2020-Feb.csv/part-0.csv", "")
    listed, period_files = [], jobs.period_files

    def noted(spark, root, start, end, periods=None):
        listed.append(periods)
        return period_files(spark, root, start, end, periods)

    monkeypatch.setattr(jobs, "period_files", noted)
    job = jobs.Job(landing, f"{scratch()}/out", start="2019-Oct", end="2020-Feb")
    assert [o.status for o in jobs.recover_months(utc, job)] == ["success", "success", "failure", "success", "success"]
    assert listed == [["2019-Oct", "2019-Nov", "2019-Dec", "2020-Jan", "2020-Feb"]]
    assert _products(read_store(utc, job.root)) == [1, 2, 3]


def test_insert_survives_a_merge_that_was_interrupted_before_it(utc, monkeypatch):
    landing = _landing({"2019-Oct": "2019-10-05"})
    job = jobs.Job(landing, f"{scratch()}/out", start="2019-Oct", end="2019-Oct", table="interrupted_log")
    jobs.run_activity_job(utc, job)
    rows = _copied(read_store(utc, job.root))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "repair_partitions", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            sinks.merge_partitions(utc, rows, job.root, table=job.table)
    catalog.insert_dynamic(rows, job.table)
    sinks.append_partitions(rows, job.root)
    assert _products(read_store(utc, job.root)) == [1, 1, 1]
    utc.sql("DROP TABLE interrupted_log")


def test_stream_shares_a_store_with_loads(utc):
    landing = _landing({"2019-Oct": "2019-10-05"})
    job = jobs.Job(landing, f"{scratch()}/out", start="2019-Oct", end="2019-Oct", zone="Asia/Seoul", grain="day")
    jobs.load_months(utc, job)
    rows = _copied(read_store(utc, job.root))
    arriving, checkpoint = _landing({"2019-Nov": "2019-11-05"}), f"{scratch()}/checkpoint"
    ingest.start_ingest(utc, arriving, job.root, checkpoint).awaitTermination()
    assert _products(read_store(utc, job.root)) == [1, 1]
    sinks.append_partitions(rows, job.root)
    assert _products(read_store(utc, job.root)) == [1, 1, 1]
    sinks.merge_partitions(utc, rows, job.root)
    assert _products(read_store(utc, job.root)) == [1, 1]


def test_a_batch_tried_again_is_appended_once(utc, monkeypatch):
    landing = _landing({"2019-Oct": "2019-10-05", "2019-Nov": "2019-11-05"})
    job = jobs.Job(landing, f"{scratch()}/out", start="2019-Oct", end="2019-Nov")
    jobs.load_months(utc, job)
    rows, store = read_store(utc, job.root), f"{scratch()}/store"
    moves = []

    def move_one(spark, source, target, move=ingest.move_file):
        if moves:
            raise RuntimeError("stopped")
        moves.append(move(spark, source, target))

    with monkeypatch.context() as patch:
        patch.setattr(ingest, "move_file", move_one)
        with pytest.raises(RuntimeError, match="stopped"):
            ingest.append_once(rows, store, "run-0")
    ingest.append_once(rows, store, "run-0")
    ingest.append_once(rows, store, "run-0")
    assert _products(read_store(utc, store)) == [1, 2]


def test_stream_keeps_a_file_with_a_bad_header_for_later(utc):
    landing, base = _landing({"2019-Oct": "2019-10-05"}), scratch()
    path = f"{landing}/2019-Oct.csv/part-0.csv"
    write_file(path, "event_time,price\n2019-10-05 00:00:00,1\n")
    with pytest.raises(Exception, match="(?i)header|column"):
        ingest.start_ingest(utc, landing, f"{base}/store", f"{base}/checkpoint").awaitTermination()
    write_file(path, HEADER + "\n" + _line("2019-10-05", 4))
    ingest.start_ingest(utc, landing, f"{base}/store", f"{base}/checkpoint").awaitTermination()
    assert _products(read_store(utc, f"{base}/store")) == [4]


def test_a_line_break_after_the_time_is_not_a_time(utc):
    texts = utc.createDataFrame([("2019-10-01 00:00:00\n",), ("2019-10-01 00:00:00",)], "text string")
    parsed = [row[0] for row in texts.select(parse_event_time_col("text").isNull()).collect()]
    assert parsed == [True, False]
