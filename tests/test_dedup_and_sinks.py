"""Deduplication, appends, overwrites, merges and their crash recovery."""

from __future__ import annotations

import os
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from activity_lake.catalog.tables import create_external_table, insert_dynamic, repair_partitions
from activity_lake.operators.dedup import deduplicate
from activity_lake.schema import MERGE_KEY, STORE_COLUMNS, SURVIVOR_ORDER
from activity_lake.sinks import parquet as sinks
from activity_lake.sources.store import partition_folders, read_partitions, read_store, versions_root
from helpers import multiset, scratch, store_rows

# Columns: event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
# user_session, partition_date. Rows are made up for the tests.
STORED = [
    ("2019-10-30 01:00:00", "view", 1, 10, "a.b", "acme", 1.0, 7, "a", "2019-10-30"),
    ("2019-10-31 16:00:00", "view", 1, 10, "a.b", "acme", 2.0, 7, "b", "2019-11-01"),
    ("2019-11-01 01:00:00", "view", 1, 10, "a.b", "acme", 3.0, 7, "c", "2019-11-01"),
]
INCOMING = [
    ("2019-11-01 01:00:00", "view", 1, 10, "a.b", "acme", 4.0, 7, "c", "2019-11-01"),
    ("2019-11-02 01:00:00", "view", 1, 10, "a.b", "acme", 5.0, 7, None, "2019-11-02"),
    ("2019-11-02 01:00:00", "view", 1, 10, "a.b", "acme", 6.0, 7, None, "2019-11-02"),
]


def _store(spark, rows):
    root = os.path.join(scratch(), "store")
    sinks.append_partitions(store_rows(spark, rows), root)
    return root


def _prices(df):
    return sorted(r["price"] for r in df.collect())


def test_merge_keeps_incoming_and_untouched_rows(utc):
    root = _store(utc, STORED)
    before = set(os.listdir(os.path.join(root, "partition_date=2019-10-30")))
    labels = sinks.merge_partitions(utc, store_rows(utc, INCOMING), root)
    assert sorted(labels) == ["2019-11-01", "2019-11-02"]
    assert _prices(read_store(utc, root)) == [1.0, 2.0, 4.0, 5.0]
    assert set(os.listdir(os.path.join(root, "partition_date=2019-10-30"))) == before


def test_merging_twice_equals_merging_once(utc):
    root = _store(utc, STORED)
    sinks.merge_partitions(utc, store_rows(utc, INCOMING), root)
    once = multiset(read_store(utc, root))
    sinks.merge_partitions(utc, store_rows(utc, INCOMING), root)
    assert multiset(read_store(utc, root)) == once


def test_the_first_merge_reads_its_batch_once_and_keeps_no_copy(utc, monkeypatch):
    root = os.path.join(scratch(), "store")
    nulls = [(None, "view", 1, 1, None, None, price, None, None, None) for price in (8.0, None, 7.0)]
    batch = store_rows(utc, STORED + INCOMING + nulls)
    read, kept = utc.sparkContext.accumulator(0), []
    counted = batch.rdd.map(lambda row: read.add(1) or row)
    persist = type(batch).persist
    monkeypatch.setattr(type(batch), "persist", lambda df, *level: kept.append(df) or persist(df, *level))
    labels = sinks.merge_partitions(utc, utc.createDataFrame(counted, batch.schema), root)
    assert set(labels) == {"2019-10-30", "2019-11-01", "2019-11-02", None}
    assert read.value == 9 and not kept
    assert _prices(read_store(utc, root)) == [1.0, 2.0, 3.0, 5.0, 7.0]


def test_a_first_merge_without_rows_stores_nothing(utc):
    root = os.path.join(scratch(), "store")
    assert sinks.merge_partitions(utc, store_rows(utc, []), root) == []
    assert read_store(utc, root).isEmpty()
    sinks.append_partitions(store_rows(utc, STORED), root)
    sinks.merge_partitions(utc, store_rows(utc, INCOMING), root)
    assert _prices(read_store(utc, root)) == [1.0, 2.0, 4.0, 5.0]


def test_append_keeps_repeats_and_old_files(utc):
    root = _store(utc, STORED)
    old = {f for _, _, fs in os.walk(root) for f in fs}
    sinks.append_partitions(store_rows(utc, STORED[:1] + INCOMING), root)
    assert read_store(utc, root).count() == 7
    assert old <= {f for _, _, fs in os.walk(root) for f in fs}


def test_overwrite_replaces_only_touched_partitions(utc):
    root = _store(utc, STORED + STORED)
    sinks.overwrite_partitions(store_rows(utc, INCOMING), root)
    got = read_store(utc, root)
    assert _prices(got) == [1.0, 1.0, 4.0, 5.0, 6.0]


def test_null_labels_round_trip(utc):
    rows = [(None, "view", 1, 1, None, None, None, None, None, None)] * 2 + STORED
    root = _store(utc, rows)
    assert os.path.isdir(os.path.join(root, "partition_date=__HIVE_DEFAULT_PARTITION__"))
    assert read_partitions(utc, root, [None, "2019-12-31"]).count() == 2
    assert read_partitions(utc, root, ["2019-11-01"]).count() == 2


def _stopped_merge(spark, root, merged_rows):
    """Write new contents of partitions as a run does that stops before Spark marks them complete."""
    version = sinks._write_version(store_rows(spark, merged_rows), root, ())
    os.remove(os.path.join(version, "_SUCCESS"))
    return version


def test_a_replacement_counts_once_it_is_complete(utc):
    root = _store(utc, STORED)
    version = _stopped_merge(utc, root, STORED[:2] + INCOMING[:1])
    assert _prices(read_store(utc, root)) == [1.0, 2.0, 3.0]
    with open(os.path.join(version, "_SUCCESS"), "w"):
        pass
    assert _prices(read_store(utc, root)) == [1.0, 2.0, 4.0]
    assert _prices(read_partitions(utc, root, ["2019-11-01"])) == [2.0, 4.0]


def test_writes_go_on_after_a_stopped_replacement(utc):
    root = _store(utc, STORED)
    _stopped_merge(utc, root, INCOMING)
    sinks.append_partitions(store_rows(utc, INCOMING[:1]), root)
    assert _prices(read_store(utc, root)) == [1.0, 2.0, 3.0, 4.0]
    sinks.merge_partitions(utc, store_rows(utc, INCOMING), root)
    assert _prices(read_store(utc, root)) == [1.0, 2.0, 4.0, 5.0]


def test_merged_rows_are_written_once_and_old_files_stay(utc):
    root = _store(utc, STORED)
    files = {os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs}
    sinks.merge_partitions(utc, store_rows(utc, INCOMING), root)
    assert files == {os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs}
    written = utc.read.option("recursiveFileLookup", "true").parquet(versions_root(root))
    assert written.count() == 3


def test_table_readers_see_old_or_new_rows_of_a_merge(utc):
    root = _store(utc, STORED + [(None, "view", 1, 1, None, None, 8.0, None, None, None)])
    create_external_table(utc, "switched_log", root)
    repair_partitions(utc, "switched_log")
    sinks.merge_partitions(utc, store_rows(utc, INCOMING), root)
    assert _prices(utc.table("switched_log")) == [1.0, 2.0, 3.0, 8.0]
    newer = [(None, "view", 1, 1, None, None, 7.0, None, None, None)]
    sinks.merge_partitions(utc, store_rows(utc, newer), root, table="switched_log")
    assert _prices(utc.table("switched_log")) == [1.0, 2.0, 4.0, 5.0, 7.0]
    sinks.append_partitions(store_rows(utc, newer + INCOMING[:1]), root)
    insert_dynamic(store_rows(utc, STORED[:1]), "switched_log")
    assert _prices(utc.table("switched_log")) == _prices(read_store(utc, root)) == [1.0, 1.0, 2.0, 4.0, 4.0, 5.0, 7.0, 7.0]
    utc.sql("DROP TABLE switched_log")


def test_cleared_copies_hold_no_rows_and_change_nothing(utc):
    root = _store(utc, STORED)
    sinks.merge_partitions(utc, store_rows(utc, INCOMING), root)
    sinks.merge_partitions(utc, store_rows(utc, INCOMING[:1]), root)
    _stopped_merge(utc, root, INCOMING)
    before = multiset(read_store(utc, root))
    assert sinks.clear_replaced(utc, root) == 3
    assert multiset(read_store(utc, root)) == before
    everything = [utc.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(f)
                  for f in (root, versions_root(root))]
    assert sum(df.where("price is not null").count() for df in everything) == sum(before.values())


def test_deduplicate_store_rewrites_only_partitions_with_repeats(utc):
    root = _store(utc, STORED + STORED[2:])
    before = set(os.listdir(os.path.join(root, "partition_date=2019-10-30")))
    assert sinks.deduplicate_store(utc, root) == ["2019-11-01"]
    assert read_store(utc, root).count() == 3
    assert set(os.listdir(os.path.join(root, "partition_date=2019-10-30"))) == before


def test_compaction_keeps_every_row(utc):
    root = os.path.join(scratch(), "store")
    rows = store_rows(utc, (STORED + INCOMING) * 5).repartition(6)
    sinks.append_partitions(rows, root, rebalance=False)
    before = multiset(read_store(utc, root))
    sinks.compact_partitions(utc, root)
    assert multiset(read_store(utc, root)) == before
    files = [f for f in os.listdir(partition_folders(utc, root)["2019-11-01"]) if f.endswith(".parquet")]
    assert len(files) == 1


# Random small event rows with many shared keys, nulls and repeats.
_row = st.tuples(
    st.sampled_from(["2019-10-01 00:00:00", "2019-10-01 00:00:01", None]),
    st.sampled_from(["view", "cart", None]),
    st.sampled_from([1, 2, None]),
    st.sampled_from([5, 6, None]),
    st.sampled_from(["x", "y", None]),
    st.sampled_from(["b", "B", None]),
    st.sampled_from([1.0, 2.5, None]),
    st.sampled_from([7, None]),
    st.sampled_from(["s", None]),
    st.just("2019-10-01"),
)


def _brute_force(rows):
    best = {}
    for r in rows:
        key = (r[0], r[7], r[2], r[1], r[8], r[9])
        order = tuple(x for v in (r[3], r[4], r[5], r[6]) for x in (v is None, v if v is not None else 0))
        if key not in best or order < best[key][0]:
            best[key] = (order, r)
    return Counter(v[1] for v in best.values())


@settings(max_examples=15, deadline=None)
@given(st.lists(_row, min_size=1, max_size=40))
def test_deduplicate_matches_brute_force_and_is_order_free(spark, rows):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = store_rows(spark, rows)
    got = deduplicate(df, MERGE_KEY + ["partition_date"], SURVIVOR_ORDER)
    as_text = Counter(
        (None if r[0] is None else r[0].strftime("%Y-%m-%d %H:%M:%S"), *r[1:]) for r in got.select(*STORE_COLUMNS).collect()
    )
    assert as_text == _brute_force(rows)
    again = deduplicate(got, MERGE_KEY + ["partition_date"], SURVIVOR_ORDER)
    assert multiset(again) == multiset(got)
    shuffled = deduplicate(df.orderBy(F.rand(3)), MERGE_KEY + ["partition_date"], SURVIVOR_ORDER)
    assert multiset(shuffled) == multiset(got)


def test_compaction_splits_heavy_partitions_near_the_target(utc):
    root = os.path.join(scratch(), "store")
    heavy = [("2019-11-01 01:00:00", "view", i, 10, "a.b", "acme", 1.0, 7, "c", "2019-11-01") for i in range(2000)]
    sinks.append_partitions(store_rows(utc, heavy).repartition(8), root, rebalance=False)
    before = multiset(read_store(utc, root))
    sinks.compact_partitions(utc, root, target_file_bytes=4096)
    assert multiset(read_store(utc, root)) == before
    files = [f for f in os.listdir(partition_folders(utc, root)["2019-11-01"]) if f.endswith(".parquet")]
    assert len(files) > 1


def test_compaction_reaches_its_target_whatever_the_shuffle_setting(utc):
    root = os.path.join(scratch(), "store")
    rows = utc.range(40_000).selectExpr(
        "timestamp'2019-11-01 01:00:00' as event_time", "'view' as event_type", "int(id) as product_id",
        "xxhash64(id) as category_id", "'a.b' as category_code", "'acme' as brand", "double(1) as price",
        "7 as user_id", "string(xxhash64(id, 1)) as user_session", "if(id % 4 = 0, null, '2019-11-01') as partition_date",
    )
    sinks.append_partitions(rows.repartition(30), root, rebalance=False)
    target = 150_000
    assert set(sinks.compact_partitions(utc, root, target)) == {None, "2019-11-01"}
    for folder in partition_folders(utc, root).values():
        sizes = [os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder) if f.endswith(".parquet")]
        assert len(sizes) == -(-sum(sizes) // target)
    assert sinks.compact_partitions(utc, root, target) == []
    assert read_store(utc, root).exceptAll(rows).isEmpty() and read_store(utc, root).count() == 40_000


def test_many_partitions_are_read_by_one_listing(utc):
    root = os.path.join(scratch(), "store")
    sinks.append_partitions(store_rows(utc, STORED), root)
    wanted = ["2019-11-01", None, *(f"1999-01-01-{n}" for n in range(2000))]
    got = multiset(read_partitions(utc, root, wanted))
    assert got == multiset(read_store(utc, root).where("partition_date is null or partition_date = '2019-11-01'"))


def test_compaction_leaves_compact_partitions_alone(utc):
    root = os.path.join(scratch(), "store")
    sinks.append_partitions(store_rows(utc, STORED), root)
    sinks.append_partitions(store_rows(utc, INCOMING[:1] * 3).repartition(3), root, rebalance=False)
    before = set(os.listdir(os.path.join(root, "partition_date=2019-10-30")))
    assert sinks.compact_partitions(utc, root) == ["2019-11-01"]
    assert set(os.listdir(os.path.join(root, "partition_date=2019-10-30"))) == before
    assert sinks.compact_partitions(utc, root) == []
