"""Every table query equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

import compare
from activity_lake import queries as Q
from activity_lake.reference_sql import BY_QUERY


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_reference_sql(spark, sf001, name):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    con = compare.duck(sf001)
    n_spark, n_duck, only_spark, only_duck = compare.diff(getattr(Q, name)(spark, sf001), con, BY_QUERY[name])
    assert (only_spark, only_duck) == ([], [])
    assert n_spark == n_duck


@pytest.mark.parametrize(
    "name",
    ["parse_event_time", "with_partition_day", "deduplicate", "merge_preview", "duplicate_keys",
     "reconcile_store_rows", "partition_skew", "failed_loads", "current_load_status", "shared_partitions",
     "period_load_report", "quarantine_bad_rows", "funnel_by_day", "category_daily_revenue",
     "sessions_across_days", "price_changes", "crawler_share_by_day",
     "build_session_table", "session_paths", "also_viewed", "product_catalog", "weekly_retention",
     "abandoned_carts", "best_sellers", "price_history", "customer_segments", "forecast_demand"],
)
def test_query_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    con = compare.duck(odd_dir)
    _, _, only_spark, only_duck = compare.diff(getattr(Q, name)(spark, odd_dir), con, BY_QUERY[name])
    assert (only_spark, only_duck) == ([], [])
