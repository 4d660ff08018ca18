"""Command-line launcher: load (or recover) a month range, then publish the table.

Usage, locally or through ``spark-submit``::

    python -m activity_lake --landing-root s3a://bucket/landing --output-root s3a://bucket/lake \\
        --start 2019-Oct --end 2020-Mar --zone Asia/Seoul --grain day [--retry] \\
        [--table default.ecommerce_activity_log] [--ledger PATH]

Prints one line per period outcome and exits non-zero when a period failed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from activity_lake.plans.jobs import Job, load_months, publish_table, recover_months
from activity_lake.schema import DEFAULT_TABLE, FAILURE


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="activity_lake", description=__doc__.splitlines()[0])
    p.add_argument("--landing-root", required=True, help="folder holding <yyyy-MMM>.csv files or folders")
    p.add_argument("--output-root", required=True, help="store root; data goes to <output>/<zone>/<grain>")
    p.add_argument("--start", required=True, help="first month, e.g. 2019-Oct or 2019-10")
    p.add_argument("--end", required=True, help="last month, inclusive")
    p.add_argument("--zone", default="Asia/Seoul", help="IANA zone of the partition labels")
    p.add_argument("--grain", default="day", help="year, month, day, hour, minute or second")
    p.add_argument("--retry", action="store_true", help="run the recovery load (merge) instead of appending")
    p.add_argument("--table", default=DEFAULT_TABLE, help="catalog table to publish")
    p.add_argument("--ledger", default=None, help="ledger path (default <output>/process_status)")
    p.add_argument("--no-publish", action="store_true", help="load only; do not touch the catalog")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    job = Job(
        landing_root=args.landing_root,
        output_root=args.output_root,
        start=args.start,
        end=args.end,
        zone=args.zone,
        grain=args.grain,
        retry=args.retry,
        table=args.table,
        ledger=args.ledger,
    )
    spark = SparkSession.builder.appName("activity-lake-load").getOrCreate()
    outcomes = recover_months(spark, job) if job.retry else load_months(spark, job)
    for o in outcomes:
        detail = f"\t{o.error_message}" if o.error_message else ""
        print(f"{o.period}\t{o.status}\t{o.n_rows_read}{detail}")
    if not args.no_publish:
        publish_table(spark, job)
    return 1 if any(o.status == FAILURE for o in outcomes) else 0


if __name__ == "__main__":
    sys.exit(main())
