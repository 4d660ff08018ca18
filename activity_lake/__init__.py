"""Turn monthly activity CSV files into a time-partitioned, queryable Parquet table.

Modules:

* ``functions`` - column expressions: the event-time parse rule, local
  wall clocks and partition labels at any grain, month periods.
* ``sources`` - the landing folder listing, CSV reading bound by header
  names, and reading the partitioned store.
* ``operators`` - labelling, deduplication, quality checks and reports.
* ``sinks`` - appending, overwriting, merging and compacting partitions.
* ``catalog`` - the external table over the store.
* ``ledger`` - the append-only history of load outcomes.
* ``plans`` - the end-to-end load, recovery and publish jobs.
* ``streaming`` - continuous ingest of new landing files.
"""

from activity_lake.schema import EVENT_SCHEMA, LEDGER_SCHEMA, MERGE_KEY, STORE_SCHEMA

__all__ = ["EVENT_SCHEMA", "LEDGER_SCHEMA", "MERGE_KEY", "STORE_SCHEMA"]
