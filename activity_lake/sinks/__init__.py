"""Sinks: appending, overwriting, merging and compacting store partitions."""
