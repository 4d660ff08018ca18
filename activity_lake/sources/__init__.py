"""Sources: the landing folder listing, monthly CSV files and the partitioned store."""
