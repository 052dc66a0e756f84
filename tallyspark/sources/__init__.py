"""Reading and storing tables: typed Parquet and CSV sources, base-table
creation and replacement, clustered layouts and SQL registration."""
