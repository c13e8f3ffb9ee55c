"""Table schemas, readers and writers: Parquet, CSV, JSON lines, JDBC, the catalog and model bundles."""
