"""Reading inputs and writing zones: Parquet inputs, JSON, CSV, catalog tables and JDBC."""
