"""Writers for reports: text exports, JDBC tables and a Parquet destination folder."""
