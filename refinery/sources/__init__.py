"""Reading and writing tables: Parquet tables, CSV files, file sizes and JDBC stores."""
