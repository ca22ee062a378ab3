"""Sources and sinks: the drop folder, workbooks, Parquet tables and relational databases."""
