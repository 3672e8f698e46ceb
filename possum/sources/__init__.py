"""Sources and sinks: Parquet tables, export text files and result folders."""
