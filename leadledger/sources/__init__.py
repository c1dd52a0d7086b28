"""Data I/O: schemas, Parquet tables, export files, spreadsheets and the shared working directory."""
