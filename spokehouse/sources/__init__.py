"""I/O for Parquet exports, CSV input files, output tables and temporary folders."""
