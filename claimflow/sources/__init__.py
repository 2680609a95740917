"""Readers and writers: claim tables, CSV and Parquet folders, spreadsheet workbooks."""
