"""Readers and writers: Parquet tables, catalog layers, uploaded workbooks, XLSX files and JDBC."""
