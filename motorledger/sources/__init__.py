"""Readers for Parquet tables, XLSX workbooks and delimited calendars."""
