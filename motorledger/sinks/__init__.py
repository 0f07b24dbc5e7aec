"""Writers for Parquet tables, XLSX workbooks and ordered CSV files."""
