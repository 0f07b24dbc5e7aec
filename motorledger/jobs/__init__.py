"""Entry points that read an input folder and publish tables, workbooks or flat files."""
