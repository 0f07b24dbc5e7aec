"""Data quality checks for the source extracts and manually maintained lookup tables."""
