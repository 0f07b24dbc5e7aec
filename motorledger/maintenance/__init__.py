"""Stored tables that are updated incrementally with each delivery instead of being rebuilt."""
