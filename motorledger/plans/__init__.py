"""Business rules and the fourteen report tables, defined as lazy DataFrames."""
