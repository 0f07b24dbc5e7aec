"""Union tables that have the same column names but possibly different column types."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def union_tables(*tables: DataFrame, rank_column: str | None = None) -> DataFrame:
    """Union tables by column name, keeping duplicates. Raise if their column names differ.

    A column that is a string in any table is cast to string in all of them. Spark's implicit
    coercion would cast the strings to numbers instead and fail on the first non-numeric value.

    Args:
        tables: The tables, in order of precedence.
        rank_column: Optional output column for the zero-based index of each row's source table.
    """
    schemas = [dict(table.dtypes) for table in tables]
    for other_schema in schemas[1:]:
        if other_schema.keys() != schemas[0].keys():
            raise ValueError(
                f"columns not in every table: {sorted(other_schema.keys() ^ schemas[0])}"
            )
    string_columns = {
        name
        for schema in schemas
        for name, dtype in schema.items()
        if dtype == "string"
    }

    def align_schema(rank: int) -> DataFrame:
        column_exprs = {
            n: col(n).cast("string")
            for n in string_columns
            if schemas[rank][n] != "string"
        }
        if rank_column:
            column_exprs[rank_column] = lit(rank)
        return tables[rank].withColumns(column_exprs)

    return reduce(DataFrame.unionByName, map(align_schema, range(len(tables))))
