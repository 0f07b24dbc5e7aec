"""Null-safe predicates for the registry's financing flags. Only the exact value ``SI`` is true."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

YES, NO = "SI", "NO"
FLAG_COLUMNS = ("lien_1", "lien_2", "leasing")


def is_yes(flag_column: str) -> Column:
    """Return whether the given flag column is set."""
    return col(flag_column).eqNullSafe(YES)


def is_lease() -> Column:
    """Return whether the vehicle is leased, with or without a lien."""
    return is_yes("leasing")


def is_credit() -> Column:
    """Return whether the vehicle has a lien and is not leased."""
    return is_yes("lien_1") & ~is_lease()


def is_financed() -> Column:
    """Return whether the vehicle is leased or has a lien."""
    return is_lease() | is_yes("lien_1")
