"""String helpers for normalizing keys and building labels."""

from __future__ import annotations

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    length,
    lit,
    lpad,
    nullif,
    regexp_replace,
    translate,
    upper,
    when,
)

# Unlike \s, this class covers no-break and ideographic spaces.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
# Placeholder for a null part of a published label, as in "LEASING NA".
MISSING_PART = "NA"


def strip_whitespace(text: Column | str) -> Column:
    """Remove all Unicode whitespace, including inside the string."""
    return regexp_replace(text, WHITESPACE_PATTERN, "")


def normalize_key(text: Column | str) -> Column:
    """Remove all whitespace from an identifier, returning null if the result is empty."""
    text = col(text) if isinstance(text, str) else text
    # Fast path: nearly all IDs are printable ASCII, and matching is cheaper than replacing.
    cleaned = nullif(strip_whitespace(text), lit(""))
    return when(text.rlike(r"\A[!-~]+\z"), text).otherwise(cleaned)


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return text.rlike(rf"\A{WHITESPACE_PATTERN}*+\z")


def zero_pad(value: Column, width: int) -> Column:
    """Left-pad with zeros. Unlike plain ``lpad``, this never truncates a longer value."""
    text = value.cast("string")
    return lpad(text, greatest(length(text), lit(width)), "0")


def label(*parts: Column, separator: str = " ") -> Column:
    """Concatenate values into a label, replacing nulls with ``MISSING_PART``."""
    string_parts = [coalesce(part.cast("string"), lit(MISSING_PART)) for part in parts]
    return concat_ws(separator, *string_parts)


def uppercase_columns(*names: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that uppercases the given columns, preserving accents."""
    return {name: upper(name) for name in names}


def normalize_name(name: Column | str) -> Column:
    """Strip accents from an uppercase name and remove everything except A-Z and digits."""
    accented, unaccented = _build_accent_mapping()
    return regexp_replace(translate(name, accented, unaccented), "[^A-Z0-9]", "")


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return the ``translate`` arguments that map accented capitals to their NFD base in A-Z."""
    characters = map(chr, range(0x80, ord("\N{ANGSTROM SIGN}") + 1))
    base_by_char = {
        character: unicodedata.normalize("NFD", character)[0]
        for character in characters
    }
    accent_map = {
        letter: base
        for letter, base in base_by_char.items()
        if base in string.ascii_uppercase
    }
    return "".join(accent_map), "".join(accent_map.values())
