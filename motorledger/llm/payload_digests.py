"""Normalize and compute WARC header digests, whose algorithm and encoding vary by crawler.

Most crawlers write base32-encoded SHA-1, as in ``sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ``. Digests
are compared in a normalized form: lowercase ``<algorithm>:<hex digits>``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    concat,
    conv,
    left,
    length,
    lit,
    lower,
    lpad,
    md5,
    regexp_extract_all,
    sha1,
    sha2,
    substring_index,
    transform,
    translate,
    when,
)

# Maps each algorithm name to its hash function and its digest length in hex digits.
_ALGORITHMS = {
    "md5": (md5, 32),
    "sha1": (sha1, 40),
    "sha256": (partial(sha2, numBits=256), 64),
    "sha512": (partial(sha2, numBits=512), 128),
}
# The RFC 4648 base32 alphabet, and the one used by Spark's ``conv``.
_BASE_32_ALPHABETS = (
    "abcdefghijklmnopqrstuvwxyz234567",
    "0123456789abcdefghijklmnopqrstuv",
)


def normalize_digest(raw_digest: Column) -> Column:
    """Normalize a hex or base32 digest; return null if it is malformed or the algorithm unknown."""
    cleaned = translate(lower(raw_digest), "-= \t", "")
    algorithm = digest_algorithm(cleaned)
    value = substring_index(cleaned, ":", -1)
    hex_length = coalesce(
        *[when(algorithm == name, n) for name, (_, n) in _ALGORITHMS.items()]
    )
    is_base_16 = (length(value) == hex_length) & value.rlike(r"\A[0-9a-f]+\z")
    is_base_32 = (length(value) == ceil(hex_length * 4 / 5)) & value.rlike(
        r"\A[a-z2-7]+\z"
    )
    hex_value = when(is_base_16, value).when(
        is_base_32, left(_to_base_16(value), hex_length)
    )
    return concat(algorithm, lit(":"), hex_value)


def compute_matching_digest(payload: Column, digest: Column) -> Column:
    """Compute the payload's normalized digest using the same algorithm as ``digest``.

    ``digest`` must already be normalized. The result is null if it is null.
    """
    cases = [
        when(
            digest_algorithm(digest) == name, concat(lit(f"{name}:"), hash_fn(payload))
        )
        for name, (hash_fn, _) in _ALGORITHMS.items()
    ]
    return coalesce(*cases)


def digest_algorithm(digest: Column) -> Column:
    """Extract the algorithm name, which precedes the digest's colon."""
    return substring_index(digest, ":", 1)


def _to_base_16(value: Column) -> Column:
    """Convert each group of 8 base32 digits to 10 hex digits, zero-padding the last group."""
    padded = concat(translate(value, *_BASE_32_ALPHABETS), lit("0" * 7))
    groups = regexp_extract_all(padded, lit("(.{8})"))
    converted = transform(groups, lambda group: lpad(conv(group, 32, 16), 10, "0"))
    return lower(array_join(converted, ""))
