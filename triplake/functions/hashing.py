"""Row-level hash expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash that is identical for rows that ``groupBy`` treats as equal.

    ``xxhash64`` skips nulls, so each column's null flag is also hashed to prevent collisions
    such as (1, null) and (null, 1).
    """
    hash_args = ", ".join(f"`{name}`, isnull(`{name}`)" for name in columns)
    return F.expr(f"xxhash64({int(seed)}L, {hash_args})")


def summable_hash(columns: Sequence[str]) -> Column:
    """Return a row hash that sums without overflow. Equal checksums almost certainly mean equal sets of rows."""
    return row_hash(columns).cast("decimal(28, 0)")


def fingerprint(columns: Sequence[str]) -> dict[str, Column]:
    """Return a 128-bit row fingerprint as two columns. Collisions are unlikely even across trillions of rows."""
    return {
        name: row_hash(columns, seed) for seed, name in enumerate(FINGERPRINT_COLUMNS)
    }
