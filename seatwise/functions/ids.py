"""UUID checks, canonical forms and time-ordered ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 8-4-4-4-12 hex digits, any case, anchored at both ends of the text.
UUID_ANY_CASE = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
# The same shape in lower case only, as the request validator demands.
UUID_LOWER = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
# The all-zero id, which stands for "no cursor" in paged reads.
NIL_UUID = "00000000-0000-0000-0000-000000000000"


def is_uuid(col: Column) -> Column:
    """True for 8-4-4-4-12 hex text in any case; NULL stays NULL."""
    return col.rlike(UUID_ANY_CASE)


def is_lower_uuid(col: Column) -> Column:
    return col.rlike(UUID_LOWER)


def canonical_uuid(col: Column) -> Column:
    """Lower-case form of a valid id, NULL for anything else."""
    return F.when(is_uuid(col), F.lower(col))


def time_ordered_id(ts: Column, key: Column) -> Column:
    """A version-7 style UUID text from a timestamp and a long key.

    The first 48 bits are the epoch milliseconds of ``ts``, then the version
    nibble 7. All 64 bits of ``key`` follow in the random fields, around the
    variant bits, so ids of distinct keys never collide and a rerun or a task
    retry produces the same id. Sorting the text sorts by millisecond.
    """
    millis = F.lpad(F.lower(F.hex(F.unix_millis(ts))), 12, "0")
    key_hex = F.lpad(F.lower(F.hex(key.cast("long"))), 16, "0")
    mix = F.sha2(key.cast("string"), 256)
    variant = F.lower(F.hex((F.conv(F.substring(mix, 1, 1), 16, 10).cast("int") % 4) + 8))
    return F.concat(
        F.substring(millis, 1, 8), F.lit("-"),
        F.substring(millis, 9, 4), F.lit("-"),
        F.lit("7"), F.substring(key_hex, 1, 3), F.lit("-"),
        variant, F.substring(key_hex, 4, 3), F.lit("-"),
        F.substring(key_hex, 7, 10), F.substring(mix, 2, 2),
    )
