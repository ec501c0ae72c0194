"""Hashed surrogate keys, and ids packed for joins and shuffles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder that stands for a NULL key part before hashing.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 of the parts' text concatenated without a separator, NULL parts replaced, upper-case hex.

    Without a separator ('ab', 'c') and ('a', 'bc') give the same key; the
    formula is kept so keys agree with tables already built with it.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_KEY_PART))
             for c in cols]
    return F.upper(F.md5(F.concat(*parts)))


_UUID = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


def packed_id(name: str) -> Column:
    """An id as binary that differs for different texts: lower-case UUIDs take 16 bytes instead of 36.

    Other texts keep their bytes; those of 16 or more get one more, so that they never look like a UUID.
    """
    text = F.col(name)
    plain = text.cast("binary")
    return (F.when(text.rlike(_UUID) & (F.octet_length(text) == 36), F.unhex(F.translate(text, "-", "")))
            .when(F.octet_length(text) < 16, plain).otherwise(F.concat(plain, F.unhex(F.lit("00")))))


def unpacked_id(name: str) -> Column:
    """The text that `packed_id` was made from."""
    packed = F.col(name)
    digits = F.lower(F.hex(packed))
    uuid = F.concat_ws("-", *[F.substring(digits, start, length) for start, length in (
        (1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    size = F.octet_length(packed)
    return (F.when(size == 16, uuid).when(size < 16, packed.cast("string"))
            .when(size > 16, F.substring(packed, F.lit(1), size - 1).cast("string")))
