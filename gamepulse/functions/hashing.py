"""Keyed hash for repeatable sampling and assignment.

``unit_hash(salt, key)`` maps a salt and a key to a number in [0, 1): the
first 8 hex digits of the MD5 of the UTF-8 text ``salt:key``, read as an
unsigned 32-bit integer and divided by 2^32.  It depends only on the row's
own values, so every partitioning and every engine that can compute MD5
picks the same rows, unlike ``rand(seed)`` which depends on partition layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def unit_hash(salt: str, *keys: Column | str) -> Column:
    """``u(salt + ':' + key1 + ':' + key2 ...)`` as a double in [0, 1).

    Keys are rendered as text (integers in decimal).  A NULL key makes the
    result NULL rather than silently hashing a shorter text.
    """
    parts = [F.col(k) if isinstance(k, str) else k for k in keys]
    text = F.concat(F.lit(salt), *[x for p in parts for x in (F.lit(":"), p.cast("string"))])
    hex8 = F.substring(F.md5(text), 1, 8)
    return F.conv(hex8, 16, 10).cast("long") / F.lit(TWO_POW_32)
