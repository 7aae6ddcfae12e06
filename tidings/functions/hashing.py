"""Portable, seeded hashing.

Every random draw and every feature bucket uses one hash: the first eight
hex digits of the MD5 of a UTF-8 string, read as an unsigned 32-bit integer.
It is the same in Spark SQL, DuckDB and Python, independent of partitioning,
and stable across Spark versions (unlike ``hash()`` or ``HashingTF``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of feature buckets of the stored models.
DEFAULT_WIDTH = 2000

# The featurizer that stored models are tagged with; a scorer refuses others.
FEATURIZER = "tokens=lower_whitespace;hash=md5_8hex_mod;width=2000"


def h(*parts) -> Column:
    """``h(concat(parts))``: first 8 hex digits of md5, as a bigint in [0, 2^32)."""
    cols = [p if isinstance(p, Column) else F.lit(p) for p in parts]
    s = cols[0] if len(cols) == 1 else F.concat(*[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(s.cast("string")), 1, 8), 16, 10).cast("bigint")


def h_py(s: str) -> int:
    """The same hash in plain Python, for use inside pandas tasks."""
    return int(hashlib.md5(s.encode("utf-8")).hexdigest()[:8], 16)


def bucket(token: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Feature bucket of a token: ``h(token) mod width``."""
    return (h(token) % F.lit(width)).cast("int")


def unit_draw(*parts) -> Column:
    """A uniform draw in [0, 1) from a seeded key, ``h(key) / 2^32``."""
    return h(*parts) / F.lit(float(2 ** 32))
