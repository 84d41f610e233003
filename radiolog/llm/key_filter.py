"""Keep wide rows out of shuffles when only few of them can match.

Keys are reduced to hash buckets, of which there are at most ``BUCKETS``, so the list of
buckets in use can be sent to every task whatever the number of keys. The rows that pass
are then joined exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bounds the broadcast to 32 MB of bucket numbers.
BUCKETS = 1 << 22


def _bucket(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS))


def possible_matches(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """All ``rows`` with a ``key`` in ``wanted`` and a few others."""
    used = F.broadcast(wanted.select(_bucket(F.col(key)).alias("_bucket")).distinct())
    return rows.join(used, _bucket(F.col(key)) == F.col("_bucket"), "left_semi")


def without(rows: DataFrame, key: str, gone: DataFrame) -> DataFrame:
    """``rows`` but for those with a ``key`` in ``gone``; null keys stay."""
    used = F.broadcast(gone.select(_bucket(F.col(key)).alias("_bucket")).distinct())
    safe = rows.join(used, _bucket(F.col(key)) == F.col("_bucket"), "left_anti")
    return safe.unionByName(possible_matches(rows, key, gone).join(gone.select(key), key, "left_anti").select(*rows.columns))
