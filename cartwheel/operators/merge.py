"""Keyed merges: the latest version of each key wins, deterministically.

``max(struct(order..., rest...))`` per key is a partial aggregate, so merging never
sorts a key group and a hot key is reduced on the map side.  Ties on the order columns
are broken by the remaining columns, which makes the result independent of input
order and of how the input is split into merges: merging is idempotent and
order-insensitive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, key: str, order_cols: Sequence[str], earliest: bool = False) -> DataFrame:
    """One row per non-null-or-null ``key``: the row with the largest (or smallest) ``order_cols``."""
    rest = [c for c in rows.columns if c != key and c not in order_cols]
    packed = F.struct(*[F.col(c) for c in list(order_cols) + rest])
    pick = F.min(packed) if earliest else F.max(packed)
    best = rows.groupBy(key).agg(pick.alias("_row"))
    return best.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in rows.columns])


def merge_latest(target: DataFrame, updates: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """The target after merging ``updates``: per key, the version with the latest ``order_cols``."""
    return latest_per_key(target.unionByName(updates), key, order_cols)
