"""Column expressions shared by several jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
TWO_POW_32 = 4294967296.0


def ts_literal(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal (no time-zone shift)."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def as_datetime(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def seeded_uniform(seed: int | str, *keys: Column | str, field: str | None = None) -> Column:
    """A reproducible uniform draw in [0, 1) from the seed and the given keys.

    The draw is the first eight hex digits of ``md5('<seed>:<key1>:<key2>...')`` over 2^32,
    so it depends only on the values, never on partitioning, ordering or retries.
    """
    parts = [F.lit(str(seed))] + [F.col(k) if isinstance(k, str) else k for k in keys]
    if field is not None:
        parts.append(F.lit(field))
    text = F.concat_ws(":", *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def span_micros(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` for TIMESTAMP_NTZ columns."""
    return F.timestamp_diff("MICROSECOND", start, end)


def mean_minutes_half_up(sum_micros: str, n: str) -> Column:
    """Exact ``sum_micros / n`` in minutes, rounded half up to hundredths, as DECIMAL(10,2).

    ``sum_micros`` and ``n`` name integral columns.  Hundredths of a minute are
    ``(2*S + 600000*n) div (1200000*n)`` in integer arithmetic, which avoids the double
    rounding a floating-point mean could introduce.
    """
    hundredths = F.expr(f"(2 * `{sum_micros}` + 600000 * `{n}`) div (1200000 * `{n}`)")
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)")
