"""Gap-free numbering in a column's order without a single-task global sort.

A global ``row_number()`` runs on one task and ``monotonically_increasing_id`` leaves
gaps.  Instead the order column is cut into ranges at approximate quantiles (one small
aggregate whose boundaries become literals of the plan), rows are numbered inside each
``(group, range)`` bucket by a window, and each bucket's start offset comes from the
small table of bucket counts.  Buckets hold about ``rows / buckets`` rows each, the
offset table has ``groups x buckets`` rows, and because the boundaries are literals a
recomputed task after an executor loss numbers its rows exactly as before.

A value that fills whole ranges by itself, such as a default that most rows share, is cut further
at quantiles of the first tie-break column, so its rows spread over several tasks too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from cartwheel.session import materialize

BUCKET = "_nb_bucket"
QUANTILE_ACCURACY = 10000


def default_buckets(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def range_boundaries(df: DataFrame, order_col: str, buckets: int) -> list:
    """Sorted distinct approximate quantiles of ``order_col`` cutting it into ``buckets`` ranges."""
    if buckets <= 1:
        return []
    fractions = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(order_col, fractions, QUANTILE_ACCURACY).alias("b")).first()
    values = row["b"] if row is not None and row["b"] is not None else []
    return sorted({v for v in values if v is not None})


def ranges(df: DataFrame, order_col: str, tiebreak_cols: Sequence[str], buckets: int) -> Column:
    """The number of the range of each row: about ``buckets`` of them, ascending in ``order_col``
    and, among the rows of a frequent value, in the first tie-break column.

    Tie-break columns that have no quantiles (texts) leave a frequent value in one range.
    """
    if buckets <= 1:
        return F.lit(0)
    fractions = [i / buckets for i in range(1, buckets)]
    found, rows, nulls = df.agg(F.percentile_approx(order_col, fractions, QUANTILE_ACCURACY), F.count("*"),
                                F.count_if(F.col(order_col).isNull())).first()
    found = found or []
    value = F.col(order_col)
    coarse = bucket_of(value, sorted(set(found)))
    # A value found at two neighbouring quantiles has at least the rows of one range.
    frequent = sorted({v for v in found if found.count(v) > 1}) + ([None] if nulls * buckets > rows else [])
    if not frequent or not tiebreak_cols or not isinstance(df.schema[tiebreak_cols[0]].dataType, (NumericType, TimestampType, TimestampNTZType, DateType)):
        return coarse
    is_frequent = value.isin([v for v in frequent if v is not None]) | (value.isNull() if None in frequent else F.lit(False))
    # Each gets ranges in proportion to its rows, so there are about ``buckets`` in all.
    every = F.greatest(F.lit(1), F.floor(F.lit(rows) / F.col("_nb_n")))
    cuts = (df.where(is_frequent).groupBy(order_col)
            .agg(F.percentile_approx(tiebreak_cols[0], fractions, QUANTILE_ACCURACY).alias("_nb_cuts"), F.count("*").alias("_nb_n"))
            .select(order_col, F.filter("_nb_cuts", lambda _, i: (i + 1) % every == 0)).collect())
    # A frequent value is the lowest of its range, so the other rows of that range come last.
    fine = F.lit(buckets)
    for v, bounds in cuts:
        fine = F.when(value.eqNullSafe(F.lit(v)), bucket_of(F.col(tiebreak_cols[0]), sorted(set(bounds or [])))).otherwise(fine)
    return coarse * (buckets + 2) + fine


def bucket_of(col: Column, bounds: Sequence) -> Column:
    """Index of the range holding ``col``: a balanced CASE tree over the boundaries (depth log2)."""

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(col < F.lit(bounds[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    # Bucket k holds bounds[k-1] <= value < bounds[k]; nulls sort first, in bucket -1.
    return F.when(col.isNull(), F.lit(-1)).otherwise(build(0, len(bounds)))


def sequence_numbers(df: DataFrame, order_col: str, out_col: str, *, partition_cols: Sequence[str] = (),
                     tiebreak_cols: Sequence[str] = (), start: int = 0, buckets: int | None = None) -> DataFrame:
    """Add ``out_col``: start, start+1, ... in ``order_col`` order within each partition group.

    Rows equal in ``order_col`` take consecutive numbers, ordered by ``tiebreak_cols``.  The
    rows are stored first, as finding the ranges, numbering and counting each read them.
    """
    df = materialize(df)
    buckets = buckets or default_buckets(df)
    keys = list(partition_cols) + [BUCKET]
    bucketed = df.withColumn(BUCKET, ranges(df, order_col, tiebreak_cols, buckets))
    order = [F.col(order_col).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tiebreak_cols]
    numbered = bucketed.withColumn("_nb_rn", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    counts = bucketed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nb_n"))
    running = Window.partitionBy(*partition_cols).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, 0)
    offsets = counts.select(*keys, (F.sum("_nb_n").over(running) - F.col("_nb_n")).alias("_nb_offset"))
    # Null-safe equality: a null group is a group of its own.
    renamed = offsets.select(*[F.col(k).alias(f"_nb_o_{k}") for k in keys], "_nb_offset")
    if not partition_cols:
        # One row per range, about twice ``buckets`` at most: a bounded table, safe to broadcast.
        renamed = F.broadcast(renamed)
    cond = [numbered[k].eqNullSafe(renamed[f"_nb_o_{k}"]) for k in keys]
    joined = numbered.join(renamed, on=cond, how="inner")
    return joined.withColumn(out_col, F.col("_nb_offset") + F.col("_nb_rn") - 1 + F.lit(start)).drop(
        BUCKET, "_nb_rn", "_nb_offset", *[f"_nb_o_{k}" for k in keys])


def counts_below(df: DataFrame, value_col: str, out_col: str, buckets: int | None = None) -> DataFrame:
    """Each distinct value of ``value_col`` and how many rows have a lower one; null is the lowest.

    Rows are counted by value first, so a value that most rows share is one row here.
    """
    values = materialize(df.groupBy(value_col).agg(F.count("*").alias("_nb_n")))
    bounds = range_boundaries(values, value_col, buckets or default_buckets(values))
    ranged = values.withColumn(BUCKET, bucket_of(F.col(value_col), bounds))
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = ranged.groupBy(BUCKET).agg(F.sum("_nb_n").alias("_nb_all")).select(BUCKET, F.coalesce(F.sum("_nb_all").over(before), F.lit(0)).alias("_nb_offset"))
    within = Window.partitionBy(BUCKET).orderBy(F.col(value_col).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("_nb_rn", F.coalesce(F.sum("_nb_n").over(within), F.lit(0))).join(F.broadcast(offsets), BUCKET)
            .select(value_col, (F.col("_nb_offset") + F.col("_nb_rn")).alias(out_col)))


def dense_codes(ids: DataFrame, id_col: str, code_col: str, buckets: int | None = None) -> DataFrame:
    """Dictionary ``(id, code)`` with codes 0, 1, 2, ... in ascending numeric id order over distinct non-null ids.

    Codes are 32-bit, as matrix factorisation needs; more ids than fit raise an error.
    """
    distinct = ids.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    coded = sequence_numbers(distinct, id_col, code_col, start=0, buckets=buckets)
    code = F.col(code_col)
    checked = F.when(code <= F.lit(2147483647), code).otherwise(
        F.raise_error(F.lit("more distinct ids than 32-bit codes")))
    return coded.select(id_col, checked.cast("int").alias(code_col))
