"""Reading corpus tables, and joins whose small side is measured before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import materialize

BROADCAST_ROWS = 200_000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def small(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Store ``df`` and mark it for broadcast if it has at most ``most`` rows.

    A larger one comes back unmarked, and Spark shuffles it for the join.
    """
    stored = materialize(df)
    return F.broadcast(stored) if stored.count() <= most else stored


def low_hashes(rows: DataFrame, most: int, group: str | None = None) -> DataFrame:
    """Rows whose ``doc_id`` has one of the lowest hashes, of all or of each ``group``: as many as
    ``most`` and a few more, where ids don't repeat.

    Taking the exact first ``most`` of these by hash costs little, as no task holds more than its share.
    """
    wide = most + 6 * most ** 0.5
    size = F.lit(rows.count()) if group is None else F.col("_size")
    if group is not None:
        rows = rows.join(small(rows.groupBy(group).agg(F.count("*").alias("_size"))), group)
    share = F.least(F.lit(1.0), F.lit(wide) / F.greatest(size, F.lit(1)))
    return rows.where(F.xxhash64("doc_id").cast("double") <= share * 2.0 ** 64 - 2.0 ** 63).drop("_size")


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def held_out(doc_id: str, folds: int, fold: int):
    """Whether a document belongs to the part kept from training: one fold of a hash of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == fold
