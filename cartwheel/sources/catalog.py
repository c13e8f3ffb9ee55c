"""Publishing results as catalog views and versioned, atomically replaced tables.

A stored table is written to a fresh version folder and only then pointed at by the
catalog, so a job that fails half-way leaves the previous version readable and a rerun
replaces the table in full instead of appending to it.  Earlier version folders are
kept for rollback; their retention is left to the operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartwheel.session import lake_root, new_run_id, settings


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def table_exists(spark: SparkSession, qualified: str) -> bool:
    return spark.catalog.tableExists(qualified)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a lazy result as a session view (the staging layer)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def point_to(df: DataFrame, database: str, name: str, location: str) -> None:
    """Make ``database.name`` the files at ``location``, which have the columns of ``df``.

    An existing table with the same columns switches in one catalog step, so it is never
    missing.  Only a change of columns replaces the table itself.
    """
    spark, qualified = df.sparkSession, f"`{database}`.`{name}`"
    columns = lambda frame: [(f.name, f.dataType) for f in frame.schema.fields]
    if table_exists(spark, f"{database}.{name}"):
        if columns(spark.table(qualified)) == columns(df):
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
            spark.catalog.refreshTable(qualified)
            return
        spark.sql(f"DROP TABLE {qualified}")
    spark.catalog.createTable(f"{database}.{name}", path=location, source="parquet", schema=df.schema)


def publish_table(df: DataFrame, database: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of ``database.name`` and switch the catalog to it.

    Returns the stored table, so downstream steps read the written data instead of
    recomputing the plan.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    location = f"{lake_root(spark)}/{database}/{name}/v_{new_run_id()}"
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    qualified = f"`{database}`.`{name}`"
    if not partition_by:
        point_to(df, database, name, location)
        return spark.table(qualified)
    if table_exists(spark, f"{database}.{name}"):
        spark.sql(f"DROP TABLE {qualified}")
    spark.catalog.createTable(f"{database}.{name}", path=location, source="parquet")
    spark.sql(f"MSCK REPAIR TABLE {qualified}")
    return spark.table(qualified)


def read_published(spark: SparkSession, database: str, name: str) -> DataFrame:
    return spark.table(f"`{database}`.`{name}`")


def publish_split(df: DataFrame, database: str, split_col: str, tables: dict[str, str],
                  without: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """Write ``df`` once, partitioned by ``split_col``, and publish each value's folder as a table.

    ``tables`` maps a value of ``split_col`` (a short, path-safe word) to a table name.
    One pass over the input produces every table, e.g. clean and quarantined rows.
    A value without rows still gets an empty table with the full schema.  ``without`` names
    columns that a value's table does not have.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    location = f"{lake_root(spark)}/{database}/_split_{'_'.join(sorted(tables.values()))}/v_{new_run_id()}"
    # A task keeps one file open for each value, instead of sorting all its rows by value first.
    with settings(spark, spark__sql__maxConcurrentOutputFileWriters=len(tables) + 1):
        df.write.mode("errorifexists").format("parquet").partitionBy(split_col).save(location)
    payload_schema = df.drop(split_col).schema
    out = {}
    for value, name in tables.items():
        folder = f"{location}/{split_col}={value}"
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(jvm_path):
            spark.createDataFrame([], payload_schema).write.mode("errorifexists").parquet(folder)
        point_to(df.drop(split_col, *(without or {}).get(value, [])), database, name, folder)
        out[value] = spark.table(f"`{database}`.`{name}`")
    return out


def publish_partitions(df: DataFrame, database: str, name: str, partition_col: str, values: list[str]) -> DataFrame:
    """Write ``df`` (whose ``partition_col`` takes the given ``values``) and point those partitions at it.

    The table is partitioned by ``partition_col`` and each partition has its own
    location, so publishing a value that already exists replaces that partition by
    re-pointing it to the new folder: other partitions are untouched, nothing is
    deleted, and readers see either the old or the new version of a partition.
    """
    return switch_partitions(df, database, name, partition_col, values, stage_partitions(df, database, name, partition_col))


def create_partitioned(spark: SparkSession, database: str, name: str, schema: StructType, partition_col: str,
                       properties: dict[str, str] | None = None) -> None:
    """Create ``database.name`` with the columns of ``schema`` and no partitions yet."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    more = ", ".join(f"'{k}' = '{v}'" for k, v in (properties or {}).items())
    spark.sql(f"CREATE TABLE `{database}`.`{name}` ({columns}, `{partition_col}` STRING) USING parquet "
              f"PARTITIONED BY (`{partition_col}`) LOCATION '{lake_root(spark)}/{database}/{name}/_base'"
              + (f" TBLPROPERTIES ({more})" if more else ""))


def stage_partitions(df: DataFrame, database: str, name: str, partition_col: str) -> str:
    """Write new versions of partitions without showing them yet; returns their folder."""
    location = f"{lake_root(df.sparkSession)}/{database}/{name}/v_{new_run_id()}"
    df.write.mode("errorifexists").format("parquet").partitionBy(partition_col).save(location)
    return location


def switch_partitions(df: DataFrame, database: str, name: str, partition_col: str, values: list[str], location: str) -> DataFrame:
    """Point the partitions ``values`` at what ``stage_partitions`` wrote of ``df`` to ``location``."""
    spark = df.sparkSession
    ensure_database(spark, database)
    qualified = f"`{database}`.`{name}`"
    payload = df.drop(partition_col)
    if not table_exists(spark, f"{database}.{name}"):
        create_partitioned(spark, database, name, payload.schema, partition_col)
    existing = {r[0] for r in spark.sql(f"SHOW PARTITIONS {qualified}").collect()}
    for value in values:
        folder = f"{location}/{partition_col}={value}"
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(jvm_path):
            spark.createDataFrame([], payload.schema).write.mode("errorifexists").parquet(folder)
        spec = f"(`{partition_col}` = '{value}')"
        if f"{partition_col}={value}" in existing:
            spark.sql(f"ALTER TABLE {qualified} PARTITION {spec} SET LOCATION '{folder}'")
        else:
            spark.sql(f"ALTER TABLE {qualified} ADD PARTITION {spec} LOCATION '{folder}'")
    spark.catalog.refreshTable(qualified)
    return spark.table(qualified)
