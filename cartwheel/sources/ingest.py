"""Loading raw source files into the ``raw`` database."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.catalog import publish_table
from cartwheel.sources.files import csv_scan, path_exists
from cartwheel.sources.tables import RAW_SOURCE_TABLES, schema_of

RAW_DB = "raw"


def source_path(source_dir: str, name: str, fmt: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_source(spark: SparkSession, path: str, name: str, fmt: str) -> DataFrame:
    """Read one raw file with the table's declared schema (all columns nullable)."""
    schema = schema_of(name)
    if fmt == "csv":
        return csv_scan(spark, path, schema)
    return spark.read.schema(schema).format(fmt).load(path)


def ingest_raw(spark: SparkSession, source_dir: str, tables: tuple[str, ...] = RAW_SOURCE_TABLES,
               fmt: str = "parquet", database: str = RAW_DB) -> DataFrame:
    """Replace one raw table per present file; report ``(table_name, status, row_count)``.

    A missing file is reported as skipped and its earlier table, if any, stays as it
    was.  Rows are counted while they are written (an observation on the write), so
    counting costs no second pass.
    """
    report = []
    for name in tables:
        path = source_path(source_dir, name, fmt)
        if not path_exists(spark, path):
            report.append((name, "skipped", None))
            continue
        observed = Observation(f"ingest_{name}")
        df = read_source(spark, path, name, fmt).observe(observed, F.count(F.lit(1)).alias("rows"))
        publish_table(df, database, name)
        report.append((name, "loaded", int(observed.get["rows"])))
    return spark.createDataFrame(report, "table_name string, status string, row_count bigint")


def column_report(spark: SparkSession, tables: tuple[str, ...] = RAW_SOURCE_TABLES, database: str = RAW_DB) -> DataFrame:
    """Rows and nulls of every column of stored tables: ``table_name, column_name, row_count, null_count``."""
    reports = []
    for name in tables:
        table = spark.table(f"`{database}`.`{name}`")
        counts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
                                    F.count_if(F.col(c).isNull()).alias("null_count")) for c in table.columns])
        reports.append(table.agg(counts.alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns")))
    return reduce(DataFrame.unionByName, reports)


def load_csv_exports(spark: SparkSession, folder: str, database: str = RAW_DB) -> DataFrame:
    """Replace the raw tables by the CSV exports ``<table>.csv`` in ``folder``; report rows and nulls per column."""
    report = ingest_raw(spark, folder, fmt="csv", database=database)
    loaded = tuple(r["table_name"] for r in report.collect() if r["status"] == "loaded")
    if not loaded:
        raise FileNotFoundError(f"no CSV exports in {folder}")
    return column_report(spark, loaded, database)
