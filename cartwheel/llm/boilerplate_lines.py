"""Removal of lines that many sites repeat amid otherwise different documents.

HyperLogLog sketches count the distinct sites of every line; they merge by aggregation, so a
line found everywhere costs no more than any other.  Lines whose estimate lies near the
threshold get an exact count.  Copies of one document carry its lines to many sites too, but
they are of nearly one size: a line is boilerplate only if the documents with it fall into as
many size classes, a tenth apart, as it needs sites.

Everything is SQL functions.  Lines of any length count, but for blank ones; ``min_words`` spares
shorter ones.  Lines of a document without ``doc_id`` stay.  A null text stays null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import tables
from cartwheel.session import materialize

MIN_SITES = 5
MIN_WORDS = 1
NEAR = 0.1
_SPACES = r"[\x20\x09-\x0D]+"


def _name(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def line_places(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per document and line of at least ``min_words`` words."""
    size_class = F.floor(10 * F.log(F.length("text") + 1)).cast("int")
    return (docs.where("doc_id is not null and text is not null")
            .select("doc_id", "source", size_class.alias("size_class"), F.explode(F.split("text", "\n")).alias("line"))
            .where(F.col("line").rlike(r"[^\x20\x09-\x0D]") & (F.size(F.split(F.trim("line"), _SPACES, min_words)) >= min_words))
            .withColumn("line", _name(F.col("line"))))


def boilerplate(places: DataFrame, min_sites: int) -> DataFrame:
    """The lines found on at least ``min_sites`` sites in documents that are not copies."""
    # A line within one site needs no sketch.
    spread = places.groupBy("line").agg(F.min("source").alias("first"), F.max("source").alias("last")).where("first < last").select("line")
    counted = materialize(
        places.join(tables.small(spread), "line").groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("source")).alias("sites"), F.count_distinct("size_class").alias("sizes"))
        .where(F.col("sizes") >= min_sites))
    margin = 1 + NEAR * min_sites
    near = counted.where(F.abs(F.col("sites") - min_sites) <= margin).select("line")
    exact = (places.join(tables.small(near), "line").select("line", "source").distinct()
             .groupBy("line").agg(F.count("source").alias("sites")).where(F.col("sites") >= min_sites))
    return counted.where(F.col("sites") - min_sites > margin).select("line").union(exact.select("line"))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without boilerplate lines in ``text``, and the number ``removed`` from each."""
    places = materialize(line_places(docs, min_words))
    found = (places.join(tables.small(boilerplate(places, min_sites)), "line").groupBy("doc_id").agg(F.collect_set("line").alias("_lines")))
    marked, gone, removed = (tables.unused(docs, x) for x in ("_doc", "_lines", "removed"))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains(gone, _name(line)))
    hit = F.col(gone).isNotNull() & F.col("text").isNotNull()
    return (docs.join(tables.small(found).toDF(marked, gone), F.col("doc_id") == F.col(marked), "left")
            .withColumn(removed, F.when(hit, F.size(lines) - F.size(kept)).otherwise(0))
            .withColumn("text", F.when(hit, F.array_join(kept, "\n")).otherwise(F.col("text")))
            .select(*docs.columns, removed))


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without cross-site boilerplate."""
    return remove_boilerplate(tables.read(spark, data_dir, "documents").select("doc_id", "source", "text")).drop("source")
