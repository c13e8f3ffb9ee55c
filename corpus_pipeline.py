"""From raw documents to packed training sequences, one stored stage after the other.

Every stage works on all documents that the one before it kept.  All stages but the last return
documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import boilerplate_lines, mixing, near_duplicates, packing, quality_rules, tables
from cartwheel.session import lake_root, new_run_id

# Poor documents are gone by then; toxic ones give way to good ones, none of which is lost.  Where
# toxic text is rarer than its target, it stays as rare.
TARGETS = {"good": 0.99, "toxic": 0.01}


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    verdict = tables.unused(docs, "verdict")
    return quality_rules.judge(docs, verdict).where(F.col(verdict)["kept"]).select(*docs.columns)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many sites repeat."""
    return _measured(boilerplate_lines.remove_boilerplate(docs).select(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(tables.small(copies), "doc_id", "left_anti").select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that domains reach their target weights."""
    model = mixing.learn(docs, mixing.quality_domains(tables.read(spark, sf_dir, "labels")), list(TARGETS))
    copies = mixing.mix(docs, model, TARGETS, never_more=("toxic",)).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    doc_id, times = tables.unused(docs, "_doc"), tables.unused(docs, "_copies")
    rows = docs.join(copies.toDF(doc_id, times), F.col("doc_id").eqNullSafe(F.col(doc_id)))
    return rows.where(F.col(times) > 0).withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    return packing.pack(docs.select("doc_id", mixing.n_tokens().alias("n_tokens")))


def _measured(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_boilerplate),
    ("near-duplicate removal", keep_one_of_each_group),
    ("mixing to target weights", mix_to_targets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each stored before the next one reads it."""
    docs = tables.read(spark, sf_dir, "documents")
    folder = f"{lake_root(spark)}/corpus/{new_run_id()}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
