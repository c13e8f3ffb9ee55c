"""The pipeline over a table with nulls and repeated rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from cartwheel.llm import tables
from tests.conftest import sf_dir


def test_stages_pass_documents_on(spark):
    for folder in ("odd", "sf0.001"):
        data_dir = sf_dir(folder)
        docs = tables.read(spark, data_dir, "documents")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            result = stage(spark, docs, data_dir)
            assert result.columns == docs.columns
        assert corpus_pipeline.run(spark, data_dir).where("size > 0").count() > 0


@pytest.mark.parametrize("toxic", [0, 2])
def test_mixing_keeps_clean_documents_where_toxic_ones_are_rare(spark, scratch_dir, toxic):
    # Made-up documents; one invented word marks the toxic ones.
    rows = [(i, f"{'grrr' if i < toxic else 'hello'} " + " ".join(f"w{i * j % 97}" for j in range(1, 20))) for i in range(1000)]
    data_dir = f"{scratch_dir}/rare_toxic_{toxic}"
    spark.createDataFrame([(i, 1, int(i < toxic)) for i, _ in rows], "doc_id bigint, quality int, toxic int").write.parquet(f"{data_dir}/labels.parquet")
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = [r["doc_id"] for r in corpus_pipeline.mix_to_targets(spark, docs, data_dir).collect()]
    assert sorted(got) == list(range(1000))
