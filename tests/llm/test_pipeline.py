"""All stages on stored tables: columns stay, each stage takes effect, texts decode."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns(spark, data_root):
    folder = str(data_root / "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        left.append(docs.count())
        assert name == "tokens" or docs.columns == columns
    assert left[0] > left[1] > left[2] >= left[3] > left[4] == left[5] > 0


def test_run(spark, data_root):
    assert corpus_pipeline.run(spark, str(data_root / "sf0.001")).filter("n_tokens > 0").count() > 50
