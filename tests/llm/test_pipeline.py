"""The corpus pipeline's stages on rows whose ids are null or repeat."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def test_stages_drop_rows_not_ids(spark, scratch_dir):
    text = " ".join(f"w{i}" for i in range(60))
    leak = " ".join(f"b{i}" for i in range(12))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(1, text), (1, text), (None, text), (None, f"{text} more"), (2, leak), (2, "a clean text"), (None, leak + " again")]
    docs = spark.createDataFrame([(*row, "en", "s") for row in rows], "doc_id long, text string, lang string, source string")

    def left(stage):
        found = stage(spark, docs, scratch_dir)
        assert found.columns == docs.columns
        return Counter(r.text for r in found.collect())

    others = Counter([leak, "a clean text", leak + " again"])
    assert left(corpus_pipeline.drop_exact_duplicates) == others + Counter([text, f"{text} more"])
    near = left(corpus_pipeline.drop_near_duplicates)
    assert near[text] + near[f"{text} more"] == 1 and near["a clean text"] == 1
    assert left(corpus_pipeline.drop_benchmark_leaks) == Counter({text: 3, f"{text} more": 1, "a clean text": 1})
