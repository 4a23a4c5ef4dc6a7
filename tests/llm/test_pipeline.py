"""The corpus pipeline and its operators' limits on small made-up tables."""

import random

import pytest

import corpus_pipeline
from newslake.llm import sampling, source_mix, subwords


def test_pipeline_keeps_one_clean_document_of_each_text(spark, tmp_path):
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("aeioulnrst", k=6)) for _ in range(400)]
    texts = [" ".join(draw.choices(vocabulary, k=40)) for _ in range(160)]
    # "blockhead" is the made-up insult of this test.
    rows = [(i, text + (" blockhead" if i < 40 else ""), "ab"[i % 2], int(i < 40)) for i, text in enumerate(texts)]
    rows += [(1000 + i, texts[i], "a", 0) for i in range(50, 60)]  # exact copies
    rows += [(2000 + i, texts[i] + " more", "b", 0) for i in range(60, 70)]  # near copies
    rows += [(3000, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, toxic int")
    docs.drop("toxic").write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    decoded = {r["id"]: r["text"] for r in subwords.decode_subwords(found, id_col="doc_id").collect()}
    decoded.pop(3000, None)
    assert decoded.keys() <= set(range(40, 160)) and len(decoded) > 60
    assert all(text == texts[i] for i, text in decoded.items())


def test_limits_fail_instead_of_changing_results(spark, monkeypatch):
    monkeypatch.setattr(sampling, "MAX_LABELS", 2)
    with pytest.raises(ValueError, match="more than 2"):
        sampling.class_sample(spark.range(3).selectExpr("id", "cast(id as string) as kind"), "id", "kind", 10)
    monkeypatch.setattr(source_mix, "MAX_STEPS", 1)
    rows = [(i, "word " * (1 + i % 7), "abc"[i % 3]) for i in range(60)]
    with pytest.raises(RuntimeError, match="after 1 steps"):
        source_mix.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
