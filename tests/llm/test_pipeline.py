"""All steps from raw documents to token ids, one after the other, on odd rows."""

import os

import pytest

import corpus_pipeline
from tests.llm.rows import documents, prose


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of tokenizers")
def test_every_stage_keeps_clean_documents(spark, tmp_path):
    passage = prose(77, 60)
    texts = [(i, prose(i), "en", f"web{i % 3}") for i in range(40)]
    texts += [(100, prose(3), "en", "web1"), (101, prose(4) + " more", "en", "web1"), (102, f"{prose(200)} {passage}", "en", "web2"), (103, f"{passage} {prose(201)}", None, None)]
    texts += [(104, None, None, None), (105, "", "de", "web1"), (106, "too short", "de", "web1"), (107, "same words " * 200, "en", "web1"), (108, "汉字 " * 3 + prose(9, 9000), "zh", "web2")]
    docs = documents(spark, texts).withColumnRenamed("id", "epoch")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = docs
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        before = kept
        stage(spark, kept, str(tmp_path)).write.parquet(f"{tmp_path}/{name.replace(' ', '_')}")
        kept = spark.read.parquet(f"{tmp_path}/{name.replace(' ', '_')}")
        seen[name] = {r.doc_id for r in kept.select("doc_id").collect()}
        assert name == "encoding" or kept.columns == before.columns
    clean = set(range(40)) | {102, 103, 108}
    assert seen["quality rules"] == clean | {100, 101}
    assert seen["near copies"] == seen["repeated passages"] == clean
    assert seen["mixing"] <= clean and len(seen["mixing"]) > 0.5 * len(clean)
    assert seen["encoding"] == seen["mixing"]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(seen["encoding"])
