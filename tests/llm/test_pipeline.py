import os

import pytest

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, documents, prose
from tests.llm.test_kneser_ney import noise


def test_stages_hand_on_documents(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    texts = ODD_TEXTS + [f"{prose(i % 150, 80)}\nshared last line" for i in range(200)] + [noise(i) for i in range(15)]
    folder = str(tmp_path)
    docs = documents(spark, texts).drop("size", "digest")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i <= 216), 0) for i in range(17, 232, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    seen = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        seen = stage(spark, seen, folder)
        assert seen.schema.names == docs.schema.names
    assert not seen.where("doc_id > 216 or text like '%shared last line%'").count()
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "lang", "source", "n_chars", "token_ids"]
    assert 100 < result.count() < 400
