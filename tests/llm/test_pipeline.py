"""The whole corpus pipeline over small tables, with null, empty and repeated texts among them."""

import pytest

import corpus_pipeline
from thermograph.llm import sentencepiece_codec


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_pipeline_keeps_one_encoded_copy_of_good_documents(spark, data_root, tables):
    documents = spark.read.parquet(f"{data_root}/{tables}/documents.parquet").toPandas()
    found = corpus_pipeline.run(spark, f"{data_root}/{tables}")
    rows = found.toPandas()
    assert rows.doc_id.dropna().is_unique and set(rows.doc_id.dropna()) <= set(documents.doc_id.dropna())
    assert len(rows) > len(documents) / 2
    texts = sentencepiece_codec.decode(found).toPandas().text.dropna()
    assert texts[texts.str.split().str.len() >= 5].is_unique
    assert (rows.token_ids.dropna().map(len) == rows.n_tokens[rows.token_ids.notna()]).all()
