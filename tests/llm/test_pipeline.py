"""The whole way from documents to tokens on small made-up tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from partner_ledger.llm import byte_bpe
from tests.llm.conftest import ODD

#: Made-up texts: two copies, one near copy, a made-up secret and plain ones.
TEXTS = [(20, "one two three four five six seven"), (21, "one two three four five six seven"), (22, "ein ganz anderer Text"),
         (23, "my password = hunter2hunter2 is made up"), (24, "y otra frase que no se parece a nada")]


@pytest.fixture()
def run(spark, tmp_path):
    def through(docs):
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        return corpus_pipeline.run(spark, str(tmp_path))
    return through


def test_documents_without_a_language_survive(spark, docs_of, run):
    docs = docs_of(TEXTS + ODD).withColumn("lang", F.lit(None).cast("string"))
    found = run(docs).collect()
    tokenizer = byte_bpe.load()
    texts = {r.doc_id: tokenizer.decode(np.frombuffer(r.ids, "<u4")).decode() for r in found}
    # Texts without a letter go, and one of each pair of copies.
    assert not texts.keys() & {1, 2, 3, 5} and len(texts.keys() & {20, 21}) <= 1
    assert len(texts) > 3 and all(r.n_tokens * 4 == len(r.ids) for r in found)
    assert "hunter2" not in "".join(texts.values())


def test_each_stage_keeps_the_columns(spark, docs_of):
    docs = docs_of(TEXTS + ODD)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and kept.count() > 0
        assert stage(spark, docs.limit(0), "").count() == 0


def test_empty_table(docs_of, run):
    assert run(docs_of([])).count() == 0
