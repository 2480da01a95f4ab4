"""The corpus pipeline stage by stage over made-up documents with odd rows."""

import collections

import corpus_pipeline
from pricelink.llm import mixing
from tests.llm.cases import documents


def test_stages_keep_the_columns_and_drop_copies(spark):
    docs = documents(spark)
    alone = corpus_pipeline.drop_near_copies(spark, docs, "").persist()
    texts = [r.text for r in alone.collect() if r.text and len(r.text) > 20]
    assert alone.columns == docs.columns and len(texts) == len(set(texts)) > 0
    masked = corpus_pipeline.mask_secrets(spark, alone, "")
    assert masked.columns == docs.columns and masked.count() == alone.count()
    assert corpus_pipeline.mix_sources(spark, masked, "").schema == docs.schema
    alone.unpersist()


def test_mix_deals_copies_to_shards_in_random_order(spark):
    docs = documents(spark)
    mixed = mixing.mix_sources(docs, block_words=16).persist()
    placed = mixing.whole_documents(mixed).collect()
    assert placed == mixing.whole_documents(mixed).collect()
    taken = {r.doc_id: r.n / max(1, r.size) for r in mixed.select("doc_id", "size", mixing.words_taken().alias("n")).collect()}
    copies = collections.Counter(r.doc_id for r in placed)
    assert all(abs(copies[d] - share) < 1 for d, share in taken.items()) and max(copies.values()) > 1
    order = [r.doc_id for r in placed]
    assert order != sorted(order)
    mixed.unpersist()
