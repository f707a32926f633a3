"""Every operation and pipeline stage has a defined result for odd rows and empty tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from billwatch.llm import (
    benchmark_passages,
    byte_pairs,
    exact_copies,
    fluency,
    main_text,
    mixture,
    near_copies,
    outliers,
    personal_data,
    secret_scan,
    shards,
)


def pages(docs):
    return main_text.main_text(docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html", "id", "size AS host"))


OPERATIONS = {
    "personal data": personal_data.personal_data,
    "tokens": lambda docs: byte_pairs.encode_documents(docs, byte_pairs.default_vocabulary()),
    "exact copies": exact_copies.exact_copies,
    "shards": shards.even_shards,
    "outliers": outliers.outliers,
    "fluency": lambda docs: fluency.fluency(docs, docs.filter("doc_id = 8").select("doc_id")),
    "page text": pages,
    "mixture": mixture.mix,
    "near copies": near_copies.near_copies,
    "secrets": secret_scan.secret_spans,
    "benchmark passages": lambda docs: benchmark_passages.without_benchmark(
        docs, docs.sparkSession.createDataFrame([(1, None), (None, "two words"), (3, "")], "item_id int, text string"), max_share=1
    ),
}


@pytest.mark.parametrize("name", OPERATIONS)
def test_one_row_for_each_row(name, odd_docs, odd_rows):
    found = OPERATIONS[name](odd_docs).collect()
    assert sorted(str(r[0]) for r in found) == sorted(str(r[0]) for r in odd_rows)


@pytest.mark.parametrize("name", OPERATIONS)
def test_empty_table(name, no_docs):
    assert OPERATIONS[name](no_docs).collect() == []


def test_pipeline_stages(spark, odd_docs, no_docs, tmp_path):
    spark.createDataFrame([(6, 1, 0), (8, 1, None)], "doc_id bigint, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    clashing = odd_docs.withColumnsRenamed({"kept": "fluency", "id": "pass", "size": "copies"})
    for docs in (odd_docs, no_docs, clashing):
        for name, apply in corpus_pipeline.STAGES[:-1]:
            assert apply(spark, docs, str(tmp_path)).columns == docs.columns, name
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert rows and all(r["decodes"] and r["n_tokens"] == len(r["token_ids"]) for r in rows)


def test_pipeline_keeps_one_of_repeated_rows(spark, odd_docs):
    kept = exact_copies.without_copies(odd_docs).collect()
    assert len({r["text"] or "" for r in kept}) == len(kept)
    assert [r["doc_id"] for r in kept if (r["text"] or "") == ""] == [1]
