"""Test the pipeline end to end on a corpus with injected data quality issues."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import DOCUMENTS_SCHEMA, collect_by_id, make_text
from tillhouse.sources.lookups import create_lookup_table
from tillhouse.sources.scratch import materialize


def test_each_stage_removes_only_targeted_data(spark):
    def make_doc(doc_id, text, source="small"):
        return doc_id, text, "aa", source, len(text or "")

    passage = make_text(60, -1)
    clean = [
        make_doc(i, make_text(90, i), "large" if i < 90 else "small") for i in range(98)
    ]
    invalid = [
        make_doc(100, None),
        make_doc(101, ""),
        make_doc(102, "12 34"),
        (None,) * 5,
    ]
    duplicates = [
        clean[0],
        make_doc(110, clean[1][1]),
        make_doc(111, clean[2][1] + " more"),
    ]
    with_passage = [
        make_doc(120, f"kalo 1{passage}2"),
        make_doc(121, f"3{passage}4{make_text(50_000, -2)}"),
    ]
    docs = create_lookup_table(
        spark, clean + invalid + duplicates + with_passage, DOCUMENTS_SCHEMA
    )
    docs = docs.withColumns(
        dict.fromkeys(["row", "score", "spans", "position"], F.lit("mine"))
    )

    input_columns, stage_outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, ""))
        stage_outputs.append(docs)
    filtered_df, deduplicated_df, stripped_df, mixed, encoded_df = stage_outputs

    assert filtered_df.count() == len(clean + duplicates + with_passage)
    assert (
        sorted(tuple(row)[:5] for row in deduplicated_df.collect())
        == clean + with_passage
    )
    without_passage = [
        make_doc(120, "kalo 12"),
        make_doc(121, f"34{make_text(50_000, -2)}"),
    ]
    assert (
        sorted(tuple(row)[:5] for row in stripped_df.collect())
        == clean + without_passage
    )
    mixed = collect_by_id(mixed)
    source_counts = Counter(row.source for row in mixed.values())
    assert source_counts["small"] == 10 and 30 <= source_counts["large"] <= 33
    decoded_texts = {
        doc_id: row.text for doc_id, row in collect_by_id(encoded_df).items()
    }
    assert decoded_texts == {doc_id: row.text for doc_id, row in mixed.items()}


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    create_lookup_table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "token_ids", "n_tokens", "text"]
        and result_df.isEmpty()
    )
