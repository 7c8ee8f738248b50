from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quotemill.llm import queries
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    encode_token_ids,
    words_of,
)
from tests.llm.test_packing import assert_lossless
from tests.llm.test_simhash import brute_force_clusters, get_component_min_ids
from tests.llm.test_substring_dedup import brute_force_dedup


def table(spark, rows):
    placeholder = F.when(F.col("doc_id") % 2 == 0, "x")
    metadata_columns = {
        "lang": placeholder,
        "source": placeholder,
        "n_chars": F.length("text").cast("long"),
    }
    return documents(spark, rows).withColumns(metadata_columns)


def collect_stage_output(spark, stage, rows, data_dir):
    docs = table(spark, rows)
    result = stage(spark, docs, data_dir)
    assert result.dtypes == docs.dtypes
    output_rows = result.collect()
    assert all(
        row.n_chars == (row.text if row.text is None else len(row.text))
        for row in output_rows
    )
    assert {(row.n_words, row.others, row.kept) for row in output_rows} == {
        ("extra",) * 3
    }
    return [(row.doc_id, row.text) for row in output_rows]


def test_quality_stage_drops_blank_texts_and_keeps_high_quality_duplicates(
    spark, sample_dir
):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    high_quality_text = (
        docs.join(labels, "doc_id")
        .filter("quality = 1 AND n_chars > 1000")
        .first()
        .text
    )
    high_quality_rows = [
        (1, high_quality_text),
        (1, high_quality_text),
        (None, high_quality_text),
    ]
    rows = make_edge_case_rows() + high_quality_rows
    actual = collect_stage_output(
        spark, corpus_pipeline.drop_low_quality, rows, sample_dir
    )
    assert Counter(high_quality_rows) <= Counter(actual) <= Counter(rows)
    assert all(words_of(text) for _, text in actual)


def test_exact_dedup_stage_keeps_one_row_per_text(spark):
    actual = collect_stage_output(
        spark, corpus_pipeline.drop_exact_copies, make_edge_case_rows(), ""
    )
    assert sorted(text or "" for _, text in actual) == sorted(
        {text or "" for _, text in make_edge_case_rows()}
    )
    assert set(actual) <= set(make_edge_case_rows())


def test_near_dedup_stage_keeps_min_doc_id_per_cluster(spark):
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(9006, 11_999).upper().replace("É", "é")),
    ]
    actual = collect_stage_output(spark, corpus_pipeline.drop_near_copies, rows, "")
    assert Counter(doc_id for doc_id, _ in actual) == Counter(
        get_component_min_ids(brute_force_clusters(rows))
    )
    assert 9006 not in dict(actual)


def test_substring_dedup_stage_removes_passages_and_drops_emptied_documents(spark):
    rows = [*make_edge_case_rows(), (9500, f"Before {generate_text(9006, 80)} after")]
    actual = collect_stage_output(
        spark, corpus_pipeline.cut_repeated_passages, rows, ""
    )
    assert {(9500, "Before after"), (9001, None)} <= set(actual)
    assert Counter((doc_id, *words_of(text)) for doc_id, text in actual) == Counter(
        (doc_id, *words)
        for doc_id, _, n_removed, *words in brute_force_dedup(rows, 50)
        if words or not n_removed
    )


def test_packing_stage_is_lossless(spark):
    assert_lossless(
        corpus_pipeline.pack(spark, table(spark, make_edge_case_rows()), "").collect(),
        make_edge_case_rows(),
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_empty_input_returns_no_rows(spark, sample_dir, name, stage):
    assert stage(spark, table(spark, []), sample_dir).collect() == []


def test_pipeline_applies_every_stage_end_to_end(spark, sample_dir, tmp_path):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    high_quality_doc = (
        docs.join(labels, "doc_id")
        .filter("quality = 1")
        .orderBy(F.desc("n_chars"))
        .first()
    )
    # Reverse the words to get a unique text of the same quality.
    words = words_of(high_quality_doc.text)[::-1]
    text = " ".join(words)
    unique_prefix = " ".join(words[::3][:300])
    injected_texts = {
        1001: text,
        1002: text,
        1003: f"{text} {words[0]}",
        1004: f"{unique_prefix} {' '.join(words[100:160])}",
        1005: "Spam " * 200,
    }
    rows = [
        (doc_id, doc_text, "en", "src0", len(doc_text))
        for doc_id, doc_text in injected_texts.items()
    ]
    extended_docs = docs.union(spark.createDataFrame(rows, docs.schema))
    extended_docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    packed = corpus_pipeline.run(spark, str(tmp_path))
    token_counts = dict(collect_multiset(packed, "doc_id", "doc_tokens").keys())
    assert {doc_id: token_counts.pop(doc_id, None) for doc_id in injected_texts} == {
        1001: None,
        1002: len(encode_token_ids(text)) + 1,
        1003: None,
        1004: len(encode_token_ids(unique_prefix)) + 1,
        1005: None,
    }
    assert len(token_counts) > 0.7 * docs.count()
