"""Test that each corpus pipeline stage's output propagates to the next stage."""

from collections import Counter

import pytest

import corpus_pipeline
from macropanel.llm.tables import read_table, materialize
from tests.llm.support import (
    documents,
    edge_case_rows,
    records,
    stored,
    with_clashing_columns,
    split_words,
)


def stage_results(spark, docs, data_dir):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, data_dir), name)
        assert result.dtypes == docs.dtypes or stage is corpus_pipeline.STAGES[-1][1]
        docs = result
        results.append(records(result))
    return results


def count_doc_ids(rows):
    return Counter(row["doc_id"] for row in rows)


def count_words(rows):
    return sum(len(split_words(row["text"])) for row in rows)


def test_stage_outputs_on_sample_documents(spark, data_dir):
    filtered, trimmed, deduped, mixed, encoded = stage_results(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    labels = stored(data_dir, "labels")
    filtered_counts = count_doc_ids(filtered)
    assert sum(
        filtered_counts[label["doc_id"]] == label["quality"] for label in labels
    ) >= 0.99 * len(labels)
    assert count_doc_ids(trimmed) == filtered_counts and count_words(
        trimmed
    ) < count_words(filtered)
    assert count_doc_ids(deduped) < count_doc_ids(trimmed) and len(
        {row["text"] for row in deduped}
    ) == len(deduped)
    assert set(count_doc_ids(mixed)) < set(count_doc_ids(deduped)) and max(
        count_doc_ids(mixed).values()
    ) in (2, 3)
    assert count_words(mixed) == pytest.approx(count_words(deduped), abs=10)
    assert all(row["n_chars"] == len(row["text"]) for row in mixed)
    assert count_doc_ids(encoded) == count_doc_ids(mixed) and all(
        row["n_tokens"] == len(row["ids"]) > 0 for row in encoded
    )


def test_removes_exact_duplicate_of_two_line_document(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    filtered = records(
        corpus_pipeline.keep_good_documents(spark, docs, data_dir)
        .where("n_chars > 1000")
        .orderBy("doc_id")
    )
    # Synthetic duplicates: split a high-quality document into a long and a short line, and add it twice as a new source.
    words = split_words(filtered[0]["text"])
    text = " ".join(words[:-8]) + "\n" + " ".join(words[-8:])
    rows = [(row["doc_id"], row["text"], row["source"]) for row in records(docs)]
    duplicates = [(-2, text, "twins"), (-1, text, "twins")]
    _, trimmed, *_, encoded = stage_results(
        spark, documents(spark, duplicates + rows), data_dir
    )
    assert {row["doc_id"] for row in encoded if row["source"] == "twins"} == {-2}
    assert {
        row["doc_id"]: row["text"] for row in trimmed if row["source"] == "twins"
    } == {-2: text, -1: ""}


def test_handles_edge_case_rows_and_clashing_columns(spark, small_dir):
    docs = with_clashing_columns(
        documents(spark, edge_case_rows()), "score", "deleted", "epoch", "ids"
    )
    *_, mixed, encoded = stage_results(spark, docs, small_dir)
    assert count_doc_ids(encoded) == count_doc_ids(mixed) and {
        row["epoch"] for row in mixed
    } == {"mine"}


def test_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
