"""Test that source mixing meets each word budget exactly."""

from collections import Counter

import pytest

from macropanel.llm.mixing import cyclic_weights, mix_sources, plan_mix
from macropanel.llm.queries import source_mix
from tests.llm.support import (
    assert_clashing_columns_survive,
    documents,
    edge_case_rows,
    generate_text,
    records,
    stored,
    unordered,
    with_clashing_columns,
    split_words,
)

# Three sources with 10, 100 and 690 words.
ROWS = [
    (
        doc_id,
        generate_text(doc_id, 10),
        "a" if doc_id < 1 else "b" if doc_id < 11 else None,
    )
    for doc_id in range(80)
]


def weights(spark, rows):
    return spark.createDataFrame(rows, "source string, weight double")


def sum_by_source(rows, value_fn):
    totals = Counter()
    for row in rows:
        totals[row["source"]] += value_fn(row)
    return dict(totals)


def redistributed_targets(sizes, source_weights):
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            source_weights[source] for source in uncapped
        )
        over_cap = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * source_weights[source] > 3 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: scale * source_weights[source] for source in uncapped
            }
        capped |= over_cap


def test_redistributes_budget_as_sources_reach_cap(spark):
    docs = documents(spark, ROWS)
    rows = records(plan_mix(docs, cyclic_weights(docs, (5, 2, 1))))
    assert {(row["source"], row["source_size"], row["target"]) for row in rows} == {
        ("a", 10, 30),
        ("b", 100, 300),
        (None, 690, 470),
    }
    assert sum_by_source(rows, lambda row: row["taken"]) == {
        "a": 30,
        "b": 300,
        None: 470,
    }
    assert sorted(row["offset"] for row in rows if row["source"] is None) == list(
        range(0, 690, 10)
    )


def test_mix_repeats_epochs_and_truncates_last_document(spark, capsys):
    source_weights = weights(spark, [("b", 157.0), (None, 43.0), ("absent", 9.0)])
    mixed = mix_sources(documents(spark, ROWS), source_weights, share=0.25)
    rows = records(mixed)
    assert sum_by_source(rows, lambda row: len(split_words(row["text"]))) == {
        "b": 157,
        None: 43,
    }
    assert Counter(row["epoch"] for row in rows if row["source"] == "b") == {
        0: 10,
        1: 6,
    }
    assert all(
        ROWS[row["doc_id"]][1].startswith(row["text"])
        and row["n_chars"] == len(row["text"])
        for row in rows
    )
    mixed.explain()
    assert "Python" not in capsys.readouterr().out


def test_plan_depends_on_seed_but_not_row_order(spark):
    def collect_plan(rows, seed):
        return unordered(
            records(
                plan_mix(
                    documents(spark, rows),
                    weights(spark, [(None, 1.0)]),
                    0.5,
                    seed=seed,
                )
            )
        )

    assert collect_plan(ROWS, 0) == collect_plan(ROWS[::-1], 0) != collect_plan(ROWS, 1)


def test_handles_edge_case_rows(spark):
    input_rows = [
        (*row, ["x", None, ""][i % 3]) for i, row in enumerate(edge_case_rows())
    ] + [(9, None, "wordless")]
    docs = with_clashing_columns(
        documents(spark, input_rows), "size", "taken", "weight", "stream"
    )
    rows = records(plan_mix(docs, cyclic_weights(docs, (5, 2, 1))))
    assert unordered(
        (row["doc_id"], row["text"], row["source"]) for row in rows
    ) == unordered(input_rows)
    assert all(
        row["size"] == len(split_words(row["text"]))
        and 0 <= row["taken"] <= 3 * row["size"]
        for row in rows
    )
    assert sum(row["taken"] for row in rows) == sum(row["size"] for row in rows)
    mixed = records(mix_sources(docs, cyclic_weights(docs, (5, 2, 1))))
    assert sum(len(split_words(row["text"])) for row in mixed) == sum(
        row["size"] for row in rows
    )
    assert_clashing_columns_survive(rows + mixed)


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, cyclic_weights(docs, (1,))).isEmpty()


def test_source_mix_query_matches_reference_targets(spark, data_dir):
    sizes = sum_by_source(
        stored(data_dir, "documents"), lambda row: len(split_words(row["text"]))
    )
    targets = redistributed_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    )
    rows = records(source_mix(spark, data_dir))
    assert (
        {row["source"]: row["source_size"] for row in rows}
        == sum_by_source(rows, lambda row: row["size"])
        == sizes
    )
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(targets)
    assert sum_by_source(rows, lambda row: row["taken"]) == pytest.approx(
        targets, abs=0.5
    )
