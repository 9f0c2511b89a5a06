"""Test index-based license detection against a brute-force scan of every position."""

import pytest

from macropanel.llm.license_templates import TEMPLATES, Template
from macropanel.llm.licenses import (
    LicenseIndex,
    inverse_document_frequencies,
    scan_licenses,
)
from macropanel.llm.queries import license_findings
from macropanel.llm.sql import BASE_LICENSE_PLACES
from tests.llm.support import (
    assert_clashing_columns_survive,
    documents,
    edge_case_rows,
    records,
    run_sql,
    with_clashing_columns,
)


def found(spark, texts):
    rows = sorted(
        records(scan_licenses(documents(spark, texts))), key=lambda row: row["doc_id"]
    )
    return [row["matches"] for row in rows]


def test_every_template_matches_its_own_text(spark):
    for template, matches in zip(
        TEMPLATES, found(spark, [template.text for template in TEMPLATES])
    ):
        assert (template.name, 1) in [
            (match["template"], match["score"]) for match in matches
        ]


def test_reports_match_spans_and_ignores_near_misses(spark):
    cases = {
        "UNDER the\nmit--License, cc_by_nc cc by nc": [
            ("mit", 0, 4),
            ("cc-by-nc", 4, 7),
            ("cc-by-nc", 7, 10),
        ],
        "cc cc by nc": [("cc-by-nc", 1, 4)],
        "mit license under the": [],
        "under the mit licenses": [],
        "under the mit license": [],
        "apache license version 20": [],
    }
    for matches, expected in zip(found(spark, cases), cases.values(), strict=True):
        assert [
            (match["label"], match["start"], match["stop"]) for match in matches
        ] == expected


def test_fuzzy_match_allows_rewording_but_requires_key_phrases(spark):
    grant = next(
        template.text for template in TEMPLATES if template.name == "mit-grant"
    )
    reworded, missing_key_phrase, large_gap, key_phrases_only = found(
        spark,
        [
            grant.replace("any person obtaining", "anyone at all who gets"),
            grant.replace("without restriction", "with restriction"),
            grant.replace("to deal", "x " * 20),
            "Permission is hereby granted free of charge "
            + "x " * 20
            + "without restriction",
        ],
    )
    assert [match["label"] for match in reworded] == ["mit"] and 0.6 < reworded[0][
        "score"
    ] < 1
    assert missing_key_phrase == large_gap == key_phrases_only == []


def test_indexes_words_with_highest_idf(spark):
    docs = documents(spark, ["the mit the", "the mit", "the under", None])
    idf = inverse_document_frequencies(docs, [b"under", b"the", b"mit", b"license"])
    assert set(LicenseIndex(TEMPLATES[:1], idf, 0.6, 4).postings) == {
        b"under",
        b"license",
    }


def test_rejects_template_without_key_phrase():
    with pytest.raises(ValueError, match="key phrase"):
        LicenseIndex([Template("loose", "x", "no braces")], {}, 0.6, 4)


def test_handles_edge_case_rows(spark):
    input_rows = [*edge_case_rows(), (8, "cc by nc " * 20_000)]
    rows = records(
        scan_licenses(
            with_clashing_columns(
                documents(spark, input_rows), "matches", "scan", "words"
            )
        )
    )
    assert sorted(len(row["matches"]) for row in rows) == [0] * len(
        edge_case_rows()
    ) + [20_000]
    assert all(row["n_words"] == 0 for row in rows if not row["text"])
    assert_clashing_columns_survive(rows)


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_license_findings_query_matches_reference_sql(spark, data_dir):
    rows = license_findings(spark, data_dir).collect()
    assert sorted(row[:6] for row in rows) == sorted(
        run_sql(BASE_LICENSE_PLACES, data_dir)
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows
    )
    assert all((row.score > 0) == (row.labels != "") for row in rows)
    assert {"mit", "gpl-3", "all-rights-reserved"} <= {row.labels for row in rows}
