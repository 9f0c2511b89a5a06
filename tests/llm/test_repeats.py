"""Test substring deduplication against a brute-force count of every sliding window."""

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import count

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macropanel.llm.queries import repeated_substrings
from macropanel.llm.repeats import remove_repeats, find_repeat_groups
from macropanel.llm.suffix_array import EnhancedSuffixArray, split_at_anchors
from tests.llm.support import (
    assert_clashing_columns_survive,
    documents,
    edge_case_rows,
    generate_text,
    records,
    stored,
    unordered,
    with_clashing_columns,
)

short_texts = st.lists(
    st.text("ab\x00", min_size=4, max_size=16).map(str.encode), min_size=1, max_size=4
)


def brute_force_remove_repeats(texts, min_length):
    """Yield the removed spans and remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(text[pos : pos + min_length])
        for text in texts
        for pos in range(len(text) - min_length + 1)
    )
    for text in texts:
        removed_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - min_length + 1):
            if counts[hash(text[pos : pos + min_length])] > 1:
                removed_mask[pos : pos + min_length] = True
        boundaries = (
            np.flatnonzero(np.diff(np.r_[False, removed_mask, False]))
            .reshape(-1, 2)
            .tolist()
        )
        spans = [{"start": start, "stop": stop} for start, stop in boundaries]
        yield spans, np.frombuffer(text, np.uint8)[~removed_mask].tobytes()


def assert_matches_brute_force(docs, min_length, **options):
    input_rows = records(docs)
    rows = records(remove_repeats(docs, min_length, **options))
    expected = zip(
        input_rows,
        brute_force_remove_repeats([row["text"] for row in input_rows], min_length),
    )
    assert unordered(
        (row["doc_id"], row["removed"], row["kept"]) for row in rows
    ) == unordered((row["doc_id"], *result) for row, result in expected)
    return rows


def assert_groups_match_brute_force(docs, min_length, **options):
    """Assert that the repeat groups match the maximal repeats found by brute force.

    Each repeated window is extended byte by byte until its occurrences diverge, then each branch is extended in turn.
    """
    rows = records(docs)
    window_positions = defaultdict(list)
    expected = set()
    groups = defaultdict(list)
    texts = [(row["text"] or "").encode() for row in rows]
    for text_idx, text in enumerate(texts):
        for pos in range(len(text) - min_length + 1):
            window_positions[hash(text[pos : pos + min_length])].append((text_idx, pos))

    def bytes_match(positions, offset):
        return (
            len(
                {
                    (
                        texts[i][pos + offset]
                        if 0 <= pos + offset < len(texts[i])
                        else (i, pos)
                    )
                    for i, pos in positions
                }
            )
            == 1
        )

    pending = [
        positions for positions in window_positions.values() if len(positions) > 1
    ]
    while pending:
        positions = pending.pop()
        left_extent = next(
            steps for steps in count() if not bytes_match(positions, -steps - 1)
        )
        right_extent = next(
            steps for steps in count(min_length) if not bytes_match(positions, steps)
        )
        if (
            repeat := tuple(
                (left_extent + right_extent, i, pos - left_extent)
                for i, pos in positions
            )
        ) not in expected:
            expected.add(repeat)
            branches = defaultdict(list)
            for i, pos in positions:
                branches[texts[i][pos + right_extent : pos + right_extent + 1]].append(
                    (i, pos)
                )
            pending += [
                branch for byte, branch in branches.items() if byte and len(branch) > 1
            ]
    for group, *occurrence in find_repeat_groups(docs, min_length, **options).collect():
        groups[group].append(tuple(occurrence))
    assert unordered(map(unordered, groups.values())) == unordered(
        unordered((size, rows[i]["doc_id"], pos) for size, i, pos in group)
        for group in expected
    )


def edge_case_texts():
    """Return repeats near the minimum length, a shared line in varying contexts, near-duplicates and periodic text."""
    rng = random.Random(0)
    passage = generate_text("passage", 200)
    line = generate_text("line", 30)
    ascii_passage = passage.replace("é", "e")
    texts = [
        f"{delimiter}{part}{delimiter}"
        for part in (ascii_passage[:199], ascii_passage[300:500])
        for delimiter in "<>"
    ]
    texts += [
        generate_text(rng.randrange(40), 9) + line + generate_text(rng.randrange(40), 9)
        for _ in range(60)
    ]
    texts += [
        passage[:pos] + "#" + passage[pos:] for pos in rng.sample(range(600, 1200), 20)
    ]
    return texts + [
        "a" * 200,
        "b" * 201,
        "xyz" * 400,
        "é" * 101,
        generate_text(1, 50) + "|" + generate_text(1, 50),
    ]


@given(short_texts, st.integers(1, 4))
@settings(deadline=None)
def test_suffix_array_finds_exactly_the_maximal_repeats_with_all_occurrences(
    texts, min_length
):
    substring_positions = defaultdict(set)
    for text_idx, text in enumerate(texts):
        for start in range(len(text)):
            for stop in range(start + min_length, len(text) + 1):
                substring_positions[text[start:stop]].add((text_idx, start))

    def bytes_differ(positions, offset):
        return (
            len(
                {
                    (
                        texts[i][pos + offset]
                        if 0 <= pos + offset < len(texts[i])
                        else (i, pos)
                    )
                    for i, pos in positions
                }
            )
            > 1
        )

    suffix_array = EnhancedSuffixArray(texts, np.zeros(len(texts), bool), min_length)
    actual = {
        suffix_array.suffixes[first][:size]: set(
            zip(suffix_array.piece[first:stop], suffix_array.offset[first:stop])
        )
        for size, first, stop in suffix_array.intervals
    }
    assert actual == {
        substr: positions
        for substr, positions in substring_positions.items()
        if bytes_differ(positions, -1) and bytes_differ(positions, len(substr))
    }


@given(short_texts, st.integers(1, 4))
@settings(deadline=None)
def test_split_covers_each_window_once_and_equal_windows_share_anchor(
    texts, ngram_size
):
    anchors, windows = {}, []
    for text_idx, start, stop, anchor, _ in zip(
        *split_at_anchors(texts, 4, ngram_size)
    ):
        for pos in range(start, stop - 3):
            windows.append((text_idx, pos))
            assert anchors.setdefault(texts[text_idx][pos : pos + 4], anchor) == anchor
    assert windows == [
        (i, pos) for i, text in enumerate(texts) for pos in range(len(text) - 3)
    ]


@pytest.mark.parametrize("max_pieces", [1024, 2])
def test_handles_edge_case_texts_with_and_without_skewed_anchors(spark, max_pieces):
    assert_matches_brute_force(
        documents(spark, edge_case_texts()), 200, max_pieces=max_pieces
    )


def test_handles_random_texts_over_binary_alphabet(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(40)]
    assert_matches_brute_force(documents(spark, texts), 16, max_pieces=30)


def test_matches_single_byte_runs_across_partitions(spark):
    texts = [
        delimiter + byte * length + delimiter
        for byte in "-=*#"
        for delimiter, length in (("<", 200), (">", 201))
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert_matches_brute_force(documents(spark, texts), 200, max_pieces=1)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_handles_edge_case_rows(spark):
    docs = documents(spark, [*edge_case_rows(), (8, edge_case_rows()[9][1][-300:])])
    rows = assert_matches_brute_force(
        with_clashing_columns(docs, "kept", "removed", "parts"), 200
    )
    assert {row["text"] for row in rows if row["doc_id"] in (1, 4)} == {None, ""}
    assert all(
        row["n_chars"] == len(row["text"]) for row in rows if row["text"] is not None
    )
    assert_clashing_columns_survive(rows)


def test_split_multibyte_character_decodes_to_replacement_character(spark):
    rows = assert_matches_brute_force(documents(spark, ["abcdefghé", "abcdefghè"]), 8)
    assert {(row["kept"], row["text"]) for row in rows} == {
        (b"\xa9", "�"),
        (b"\xa8", "�"),
    }


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_long_repeat_forms_one_group_with_all_occurrences(spark):
    passage, other_passage = (
        generate_text(seed, 300).replace("é", "e") for seed in (1, 2)
    )
    texts = [
        f"1{passage}1",
        f"22{passage}2",
        f"{passage}3{passage}4",
        other_passage,
        other_passage,
        generate_text(3, 300),
    ]
    groups = defaultdict(set)
    for group, length, doc_id, start in find_repeat_groups(
        documents(spark, texts)
    ).collect():
        groups[group].add((length, doc_id, start))
    size = len(passage)
    assert sorted(groups.values(), key=len) == [
        {(len(other_passage), 3, 0), (len(other_passage), 4, 0)},
        {(size, 0, 1), (size, 1, 2), (size, 2, 0), (size, 2, size + 1)},
    ]


def test_groups_contain_identical_substrings_and_cover_removed_spans(spark):
    texts = edge_case_texts()
    substrings = defaultdict(list)
    covered = defaultdict(set)
    for group, length, doc_id, start in find_repeat_groups(
        documents(spark, texts)
    ).collect():
        substrings[group].append(texts[doc_id].encode()[start : start + length])
        covered[doc_id].update(range(start, start + length))
    assert all(
        len(matches) > 1 and len(set(matches)) == 1 and len(matches[0]) >= 200
        for matches in substrings.values()
    )
    for doc_id, (spans, _) in enumerate(brute_force_remove_repeats(texts, 200)):
        assert covered[doc_id] == {
            pos for span in spans for pos in range(span["start"], span["stop"])
        }


def test_groups_are_maximal_when_substring_occurs_elsewhere(spark):
    passage = generate_text("quoted", 400)
    texts = [
        f"1{passage}1",
        f"22{passage}",
        passage[700:1600],
        passage[:500],
        passage[-450:],
        *edge_case_texts(),
    ]
    docs = documents(spark, [*enumerate(texts, 100), *edge_case_rows()])
    assert_groups_match_brute_force(
        with_clashing_columns(docs, "layout", "length"), 200
    )


def test_groups_match_brute_force_on_random_texts_with_skewed_anchors(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("ab", [3, 1], k=rng.randrange(120))) for _ in range(40)
    ]
    assert_groups_match_brute_force(
        documents(spark, [*texts, texts[1], "a" * 70, "ab" * 50]), 16, max_pieces=3
    )


@pytest.mark.parametrize(
    ("options", "expected"), [({}, [0, 1]), ({"covering_only": True}, [])]
)
def test_exact_duplicates_among_near_duplicates_form_full_text_group(
    spark, options, expected
):
    text = generate_text("family", 200).replace("é", "e")
    groups = find_repeat_groups(
        documents(spark, [text, text, "#" + text[1:], text[:-1] + "#"]), **options
    )
    assert (
        sorted(row["doc_id"] for row in records(groups) if row["length"] == len(text))
        == expected
    )


def test_empty_input_has_no_groups(spark):
    assert find_repeat_groups(documents(spark, [])).isEmpty()


def test_repeated_substrings_query_matches_brute_force(spark, small_dir):
    docs = stored(small_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            size := len(doc["text"].encode()),
            size - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for doc, (spans, remaining) in zip(
            docs, brute_force_remove_repeats([doc["text"] for doc in docs], 200)
        )
    ]
    assert sorted(
        map(tuple, repeated_substrings(spark, small_dir).collect())
    ) == sorted(expected)
