"""Test BPE encoding and decoding against the tokenizers library, using the tokenizer files in TOKENIZER_DIR."""

import hashlib
import json
import os
import random
import struct
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from macropanel.llm.bpe import Vocabulary, decode, encode, merge_pairs
from macropanel.llm.queries import TOKENIZER_FILE, token_digests
from tests.llm.support import (
    assert_clashing_columns_survive,
    documents,
    edge_case_rows,
    records,
    stored,
    with_clashing_columns,
)

symbol = st.integers(0, 4)


def load_reference_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def edge_case_texts():
    rng = random.Random(0)
    code_points = [
        code_point
        for code_point in range(0x20000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    return [
        "It's  they'RE don't 'S 12345 ½ ٣ é ́ Å ǅ ﬁ \x1c\x85　​﻿ end",
        "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|",
        "a" * 20_001,
        "".join(rng.choices("abcdeinrst", k=20_000)),
        *(
            "".join(
                chr(n) + rng.choice(["", "a", " "])
                for n in rng.sample(code_points, 300)
            )
            for _ in range(10)
        ),
    ]


@given(
    st.lists(symbol, max_size=40), st.dictionaries(st.tuples(symbol, symbol), symbol)
)
@settings(deadline=None)
def test_merge_pairs_matches_naive_lowest_rank_scan(symbols, rules):
    merges = {pair: (rank, merged) for rank, (pair, merged) in enumerate(rules.items())}
    expected = list(symbols)
    while candidates := [
        (merges[pair], pos)
        for pos, pair in enumerate(pairwise(expected))
        if pair in merges
    ]:
        (_, merged), pos = min(candidates)
        expected[pos : pos + 2] = [merged]
    assert merge_pairs(symbols, merges) == expected


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_cases_match_reference_tokenizer(spark, name):
    vocabulary = Vocabulary.load(name)
    tokenizer = load_reference_tokenizer(name)
    input_rows = edge_case_rows() + edge_case_texts()
    docs = with_clashing_columns(documents(spark, input_rows), "ids", "decoded")
    rows = records(decode(encode(docs, vocabulary), vocabulary))
    assert len(rows) == len(input_rows)
    for row in rows:
        assert (
            row["ids"]
            == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == tokenizer.decode(row["ids"], skip_special_tokens=False)
        assert name == TOKENIZER_FILE or row["decoded"] == (row["text"] or "")
    assert_clashing_columns_survive(rows)


def test_decode_skips_null_and_unknown_ids(spark):
    df = spark.createDataFrame(
        [(None,), ([],), ([0, None, -5, 10**6, 1],)], "ids array<int>"
    ).coalesce(1)
    assert [
        row["decoded"] for row in records(decode(df, Vocabulary.load(TOKENIZER_FILE)))
    ] == ["", "", '! "']


def test_encode_handles_all_blank_batch(spark):
    rows = records(
        encode(
            documents(spark, [None, "", " "]),
            Vocabulary.load(TOKENIZER_FILE),
            True,
            True,
        )
    )
    assert [(row["ids"], row["decoded"]) for row in rows] == [(b"", "")] * 3


def test_handles_empty_input(spark):
    vocabulary = Vocabulary.load(TOKENIZER_FILE)
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).isEmpty()


def test_load_rejects_unsupported_dropout_option(tmp_path):
    spec = json.loads(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_bytes())
    spec["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        Vocabulary.load("dropout.json", str(tmp_path))


def test_token_digests_query_matches_reference_tokenizer(spark, data_dir):
    tokenizer = load_reference_tokenizer(TOKENIZER_FILE)
    expected = []
    for doc in stored(data_dir, "documents"):
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        packed, decoded = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in (packed, decoded)),
            )
        )
    assert sorted(map(tuple, token_digests(spark, data_dir).collect())) == sorted(
        expected
    )
