"""Byte-pair encoding and decoding with a given vocabulary, in the JSON format of the ``tokenizers`` library.

A word is merged with a segment tree over the ranks of its adjacent pairs, so even a very long one takes O(n log n).
Only the file's normalizer and pre-tokenizer run in that library, as they depend on its Unicode tables. No shuffle is
needed. The vocabulary is serialized with the tasks, and each Python worker keeps a bounded cache of encoded words.
"""

import json
import os
import re
import struct
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer

from macropanel.llm.batches import (
    make_nondeterministic_udf,
    to_list_array,
    slice_by_size,
    utf8_slices,
)
from macropanel.llm.rows import pack_rows, unpack_rows

Merges = Mapping[tuple[int, int], tuple[int, int]]

_NO_MERGE = 1 << 62
_TEXT_BATCH_BYTES = 1 << 25
_CHUNK_BATCH_BYTES = 1 << 12
_MAX_CACHED_WORDS = 340_000
_MAX_CACHED_WORD_LENGTH = 64
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_FLAGS = ("single_word", "lstrip", "rstrip", "normalized")


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary and its tokenizer settings.

    ``merges`` maps a pair of ids to (rank, merged id). ``splitter`` is the tokenizer JSON with an empty model.
    """

    ids: Mapping[str, int]
    added: Mapping[str, int]
    merges: Merges
    word_end: str
    splitter: str
    decodes_bytes: bool

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read the file ``name`` in ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
        spec = json.loads(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )
        model = spec["model"]
        decoder = (spec["decoder"] or {}).get("type")
        unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
        unsupported += [
            flag
            for flag in _UNSUPPORTED_FLAGS
            if any(token[flag] for token in spec["added_tokens"])
        ]
        unsupported += [
            kind
            for kind in (model["type"], decoder)
            if kind not in ("BPE", "ByteLevel", None)
        ]
        unsupported += [] if spec["pre_tokenizer"] else ["texts as single words"]
        if unsupported:
            raise ValueError(
                f"{name} needs what this encoder lacks: {', '.join(unsupported)}"
            )
        ids = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            ids=ids,
            added={token["content"]: token["id"] for token in spec["added_tokens"]},
            merges={
                (ids[left], ids[right]): (rank, ids[left + right])
                for rank, (left, right) in enumerate(pairs)
            },
            word_end=model.get("end_of_word_suffix") or "",
            splitter=json.dumps(
                {
                    **spec,
                    "added_tokens": [],
                    "model": {**model, "vocab": {}, "merges": []},
                }
            ),
            decodes_bytes=decoder is not None,
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    as_bytes: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each document's full ``text`` into an ``ids`` column.

    The ids are an array or, with ``as_bytes``, little-endian 32-bit integers as stored in training files. With
    ``round_trip``, the output of ``decode`` is added in the same pass. Existing columns of the same names are replaced.

    Special tokens in the text are recognised, but none are inserted. Null or empty text produces no ids, duplicate
    rows are each encoded, empty input gives empty output, and other columns are passed through.
    """
    # Workers reuse their copy of a broadcast value, so the word cache persists across tasks.
    word_cache = docs.sparkSession.sparkContext.broadcast({})
    decoder = Decoder(vocabulary) if round_trip else None
    output_types = {"ids": "binary" if as_bytes else "array<int>"} | (
        {"decoded": "string"} if round_trip else {}
    )

    def build_output(encoded: list[bytes]) -> pa.Array:
        id_lists = to_list_array([np.frombuffer(ids, "<i4") for ids in encoded])
        columns = [pa.array(encoded) if as_bytes else id_lists] + (
            [decoder.decode(id_lists)] if round_trip else []
        )
        return pa.StructArray.from_arrays(columns, list(output_types))

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary, word_cache.value)
        for texts in batches:
            for row_slice in slice_by_size(
                pc.binary_length(texts).to_numpy(), _TEXT_BATCH_BYTES
            ):
                yield from map(build_output, encoder.encode(texts[row_slice]))

    encode_udf = make_nondeterministic_udf(
        encode_batches,
        ", ".join(f"{name} {dtype}" for name, dtype in output_types.items()),
    )
    packed_df = pack_rows(
        docs, tokens=encode_udf(make_valid_utf8(coalesce("text", lit(""))))
    )
    return unpack_rows(
        packed_df, **{name: col("tokens")[name] for name in output_types}
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` array into a ``decoded`` column, replacing any existing column of that name.

    If the vocabulary has no decoder, tokens are joined with spaces. Special tokens are preserved, null and unknown ids
    are skipped, and a null array decodes to an empty string.
    """
    decoder = Decoder(vocabulary)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in slice_by_size(
                id_lists.value_lengths().fill_null(0).to_numpy()
            ):
                yield decoder.decode(id_lists[row_slice])

    return df.withColumn(
        "decoded", make_nondeterministic_udf(decode_batches, "string")("ids")
    )


def merge_pairs(symbols: Sequence[int], merges: Merges) -> list[int]:
    """Merge the leftmost pair of the lowest rank until no pair can merge.

    Leaf i of the segment tree holds ``rank * n + i`` for the pair that starts at symbol i, and each internal node holds
    the minimum of its children, so the root identifies the next merge. A merge updates three leaves.
    """
    n, symbols = len(symbols), [*symbols, None]
    next_pos = list(range(1, n + 1))
    prev_pos = list(range(-1, n))
    tree = [_NO_MERGE] * (2 * n + 2)
    for pos, merge in enumerate(map(merges.get, pairwise(symbols))):
        if merge:
            tree[n + pos] = merge[0] * n + pos
    for node in range(n - 1, 0, -1):
        left_key = tree[2 * node]
        right_key = tree[2 * node + 1]
        tree[node] = left_key if left_key < right_key else right_key

    while tree[1] != _NO_MERGE:
        left = tree[1] % n
        right = next_pos[left]
        symbols[left], symbols[right] = merges[symbols[left], symbols[right]][1], None
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for pos in (right, prev_pos[left], left) if left else (right, left):
            merge = merges.get((symbols[pos], symbols[next_pos[pos]]))
            node = n + pos
            key = merge[0] * n + pos if merge else _NO_MERGE
            while node and tree[node] != key:
                tree[node], sibling = key, tree[node ^ 1]
                node = node >> 1
                key = sibling if sibling < key else key
    return [symbol for symbol in symbols if symbol is not None]


class Encoder:
    """Encodes texts within one task. Ids are handled as packed 32-bit integers, so that concatenation is cheap."""

    def __init__(self, vocabulary: Vocabulary, word_cache: dict[str, bytes]):
        self.vocabulary = vocabulary
        self.merged_words = word_cache
        tokenizer = Tokenizer.from_str(vocabulary.splitter)
        self.normalize = (
            str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
        )
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self.added_tokens = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.drops_space = all(
            len(token.split()) == 1 for token in vocabulary.added
        ) and all(
            self._encode_text(f"{space}a{space}.{space}")
            == self._encode_text("a") + self._encode_text(".")
            for space in " \t\n\v\f\r"
        )

    def encode(self, texts: pa.Array) -> Iterator[list[bytes]]:
        """Yield the packed ids of each text, one slice at a time.

        If the tokenizer treats whitespace only as a delimiter, each distinct chunk between delimiters is encoded once.
        """
        if not self.drops_space:
            return (
                [self._encode_text(text.decode()) for text in batch]
                for batch in utf8_slices(texts)
            )
        split_texts = [
            pc.ascii_split_whitespace(texts[part])
            for part in slice_by_size(pc.binary_length(texts).to_numpy())
        ]
        offsets = [chunk_lists.offsets for chunk_lists in split_texts]
        dict_arrays = (
            pa.chunked_array([chunk_lists.values for chunk_lists in split_texts])
            .dictionary_encode()
            .chunks
        )
        # The split texts are the largest allocation here, and Arrow's memory pool would otherwise never release it.
        del split_texts
        pa.default_memory_pool().release_unused()
        distinct = dict_arrays[0].dictionary
        blocks = slice_by_size(
            pc.binary_length(distinct).to_numpy(), _CHUNK_BATCH_BYTES
        )
        encoded = pa.concat_arrays(
            [
                pa.array(self._encode_chunks(distinct[block].to_pylist()))
                for block in blocks
            ]
        )
        return (
            pc.binary_join(
                pa.ListArray.from_arrays(starts, encoded.take(chunks.indices)), b""
            ).to_pylist()
            for starts, chunks in zip(offsets, dict_arrays, strict=True)
        )

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Encode the chunks with a single pre-tokenizer call, as the call overhead exceeds the cost per word."""
        normalized = list(map(self.normalize, chunks))
        ends = list(accumulate(len(chunk) + 1 for chunk in normalized))
        chunk_ids = [[] for _ in chunks]
        index = 0
        for word, (start, _) in self.split(" ".join(normalized)):
            while start >= ends[index]:
                index += 1
            chunk_ids[index].append(
                self.merged_words.get(word) or self._encode_word(word)
            )
        has_added_token = self.added_tokens.search
        return [
            self._encode_text(chunk) if has_added_token(chunk) else b"".join(ids)
            for chunk, ids in zip(chunks, chunk_ids)
        ]

    def _encode_text(self, text: str) -> bytes:
        encoded = []
        for index, part in enumerate(self.added_tokens.split(text)):
            if index % 2:
                encoded.append(struct.pack("<I", self.vocabulary.added[part]))
            else:
                words = self.split(self.normalize(part))
                encoded += [
                    self.merged_words.get(word) or self._encode_word(word)
                    for word, _ in words
                ]
        return b"".join(encoded)

    def _encode_word(self, word: str) -> bytes:
        ids = self.vocabulary.ids
        symbols = [
            ids[symbol]
            for symbol in (*word[:-1], word[-1] + self.vocabulary.word_end)
            if symbol in ids
        ]
        tokens = merge_pairs(symbols, self.vocabulary.merges)
        encoded = struct.pack(f"<{len(tokens)}I", *tokens)
        # Frequent words appear early, so a full cache stops accepting entries instead of evicting.
        if (
            len(word) <= _MAX_CACHED_WORD_LENGTH
            and len(self.merged_words) < _MAX_CACHED_WORDS
        ):
            self.merged_words[word] = encoded
        return encoded


class Decoder:
    """Decodes lists of ids by looking up their bytes."""

    def __init__(self, vocabulary: Vocabulary):
        tokens = {
            token_id: token
            for token, token_id in {**vocabulary.ids, **vocabulary.added}.items()
        }
        to_bytes, self.separator = (
            (_make_byte_level_decoder(), b"")
            if vocabulary.decodes_bytes
            else (str.encode, b" ")
        )
        # The last entry is a null sentinel for all out-of-vocabulary ids.
        self.spellings = pa.array(
            [
                to_bytes(tokens[n]) if n in tokens else None
                for n in range(max(tokens) + 2)
            ]
        )
        self.known = self.spellings.is_valid().to_numpy(zero_copy_only=False)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = (
            id_lists.flatten()
            .fill_null(-1)
            .to_numpy()
            .clip(-1, len(self.spellings) - 1)
        )
        in_vocab = self.known[ids]
        ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        offsets = np.r_[0, np.cumsum(in_vocab)][np.r_[0, ends]]
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.spellings.take(ids[in_vocab])),
            self.separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _make_byte_level_decoder() -> Callable[[str], bytes]:
    """Return a function that converts a byte-level token to its raw bytes.

    Printable Latin-1 bytes represent themselves; the remaining bytes map to consecutive code points from U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }
    return lambda token: (
        bytes(map(char_to_byte.get, token))
        if char_to_byte.keys() >= set(token)
        else token.encode()
    )
