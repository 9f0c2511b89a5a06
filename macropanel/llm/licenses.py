"""License detection using a positional inverted index of rare words.

Most words in a license notice are common, so for each key phrase only the words with the highest inverse document
frequency (IDF) in the corpus are indexed, along with their offsets. Document words are looked up in the index, and a
candidate is verified word for word when all of a phrase's postings agree on its start position. A template matches
when all its key phrases occur near their expected offsets. Every match must contain the indexed words, so the index
introduces no false negatives.

The corpus is read twice and never shuffled. The templates bound the size of the index and the collected counts.
"""

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import compress, count
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, array_join, col, explode, sort_array
from pyspark.sql.pandas.types import from_arrow_type

from macropanel.llm.batches import make_text_udf
from macropanel.llm.license_templates import TEMPLATES, Template
from macropanel.llm.rows import pack_rows, unpack_rows

Phrase = tuple[bytes, ...]

_RARE_WORDS_PER_PHRASE = 2
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_MATCH = pa.struct(
    {
        "template": pa.string(),
        "label": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "score": pa.float64(),
    }
)
_SCAN = pa.struct({"n_words": pa.int64(), "matches": pa.list_(_MATCH)})


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.6,
    slack: int = 4,
) -> DataFrame:
    """Scan each document's full ``text`` and add ``n_words`` and the template ``matches``, sorted by position.

    Each match has a ``template``, a ``label``, the word offsets ``start`` and ``stop`` spanning its key phrases, and a
    ``score`` of at least ``min_score``. The score is the IDF-weighted fraction of template words found within ``slack``
    words of their expected position. Words are runs of ASCII alphanumeric and non-ASCII characters; only A-Z are
    lowercased.

    Null or empty text has no words and no matches. Duplicate rows are each scanned, and empty input gives empty output.
    Only ``text`` is inspected; the two output columns overwrite existing columns of the same name.
    """
    vocabulary = sorted(
        {word for template in templates for word in words_of(template.text.encode())}
    )
    index = LicenseIndex(
        templates, inverse_document_frequencies(docs, vocabulary), min_score, slack
    )

    def scan_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [(len(words), index.matches(words)) for words in map(words_of, texts)],
            _SCAN,
        )

    scanned = pack_rows(
        docs,
        scan=make_text_udf(scan_batch, from_arrow_type(_SCAN).simpleString())("text"),
    )
    return unpack_rows(
        scanned, n_words=col("scan.n_words"), matches=col("scan.matches")
    )


def format_match_labels(matches: Column) -> Column:
    """Return the distinct labels in ``matches`` as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(matches["label"])), ",")


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def inverse_document_frequencies(
    docs: DataFrame, vocabulary: Sequence[bytes]
) -> dict[bytes, float]:
    """Compute the smoothed IDF of each vocabulary word over all documents. Values are always positive."""
    vocab_set = frozenset(vocabulary)

    def extract_terms(texts: list[bytes]) -> pa.Array:
        # Emit an empty sentinel word for every document, so that its count is the total number of documents.
        return pa.array(
            [[b"", *vocab_set.intersection(words_of(text))] for text in texts],
            pa.list_(pa.binary()),
        )

    words = docs.select(
        make_text_udf(extract_terms, "array<binary>")("text").alias("words")
    )
    count_rows = (
        words.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    doc_freq = Counter({bytes(word): n_docs for word, n_docs in count_rows})
    return {
        word: log((doc_freq[b""] + 2) / (doc_freq[word] + 1)) for word in vocabulary
    }


class LicenseIndex:
    """Inverted index from rare words to key phrases, and from each leading key phrase to its templates."""

    def __init__(
        self,
        templates: Sequence[Template],
        idf: Mapping[bytes, float],
        min_score: float,
        slack: int,
    ):
        self.idf = idf
        self.min_score = min_score
        self.slack = slack
        self.postings: dict[bytes, set[tuple[Phrase, int]]] = {}
        self.opened_by: dict[
            Phrase, list[tuple[Template, list[bytes], list[tuple[int, Phrase]]]]
        ] = {}
        for template in templates:
            template_words, key_phrases = _parse_template(template)
            self.opened_by.setdefault(key_phrases[0][1], []).append(
                (template, template_words, key_phrases)
            )
            for _, phrase in key_phrases:
                rarest = sorted(enumerate(phrase), key=lambda entry: -idf[entry[1]])[
                    :_RARE_WORDS_PER_PHRASE
                ]
                for offset, word in rarest:
                    self.postings.setdefault(word, set()).add((phrase, offset))

    def matches(self, words: list[bytes]) -> list[tuple[str, str, int, int, float]]:
        """Return (template, label, start, stop, score) for every match in a tokenized document."""
        return sorted(
            self._verified(words, self._places(words)),
            key=lambda match: (match[2], match[0]),
        )

    def _places(self, words: list[bytes]) -> dict[Phrase, list[int]]:
        """Return the start positions of each key phrase, in ascending order."""
        votes = Counter(
            (position - offset, phrase)
            for position in compress(count(), map(self.postings.__contains__, words))
            for phrase, offset in self.postings[words[position]]
            if position >= offset
        )
        positions = defaultdict(list)
        for (start, phrase), n_votes in sorted(votes.items()):
            if n_votes == min(len(phrase), _RARE_WORDS_PER_PHRASE):
                if tuple(words[start : start + len(phrase)]) == phrase:
                    positions[phrase].append(start)
        return dict(positions)

    def _verified(
        self, words: list[bytes], positions: dict[Phrase, list[int]]
    ) -> Iterator[tuple]:
        for first_phrase, starts in positions.items():
            for template, template_words, key_phrases in self.opened_by.get(
                first_phrase, ()
            ):
                for start in starts:
                    origin = start - key_phrases[0][0]
                    stop = self._end_of_key_phrases(
                        positions, key_phrases[1:], origin, start + len(first_phrase)
                    )
                    if (
                        stop is not None
                        and (score := self._coverage(words, template_words, origin))
                        >= self.min_score
                    ):
                        yield template.name, template.label, start, stop, score

    def _end_of_key_phrases(
        self,
        positions: dict[Phrase, list[int]],
        key_phrases: list[tuple[int, Phrase]],
        origin: int,
        end: int,
    ) -> int | None:
        """Return the end of the last key phrase, or None unless all occur in order within ``slack`` of their offset."""
        for offset, phrase in key_phrases:
            starts = positions.get(phrase, [])
            candidate_idx = bisect_left(starts, max(origin + offset - self.slack, end))
            if (
                candidate_idx == len(starts)
                or starts[candidate_idx] > origin + offset + self.slack
            ):
                return None
            end = starts[candidate_idx] + len(phrase)
        return end

    def _coverage(
        self, words: list[bytes], template_words: list[bytes], origin: int
    ) -> float:
        matched_idfs = (
            self.idf[word]
            for position, word in enumerate(template_words, origin)
            if word
            in words[max(position - self.slack, 0) : max(position + self.slack + 1, 0)]
        )
        return sum(matched_idfs) / sum(self.idf[word] for word in template_words)


def _parse_template(template: Template) -> tuple[list[bytes], list[tuple[int, Phrase]]]:
    """Parse a template into its words and its (offset, key phrase) pairs."""
    template_words, key_phrases = [], []
    for part_idx, part in enumerate(re.split("[{}]", template.text)):
        words = words_of(part.encode())
        if part_idx % 2 and words:
            key_phrases.append((len(template_words), tuple(words)))
        template_words += words
    if not key_phrases:
        raise ValueError(f"template {template.name} has no key phrase")
    return template_words, key_phrases
