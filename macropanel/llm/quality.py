"""Document quality classifier based on text statistics.

Random Fourier features (Rahimi and Recht, 2007) of the standardised statistics approximate a Gaussian kernel. Ridge
regression on these features needs only the normal equations, which are accumulated per partition. Isotonic regression
of the labels on the leave-one-out scores then calibrates scores into probabilities. Training uses every labelled row,
and the data collected to the driver has a fixed size.
"""

import string
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    stddev_pop,
    struct,
    zeroifnull,
)

from macropanel.llm.batches import to_list_array, make_text_udf
from macropanel.llm.tables import materialize

THRESHOLD = 0.5
STATISTICS = (
    *("bytes", "word_length"),
    *(
        "lower_case",
        "upper_case",
        "digits",
        "white_space",
        "stops_and_commas",
        "emphasis",
        "symbols",
        "non_ascii",
    ),
    *(
        "repeated_words",
        "top_word",
        "stutter",
        "repeated_lines",
        "unfinished_lines",
        "compressibility",
    ),
)
_BYTE_KINDS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,",
    "!?",
)
_SYMBOL = len(_BYTE_KINDS)
_NON_ASCII = len(_BYTE_KINDS) + 1
_KIND_OF_BYTE = bytes(
    next(
        (kind for kind, chars in enumerate(_BYTE_KINDS) if chr(byte) in chars),
        _SYMBOL + (byte > 127),
    )
    for byte in range(256)
)
_LINE_ENDS = (b".", b"!", b"?", b'"')
_MAX_BROADCAST_LABELS = 1_000_000
_SCORE_STEP = 1e-3
# Weight of the raw score, blended in to preserve document ranking where the calibration curve is flat.
_RAW_SHARE = 1e-3


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map whose inner products approximate a Gaussian kernel."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def drawn(
        cls, centre: np.ndarray, length_scales: np.ndarray, count: int, seed: int
    ) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(size=(len(centre), count)) / length_scales[:, None]
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, count))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            (statistics - self.centre) @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a calibration curve (``knots``, ``levels``) that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        raw = self.features(statistics) @ self.weights
        return (1 - _RAW_SHARE) * np.interp(
            raw, self.knots, self.levels
        ) + _RAW_SHARE * (1 + np.tanh(raw)) / 2


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    width: float = 1.5,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from document ``text``, joining on ``doc_id``.

    ``width`` is the kernel's length scale, in units of the typical distance of a document from the mean. Null ids and
    labels are ignored, duplicate documents are each counted, and multiple labels for an id are averaged. With no
    training examples, every score is 0.5.
    """
    examples = materialize(_build_training_examples(docs, labels), "examples")
    base_rate, means, stddevs = _compute_moments(examples)
    feature_map = FourierFeatures.drawn(
        means, width * np.sqrt(len(STATISTICS)) * stddevs, n_features, seed
    )
    gram, moment = _normal_equations(examples, feature_map, base_rate)
    # Avoid ``inv``: OpenBLAS's threaded LU factorisation can deadlock in a process that has forked, as PySpark's has.
    inverse = np.linalg.pinv(gram + ridge * np.eye(n_features), hermitian=True)
    weights = inverse @ moment

    def score_leave_one_out(statistics: pa.Array, label: pa.Array) -> pa.Array:
        features = feature_map(_to_matrix(statistics))
        leverage = np.einsum("ij,ij->i", features @ inverse, features)
        scores = (features @ weights - leverage * (label.to_numpy() - base_rate)) / (
            1 - leverage
        )
        return pa.array(np.rint(np.clip(scores, -2, 2) / _SCORE_STEP) * _SCORE_STEP)

    scored = examples.withColumn(
        "raw", arrow_udf(score_leave_one_out, "double")("statistics", "label")
    )
    score_bins = scored.groupBy("raw").agg(F.sum("label"), F.count("*")).collect()
    return QualityModel(
        feature_map,
        weights,
        *fit_isotonic_curve(sorted(score_bins) or [(0.0, base_rate, 1)]),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is high quality, and ``predicted``, 1 if score >= 0.5.

    Requires no shuffle and inspects only ``text``. Null text is scored as empty, identical texts get identical scores,
    and empty input gives empty output. The two output columns overwrite existing columns of the same name.
    """
    score_udf = make_text_udf(
        lambda texts: pa.array(
            model.probability(compute_statistics_matrix(texts)).round(9)
        ),
        "double",
    )
    scored = docs.withColumn("score", score_udf("text"))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the documents classified as high quality, with their columns unchanged."""
    scored = score_quality(docs.select(struct("*").alias("row"), "text"), model)
    return scored.where("predicted = 1").select("row.*")


def text_statistics(text: Column | str) -> Column:
    """Compute the statistics listed in ``STATISTICS`` as an array column."""
    return make_text_udf(
        lambda texts: to_list_array(compute_statistics_matrix(texts)), "array<double>"
    )(text)


def compute_statistics_matrix(texts: list[bytes]) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text: two log-scaled lengths, then the square roots of the ratios.

    Only one statistic measures text size, so short low-quality text is closer to long low-quality text than to short
    prose.
    """
    lengths, ratios = zip(*map(_compute_raw_statistics, texts))
    return np.hstack([np.log1p(lengths), np.sqrt(ratios)])


def fit_isotonic_curve(
    score_bins: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm on (score, label sum, count) bins sorted by ascending score.

    Returns the minimum and maximum score of each pool, and the pool's mean label at each of those scores.
    """
    pools: list[tuple[float, float, float, int]] = []
    for high, label_sum, count in score_bins:
        low = high
        while pools and pools[-1][2] * count >= label_sum * pools[-1][3]:
            low, _, pooled_sum, pooled_count = pools.pop()
            label_sum, count = label_sum + pooled_sum, count + pooled_count
        pools.append((low, high, label_sum, count))
    points = {
        score: label_sum / count
        for low, high, label_sum, count in pools
        for score in (low, high)
    }
    return np.array(list(points)), np.array(list(points.values()))


def _compute_raw_statistics(text: bytes) -> tuple[list[float], list[float]]:
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_bytes = max(len(text), 1)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    kind_counts = np.bincount(
        np.frombuffer(text.translate(_KIND_OF_BYTE), np.uint8), minlength=_NON_ASCII + 1
    )
    word_counts = Counter(words)
    ratios = [
        *(kind_counts / n_bytes),
        (len(words) - len(word_counts)) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(not line.endswith(_LINE_ENDS) for line in lines) / n_lines,
        max(len(text) - len(zlib.compress(text, 1)), 0) / n_bytes,
    ]
    return [len(text), len(text) / n_words], ratios


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join labels without shuffling text: broadcast them if small enough, otherwise compute the statistics first."""
    mean_labels = (
        labels.groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .where(isnotnull("label"))
    )
    statistics = text_statistics("text").alias("statistics")
    if labels.count() <= _MAX_BROADCAST_LABELS:
        return (
            docs.select("doc_id", "text")
            .join(broadcast(mean_labels), "doc_id")
            .select(statistics, "label")
        )
    return (
        docs.select("doc_id", statistics)
        .join(mean_labels, "doc_id")
        .select("statistics", "label")
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _compute_moments(examples: DataFrame) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean label and each statistic's mean and standard deviation.

    Standard deviations have a lower bound so that a near-constant statistic cannot dominate.
    """
    columns = [col("statistics")[index] for index in range(len(STATISTICS))]
    base_rate, means, stddevs = examples.agg(
        coalesce(avg("label"), lit(THRESHOLD)),
        array(*[zeroifnull(avg(column)) for column in columns]),
        array(*[greatest(stddev_pop(column), lit(0.1)) for column in columns]),
    ).first()
    return base_rate, np.array(means), np.array(stddevs)


def _normal_equations(
    examples: DataFrame, feature_map: FourierFeatures, base_rate: float
) -> tuple[np.ndarray, ...]:
    """Compute Z'Z and Z'y for feature matrix Z and centred labels y, merging partial sums in one group per equation."""
    n_features = len(feature_map.phases)
    schema = "equation long, sums array<double>"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_features, n_features + 1))
        for batch in batches:
            features = feature_map(_to_matrix(batch["statistics"]))
            sums += features.T @ np.column_stack(
                [features, batch["label"].to_numpy() - base_rate]
            )
        yield pa.record_batch(
            {"equation": np.arange(n_features), "sums": to_list_array(sums)}
        )

    def merge(partial_sums: pa.Table) -> pa.Table:
        total = _to_matrix(partial_sums["sums"].combine_chunks()).sum(axis=0)
        return pa.table(
            {"equation": partial_sums["equation"][:1], "sums": to_list_array([total])}
        )

    system = np.zeros((n_features, n_features + 1))
    for row in (
        examples.mapInArrow(sum_partition, schema)
        .groupBy("equation")
        .applyInArrow(merge, schema)
        .collect()
    ):
        system[row.equation] = row.sums
    return system[:, :-1], system[:, -1]
