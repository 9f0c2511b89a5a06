"""Corpus preprocessing pipeline: quality filtering, line and document deduplication, source mixing and tokenization.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` is the input table directory. Every stage except
the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from macropanel.llm import bpe, line_dedup, mixing, quality, simhash
from macropanel.llm.queries import SOURCE_WEIGHTS, TOKENIZER_FILE, training_labels
from macropanel.llm.rows import apply_preserving_columns
from macropanel.llm.tables import read_table, materialize_with_cleanup


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled subset of ``docs`` and drop the documents it rejects."""
    return quality.filter_by_quality(
        docs, quality.fit_quality_model(docs, training_labels(spark, sf_dir))
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence. Later stages drop any documents left empty."""
    return apply_preserving_columns(docs, line_dedup.delete_repeated_lines)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linked by a SimHash Hamming distance of at most 3."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target word count, repeating documents up to three times."""
    weights = mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    return apply_preserving_columns(docs, lambda df: mixing.mix_sources(df, weights))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with BPE and return its token ids, token count and decoded text."""
    encoded = bpe.encode(docs, bpe.Vocabulary.load(TOKENIZER_FILE), round_trip=True)
    return encoded.selectExpr(
        "doc_id", "source", "cast(size(ids) AS long) AS n_tokens", "ids", "decoded"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next one is written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream, (name, stage) = stages
        return materialize_with_cleanup(
            spark, name, lambda: stage(spark, run_stages(upstream), sf_dir)
        )

    return run_stages(STAGES)
