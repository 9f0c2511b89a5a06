"""Queries that run each corpus operator with its production parameters on a full table under ``data_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    expr,
    floor,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from macropanel.llm import (
    bpe,
    licenses,
    line_dedup,
    mixing,
    quality,
    repeats,
    sharding,
    simhash,
    vector_search,
)
from macropanel.llm.license_templates import BASE_TEMPLATES
from macropanel.llm.spans import covered
from macropanel.llm.tables import read_table, materialize, table_path

SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot by uniform shuffle. The eight shards differ in size by at most one row."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharding.shard_table(
        spark, table_path(data_dir, "documents"), SHARDS
    ).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained on the two thirds of the labels that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(
        docs, quality.fit_quality_model(docs, training_labels(spark, data_dir))
    )
    return scored.select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five inner-product matches for every fiftieth embedding, quantizing components to steps of 1/256."""

    def quantize(value: Column) -> Column:
        return when(F.abs(value) < float("inf"), floor(value.cast("double") * 256))

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    va_file = materialize(vector_search.build_va_file(vectors), "va_file")
    return vector_search.search(va_file, vectors.where("vec_id % 50 = 0"), k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for a corpus-sized mix, capped at three epochs."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count("text").alias("words")),
        "sizes",
    )
    plan = mixing.plan_mix(
        doc_sizes, mixing.cyclic_weights(doc_sizes, SOURCE_WEIGHTS), size=col("words")
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "offset"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, best score and match positions for the three base templates."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    base_names = [template.name for template in BASE_TEMPLATES]
    scanned = scanned.withColumn(
        "base", F.filter("matches", lambda match: match["template"].isin(base_names))
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        licenses.format_match_labels(col("base")).alias("base_labels"),
        licenses.format_match_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and summarise the removed and retained text of each document."""
    return repeats.remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        (length("kept") + col("n_removed")).alias("n_bytes"),
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and boilerplate lines across all documents, keeping the first occurrence."""
    return line_dedup.delete_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        covered(col("deleted")).alias("n_deleted_lines"),
        size("deleted").cast("long").alias("n_runs"),
        "text",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum document in its connected component (Hamming distance <= 3)."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = bpe.Vocabulary.load(TOKENIZER_FILE)
    return bpe.encode(docs, vocabulary, as_bytes=True, round_trip=True).select(
        "doc_id",
        expr("length(ids) div 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the labels. The rest are held out for evaluation."""
    return read_table(spark, data_dir, "labels").where(~_held_out())


def _held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1
