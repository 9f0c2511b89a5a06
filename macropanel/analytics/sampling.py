"""Deterministic entity sampling, stratified by region, for audits and trial runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, lit, xxhash64

from macropanel.analytics.register import UNKNOWN
from macropanel.operators.ordered import OrderedRows, total, exclusive_running_sum
from macropanel.storage.scratch import materialize


def sample_entities(
    entities: DataFrame, sampling_interval: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly one in ``sampling_interval`` entities per region, rounded up, and add a sampling ``weight``.

    Entities are selected by a seeded hash of the entity code, so the sample is independent of row order and
    partitioning. The weight scales the sample back up to the region's size.
    """
    hashed = entities.select(
        "entity", "region_name", xxhash64(lit(seed), "entity").alias("ticket")
    )
    strata = OrderedRows.of(
        hashed.fillna(UNKNOWN, "region_name"), ["region_name"], ["ticket", "entity"]
    )
    indexed = strata.scan(
        position=exclusive_running_sum(lit(1)), region_size=total(lit(1))
    ).rows
    sample_size = ceil(col("region_size") / sampling_interval)
    return indexed.where(col("position") < sample_size).select(
        "entity",
        "region_name",
        "region_size",
        (col("region_size") / sample_size).alias("weight"),
    )


def export_sample(
    sampled_entities: DataFrame, observations: DataFrame, output_dir: str
) -> DataFrame:
    """Write all observations of the sampled entities to a new directory.

    Return the sample with ``observation_rows``, the number of rows written per entity.
    """
    sampled_entities = materialize(sampled_entities, "drawn")
    observations.join(sampled_entities, "entity", "left_semi").write.parquet(output_dir)
    exported = sampled_entities.sparkSession.read.schema(observations.schema).parquet(
        output_dir
    )
    counts = exported.groupBy("entity").agg(count("*").alias("observation_rows"))
    return sampled_entities.join(counts, "entity", "left").fillna(0, "observation_rows")
