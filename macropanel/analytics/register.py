"""Attribute lookups against the entity dimension table."""

from pyspark.sql import DataFrame

UNKNOWN = "unknown"
GROUPINGS = ("region_name", "income_group")


def with_entity_attributes(
    df: DataFrame, entities: DataFrame, *attributes: str
) -> DataFrame:
    """Left join entity attributes onto ``df``. Region and income group default to ``unknown`` if null or unmatched.

    The entity table grows with the data, so there is no broadcast hint. Aggregate ``df`` first if it can have many
    rows per entity.
    """
    joined = df.join(entities.select("entity", *attributes), "entity", "left")
    return joined.fillna(UNKNOWN, [name for name in attributes if name in GROUPINGS])
