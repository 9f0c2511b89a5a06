"""Load, validate and analyse yearly economic indicators for many entities with PySpark."""
