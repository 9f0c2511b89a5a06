"""Storage layer: scratch space, versioned Parquet tables, the warehouse and relational databases."""
