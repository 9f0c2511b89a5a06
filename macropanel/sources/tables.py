"""Read input tables from a folder that stores each as ``<table>.parquet``, either a file or a folder of files."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from macropanel.sources.catalog import DEFAULT_CATALOG, Catalog
from macropanel.sources.landing import read_landed
from macropanel.sources.schemas import SCHEMAS
from macropanel.storage.files import Location
from macropanel.storage.store import empty_table

OPTIONAL_TABLES = ("fallback_series", "debt_lookup")
DEFAULT_BATCH_BYTES = 256 * 1024**3


class InputTables:
    """Reads the tables under ``folder`` with explicit schemas to avoid schema inference.

    The two manually maintained tables are treated as empty if missing. If ``landing`` is set, responses are read from
    that landing zone.
    """

    def __init__(self, spark: SparkSession, folder: str, landing: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.landing = landing

    def read(self, name: str) -> DataFrame:
        if name == "api_responses" and self.landing:
            return read_landed(self.spark.read, self.landing)
        if name in OPTIONAL_TABLES and not self._holds(name):
            return empty_table(self.spark, SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, batch_bytes: int = DEFAULT_BATCH_BYTES) -> DataFrame:
        """Read the table as a file stream, with at most ``batch_bytes`` per micro-batch."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        if name == "api_responses" and self.landing:
            return read_landed(reader, self.landing)
        # A file stream only accepts a single file through a glob. The braces form a glob matching exactly this name.
        return reader.schema(SCHEMAS[name]).parquet(f"{self.folder}/{{{name}.parquet}}")

    @cached_property
    def catalog(self) -> Catalog:
        """The catalog from the ``indicator_catalog`` table, or the default catalog if that table is missing."""
        if not self._holds("indicator_catalog"):
            return DEFAULT_CATALOG
        return Catalog.from_table(self.read("indicator_catalog"))

    def _holds(self, name: str) -> bool:
        return Location(self.spark, f"{self.folder}/{name}.parquet").exists()
