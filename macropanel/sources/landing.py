"""The landing zone: raw responses stored as gzipped JSON Lines, partitioned by series code.

Each file holds many responses, because one small file per response would overload the file system long before the
cluster. Uncompressed files can also be read, but are many times larger because every record repeats its field names.
"""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import coalesce, lit, url_decode, url_encode
from pyspark.sql.streaming import DataStreamReader

from macropanel.functions import json_text
from macropanel.session import default_settings
from macropanel.sources.schemas import SCHEMAS

# Cap the responses per file, because gzip is not splittable and each file is read by a single task.
RESPONSES_PER_FILE = 20_000

# Concurrent writers avoid sorting the responses by code. Above this many codes, a task falls back to sorting.
_LANDING_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "100"}


def land_responses(
    responses: DataFrame, folder: str, compression: str | None = "gzip"
) -> None:
    """Append responses to the landing zone. There is no shuffle, so a skewed code is written by many tasks."""
    # Percent-encode the codes, as some file systems don't preserve trailing spaces or non-ASCII text in folder names.
    encoded = responses.withColumn("code", url_encode("code"))
    writer = encoded.write.partitionBy("code").option(
        "maxRecordsPerFile", RESPONSES_PER_FILE
    )
    with default_settings(responses.sparkSession, _LANDING_WRITE_SETTINGS):
        writer.json(folder, mode="append", compression=compression)


def read_landed(
    reader: DataFrameReader | DataStreamReader, folder: str | list[str]
) -> DataFrame:
    """Read landed responses using ``spark.read`` or ``spark.readStream``.

    The explicit schema keeps codes such as ``007`` as strings. Body length is unlimited. A corrupt line fails the read.
    """
    landed = (
        reader.schema(SCHEMAS["api_responses"])
        .options(mode="FAILFAST", **json_text.UNLIMITED_JSON_OPTIONS)
        .json(folder)
    )
    # Spark reads an empty partition value as null.
    return landed.withColumn("code", coalesce(url_decode("code"), lit("")))
