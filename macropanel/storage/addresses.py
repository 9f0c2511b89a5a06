"""Publish outputs to stable paths, for consumers that only know a folder and its format.

A new version is written to a staging folder and then renamed into place, so a failed write leaves the current version
intact. The previous version is archived. Nothing is deleted; retention is left to the data owner.

    <parent>/<name>/                      the current version
    <parent>/_incoming/<name>/<version>/  staging folder for a new version
    <parent>/_replaced/<name>/<version>/  the output that this version replaced
"""

import uuid
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import SparkSession

from macropanel.storage.files import Location
from macropanel.storage.store import run_in_parallel

_VERSION_MARKER = "_EDITION"


def publish(spark: SparkSession, writers: Mapping[str, Callable[[str], None]]) -> None:
    """Call each writer with a staging folder, then swap its output into the target path.

    No target changes until all outputs are staged. Targets are then swapped sequentially, and each is briefly missing
    between two renames. Raises ``FileExistsError`` if a non-empty target is not a previously published version.
    """
    targets = {path.rstrip("/"): write for path, write in writers.items()}
    for path in targets:
        if (
            entries := Location(spark, path).children()
        ) and _VERSION_MARKER not in entries:
            raise FileExistsError(
                f"{path} holds something that wasn't published by this library"
            )
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"

    def get_version_path(path: str, state: str) -> str:
        parent, separator, name = path.rpartition("/")
        return f"{parent}{separator}{state}/{name}/{version}"

    run_in_parallel(
        spark,
        *[
            partial(write, get_version_path(path, "_incoming"))
            for path, write in targets.items()
        ],
    )
    for path in targets:
        current = Location(spark, path)
        staging_path = get_version_path(path, "_incoming")
        Location(spark, f"{staging_path}/{_VERSION_MARKER}").write_text(version)
        if current.exists():
            current.move_to(Location(spark, get_version_path(path, "_replaced")))
        Location(spark, staging_path).move_to(current)
