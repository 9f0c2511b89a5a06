"""Archive superseded responses from the landing zone, so that load input doesn't grow with every refetch.

Each file holds many responses, so a file containing a superseded response is split into two new files, staged in hidden
folders of the landing zone and the archive. A move plan, written last, lists the files that were split. All remaining
steps are renames, which a later run resumes if this one is interrupted. The original files are kept under ``_retired``,
which readers ignore; nothing is deleted.
"""

import json
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from macropanel.sources.envelope import FETCH_ORDER, PAGE_KEY, parse_responses
from macropanel.sources.landing import land_responses, read_landed
from macropanel.storage.files import Location
from macropanel.storage.scratch import scratch_scope, materialize

_MOVES = "_moves"
_RETIRED = "_retired"
_PLAN = "plan.json"


def archive_superseded(spark: SparkSession, landing: str, archive: str) -> None:
    """Move all but each page's latest and latest valid response to ``archive``, which uses the same folder layout.

    Results of loads and the ingest stream are unchanged. Rerun an interrupted job to complete it without losing or
    duplicating responses. Concurrent runs are not supported, and a stream reading the landing zone reprocesses the
    retained responses of each split file.
    """
    Location(spark, archive).make_folder()
    for move_id in Location(spark, f"{landing}/{_MOVES}").children():
        _execute_move_plan(spark, landing, archive, move_id)
    with scratch_scope():
        landed = read_landed(spark.read, landing)
        parsed = parse_responses(landed.withColumn("file", col("_metadata.file_path")))
        outcomes = materialize(
            parsed.select(*PAGE_KEY, *FETCH_ORDER, "problem", "file"), "outcomes"
        )
        latest = materialize(_get_latest_responses(outcomes), "latest")
        affected_files = (
            outcomes.join(latest, list(PAGE_KEY))
            .where(_is_superseded())
            .select("file")
            .distinct()
        )
        files = [
            "/".join(unquote(uri).split("/")[-2:])
            for (uri,) in affected_files.collect()
        ]
        if not files:
            return
        move_id = uuid.uuid4().hex
        to_split = read_landed(
            spark.read.option("basePath", landing),
            [f"{landing}/{file}" for file in files],
        )
        # Use a shuffle hash join, because a sort-merge join would sort and spill the response bodies.
        joined = to_split.join(latest.hint("shuffle_hash"), list(PAGE_KEY))
        flagged = materialize(
            joined.withColumn("superseded", _is_superseded()), "judged"
        )
        for root, superseded in ((archive, True), (landing, False)):
            responses = flagged.where(col("superseded") == superseded).select(
                landed.columns
            )
            land_responses(responses, f"{root}/{_MOVES}/{move_id}")
    pending_plan = Location(spark, f"{landing}/{_MOVES}/{move_id}/{_PLAN}.pending")
    pending_plan.write_text(json.dumps(files))
    pending_plan.move_to(Location(spark, f"{landing}/{_MOVES}/{move_id}/{_PLAN}"))
    _execute_move_plan(spark, landing, archive, move_id)


def _get_latest_responses(outcomes: DataFrame) -> DataFrame:
    sort_key = struct(*FETCH_ORDER)
    latest_valid = F.max(when(isnull("problem"), sort_key))
    return outcomes.groupBy(*PAGE_KEY).agg(
        F.max(sort_key).alias("latest"), latest_valid.alias("latest_usable")
    )


def _is_superseded() -> Column:
    sort_key = struct(*FETCH_ORDER)
    return (sort_key != col("latest")) & ~sort_key.eqNullSafe(col("latest_usable"))


def _execute_move_plan(
    spark: SparkSession, landing: str, archive: str, move_id: str
) -> None:
    """Apply a move plan's pending renames. New files are moved first, so every response stays visible to readers."""
    plan = Location(spark, f"{landing}/{_MOVES}/{move_id}/{_PLAN}")
    if not plan.exists():
        return
    if not Location(spark, f"{archive}/{_MOVES}/{move_id}").exists():
        raise FileNotFoundError(
            f"{landing} has an unfinished move to another archive than {archive}"
        )
    for root in (archive, landing):
        staging = f"{root}/{_MOVES}/{move_id}"
        for folder in (
            name
            for name in Location(spark, staging).children()
            if name.startswith("code=")
        ):
            for file in Location(spark, f"{staging}/{folder}").children():
                Location(spark, f"{staging}/{folder}/{file}").move_to(
                    Location(spark, f"{root}/{folder}/{file}")
                )
    for file in json.loads(plan.read_text()):
        if (original := Location(spark, f"{landing}/{file}")).exists():
            original.move_to(Location(spark, f"{landing}/{_RETIRED}/{move_id}/{file}"))
    plan.move_to(Location(spark, f"{landing}/{_RETIRED}/{move_id}/{_PLAN}"))
