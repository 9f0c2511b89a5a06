"""Query entry points for the streaming jobs. Each takes a Spark session and the folder of input tables.

Each query streams its input files into a new store in the session's shared scratch folder and returns the result.
"""

from pyspark.sql import DataFrame, SparkSession

from macropanel.revisions.cells import current_cells
from macropanel.sources.tables import InputTables
from macropanel.storage.store import Store
from macropanel.storage.warehouse import CHANGES
from macropanel.streaming import responses, revisions
from macropanel.streaming.runner import StreamJob


def stream_ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's values from its latest valid response. Invalid responses are quarantined."""
    tables = InputTables(spark, data_dir)
    return responses.ingested_values(
        _run_in_scratch_store(
            responses.ingest_responses(tables.stream("api_responses"), tables.catalog)
        )
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return API failure counts and response times per series code over sliding 7-day windows."""
    job = responses.fetch_health(InputTables(spark, data_dir).stream("api_responses"))
    return _run_in_scratch_store(job).read(responses.FETCH_HEALTH)


def stream_current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current value of every cell that has not been withdrawn."""
    return current_cells(
        _run_in_scratch_store(
            revisions.current_values(_read_revision_stream(spark, data_dir))
        )
    )


def stream_quality_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct revision with its validation outcome and whether it was accepted or quarantined."""
    job = revisions.quality_routing(
        _read_revision_stream(spark, data_dir), InputTables(spark, data_dir).catalog
    )
    return revisions.routed_revisions(_run_in_scratch_store(job))


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count revisions, withdrawals, late arrivals and entities by publication date and region."""
    job = revisions.daily_activity(
        _read_revision_stream(spark, data_dir),
        InputTables(spark, data_dir).read("entities"),
    )
    return _run_in_scratch_store(job).read(revisions.DAILY_ACTIVITY)


def stream_band_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revisions that changed the debt sustainability class of an entity and year."""
    return _run_in_scratch_store(
        revisions.band_change_alerts(_read_revision_stream(spark, data_dir))
    ).read(revisions.BAND_ALERTS)


def stream_release_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's revision sessions, separated by gaps of more than 30 minutes."""
    return _run_in_scratch_store(
        revisions.release_sessions(_read_revision_stream(spark, data_dir))
    ).read(revisions.SESSIONS)


def stream_refresh_yearly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly changes table after applying all revisions."""
    return _run_in_scratch_store(
        revisions.refresh_yearly_changes(_read_revision_stream(spark, data_dir))
    ).read(CHANGES)


def _read_revision_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).stream("indicator_revisions")


def _run_in_scratch_store(job: StreamJob) -> Store:
    return job.catch_up(Store.in_scratch(job.updates.sparkSession))
