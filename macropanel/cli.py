"""Fetch, load, query and publish yearly economic indicators. Exits with 3 if a load was blocked by its checks."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from macropanel.panel import ANALYSIS_YEARS, PanelSpec, YearWindow
from macropanel.plans import incremental
from macropanel.plans.gate import Gate, LoadResult
from macropanel.plans.load import LoadInputs, load_panel, load_responses
from macropanel.reports import feeds, standard
from macropanel.session import build_session
from macropanel.sources.api import (
    Endpoint,
    classify_fetch_outcomes,
    fetch_series,
    http_transport,
)
from macropanel.sources.archive import archive_superseded
from macropanel.sources.health import build_refetch_plan
from macropanel.sources.landing import land_responses
from macropanel.sources.tables import InputTables
from macropanel.storage.database import Database
from macropanel.storage.store import Store
from macropanel.storage.warehouse import SCHEMAS, Warehouse
from macropanel.streaming import responses, revisions
from macropanel.streaming.runner import StreamJob

# Not 1 or 2, so that a scheduler can tell bad data from a crash or a wrong argument.
EXIT_BLOCKED = 3

_QUERY_PACKAGES = (
    "reports",
    "operators",
    "sources",
    "plans",
    "analytics",
    "revisions",
    "streaming",
    "models",
)
_RESPONSES = "api_responses"
_REVISIONS = "indicator_revisions"

STREAM_JOBS: dict[str, Callable[[InputTables], StreamJob]] = {
    "ingest-responses": lambda data: responses.ingest_responses(
        data.stream(_RESPONSES), data.catalog
    ),
    "fetch-health": lambda data: responses.fetch_health(data.stream(_RESPONSES)),
    "current-values": lambda data: revisions.current_values(data.stream(_REVISIONS)),
    "quality-routing": lambda data: revisions.quality_routing(
        data.stream(_REVISIONS), data.catalog
    ),
    "daily-activity": lambda data: revisions.daily_activity(
        data.stream(_REVISIONS), data.read("entities")
    ),
    "band-alerts": lambda data: revisions.band_change_alerts(data.stream(_REVISIONS)),
    "release-sessions": lambda data: revisions.release_sessions(
        data.stream(_REVISIONS)
    ),
    "yearly-changes": lambda data: revisions.refresh_yearly_changes(
        data.stream(_REVISIONS)
    ),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of all ``queries`` modules, by name."""
    modules = [
        import_module(f"macropanel.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def fetch(spark: SparkSession, args: Namespace) -> None:
    """Request the catalog's series for all registered entities and add the responses to the landing zone."""
    tables = InputTables(spark, args.data, args.landing)
    entities = (
        spark.createDataFrame(zip(set(args.entity)), "entity string")
        if args.entity
        else tables.read("entities")
    )
    if args.only_needed:
        series = build_refetch_plan(tables.read(_RESPONSES), entities, tables.catalog)
    else:
        series = tables.catalog.expected_series(entities)
    transport = http_transport(tasks=args.tasks)
    fetched = fetch_series(
        series, Endpoint(args.base_url, args.years, args.page_size), transport
    )
    land_responses(fetched, args.landing)
    classify_fetch_outcomes(fetched).groupBy("outcome").count().show()


def archive(spark: SparkSession, args: Namespace) -> None:
    """Move superseded responses from the landing zone to an archive. After a stop, run it again."""
    archive_superseded(spark, args.landing, args.to)


def load(spark: SparkSession, args: Namespace) -> int:
    """Extract, transform and validate, and load the warehouse."""
    tables = InputTables(spark, args.data, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    settings = {
        "run_at": args.run_at,
        "gate": Gate(args.gate),
        "spec": PanelSpec(years=args.years),
    }
    if args.from_panel:
        result = load_panel(
            tables.read("annual_panel"),
            tables.read("debt_lookup"),
            warehouse,
            **settings,
        )
    else:
        result = load_responses(
            LoadInputs.of(tables), warehouse, trace=args.trace, **settings
        )
    return _report_check_results(result)


def refresh(spark: SparkSession, args: Namespace) -> int:
    """Update a warehouse from newer revisions. A new one, or one whose catalog has changed, is built whole."""
    tables = InputTables(spark, args.data)
    warehouse = Warehouse(spark, args.warehouse)
    arrivals = tables.read(_REVISIONS)
    debt_lookup = tables.read("debt_lookup")
    spec = PanelSpec(measures=tables.catalog.measures, years=args.years)
    if not incremental.can_refresh(warehouse, spec):
        observations = tables.read("observations")
        return _report_check_results(
            incremental.run_initial_load(
                observations, arrivals, debt_lookup, warehouse, spec=spec
            )
        )
    if args.since:
        arrivals = arrivals.where(col("received_at") >= args.since)
    return _report_check_results(
        incremental.apply_revisions(arrivals, debt_lookup, warehouse, spec=spec)
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Answer a Spark SQL query on the warehouse's tables and logs."""
    _write_or_show(Warehouse(spark, args.warehouse).sql(args.statement), args)


def report(spark: SparkSession, args: Namespace) -> None:
    """Run one of the standard reports on the warehouse."""
    rows = standard.run_report(Warehouse(spark, args.warehouse), args.name)
    if args.entity is not None:
        rows = rows.where(col("entity") == args.entity)
    _write_or_show(standard.sort_for_display(rows), args)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the standard reports, or the tables and feeds, each at a fixed address that holds only current rows."""
    if args.what == "tables":
        feeds.publish_current(Warehouse(spark, args.warehouse), args.to)
        names = [*SCHEMAS, *feeds.FEED_FOLDERS.values()]
    else:
        standard.publish_pack(Warehouse(spark, args.warehouse), args.to)
        names = standard.REPORTS
    for name in names:
        print(name, f"{args.to}/{name}")


def feed(spark: SparkSession, args: Namespace) -> None:
    """Export one of the dashboard's JSON feeds, in place of the one exported there before."""
    table, build = feeds.FEEDS[args.name]
    feeds.write_feed(build(Warehouse(spark, args.warehouse).table(table)), args.to)


def export(spark: SparkSession, args: Namespace) -> None:
    """Replace the three tables in a relational database."""
    Database(args.url, args.options).publish(Warehouse(spark, args.warehouse).tables())


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job into its own store, going on from where it last stopped."""
    job = STREAM_JOBS[args.name](InputTables(spark, args.data, args.landing))
    store = Store(spark, args.store)
    if args.every:
        job.start(store, args.every).awaitTermination()
    else:
        job.catch_up(store)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query straight on the input tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args)


def build_parser() -> ArgumentParser:
    data, warehouse, years, output = (ArgumentParser(add_help=False) for _ in range(4))
    data.add_argument("--data", required=True, help="folder of the input tables")
    warehouse.add_argument("--warehouse", required=True, help="folder of the warehouse")
    years.add_argument(
        "--years",
        type=_year_window,
        default=ANALYSIS_YEARS,
        help=f"default: {ANALYSIS_YEARS}",
    )
    output.add_argument(
        "--to",
        help="write all rows to this new Parquet folder instead of showing the first",
    )
    output.add_argument("--show", type=int, default=40, metavar="ROWS")

    parser = ArgumentParser(prog="macropanel", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *shared: ArgumentParser) -> ArgumentParser:
        purpose = command.__doc__
        options = commands.add_parser(
            command.__name__, parents=shared, help=purpose, description=purpose
        )
        options.set_defaults(command=command)
        return options

    options = add(fetch, data, years)
    options.add_argument(
        "--base-url", required=True, help="what precedes /<entity>/indicator/<code>"
    )
    options.add_argument("--landing", required=True, help="folder of the landing zone")
    options.add_argument(
        "--entity",
        action="append",
        help="fetch this entity instead of the register; may be repeated",
    )
    options.add_argument("--page-size", type=int, default=100)
    options.add_argument(
        "--tasks", type=int, help="tasks that make requests, eight at a time each"
    )
    options.add_argument(
        "--only-needed",
        action="store_true",
        help="only series that are new, failed or stale",
    )

    options = add(archive)
    options.add_argument("--landing", required=True, help="folder of the landing zone")
    options.add_argument("--to", required=True, help="folder of the archive")

    options = add(load, data, warehouse, years)
    options.add_argument(
        "--gate", choices=[gate.value for gate in Gate], default=Gate.DROP_FAILED.value
    )
    options.add_argument(
        "--run-at", type=_instant, help="the time to stamp on the rows; default: now"
    )
    options.add_argument(
        "--trace",
        action="store_true",
        help="also store which response each figure came from",
    )
    source = options.add_mutually_exclusive_group()
    source.add_argument(
        "--landing", help="read this landing zone instead of api_responses"
    )
    source.add_argument(
        "--from-panel",
        action="store_true",
        help="read annual_panel instead of api_responses",
    )

    add(refresh, data, warehouse, years).add_argument(
        "--since", type=_instant, help="skip revisions received earlier"
    )
    add(sql, warehouse, output).add_argument("statement")

    options = add(report, warehouse, output)
    options.add_argument("name", choices=standard.REPORTS)
    options.add_argument("--entity")

    options = add(publish, warehouse)
    options.add_argument(
        "what", nargs="?", choices=("reports", "tables"), default="reports"
    )
    options.add_argument("--to", required=True, help="folder that holds the addresses")

    options = add(feed, warehouse)
    options.add_argument("name", choices=feeds.FEEDS)
    options.add_argument("--to", required=True, help="the feed's folder")

    options = add(export, warehouse)
    options.add_argument("--url", required=True, help="JDBC address")
    options.add_argument(
        "--options",
        type=_settings_file,
        default={},
        help="file of name=value lines, such as user=me",
    )

    options = add(stream, data)
    options.add_argument("name", choices=STREAM_JOBS)
    options.add_argument(
        "--store", required=True, help="folder of the job's tables and checkpoint"
    )
    options.add_argument(
        "--landing", help="read this landing zone instead of api_responses"
    )
    options.add_argument(
        "--every", metavar="INTERVAL", help='keep running, such as every "5 minutes"'
    )

    add(query, data, output).add_argument(
        "name", choices=discover_queries(), metavar="name", help="%(choices)s"
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(arguments)
    return args.command(spark or build_session(), args) or 0


def _report_check_results(result: LoadResult) -> int:
    """Print how many entities passed and failed each check, and give the exit code."""
    print(f"Run {result.run_no} {'loaded' if result.loaded else 'was blocked'}.")
    counts = count_if("passed").alias("passed"), count_if(~col("passed")).alias(
        "failed"
    )
    result.checks.groupBy("check_name").agg(*counts).orderBy("check_name").show(
        truncate=False
    )
    return 0 if result.loaded else EXIT_BLOCKED


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.to:
        rows.write.parquet(args.to)
    else:
        rows.show(args.show, truncate=False)


def _year_window(text: str) -> YearWindow:
    first, last = text.split("-")
    return YearWindow(int(first), int(last))


def _settings_file(path: str) -> dict[str, str]:
    """Settings come from a file, so that a password doesn't show in the list of processes."""
    return dict(
        line.split("=", 1)
        for line in Path(path).read_text().splitlines()
        if line.strip()
    )


def _instant(text: str) -> datetime:
    """An ISO date or time; UTC unless it says otherwise."""
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)
