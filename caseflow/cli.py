"""Command-line interface with one subcommand per job, for scheduled or manual runs. Failed jobs exit non-zero."""

from __future__ import annotations

import argparse
import csv
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import runs
from caseflow.operators.extracts import DUMP_FIELDS
from caseflow.operators.filters import Scope
from caseflow.operators.logs import LogSearch, filter_recent_events
from caseflow.operators.matching import cohort_trails
from caseflow.operators.sessions import (
    STUCK_THRESHOLD,
    session_lookup,
    detect_stuck_sessions,
)
from caseflow.plans import snapshots
from caseflow.plans.activity_view import (
    VIEW_COLUMNS,
    ActivityView,
    filter_view_by_scope,
)
from caseflow.plans.backfill import BackfillRun, ClassModel
from caseflow.plans.cutover import cutover_findings, validate_cutover
from caseflow.plans.extract_loads import LatestHistory, TypedExtract
from caseflow.plans.role_updates import RoleStore
from caseflow.queries.catalog import REPORTS
from caseflow.session import build_session
from caseflow.sources.exports import (
    EXPORT_OPTIONS,
    export_report,
    list_superseded_exports,
)
from caseflow.sources.schemas import ACTIVITY_KEY
from caseflow.sources.stored import StoredTable
from caseflow.sources.tables import Tables, read_table, stream_text_files, stream_table
from caseflow.streaming.cases import (
    ActivityViewStream,
    LatestTrailStream,
    ModuleRollupStream,
)
from caseflow.streaming.extracts import DumpIngest
from caseflow.streaming.job import StreamJob
from caseflow.streaming.roles import RekeyStream
from caseflow.streaming.runs import FailureAlerts, RunStream, StallAlerts
from caseflow.streaming.sessions import FloodWatch

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], int | None]

_RUN_VIEWS = {
    "tails": runs.run_tail,
    "summaries": runs.run_summary,
    "failed": runs.failed_runs,
    "with-error": runs.runs_with_error,
}
_RUN_STREAM_JOBS = {"runs": RunStream, "failures": FailureAlerts, "stalls": StallAlerts}


def _origin_test(text: str) -> tuple[str, str]:
    column, value = text.split("=", 1)
    return column, value


_OPTIONS = {
    "name": dict(
        required=True,
        choices=sorted(REPORTS),
        metavar="NAME",
        help="one of: %(choices)s",
    ),
    "tables": dict(
        required=True, help="folder of the input tables, each stored as <name>.parquet"
    ),
    "target": dict(required=True, help="folder of the job's output"),
    "snapshot": dict(required=True, help="folder that refresh-activities wrote"),
    "landing": dict(required=True, help="folder in which CSV dumps arrive"),
    "model": dict(required=True, help="the model folder that train-backfill wrote"),
    "format": dict(
        choices=list(EXPORT_OPTIONS), default="csv", help="default: %(default)s"
    ),
    "columns": dict(
        nargs="+",
        default=VIEW_COLUMNS,
        metavar="COLUMN",
        help="default: the whole view",
    ),
    "balance-cutoff": dict(
        required=True, type=date.fromisoformat, help="later periods count as recent"
    ),
    "now": dict(
        type=datetime.fromisoformat, help="the reporting instant; default: the clock"
    ),
    "org": dict(required=True),
    "orgs": dict(required=True, nargs="+", metavar="ORG"),
    "elevel": dict(
        type=int, choices=range(9), default=0, help="leading digits that name the node"
    ),
    "level-value": dict(
        type=int, default=0, help="the node: those digits of its codes"
    ),
    "days": dict(required=True, type=int, help="greatest age of an activity"),
    "parameter-sets": dict(
        required=True, help="local CSV file: param_id,org,elevel,level_value,days"
    ),
    "findings": dict(help="folder to export the differing keys and values to"),
    "table-name": dict(
        required=True,
        help="name in the session's catalog, such as reports.activity_view",
    ),
    "no-time-statistics": dict(
        action="store_false",
        dest="time_statistics",
        help="for joins under spark.sql.cbo",
    ),
    "status": dict(required=True, help="status of the cohort's modules"),
    "codes": dict(required=True, nargs=2, type=int, metavar=("FIRST", "LAST")),
    "origin": dict(nargs="*", type=_origin_test, default=[], metavar="COLUMN=VALUE"),
    "pod-prefix": dict(default=""),
    "term": dict(default="", help="text that an event must contain"),
    "start-marker": dict(
        default=runs.DAILY_LOAD_FORMAT.start, help="default: %(default)s"
    ),
    "end-marker": dict(default=runs.DAILY_LOAD_FORMAT.end, help="default: %(default)s"),
    "logger": dict(default=runs.DAILY_LOAD_FORMAT.logger, help="default: %(default)s"),
    "days-back": dict(type=int, default=0, help="0 searches today, 1 since yesterday"),
    "show": dict(
        choices=list(_RUN_VIEWS), default="failed", help="default: %(default)s"
    ),
    "find": dict(required=True, choices=list(_RUN_STREAM_JOBS)),
    "log-ended": dict(
        action="store_true",
        help="after catching up, decide the runs that are still pending",
    ),
    "rewind-to": dict(
        type=datetime.fromisoformat, help="first set the watermark back to this time"
    ),
    "stuck-after": dict(
        type=float,
        default=STUCK_THRESHOLD.total_seconds(),
        help="seconds; default: %(default)s",
    ),
    "sql-id": dict(help="the statement"),
    "sids": dict(nargs="+", type=int, metavar="SID"),
    "every": dict(
        help='keep running at this interval, such as "5 minutes"; default: catch up and stop'
    ),
    "files-per-batch": dict(type=int, help="default: all that have arrived"),
}
_IO_OPTIONS = ("tables", "target")
_VIEW_OPTIONS = (*_IO_OPTIONS, "balance-cutoff", "columns")
_SCOPE_OPTIONS = ("org", "elevel", "level-value", "days", "now")
_LOG_OPTIONS = ("origin", "pod-prefix", "term", "start-marker", "end-marker", "logger")
_STREAM_OPTIONS = ("every", "files-per-batch")

_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand with ``options``. Its name and docstring become the command name and help."""

    def register(func: Command) -> Command:
        _COMMANDS[func] = options
        return func

    return register


def _build_view(spark: SparkSession, args: Arguments) -> ActivityView:
    return ActivityView(
        Tables.in_folder(spark, args.tables), args.columns, args.balance_cutoff
    )


def _build_scope(args: Arguments) -> Scope:
    return Scope(args.org, args.elevel, args.level_value, args.days)


def _build_log_search(args: Arguments) -> LogSearch:
    return LogSearch(dict(args.origin), args.pod_prefix, args.term)


def _build_run_format(args: Arguments) -> runs.RunFormat:
    return runs.RunFormat(args.start_marker, args.end_marker, args.logger)


def _write_result(df: DataFrame, args: Arguments) -> None:
    """Export ``df``, replacing the previous export, and print the output directory."""
    print(export_report(df, args.target, args.format).path)


def _run_stream(job: StreamJob, table_name: str, args: Arguments) -> None:
    job.start(
        stream_table(job.spark, args.tables, table_name, args.files_per_batch),
        args.every,
    ).awaitTermination()


@_register_command("name", *_IO_OPTIONS, "format")
def report(spark: SparkSession, args: Arguments) -> None:
    """Run one of the standard reports and export its result."""
    _write_result(REPORTS[args.name](spark, args.tables), args)


@_register_command(*_VIEW_OPTIONS)
def refresh_activities(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the activity view snapshot and its statistics."""
    snapshots.refresh_activity_snapshot(_build_view(spark, args), args.target)


@_register_command(*_VIEW_OPTIONS, "table-name", "no-time-statistics")
def publish_activities(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the activity view snapshot as a catalog table with statistics, for use in SQL queries."""
    view = _build_view(spark, args)
    snapshots.publish_activity_snapshot(
        view, args.target, args.table_name, time_statistics=args.time_statistics
    )


@_register_command(*_VIEW_OPTIONS, "orgs")
def reload_orgs(spark: SparkSession, args: Arguments) -> None:
    """Reload the activity view partitions for the given orgs, leaving other partitions unchanged."""
    snapshots.refresh_org_partitions(_build_view(spark, args), args.target, args.orgs)


@_register_command(*_VIEW_OPTIONS, "org")
def merge_activities(spark: SparkSession, args: Arguments) -> None:
    """Merge one org's activities into their stored table by natural key."""
    source_df = _build_view(spark, args).per_org([args.org]).drop("scope_org")
    snapshots.merge_snapshot(
        source_df, args.target, ACTIVITY_KEY, snapshots.SINGLE_ORG_LAYOUT
    )


@_register_command(*_IO_OPTIONS, "balance-cutoff")
def refresh_entities(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the entity view snapshot."""
    snapshots.refresh_entity_snapshot(
        Tables.in_folder(spark, args.tables), args.balance_cutoff, args.target
    )


@_register_command(*_IO_OPTIONS)
def refresh_modules(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the module view snapshot, failing if its row count does not reconcile with the source modules."""
    snapshots.refresh_module_snapshot(Tables.in_folder(spark, args.tables), args.target)


@_register_command("snapshot", "target", *_SCOPE_OPTIONS, "columns", "format")
def export_activities(spark: SparkSession, args: Arguments) -> None:
    """Export recent activities for one org and hierarchy node from the snapshot."""
    snapshot_df = StoredTable(spark, args.snapshot).read()
    _write_result(
        filter_view_by_scope(snapshot_df, _build_scope(args), args.now).select(
            *args.columns
        ),
        args,
    )


@_register_command(*_VIEW_OPTIONS, *_SCOPE_OPTIONS, "format")
def query_activities(spark: SparkSession, args: Arguments) -> None:
    """Export recent activities for one org and hierarchy node from the base tables."""
    _write_result(
        _build_view(spark, args).live_query(_build_scope(args), args.now), args
    )


@_register_command("tables", "snapshot", "parameter-sets", "now", "findings", "format")
def check_cutover(spark: SparkSession, args: Arguments) -> int:
    """Compare the stored snapshot with the live query, and fail unless every parameter set passes."""
    with open(args.parameter_sets, newline="", encoding="utf-8") as file:
        scopes = {
            int(row["param_id"]): Scope(
                row["org"],
                int(row["elevel"]),
                int(row["level_value"]),
                int(row["days"]),
            )
            for row in csv.DictReader(file)
        }
    cutover_args = (
        Tables.in_folder(spark, args.tables),
        StoredTable(spark, args.snapshot).read(),
        scopes,
        args.now,
    )
    if args.findings:
        print(
            export_report(
                cutover_findings(*cutover_args), args.findings, args.format
            ).path
        )
    results = validate_cutover(*cutover_args).collect()
    for result in sorted(results):
        print(*(f"{name}={value}" for name, value in result.asDict().items()))
    return 0 if all(result.passed for result in results) else 1


@_register_command(*_IO_OPTIONS, "status", "codes", "format")
def dump_cohort(spark: SparkSession, args: Arguments) -> None:
    """Export the live history of entities that have a module with the given status in the given code range."""
    tables = Tables.in_folder(spark, args.tables)
    trails_df = cohort_trails(
        tables.read("trantrail"), tables.read("entmod"), args.status, args.codes
    )
    _write_result(trails_df.select("row_id", *DUMP_FIELDS), args)


@_register_command(*_IO_OPTIONS)
def load_dumps(spark: SparkSession, args: Arguments) -> None:
    """Load new lines from the history dumps into a typed table, quarantining invalid records."""
    TypedExtract(spark, args.target).load(
        read_table(spark, args.tables, "trail_extract")
    )


@_register_command(*_IO_OPTIONS)
def upsert_dumps(spark: SparkSession, args: Arguments) -> None:
    """Upsert the history dumps into the latest-history table, initializing it from the trail if needed."""
    history = LatestHistory(spark, args.target)
    history.start_from(read_table(spark, args.tables, "trantrail"))
    history.upsert(read_table(spark, args.tables, "trail_extract"))


@_register_command(*_IO_OPTIONS)
def rekey_roles(spark: SparkSession, args: Arguments) -> None:
    """Apply pending role moves to the stored roles in a single batch."""
    tables = Tables.in_folder(spark, args.tables)
    RoleStore(spark, args.target).catch_up_moves(
        tables.read("entemp"), tables.read("role_changes")
    )


@_register_command(*_IO_OPTIONS)
def update_logins(spark: SparkSession, args: Arguments) -> None:
    """Apply pending login changes to the stored roles."""
    tables = Tables.in_folder(spark, args.tables)
    RoleStore(spark, args.target).catch_up_logins(
        tables.read("entemp"), tables.read("role_changes")
    )


@_register_command(*_IO_OPTIONS, *_LOG_OPTIONS, "now", "days-back", "show", "format")
def search_runs(spark: SparkSession, args: Arguments) -> None:
    """Export the last log messages of recent load runs."""
    events_df = filter_recent_events(
        read_table(spark, args.tables, "batch_logs"),
        _build_log_search(args),
        args.now,
        args.days_back,
    )
    _write_result(
        _RUN_VIEWS[args.show](
            runs.summarize_closed_runs(events_df, _build_run_format(args))
        ),
        args,
    )


@_register_command(*_IO_OPTIONS, "sql-id", "sids", "format")
def find_sessions(spark: SparkSession, args: Arguments) -> None:
    """Export sessions filtered by SQL ID, by SID, or by each snapshot's busiest statement."""
    _write_result(
        session_lookup(
            read_table(spark, args.tables, "session_snaps"), args.sql_id, args.sids
        ),
        args,
    )


@_register_command(*_IO_OPTIONS, "stuck-after", "format")
def find_stuck_sessions(spark: SparkSession, args: Arguments) -> None:
    """Export sessions that went too long without a database call, along with their wait events."""
    waits_df = detect_stuck_sessions(
        read_table(spark, args.tables, "session_snaps"),
        timedelta(seconds=args.stuck_after),
    )
    _write_result(waits_df.filter("stuck"), args)


@_register_command(*_IO_OPTIONS)
def train_backfill(spark: SparkSession, args: Arguments) -> int:
    """Train the prediction-class model and save it to a new directory. Fail if there are no labeled entities."""
    model = BackfillRun(spark, args.target).run(read_table(spark, args.tables, "ent"))
    return 1 if model.pipeline is None else 0


@_register_command(*_IO_OPTIONS, "model", "format")
def score_backfill(spark: SparkSession, args: Arguments) -> None:
    """Score a later extract with a saved model and export the proposed prediction classes."""
    _write_result(
        ClassModel.load(args.model).score(read_table(spark, args.tables, "ent")), args
    )


@_register_command(*_VIEW_OPTIONS, *_STREAM_OPTIONS)
def follow_activities(spark: SparkSession, args: Arguments) -> None:
    """Stream incoming activities into the activity view."""
    _run_stream(
        ActivityViewStream(spark, args.target, _build_view(spark, args)), "entact", args
    )


@_register_command(*_IO_OPTIONS, *_STREAM_OPTIONS)
def follow_trail(spark: SparkSession, args: Arguments) -> None:
    """Incrementally maintain the latest history row for each entity and org."""
    _run_stream(LatestTrailStream(spark, args.target), "trantrail", args)


@_register_command(*_IO_OPTIONS, "balance-cutoff", *_STREAM_OPTIONS)
def follow_balances(spark: SparkSession, args: Arguments) -> None:
    """Incrementally maintain the module rollup."""
    _run_stream(
        ModuleRollupStream(spark, args.target, args.balance_cutoff), "dialmod", args
    )


@_register_command("landing", "target", *_STREAM_OPTIONS)
def follow_dumps(spark: SparkSession, args: Arguments) -> None:
    """Ingest CSV history dumps as they arrive in the landing directory."""
    lines_df = stream_text_files(spark, args.landing, args.files_per_batch)
    DumpIngest(spark, args.target).start(lines_df, args.every).awaitTermination()


@_register_command(*_IO_OPTIONS, *_STREAM_OPTIONS)
def follow_role_moves(spark: SparkSession, args: Arguments) -> None:
    """Apply role moves as they arrive."""
    job = RekeyStream(spark, args.target)
    job.start_from(read_table(spark, args.tables, "entemp"))
    _run_stream(job, "role_changes", args)


@_register_command(*_IO_OPTIONS, *_STREAM_OPTIONS)
def follow_sessions(spark: SparkSession, args: Arguments) -> None:
    """Alert on SQL statements that flood the database with sessions."""
    _run_stream(FloodWatch(spark, args.target), "session_snaps", args)


@_register_command(
    *_IO_OPTIONS, "find", *_LOG_OPTIONS, *_STREAM_OPTIONS, "log-ended", "rewind-to"
)
def follow_log(spark: SparkSession, args: Arguments) -> None:
    """Group streaming log events into load runs, or alert on failed or stalled runs."""
    job = _RUN_STREAM_JOBS[args.find](
        spark,
        args.target,
        search=_build_log_search(args),
        run_format=_build_run_format(args),
    )
    if args.rewind_to:
        job.rewind(args.rewind_to)
    _run_stream(job, "batch_logs", args)
    if args.log_ended:
        job.finish()


@_register_command("target")
def list_superseded(spark: SparkSession, args: Arguments) -> None:
    """Print the superseded directories of a stored table or export, for a retention job to delete."""
    for path in (
        *StoredTable(spark, args.target).superseded(),
        *list_superseded_exports(spark, args.target),
    ):
        print(path)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = argparse.ArgumentParser(prog="caseflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for func, options in _COMMANDS.items():
        name = func.__name__.replace("_", "-")
        help_text = func.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        subparser.set_defaults(run=func, now=datetime.now())
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("caseflow").setLevel(logging.INFO)
    return args.run(build_session(), args) or 0
