"""Command-line interface with one subcommand per data lake job.

A command exits with status 1 if its job ran but reported a problem, such as a failed check.
"""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from vitalake.ingest import incremental, uploads, workbooks
from vitalake.ingest.jobs import (
    FILE_JOBS,
    ingest_files,
    ingest_ministry_database,
    read_registry_files,
    report_skipped,
)
from vitalake.ingest.revisions import reload_revised_files
from vitalake.models.features import feature_table
from vitalake.models.jobs import score, train_models
from vitalake.operators.sizing import materialize
from vitalake.plans.dashboards import refresh_dashboards
from vitalake.plans.direct_load import load_exports_to_stage
from vitalake.plans.rebuild import LAYERS, rebuild, reconcile_layers, update_warehouse
from vitalake.plans.reporting import REPORTS, publish_reports
from vitalake.replica.latest import Outcome, replicate_if_new
from vitalake.replica.refresh import GROUPS, RunStatus, create_replica, replicate
from vitalake.replica.slices import RANGE_WIDTH, extract_in_slices
from vitalake.session import create_session, utc_now
from vitalake.sources.database import Database
from vitalake.sources.lake import Lake, lake_job
from vitalake.sources.raw import RawTables
from vitalake.sources.textfiles import scan_lines
from vitalake.staging.codebook import load_codebook
from vitalake.staging.registry import RegistryStager
from vitalake.streaming.inbox import Inbox
from vitalake.streaming.monthly import start_monthly_deaths
from vitalake.streaming.staging import start_registry_stage
from vitalake.warehouse.model import FACTS, TABLES
from vitalake.warehouse.validation import validate_warehouse

type Command = Callable[[Lake, Namespace], bool | None]

_MAX_DISPLAY_ROWS = 100


def _get_raw_tables(lake: Lake, args: Namespace) -> RawTables:
    return RawTables(lake.spark, args.raw) if args.raw else lake.raw


def _get_database(lake: Lake, args: Namespace) -> Database:
    properties = json.loads(Path(args.connection).read_text(encoding="utf-8"))
    return Database(lake.spark, properties.pop("url"), properties)


def _ingest(lake: Lake, args: Namespace) -> None:
    """Overwrite raw tables with the files in the landing folder."""
    ingest_files(lake, args.landing, args.only, args.expect)


def _ingest_ministry(lake: Lake, args: Namespace) -> None:
    """Overwrite the ministry's raw tables from its database."""
    ingest_ministry_database(lake, _get_database(lake, args))


def _upload(lake: Lake, args: Namespace) -> None:
    """Load each CSV file in a folder into its own database table and list the files in audit.uploaded_files."""
    report_skipped(lake, args.folder)
    uploaded_files_df = uploads.load_files_to_database(
        scan_lines(lake.spark, args.folder), _get_database(lake, args)
    )
    lake.replace("audit.uploaded_files", uploaded_files_df).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _convert(lake: Lake, args: Namespace) -> bool:
    """Convert workbook cells to cross-tab files in a new folder, and verify the totals."""
    conversion = workbooks.convert_reports(
        lake, _get_raw_tables(lake, args)["report_cells"], args.folder
    )
    reconciliation = workbooks.verify_conversion(conversion)
    lake.replace("audit.conversion_by_code", reconciliation.codes)
    lake.replace("audit.conversion_by_workbook", reconciliation.workbooks).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    return reconciliation.passed


def _append(lake: Lake, args: Namespace) -> None:
    """Append incoming registry rows that are not already stored."""
    incremental.append_new_rows(
        lake, read_registry_files(lake, args.landing), utc_now().year
    )


def _revise(lake: Lake, args: Namespace) -> None:
    """Replace or add delivered registry files in the raw and the staged table; audit.revised_files lists them all."""
    incoming_df = read_registry_files(lake, args.landing)
    stager = RegistryStager.from_raw(_get_raw_tables(lake, args))
    reload_revised_files(lake, incoming_df, stager).filter("action <> 'kept'").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _load_exports(lake: Lake, args: Namespace) -> None:
    """Load portal exports directly into the staging layer."""
    load_exports_to_stage(lake, args.landing).show(_MAX_DISPLAY_ROWS, truncate=False)


def _rebuild(lake: Lake, args: Namespace) -> None:
    """Rebuild the staging layer, warehouse, views, features and excess deaths."""
    rebuild(lake, _get_raw_tables(lake, args), args.start_at, args.registry)
    reconcile_layers(lake).orderBy("anio_ocurrencia").show(_MAX_DISPLAY_ROWS)


def _update(lake: Lake, args: Namespace) -> None:
    """Incrementally load appended registry rows into the staging layer and the warehouse."""
    update_warehouse(lake, _get_raw_tables(lake, args))


def _validate(lake: Lake, _args: Namespace) -> bool:
    """Validate the stored warehouse and show the failed checks."""
    validation = validate_warehouse(lake)
    validation.report.filter("NOT passed").show(_MAX_DISPLAY_ROWS, truncate=False)
    return validation.passed


def _report(lake: Lake, args: Namespace) -> None:
    """Publish the trend, ranking, rate and data quality reports."""
    publish_reports(lake, args.only, _get_raw_tables(lake, args))


def _dashboards(lake: Lake, _args: Namespace) -> None:
    """Refresh the data for all dashboard charts from the warehouse."""
    refresh_dashboards(lake)


def _train(lake: Lake, _args: Namespace) -> None:
    """Fit, save and publish the four models."""
    train_models(lake).drop("parameters").show(truncate=False)


def _score(lake: Lake, args: Namespace) -> None:
    """Score incoming registry files with the saved models, without loading them into the registry."""
    deaths = RegistryStager.from_raw(_get_raw_tables(lake, args)).conform(
        read_registry_files(lake, args.landing)
    )
    lake.replace("predictions.scored", score(lake, materialize(feature_table(deaths))))


def _replicate(lake: Lake, args: Namespace) -> bool:
    """Refresh the relational replica, creating any missing tables."""
    database = _get_database(lake, args)
    create_replica(database)
    run = replicate(lake, database, args.tables, args.row_limit)
    print(f"Replication {run.run_id}: {run.status}")
    return run.status in (RunStatus.OK, RunStatus.TEST_ONLY)


def _replicate_latest(lake: Lake, args: Namespace) -> bool:
    """Refresh the replica only if a rebuild has succeeded since the last refresh."""
    outcome = replicate_if_new(
        lake, _get_database(lake, args), utc_now(), dry_run=args.dry_run
    )
    print(outcome)
    return outcome not in (Outcome.INCOMPLETE, Outcome.WAREHOUSE_CHANGED)


def _extract(lake: Lake, args: Namespace) -> None:
    """Copy a fact table from the replica into the lake, partitioning the read by an integer key."""
    extract = extract_in_slices(
        _get_database(lake, args), args.fact, args.column, args.strategy, args.width
    )
    lake.replace(f"extracts.{args.fact}", extract.rows.drop("slice_no"))


def _stream_stage(lake: Lake, args: Namespace) -> None:
    """Stage raw registry rows as they arrive in a folder."""
    stager = RegistryStager.from_raw(_get_raw_tables(lake, args))
    start_registry_stage(
        lake, Inbox(args.folder, interval=args.every), stager
    ).awaitTermination()


def _stream_monthly(lake: Lake, args: Namespace) -> None:
    """Update monthly death counts as raw registry rows arrive in a folder."""
    codebook = load_codebook(_get_raw_tables(lake, args)["dictionary_lines"])
    start_monthly_deaths(
        lake, Inbox(args.folder, interval=args.every), codebook
    ).awaitTermination()


# Help text for arguments shared by several commands.
_SHARED_ARGUMENTS = {
    "landing": "folder of the deliveries, with one subfolder per kind",
    "folder": "folder of the files",
    "connection": "JSON file with the JDBC url and properties such as user and password",
    "--every": 'keep running and look for files at this interval, such as "5 minutes"',
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vitalake", description=__doc__)
    parser.add_argument("--lake", required=True, help="root folder of the lake")
    parser.add_argument(
        "--name",
        default="vitalake",
        help="prefix of the lake's namespaces in the catalog",
    )
    parser.add_argument(
        "--format",
        default="parquet",
        help="storage format of the lake's tables, such as orc",
    )
    parser.add_argument("--raw", help="folder of the raw tables, if not the lake's own")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *shared_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name in shared_args:
            subparser.add_argument(arg_name, help=_SHARED_ARGUMENTS[arg_name])
        return subparser

    ingest_parser = add_command("ingest", _ingest, "landing")
    ingest_parser.add_argument("--only", nargs="+", default=(), choices=FILE_JOBS)
    ingest_parser.add_argument(
        "--expect", nargs="+", default=(), help="cross-tab files that must be present"
    )
    add_command("ingest-ministry", _ingest_ministry, "connection")
    add_command("upload", _upload, "folder", "connection")
    add_command("convert", _convert, "folder")
    add_command("append", _append, "landing")
    add_command("revise", _revise, "landing")
    add_command("load-exports", _load_exports, "landing")
    rebuild_parser = add_command("rebuild", _rebuild)
    rebuild_parser.add_argument("--start-at", default=LAYERS[0], choices=LAYERS)
    rebuild_parser.add_argument(
        "--registry", default="files", choices=["files", "increments", "stream"]
    )
    add_command("update", _update)
    add_command("validate", _validate)
    add_command("report", _report).add_argument(
        "--only", nargs="+", default=(), choices=REPORTS
    )
    add_command("dashboards", _dashboards)
    add_command("train", _train)
    add_command("score", _score, "landing")
    replicate_parser = add_command("replicate", _replicate, "connection")
    replicate_parser.add_argument("--tables", default="all", choices=[*GROUPS, *TABLES])
    replicate_parser.add_argument(
        "--row-limit", type=int, help="load only so many rows, to try the connection"
    )
    add_command("replicate-latest", _replicate_latest, "connection").add_argument(
        "--dry-run", action="store_true"
    )
    extract_parser = add_command("extract", _extract, "connection")
    extract_parser.add_argument("fact", choices=FACTS)
    extract_parser.add_argument("--column", default="id_tiempo")
    extract_parser.add_argument(
        "--strategy", default="range", choices=["range", "value"]
    )
    extract_parser.add_argument(
        "--width", type=int, default=RANGE_WIDTH, help="keys per range"
    )
    add_command("stream-stage", _stream_stage, "folder", "--every")
    add_command("stream-monthly", _stream_monthly, "folder", "--every")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vitalake").setLevel(logging.INFO)
    result = lake_job(args.command)(
        Lake(create_session(), args.lake, args.name, args.format), args
    )
    return 1 if result is False else 0
