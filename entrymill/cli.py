"""Command-line interface: `python -m entrymill <command>`, also usable with spark-submit."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from entrymill.errors import EntrymillError
from entrymill.plans.export import export_entries, replay_export
from entrymill.plans.raw_export import export_raw_request
from entrymill.plans.refresh import refresh_export
from entrymill.plans.resumable import ResumableExport
from entrymill.request import MAX_ENTRIES_SETTING, DeploymentSettings, ExportRequest
from entrymill.sources.bundles import Bundle
from entrymill.sources.entries import SOURCE_FORMATS, EntrySource, scan_entries
from entrymill.storage import Location

_SESSION_CONFIG = {
    "spark.ui.enabled": False,
    "spark.cleaner.referenceTracking.cleanCheckpoints": True,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the location of its bundle and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = (
        SparkSession.builder.appName("entrymill")
        .config(map=_SESSION_CONFIG)
        .getOrCreate()
    )
    try:
        print(args.command(spark, args))
    except EntrymillError as error:
        print(f"entrymill: {error}", file=sys.stderr)
        return 1
    return 0


def run(spark: SparkSession, argv: Sequence[str]) -> Location:
    """Run a command in an existing session and return the location of its bundle."""
    args = _build_parser().parse_args(argv)
    return args.command(spark, args)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--source", required=True, help="path or table name of the entries"
    )
    common.add_argument("--source-format", choices=SOURCE_FORMATS, default="parquet")
    common.add_argument(
        "--source-schema", help="Spark SQL DDL; needed for JSON sources"
    )
    common.add_argument(
        "--projects", required=True, help="folder that holds the project folders"
    )

    parser = argparse.ArgumentParser(
        "entrymill", description="Export entries as datasets."
    )
    subparsers = parser.add_subparsers(required=True)

    export = subparsers.add_parser(
        "export", parents=[common], help="run a request file"
    )
    export.add_argument("request", help="JSON file with the export request")
    limit_group = export.add_mutually_exclusive_group()
    limit_group.add_argument(
        "--max-entries", type=int, help=f"overrides {MAX_ENTRIES_SETTING}"
    )
    limit_group.add_argument(
        "--no-limit", action="store_true", help="export every match"
    )
    export.add_argument(
        "--num-files", type=int, help="write so many data files, in key order"
    )
    export.add_argument(
        "--gather",
        action=argparse.BooleanOptionalAction,
        help="shuffle the entries into well-sized files; by default only under a limit",
    )
    mode_group = export.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--raw",
        metavar="QUARANTINE",
        help="the source holds JSON texts in `doc`; unusable ones go to this new table",
    )
    mode_group.add_argument(
        "--work", help="keep progress in this folder, so that a rerun resumes"
    )
    export.set_defaults(command=_run_export)

    replay = subparsers.add_parser(
        "replay", parents=[common], help="repeat a published export"
    )
    replay.add_argument("bundle", help="folder of the bundle to reproduce")
    replay.set_defaults(command=_run_replay)

    refresh = subparsers.add_parser(
        "refresh", help="apply a change feed to a published export"
    )
    refresh.add_argument("bundle", help="folder of the bundle to bring up to date")
    refresh.add_argument(
        "--changes", required=True, help="path of the Parquet change feed"
    )
    refresh.set_defaults(command=_run_refresh)
    return parser


def _build_source(args: argparse.Namespace) -> EntrySource:
    return EntrySource(args.source, args.source_format, args.source_schema)


def _run_export(spark: SparkSession, args: argparse.Namespace) -> Location:
    request = ExportRequest.from_json(Location(spark, args.request).read_text())
    layout_options = {"num_files": args.num_files, "gather": args.gather}
    deployment = replace(DeploymentSettings.from_session(spark), **layout_options)
    if args.no_limit or args.max_entries is not None:
        deployment = replace(deployment, max_entries=args.max_entries)
    export_args = (spark, _build_source(args), request, args.projects)
    if args.raw:
        raw_df = scan_entries(spark, _build_source(args))
        return export_raw_request(
            raw_df, *export_args[2:], args.raw, deployment
        ).location
    if args.work:
        return ResumableExport(*export_args, args.work, deployment).finish().location
    return export_entries(*export_args, deployment).location


def _run_replay(spark: SparkSession, args: argparse.Namespace) -> Location:
    original_bundle = Bundle(spark, args.bundle)
    return replay_export(
        spark, _build_source(args), original_bundle, args.projects
    ).location


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> Location:
    changes_df = spark.read.parquet(args.changes)
    return refresh_export(Bundle(spark, args.bundle), changes_df).location
