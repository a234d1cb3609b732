"""Airspace traffic analytics on Apache Spark. Run `skytally <job> --help` for a job's arguments."""

import json
import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skytally.cli import commands
from skytally.dashboard.recent import WINDOW_SECONDS
from skytally.errors import JobError, failing_as
from skytally.registry import get_queries
from skytally.session import build_session
from skytally.sources.topics import DEFAULT_BATCH_LIMIT

log = logging.getLogger("skytally")

ARGUMENTS = {
    "name": {
        "choices": sorted(get_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "table": {"choices": [*commands.LIVE_TABLES_BY_REGION, *commands.LIVE_TABLES]},
    "--batch-limit": {
        "type": int,
        "default": DEFAULT_BATCH_LIMIT,
        "help": "most messages per batch for Kafka, or else most files (default %(default)s; 0 for no limit)",
    },
    "--data": {"help": "folder with state_reports.parquet and the other input tables"},
    "--documents": {
        "action": "store_true",
        "help": "responses and downloads are plain JSON files, one each",
    },
    "--downloads": {"help": "boundary downloads"},
    "--drop-exit-only": {
        "action": "store_true",
        "help": "leave out regions that were left but never entered",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 seconds', instead of stopping when drained"
    },
    "--features": {"help": "Parquet table of one edition's boundary features"},
    "--flows": {
        "type": int,
        "help": "number of traffic flows that route_clusters looks for",
    },
    "--folder": {"help": "where the job keeps its tables and its progress"},
    "--model-dir": {
        "help": "new folder in which to keep the model and its quality report"
    },
    "--newest-only": {
        "action": "store_true",
        "help": "keep only the usable edition that was fetched last",
    },
    "--out": {"help": "output folder; the job's earlier outputs in it are replaced"},
    "--polled-box-only": {
        "action": "store_true",
        "help": "leave out reports that are not in the polled box",
    },
    "--region": {"help": "ident of the one region to build, instead of all"},
    "--reports": {"help": "report log or state table"},
    "--responses": {"help": "folder in which feed responses land"},
    "--restore": {"help": "Parquet copy of an earlier state table to load first"},
    "--states": {"help": "folder of the state table"},
    "--topic": {
        "help": "kafka://host:port/name, or a folder that stands in for the topic"
    },
    "--transformed": {"help": "output folder of the transform job"},
    "--untimed-first": {
        "action": "store_true",
        "help": "take a report without a fix time as a callsign's newest",
    },
    "--window": {
        "type": int,
        "default": WINDOW_SECONDS,
        "help": "seconds to look back (default %(default)s)",
    },
}

_TRIGGER_OPTIONS = ["--batch-limit", "--every"]
# Each job's required and optional arguments.
JOBS = {
    commands.feed: (
        ["--responses", "--downloads", "--folder"],
        ["--topic", "--documents", "--batch-limit"],
    ),
    commands.publish: (
        ["--responses", "--topic", "--folder"],
        ["--documents", *_TRIGGER_OPTIONS],
    ),
    commands.consume: (["--topic", "--folder"], ["--restore", *_TRIGGER_OPTIONS]),
    commands.boundaries: (["--downloads", "--out"], ["--documents", "--newest-only"]),
    commands.transform: (
        ["--reports", "--features", "--out"],
        ["--polled-box-only", "--drop-exit-only"],
    ),
    commands.maps: (["--transformed", "--out"], ["--untimed-first"]),
    commands.dashboard: (["--transformed", "--out"], ["--region", "--window"]),
    commands.label: (["--topic", "--features", "--folder"], _TRIGGER_OPTIONS),
    commands.follow: (
        ["--topic", "--features", "--folder"],
        ["--restore", *_TRIGGER_OPTIONS],
    ),
    commands.boards: (
        ["--topic", "--features", "--folder"],
        ["--restore", "--window", *_TRIGGER_OPTIONS],
    ),
    commands.watch: (["--topic", "--folder"], [*_TRIGGER_OPTIONS, "--out"]),
    commands.live: (
        ["table", "--reports", "--folder"],
        ["--features", *_TRIGGER_OPTIONS, "--out"],
    ),
    commands.republish: (["--reports", "--topic"], []),
    commands.merge: (["--topic", "--folder"], ["--restore"]),
    commands.compact: (["--reports", "--states"], []),
    commands.tidy: (["--states"], []),
    commands.relabel: (
        ["--reports", "--features", "--downloads", "--out"],
        ["--documents"],
    ),
    commands.editions: (["--reports", "--downloads", "--out"], ["--documents"]),
    commands.query: (["name", "--data"], ["--out", "--model-dir", "--flows"]),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="skytally", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    subcommands = parser.add_subparsers(required=True, metavar="JOB")
    for job, (required, optional) in JOBS.items():
        subcommand = subcommands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subcommand.set_defaults(job=job)
        for name in (*required, *optional):
            subcommand.add_argument(name, **ARGUMENTS[name]).required = name in required
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print its counts as JSON and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        with failing_as(f"finish the {args.job.__name__} job"):
            counts = args.job(
                SparkSession.getActiveSession() or build_session(args.master), args
            )
    except JobError as error:
        log.error("%s", error)
        return 1
    if counts is not None:
        print(json.dumps(counts))
    return 0
