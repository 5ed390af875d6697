"""Command-line interface. Commands exit with status 0 on success and 1 on failure."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from quadpulse.plans import ingest, summaries
from quadpulse.plans.catch_up import replay_daily_runs
from quadpulse.plans.daily import DailyJob
from quadpulse.plans.daily_counts import DailyCounts
from quadpulse.queries import (
    content,
    dashboards,
    estimates,
    live,
    logs,
    results,
    students,
    upkeep,
    usage,
)
from quadpulse.session import build_session
from quadpulse.sources import segments, synthetic
from quadpulse.sources.scratch import clear_scratch
from quadpulse.sources.summary_store import SummaryStore
from quadpulse.sources.tables import read_actions, read_table, write_table
from quadpulse.sources.upsert_table import expired_versions
from quadpulse.streaming import check_ins, engagement
from quadpulse.streaming.live_table import PeriodicTable, stream_actions
from quadpulse.streaming.segment_ingest import IngestedSegments
from quadpulse.streaming.visits import Visits

log = logging.getLogger(__name__)

QUERY_REGISTRY = {
    name: function
    for module in (
        content,
        dashboards,
        estimates,
        live,
        logs,
        results,
        students,
        upkeep,
        usage,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

LIVE_TABLES = {
    "segments": IngestedSegments,
    "hourly-activity": engagement.HourlyActivity,
    "student-scores": engagement.StudentScores,
    "event-turnout": engagement.EventTurnout,
    "post-engagement": engagement.PostEngagement,
    "standing-likes": engagement.StandingLikes,
    "first-check-ins": check_ins.FirstCheckIns,
    "rsvp-matches": check_ins.RsvpMatches,
    "visits": Visits,
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quadpulse").setLevel(logging.INFO)
    spark = build_session()
    try:
        with clear_scratch(spark):
            args.command(spark, args)
    except Exception:
        log.exception("The command failed")
        return 1
    return 0


def _daily(spark: SparkSession, args: Arguments) -> None:
    """Run the daily job: ingest, summarise, roll up and publish."""
    DailyJob(spark, args.output, args.lookups).run(
        args.now, args.segments, args.local_log
    )


def _catch_up(spark: SparkSession, args: Arguments) -> None:
    """Replay missed daily runs from the action table."""
    job = DailyJob(spark, args.output, args.lookups)
    runs_df = replay_daily_runs(
        job, read_actions(spark, args.data), args.first, args.last
    )
    runs_df.show((args.last - args.first).days + 1, truncate=False)


def _adopt(spark: SparkSession, args: Arguments) -> None:
    """Import existing summary files and an existing single-document dashboard."""
    job = DailyJob(spark, args.output)
    if args.summaries:
        summaries.load_files(job.store, args.summaries)
    if args.document:
        document_df = spark.read.text(args.document, wholetext=True)
        job.adopt_latest_document(
            document_df.selectExpr("0 AS doc_id", "value AS body")
        )


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export the published dashboard's nested JSON document."""
    DailyJob(spark, args.output).publication.export_document(args.to)


def _report(spark: SparkSession, args: Arguments) -> None:
    """Write the executive report's tables from the published dashboard."""
    DailyJob(spark, args.output).write_report(args.to)


def _expired(spark: SparkSession, args: Arguments) -> None:
    """List expired directories left by earlier runs in an output directory or upsert table."""
    expired_dirs = []
    if args.output:
        expired_dirs += DailyJob(spark, args.output).expired()
    if args.store:
        expired_dirs += expired_versions(spark, f"{args.store}/table")
    for path in expired_dirs:
        print(path)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load the last 14 days of segments into a typed table."""
    load = ingest.salvage_segments if args.salvage else ingest.ingest_segments
    load(ingest.parse_folder(spark, args.segments, args.now), args.to)


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the summaries of every ISO week in the action table."""
    summaries.backfill(SummaryStore(spark, args.store), read_actions(spark, args.data))


def _merge_counts(spark: SparkSession, args: Arguments) -> None:
    """Merge newly arrived actions into the daily counts table."""
    DailyCounts(spark, args.store).merge(read_actions(spark, args.data))


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Stream files from a landing directory into a live table."""
    table_cls, options = LIVE_TABLES[args.table], {}
    if table_cls is engagement.EventTurnout:
        if not args.lookups:
            raise ValueError(f"{args.table} needs --lookups")
        options["events"] = read_table(spark, args.lookups, "campus_events")
    if table_cls is IngestedSegments:
        options["landing"] = args.landing
    if args.max_delay is not None:
        if not issubclass(table_cls, PeriodicTable):
            raise ValueError(f"{args.table} has no periods for --max-delay to close")
        options["max_delay"] = args.max_delay
    table = table_cls(spark, args.store, **options)
    read_stream = (
        segments.stream_segments if table_cls is IngestedSegments else stream_actions
    )
    table.start(read_stream(spark, args.landing), args.every).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query, and show its first rows or write the full result."""
    query = QUERY_REGISTRY[args.name]
    pass_now = args.now is not None and "now" in inspect.signature(query).parameters
    result_df = (
        query(spark, args.data, now=args.now) if pass_now else query(spark, args.data)
    )
    if args.to:
        write_table(result_df, args.to)
    else:
        result_df.show()


def _generate(spark: SparkSession, args: Arguments) -> None:
    """Generate synthetic log segments."""
    synthetic.write_segments(
        synthetic.generate_log_lines(spark, args.lines, args.now), args.to, args.now
    )


_OPTIONS = {
    "--now": {"type": int, "help": "the clock, in epoch seconds"},
    "--output": {"help": "the daily job's folder, with its summaries and dashboard"},
    "--segments": {"help": "a folder of gzip log segments"},
    "--local-log": {
        "help": "an uncompressed log, read when no segment folder is given"
    },
    "--lookups": {
        "help": "the folder of the tables app_users, campus_events and feed_posts"
    },
    "--data": {"help": "the folder of input tables"},
    "--first": {
        "type": date.fromisoformat,
        "help": "the first run date, like 2026-11-20",
    },
    "--last": {"type": date.fromisoformat, "help": "the last run date"},
    "--summaries": {"help": "a folder of files like students_2026_w52.parquet"},
    "--document": {"help": "a dashboard as one JSON file"},
    "--to": {"help": "a new folder to write to"},
    "--store": {"help": "the folder of the table to keep current"},
    "--landing": {"help": "the folder in which new files land"},
    "--every": {
        "help": "the batch interval, like '1 minute'; without it, stop when up to date"
    },
    "--max-delay": {
        "type": int,
        "help": "seconds after which a period takes no more actions",
    },
    "--salvage": {
        "action": "store_true",
        "help": "keep the good lines of bad segments",
    },
    "--lines": {"type": int, "help": "the number of log lines"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quadpulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        name: str, command: Callable, required: str, optional: str = "", **defaults: int
    ):
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in required.split():
            subparser.add_argument(option, required=True, **_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(command=command, **defaults)
        return subparser

    now = int(time.time())
    add("daily", _daily, "--output", "--segments --local-log --lookups --now", now=now)
    add("catch-up", _catch_up, "--output --data --first --last", "--lookups")
    add("adopt", _adopt, "--output", "--summaries --document")
    add("export", _export, "--output --to")
    add("report", _report, "--output --to")
    add("expired", _expired, "", "--output --store")
    add("ingest", _ingest, "--segments --to", "--salvage --now", now=now)
    add("backfill", _backfill, "--data --store")
    add("merge-counts", _merge_counts, "--data --store")
    stream_parser = add(
        "stream", _stream, "--landing --store", "--every --lookups --max-delay"
    )
    stream_parser.add_argument("table", choices=LIVE_TABLES)
    query_parser = add("query", _query, "--data", "--to --now")
    query_parser.add_argument(
        "name",
        choices=sorted(QUERY_REGISTRY),
        metavar="NAME",
        help="one of %(choices)s",
    )
    add("generate", _generate, "--lines --to", "--now", now=now)
    return parser
