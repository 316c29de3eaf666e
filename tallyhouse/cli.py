"""Command-line interface. Run `python -m tallyhouse <command>`, or pass `tallyhouse/__main__.py` to spark-submit."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import fields
from datetime import UTC, datetime
from inspect import signature

from pyspark.sql import SparkSession

from tallyhouse.functions.times import utc_day, utc_month, utc_quarter
from tallyhouse.plans.distribution import Distribution
from tallyhouse.plans.publishing import export_claims, publish_proofs
from tallyhouse.plans.run import run_distribution
from tallyhouse.queries.catalog import QUERIES
from tallyhouse.session import build_session
from tallyhouse.sources.exports import load_exports, summarize_by_month
from tallyhouse.streaming.catalog import STREAM_JOBS
from tallyhouse.streaming.job import JobFolder
from tallyhouse.terms import Terms

PERIODS = {"day": utc_day, "month": utc_month, "quarter": utc_quarter}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30} {query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return options.action(SparkSession.getActiveSession() or build_session(), options)


def _run_command(spark: SparkSession, options: Namespace) -> int:
    terms = _build_terms(options)
    run = run_distribution(
        spark,
        options.input,
        options.output,
        terms,
        expected_counts=dict(options.expect),
        resume=options.resume,
    )
    return 0 if run.report_audit() else 1


def _publish(spark: SparkSession, options: Namespace) -> int:
    payouts = spark.read.parquet(f"{options.run}/payouts_hex")
    export_claims(payouts, options.output)
    publish_proofs(payouts, options.output)
    return 0


def _query_command(spark: SparkSession, options: Namespace) -> int:
    query = QUERIES[options.name]
    if not _get_terms_overrides(options):
        result = query(spark, options.input)
    elif "terms" in signature(query).parameters:
        result = query(spark, options.input, terms=_build_terms(options))
    else:
        raise SystemExit(f"{options.name} takes no cutoff, rewards or price floor")
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)
    return 0


def _load_command(spark: SparkSession, options: Namespace) -> int:
    for name, df in load_exports(spark, options.exports, options.output).items():
        summarize_by_month(df, name).orderBy("block_month", ascending=False).show()
    return 0


def _stream_command(spark: SparkSession, options: Namespace) -> int:
    job_folder = JobFolder(spark, options.output, PERIODS[options.period])
    job = STREAM_JOBS[options.name](
        job_folder, Distribution.open(spark, options.input, Terms(options.cutoff))
    )
    job.start(options.inboxes, options.every).awaitTermination()
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallyhouse",
        description="Reward distributions from the raw tables of a ledger.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the queries")

    run = subparsers.add_parser(
        "run",
        help="store all stages of a distribution; exits with 1 if its audit fails",
    )
    run.set_defaults(action=_run_command)
    run.add_argument("input", help="folder of the five input tables")
    run.add_argument("output", help="folder for the stage tables")
    _add_terms_arguments(run)
    run.add_argument(
        "--expect",
        type=_parse_group_count,
        action="append",
        default=[],
        metavar="GROUP=N",
        help="a group size for the audit",
    )
    run.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that an earlier attempt finished",
    )

    publish = subparsers.add_parser(
        "publish", help="write a finished run's claim files, proofs and root"
    )
    publish.set_defaults(action=_publish)
    publish.add_argument("run", help="folder of the run's stage tables")
    publish.add_argument("output", help="new folder for the published files")

    query = subparsers.add_parser("query", help="run one query")
    query.set_defaults(action=_query_command)
    query.add_argument("name", choices=QUERIES, metavar="name", help="see `list`")
    query.add_argument("input", help="folder of the five input tables")
    query.add_argument(
        "output",
        nargs="?",
        help="new Parquet table for the result; without it, some rows are shown",
    )
    _add_terms_arguments(query)

    load = subparsers.add_parser("load", help="add text exports to the raw tables")
    load.set_defaults(action=_load_command)
    load.add_argument(
        "exports", help="folder with one subfolder of text files per table"
    )
    load.add_argument("output", help="folder of the raw tables")

    stream = subparsers.add_parser("stream", help="run or resume a streaming job")
    stream.set_defaults(action=_stream_command)
    stream.add_argument("name", choices=STREAM_JOBS)
    stream.add_argument(
        "input", help="folder of the five input tables, for settings and static tables"
    )
    stream.add_argument(
        "inboxes", help="folder of the inboxes into which Parquet files are delivered"
    )
    stream.add_argument("output", help="folder for the job's checkpoint and tables")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument(
        "--period",
        choices=PERIODS,
        default="month",
        help="how its tables are partitioned",
    )
    stream.add_argument(
        "--cutoff",
        type=_parse_timestamp,
        default=Terms.cutoff,
        help="ISO date or time, UTC unless stated",
    )
    return parser


def _add_terms_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--cutoff", type=_parse_timestamp, help="ISO date or time, UTC unless stated"
    )
    parser.add_argument("--total-reward", type=float)
    parser.add_argument("--user-reward", type=float)
    parser.add_argument("--collectible-reward", type=float)
    parser.add_argument("--price-floor-coins", type=int)


def _get_terms_overrides(options: Namespace) -> dict[str, object]:
    return {
        field.name: value
        for field in fields(Terms)
        if (value := getattr(options, field.name)) is not None
    }


def _build_terms(options: Namespace) -> Terms:
    return Terms(**_get_terms_overrides(options))


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _parse_group_count(text: str) -> tuple[str, int]:
    group, _, count = text.partition("=")
    return group, int(count)
