"""Command-line interface. See `python -m rosterline --help`."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame

from rosterline.deployment import Deployment
from rosterline.plans import AREAS, get_all_jobs, get_area_jobs
from rosterline.session import build_session
from rosterline.sources.tables import read_table, stream_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(_format_job_list())
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rosterline").setLevel(logging.INFO)
    if args.command == "run":
        job = get_all_jobs()[args.job]
        settings = dict(args.set)
        unknown = sorted(set(settings) - set(_get_setting_names(job)))
        if unknown:
            parser.error(
                f"{args.job} has no setting {unknown}; it takes {_get_setting_names(job)}"
            )
        spark = build_session(args.master)
        data_dir = args.data_dir
        if args.live:
            data_dir = Deployment.from_file(spark, args.live).tables(data_dir)
        _deliver(job(spark, data_dir, **settings), args)
        return

    spark = build_session(args.master)
    deployment = Deployment.from_file(spark, args.config)
    if args.command == "publish":
        deployment.start_publishing(
            stream_table(spark, args.data_dir, "api_responses")
        ).awaitTermination()
    elif args.command == "ingest":
        requests = (
            stream_table(spark, args.requests, "subject_requests")
            if args.requests
            else None
        )
        deployment.start_ingest(requests).awaitTermination()
    elif args.command == "erase":
        deployment.erase(read_table(spark, args.data_dir, "subject_requests"))
    elif args.command == "rectify":
        deployment.rectify(read_table(spark, args.data_dir, "profile_corrections"))
    elif args.command == "expire":
        deployment.expire(args.days)
    elif args.command == "superseded":
        for path in deployment.superseded():
            print(path)
    else:
        _deliver(deployment.dashboard(), args)


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    config_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    config_parser.add_argument(
        "config", help="TOML file that names the topic, the stores and the checkpoint"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save", metavar="PATH", help="write the whole result to a new Parquet folder"
    )
    output_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print when not saving",
    )

    parser = argparse.ArgumentParser(
        prog="rosterline", description="Ingest, report on and protect user profiles."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs and their settings")
    run = commands.add_parser(
        "run",
        parents=[session_parser, output_parser],
        help="run one job over a data folder",
    )
    run.add_argument("job", choices=get_all_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--set", type=_parse_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    run.add_argument(
        "--live",
        metavar="CONFIG",
        help="read the topic and the stores that this TOML file names",
    )
    publish = commands.add_parser(
        "publish",
        parents=[config_parser],
        help="put newly fetched responses on the topic",
    )
    publish.add_argument("data_dir")
    ingest = commands.add_parser(
        "ingest", parents=[config_parser], help="stream the topic into the stores"
    )
    ingest.add_argument(
        "--requests",
        metavar="DATA_DIR",
        help="also erase as requests arrive in this data folder",
    )
    commands.add_parser(
        "dashboard",
        parents=[config_parser, output_parser],
        help="compute the charts from the collection",
    )
    erase = commands.add_parser(
        "erase", parents=[config_parser], help="apply erasure requests to the stores"
    )
    erase.add_argument("data_dir")
    rectify = commands.add_parser(
        "rectify", parents=[config_parser], help="apply corrections to the stores"
    )
    rectify.add_argument("data_dir")
    expire = commands.add_parser(
        "expire",
        parents=[config_parser],
        help="delete accounts registered more than DAYS ago",
    )
    expire.add_argument("days", type=int)
    commands.add_parser(
        "superseded",
        parents=[config_parser],
        help="list the stores' old folders, for you to remove",
    )
    return parser


def _parse_setting(text: str) -> tuple[str, Any]:
    """Parse NAME=VALUE, reading the value as TOML (number, date, list or table) with a fallback to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, tomllib.loads(f"value = {value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, value


def _get_setting_names(job) -> list[str]:
    return inspect.getfullargspec(job).kwonlyargs


def _format_job_list() -> str:
    lines = []
    for area in AREAS:
        lines.append(area)
        for name, job in get_area_jobs(area).items():
            lines.append(f"  {name}({', '.join(_get_setting_names(job))})")
            lines.append(f"      {inspect.getdoc(job).splitlines()[0]}")
    return "\n".join(lines)


def _deliver(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=40)
