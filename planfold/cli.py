"""Command-line interface: `planfold list`, `planfold show JOB` and `planfold run JOB`."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from planfold.catalog import Job, all_jobs
from planfold.session import build_session
from planfold.sinks.published import JSON, PARQUET, PublishedTable, delimited_format
from planfold.sources.tables import with_tables

RESULT_FORMATS = {
    "parquet": PARQUET,
    "json": JSON,
    "csv": delimited_format(","),
    "tsv": delimited_format("\t"),
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    jobs = jobs or all_jobs()
    parser = _build_parser(sorted(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return
    job = jobs[args.job]
    if args.command == "show":
        print(inspect.getdoc(job), end="\n\n")
        for option in _get_job_options(job).values():
            print(f"  --set {option.name}={_format_default(option.default)}")
        return
    try:
        options = parse_options(job, args.set)
    except ValueError as exc:
        parser.error(str(exc))
    _run_job(job, args, options)


def parse_options(job: Job, settings: Sequence[str]) -> dict[str, object]:
    """Parse NAME=VALUE settings: strings as is, dates in ISO format, and anything else as JSON."""
    job_options, options = _get_job_options(job), {}
    for setting in settings:
        name, _, text = setting.partition("=")
        if name not in job_options:
            raise ValueError(
                f"{job.__name__} has no option {name!r}; it has {list(job_options)}"
            )
        options[name] = _parse_value(text, job_options[name].default)
    return options


def _parse_value(text: str, default: object) -> object:
    if isinstance(default, date):
        return type(default).fromisoformat(text)
    if text.startswith(("[", "{")):
        return json.loads(text)
    if isinstance(default, tuple) and all(isinstance(item, str) for item in default):
        # Treat a single value as a one-element list.
        return [text] if text else []
    if isinstance(default, str | tuple):
        return text
    return json.loads(text) if text else None


def _format_default(default: object) -> str:
    return str(default) if isinstance(default, str | date) else json.dumps(default)


def _get_job_options(job: Job) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {name: p for name, p in parameters.items() if p.kind is p.KEYWORD_ONLY}


def _run_job(job: Job, args: argparse.Namespace, options: dict[str, object]) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("planfold").setLevel(logging.INFO)
    spark = build_session(args.master)
    source = with_tables(
        args.source, **dict(spec.partition("=")[::2] for spec in args.table)
    )
    if "target" in inspect.signature(job).parameters:
        result = job(spark, source, args.target, **options)
    else:
        result = job(spark, source, **options)
        if args.target:
            PublishedTable(spark, args.target, RESULT_FORMATS[args.format]).replace(
                result
            )
    if not args.target:
        result.show(truncate=False)


def _build_parser(job_names: list[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="planfold")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    show = subparsers.add_parser("show", help="describe a job and its options")
    run = subparsers.add_parser("run", help="run a job")
    for subparser in (show, run):
        subparser.add_argument("job", choices=job_names, metavar="JOB")
    run.add_argument("--source", required=True, help="the folder of the input tables")
    run.add_argument(
        "--table",
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="a table that lies elsewhere, such as one that another job has published",
    )
    run.add_argument(
        "--target", help="where to publish; without it the first rows are shown"
    )
    run.add_argument(
        "--format",
        choices=RESULT_FORMATS,
        default="parquet",
        help="for reports; a job that publishes by itself has its own format",
    )
    run.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="an option"
    )
    run.add_argument("--master", help="the Spark master, unless spark-submit sets it")
    return parser
