"""Command-line interface to build the catalogue, report on it, or run a predefined job."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from gearlake.jobs import discover_jobs, parse_settings, get_job_settings, takes_lake
from gearlake.plans.bronze import ingest_export
from gearlake.plans.catalog import row_counts, run_from_landing
from gearlake.plans.gold import DEFAULT_AUTHOR
from gearlake.plans.questions import build_questions_report
from gearlake.session import build_session
from gearlake.sources import landing
from gearlake.sources.lake import DEFAULT_DATABASE, Lake
from gearlake.sources.layers import WAREHOUSE
from gearlake.sources.service import fetch_responses


def _open_lake(options: argparse.Namespace, run_id: str | None = None) -> Lake:
    return Lake(build_session(), options.lake, options.database, run_id)


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _cmd_list(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        settings = "".join(f" [{setting}]" for setting in get_job_settings(job))
        print(f"{name:30}{job.__doc__.splitlines()[0]}{settings}")


def _cmd_run(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    try:
        job_kwargs = parse_settings(job, options.set)
    except ValueError as exc:
        raise SystemExit(f"gearlake run: {exc}") from None
    if options.lake and takes_lake(job):
        job_kwargs["lake"] = _open_lake(options)
    _write_or_show(job(build_session(), options.data_dir, **job_kwargs), options)


def _cmd_ingest(options: argparse.Namespace) -> None:
    lake = _open_lake(options)
    if options.json_schema:
        df = landing.read_json_lines(lake.spark, options.path, options.json_schema)
    else:
        df = landing.read_csv(lake.spark, options.path, options.multi_line)
    table = ingest_export(lake.table(options.table), df)
    print(f"{table.sql_name}: {table.read().count()} rows")


def _cmd_build(options: argparse.Namespace) -> None:
    lake = _open_lake(options, options.run_id)
    if options.service_urls:
        responses = fetch_responses(lake.spark.read.text(options.service_urls))
    else:
        responses = landing.api_responses(lake.spark, options.responses)
    warehouse = run_from_landing(
        lake,
        landing.alias_files(lake.spark, options.aliases),
        landing.product_workbooks(lake.spark, options.workbooks),
        responses,
        options.author,
        options.export_files,
    )
    row_counts(lake).show()
    print("export:", *warehouse.locations())


def _cmd_report(options: argparse.Namespace) -> None:
    answers = build_questions_report(_open_lake(options).table(WAREHOUSE).read())
    if options.output:
        answers.write.parquet(options.output)
        return
    for question in range(1, 6):
        answers.filter(answers.question == question).orderBy(
            answers.amount.desc()
        ).show()


def _add_lake_options(command: argparse.ArgumentParser, required: bool = True) -> None:
    command.add_argument(
        "--lake", required=required, help="folder that holds the tables"
    )
    command.add_argument(
        "--database", default=DEFAULT_DATABASE, help="where to register them"
    )


def _add_output_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--output", help="a new folder for the result; else a few rows print"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gearlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    build = subparsers.add_parser(
        "build", help="take landed files through to the warehouse"
    )
    build.add_argument("--aliases", required=True, help="folder of alias *.csv files")
    build.add_argument(
        "--workbooks", required=True, help="folder of product *.xlsx files"
    )
    service_group = build.add_mutually_exclusive_group(required=True)
    service_group.add_argument(
        "--responses", help="folder of the service's *.json pages"
    )
    service_group.add_argument(
        "--service-urls", help="text file with the URL of each page to fetch"
    )
    _add_lake_options(build)
    build.add_argument("--run-id", help="repeat a stopped run's id to resume it")
    build.add_argument(
        "--author", default=DEFAULT_AUTHOR, help="value of gold's candidate_name"
    )
    build.add_argument(
        "--export-files", type=int, help="number of files the loader wants"
    )
    build.set_defaults(command=_cmd_build)

    report = subparsers.add_parser(
        "report", help="answer the five questions from the warehouse"
    )
    _add_lake_options(report)
    _add_output_option(report)
    report.set_defaults(command=_cmd_report)

    ingest = subparsers.add_parser(
        "ingest", help="load a large CSV or JSON-lines export"
    )
    ingest.add_argument("path")
    ingest.add_argument("table", help="the table to replace, such as bronze/alias")
    ingest.add_argument(
        "--json-schema", help="the columns of JSON lines; without it, CSV is read"
    )
    ingest.add_argument(
        "--multi-line", action="store_true", help="CSV fields may span lines"
    )
    _add_lake_options(ingest)
    ingest.set_defaults(command=_cmd_ingest)

    subparsers.add_parser("list", help="name the jobs and their settings").set_defaults(
        command=_cmd_list
    )

    run = subparsers.add_parser("run", help="run one ready-made job")
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("data_dir", help="a folder of input tables, or a lake")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    _add_lake_options(run, required=False)
    _add_output_option(run)
    run.set_defaults(command=_cmd_run)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)
