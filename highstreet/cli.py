"""Analytics for the exports and daily deliveries of a local-business review site.

Directory arguments accept a local path or any URI that Spark can access.
"""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from highstreet.catalog import find_jobs, find_stream_jobs, requires_output_dir
from highstreet.plans import daily, intake, publishing
from highstreet.session import build_session
from highstreet.sources.json_lines import JsonExport
from highstreet.sources.tables import register_views


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("highstreet").setLevel(logging.INFO)
    options.action(options)


def _daily(options: Namespace) -> None:
    """Generate the three ranked CSV reports from a JSON-lines export."""
    daily.run_daily_job(build_session(), _build_json_export(options), options.output)


def _publish(options: Namespace) -> None:
    """Generate the reports in a staging directory, with retries, and publish once all succeed."""
    publishing.publish_daily_reports(
        build_session(),
        _build_json_export(options),
        options.working,
        options.output,
        options.retries,
        options.retry_delay,
    )


def _import(options: Namespace) -> None:
    """Convert a JSON-lines export to the Parquet tables that the other jobs read."""
    intake.import_export(build_session(), _build_json_export(options), options.data)


def _receive(options: Namespace) -> None:
    """Ingest the raw lines of one daily delivery into the feed_lines table."""
    intake.receive_delivery(
        build_session(), _build_json_export(options), options.delivered_at, options.data
    )


def _jobs(_: Namespace) -> None:
    """List the jobs available to the run command."""
    for name, job in find_jobs().items():
        print(f"{name:34}{_get_docstring_summary(job)}")


def _run(options: Namespace) -> None:
    """Run one job on the Parquet tables."""
    job = find_jobs()[options.job]
    job_kwargs = {"output_dir": options.output} if requires_output_dir(job) else {}
    _write_or_show(job(build_session(), options.data, **job_kwargs), options.result)


def _sql(options: Namespace) -> None:
    """Run an SQL statement on the Parquet tables."""
    spark = build_session()
    register_views(spark, options.data)
    _write_or_show(spark.sql(options.statement), options.result)


def _follow(options: Namespace) -> None:
    """Run a streaming job on the Parquet files arriving in an inbox directory."""
    job = find_stream_jobs()[options.job].for_tables(
        build_session(), options.data, options.output
    )
    streams = job.watch(options.inbox)
    if options.every:
        job.start(*streams, processingTime=options.every).awaitTermination()
    else:
        job.catch_up(*streams)
    _write_or_show(job.result(), options.result)


def _build_json_export(options: Namespace) -> JsonExport:
    return JsonExport(options.input, options.file_prefix, options.sign_up_field)


def _write_or_show(result: DataFrame, path: str | None) -> None:
    if path:
        result.write.parquet(path)
    else:
        result.show()


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _parser() -> ArgumentParser:
    export_args = ArgumentParser(add_help=False)
    export_args.add_argument(
        "--input", default=daily.DEFAULT_INPUT_ROOT, help="folder of JSON lines"
    )
    export_args.add_argument(
        "--file-prefix", default="", help="what precedes 'business.json' etc."
    )
    export_args.add_argument(
        "--sign-up-field", default="member_since", help="its name in user lines"
    )
    table_args = ArgumentParser(add_help=False)
    table_args.add_argument(
        "--data", required=True, help="folder of the Parquet tables"
    )
    result_args = ArgumentParser(add_help=False)
    result_args.add_argument(
        "--result", help="new folder for the result; else its first rows are shown"
    )

    parser = ArgumentParser(prog="highstreet", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable[[Namespace], None], *parents: ArgumentParser
    ):
        summary = _get_docstring_summary(action)
        command = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        command.set_defaults(action=action)
        return command

    command = add_command("daily", _daily, export_args)
    command.add_argument(
        "--output", default=daily.DEFAULT_OUTPUT_ROOT, help="folder of reports"
    )

    command = add_command("publish", _publish, export_args)
    command.add_argument(
        "--working", required=True, help="folder for unfinished reports"
    )
    command.add_argument(
        "--output", default=daily.DEFAULT_OUTPUT_ROOT, help="folder of reports"
    )
    command.add_argument("--retries", type=int, default=publishing.RETRIES)
    command.add_argument(
        "--retry-delay", type=float, default=publishing.RETRY_DELAY_SECONDS
    )

    add_command("import", _import, export_args, table_args)

    command = add_command("receive", _receive, export_args, table_args)
    command.add_argument("--delivered-at", required=True, type=datetime.fromisoformat)

    add_command("jobs", _jobs)

    command = add_command("run", _run, table_args, result_args)
    command.add_argument("job", choices=find_jobs(), metavar="job")
    command.add_argument(
        "--output", help="folder for the tables, models or files that it keeps"
    )

    command = add_command("sql", _sql, table_args, result_args)
    command.add_argument("statement")

    command = add_command("follow", _follow, table_args, result_args)
    command.add_argument("job", choices=find_stream_jobs())
    command.add_argument(
        "--inbox", required=True, help="folder with a subfolder per input table"
    )
    command.add_argument(
        "--output", required=True, help="folder for its tables and checkpoint"
    )
    command.add_argument(
        "--every", help="such as '1 minute'; else the job catches up and stops"
    )
    return parser
