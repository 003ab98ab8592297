"""Command-line interface for listing jobs, running jobs and streams, and exporting tables."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import UTC, datetime

from tillflow.jobs import discover_jobs, streams
from tillflow.session import build_session
from tillflow.settings import Settings
from tillflow.streaming.monitoring import STREAM_PROGRESS_TABLE, recording_progress
from tillflow.streaming.processor import export_serving_tables
from tillflow.streaming.runtime import TriggerConfig, await_queries, start_queries


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    list_parser = subparsers.add_parser("list", help="show all jobs and streams")
    list_parser.set_defaults(action=_list_jobs_and_streams)

    run_parser = subparsers.add_parser("run", help="run one job over a data folder")
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--data", required=True, help="folder of <table>.parquet inputs"
    )
    run_parser.add_argument(
        "--work", dest="work_dir", help="folder for tables and checkpoints"
    )
    run_parser.add_argument(
        "--output", help="new Parquet folder for the result, instead of a preview"
    )
    run_parser.add_argument(
        "--as-of", type=utc_time, help="for the dashboard and overdue orders: now"
    )
    run_parser.add_argument(
        "--cut", type=utc_time, help="for models: learn from before this time"
    )
    run_parser.add_argument(
        "--cutoff", type=utc_time, help="for cold storage: keep rows from this time"
    )
    run_parser.add_argument(
        "--since", type=utc_time, help="for jobs on the lake: first order time"
    )
    run_parser.add_argument(
        "--until", type=utc_time, help="for jobs on the lake: end of the period"
    )
    run_parser.add_argument(
        "--max-messages-per-batch", type=int, help="for working off a backlog"
    )
    run_parser.add_argument(
        "--max-files-per-batch", type=int, help="the same, without copying it"
    )
    run_parser.set_defaults(action=_run)

    stream_parser = subparsers.add_parser(
        "stream", help="run streams until one fails or they are stopped"
    )
    stream_parser.add_argument("streams", nargs="+")
    stream_parser.add_argument(
        "--settings", required=True, help="TOML file with bus, store and folders"
    )
    stream_parser.add_argument(
        "--drain", action="store_true", help="end when the backlog is worked off"
    )
    stream_parser.set_defaults(action=_run_streams)

    export_parser = subparsers.add_parser(
        "export", help="copy the serving tables into a data folder"
    )
    export_parser.add_argument(
        "--settings", required=True, help="TOML file with bus, store and folders"
    )
    export_parser.add_argument(
        "--data", required=True, help="folder that does not hold them yet"
    )
    export_parser.set_defaults(action=_run_export)

    options = parser.parse_args(argv)
    options.action(options, parser)


def utc_time(text: str) -> datetime:
    """Parse an ISO-8601 date or timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _list_jobs_and_streams(
    options: argparse.Namespace, parser: argparse.ArgumentParser
) -> None:
    for title, functions in (("Jobs", discover_jobs()), ("Streams", streams())):
        print(f"{title}:")
        for name, function in sorted(functions.items()):
            print(
                f"  {name:32}{inspect.getdoc(function).splitlines()[0].replace('``', '')}"
            )


def _run(options: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    job = discover_jobs().get(options.job)
    if job is None:
        parser.error(f"no job {options.job!r}; see 'tillflow list'")
    option_names = vars(options).keys() - {"action", "job", "data", "output"}
    job_kwargs = {
        name: value
        for name in option_names
        if (value := getattr(options, name)) is not None
    }
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{options.job} takes no {unsupported.pop()}")
    result_df = job(build_session(options.job), options.data, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _run_streams(options: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    available_streams = streams()
    if unknown := [name for name in options.streams if name not in available_streams]:
        parser.error(f"no stream {unknown[0]!r}; see 'tillflow list'")
    settings = _settings(options, parser)
    spark = build_session(" ".join(options.streams))
    runtime = settings.runtime(
        spark, TriggerConfig.BACKLOG if options.drain else TriggerConfig.LIVE
    )
    with recording_progress(runtime.folder_store.table(STREAM_PROGRESS_TABLE)):
        await_queries(
            *start_queries(
                runtime, [available_streams[name] for name in options.streams]
            )
        )


def _run_export(options: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    runtime = _settings(options, parser).runtime(build_session("export"))
    export_serving_tables(runtime, options.data)


def _settings(options: argparse.Namespace, parser: argparse.ArgumentParser) -> Settings:
    try:
        return Settings.read(options.settings)
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"cannot use {options.settings}: {error}")
