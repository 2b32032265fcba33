"""Command-line interface: `run` starts jobs from a scheduler; `query` and `sql` output results."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from cupel.analytics.identity import rebuild_persons
from cupel.catalog import all_queries
from cupel.plans import (
    backfill,
    bronze,
    daily,
    erasure,
    export,
    history,
    maintenance,
    medallion,
    merges,
    publish,
    recovery,
    replay,
    staging,
)
from cupel.plans.landing_store import take_in_folder
from cupel.session import build_session
from cupel.sources import topic
from cupel.sources.lake import Lake, require_table
from cupel.sources.tables import Table
from cupel.streaming import auto_ingest, capture, drain, forward, loads

# Jobs whose only required argument is the lake.
LAKE_JOBS = {
    "daily": daily.run_daily_chain,
    "ingest": daily.ingest_profiles,
    "publish": publish.publish_responses,
    "bootstrap": medallion.bootstrap_layers,
    "load": medallion.run_medallion,
    "load-strict": recovery.attempt_strict_run,
    "load-guarded": bronze.load_bronze_guarded,
    "backfill": backfill.replay_stage,
    "resume": medallion.resume_medallion,
    "rebuild": medallion.rebuild_silver_and_gold,
    "export": export.export_gold,
    "merge-bronze": merges.merge_into_bronze,
    "merge-gold": merges.merge_into_gold,
    "repair": maintenance.repair_null_ids,
    "replay-quarantine": replay.replay_quarantine,
    "purge-stage": maintenance.purge_stage,
    "purge-gold": maintenance.purge_gold_copies,
    "migrate-ids": maintenance.migrate_to_full_ids,
    "compact": maintenance.compact_lake,
    "stale-files": erasure.files_to_destroy,
    "history": history.rebuild_history,
    "persons": rebuild_persons,
}


def _required(option: str) -> Callable[[Lake, argparse.Namespace], str]:
    def get_value(_lake: Lake, options: argparse.Namespace) -> str:
        return getattr(options, option) or sys.exit(f"{options.name} needs --{option}.")

    return get_value


def _stream_messages(lake: Lake, options: argparse.Namespace) -> DataFrame:
    return (
        topic.stream_kafka(lake.spark, options.kafka)
        if options.kafka
        else lake.topic.stream()
    )


def _get_landing_table(lake: Lake, options: argparse.Namespace) -> Table:
    if options.landing:
        take_in_folder(lake, options.landing)
    return lake.landing


def _files(lake: Lake, options: argparse.Namespace) -> DataFrame:
    return _get_landing_table(lake, options).read()


def _stream_landing_files(lake: Lake, options: argparse.Namespace) -> DataFrame:
    return _get_landing_table(lake, options).stream()


def _read_export_records(lake: Lake, _options: argparse.Namespace) -> DataFrame:
    return require_table(lake.spark, lake.root, "export_records").read()


def _read_id_file(lake: Lake, options: argparse.Namespace) -> DataFrame:
    return (
        lake.spark.read.text(_required("ids")(lake, options))
        .toDF("id")
        .where("id != ''")
    )


# Jobs that take a second argument, each paired with a function that builds it from the CLI options.
JOBS_WITH_INPUT = {
    "capture": (capture.capture_responses, _required("responses")),
    "forward": (forward.forward_messages, _required("kafka")),
    "drain": (drain.drain_topic, _stream_messages),
    "consume": (daily.drain_and_stage, _stream_messages),
    "auto-ingest": (auto_ingest.auto_ingest, _stream_landing_files),
    "refresh": (staging.refresh_stage, _files),
    "bulk-copy": (staging.bulk_copy, _files),
    "reload": (staging.reload_stage, _files),
    "stream-load": (loads.load_stream, lambda lake, _options: lake.stage.stream()),
    "export-delta": (export.export_changes, _read_export_records),
    "erase": (erasure.erase_profiles, _read_id_file),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cupel").setLevel(logging.INFO)
    options.command(options)


def _run_job(options: argparse.Namespace) -> None:
    lake = Lake(build_session(options.master), options.lake)
    if options.name in LAKE_JOBS:
        result = LAKE_JOBS[options.name](lake)
    else:
        job, get_input = JOBS_WITH_INPUT[options.name]
        result = job(lake, get_input(lake, options))
    if isinstance(result, DataFrame):
        result.show(truncate=False)
    elif isinstance(result, list):
        print(*result, sep="\n")
    else:
        print(result)


def _run_query(options: argparse.Namespace) -> None:
    query = all_queries()[options.name]
    _write_or_show(query(build_session(options.master), options.lake), options.output)


def _run_sql(options: argparse.Namespace) -> None:
    lake = Lake(build_session(options.master), options.lake)
    lake.create_views()
    _write_or_show(lake.spark.sql(options.statement), options.output)


def _write_or_show(result: DataFrame, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cupel", description="A customer-profile lakehouse."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=help_text, formatter_class=argparse.RawDescriptionHelpFormatter
        )
        command.set_defaults(command=handler)
        return command

    run = add_command("run", _run_job, "run a job, which changes the lake")
    _add_function_choices(
        run, LAKE_JOBS | {name: job for name, (job, _) in JOBS_WITH_INPUT.items()}
    )
    run.add_argument(
        "--responses", metavar="FOLDER", help="where response bodies are saved"
    )
    run.add_argument(
        "--kafka", metavar="SERVERS", help="the brokers that hold the topic"
    )
    run.add_argument(
        "--landing", metavar="FOLDER", help="first take in this folder's files"
    )
    run.add_argument(
        "--ids", metavar="FILE", help="the full ids to erase, one per line"
    )

    query = add_command(
        "query", _run_query, "compute a result and leave the lake as it is"
    )
    _add_function_choices(query, all_queries())

    sql = add_command("sql", _run_sql, "ask the lake's tables in Spark SQL")
    sql.add_argument("statement")

    for command in (run, query, sql):
        command.add_argument("lake", help="the folder that holds the tables")
        command.add_argument(
            "--master", help="where Spark runs, unless spark-submit says"
        )
    for command in (query, sql):
        command.add_argument(
            "--output", metavar="FOLDER", help="write all rows to this new folder"
        )
    return parser


def _add_function_choices(
    command: argparse.ArgumentParser, choices: Mapping[str, Callable]
) -> None:
    """Add the `name` argument and list each choice's first docstring line in the help epilog."""
    command.add_argument("name", choices=choices, metavar="name")
    lines = (
        f"  {name:30} {inspect.getdoc(f).splitlines()[0]}"
        for name, f in choices.items()
    )
    command.epilog = "\n".join(["names:", *lines])
