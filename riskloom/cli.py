"""Payment risk jobs on Spark."""

import argparse
import inspect
import logging
import os
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import discover_table_jobs
from riskloom.operators import reports
from riskloom.operators.quality import CARD_ROW_COUNT_THRESHOLD, QualityError
from riskloom.plans import audit, inputs, nightly, replay, retention
from riskloom.session import build_session
from riskloom.sources import layout
from riskloom.sources.http_services import json_endpoint
from riskloom.sources.lakehouse import TRANSACTION_GOLD, Lakehouse, MissingTableError
from riskloom.sources.tables import read_table
from riskloom.streaming.ingest import LandingIngest

# Read secrets from the environment to keep them out of process lists and shell history.
SALT_VARIABLE = "RISKLOOM_SALT"
TOKEN_VARIABLE = "RISKLOOM_TOKEN"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and either save the result or print its first rows."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in discover_table_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    if options.command == "run":
        try:
            options.parameters = build_job_parameters(
                discover_table_jobs()[options.job], _parse_settings(options)
            )
        except ValueError as exc:
            parser.error(str(exc))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    try:
        result_df = options.perform(
            build_session(f"riskloom {options.command}"), options
        )
    except (QualityError, MissingTableError) as exc:
        parser.exit(1, f"riskloom: {exc}\n")
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.show, truncate=60)


def build_job_parameters(
    job: Callable, settings: Mapping[str, str]
) -> dict[str, object]:
    """Convert string settings into typed keyword arguments for a job.

    Each key must match a job parameter or a field of the job's rules or limits dataclass.
    """
    remaining, kwargs = dict(settings), {}
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        param_type = parameter.annotation
        if is_dataclass(param_type):
            provided_fields = [
                field for field in fields(param_type) if field.name in remaining
            ]
            overrides = {
                field.name: _parse_setting_value(remaining.pop(field.name), field.type)
                for field in provided_fields
            }
            kwargs[name] = replace(parameter.default, **overrides)
        elif name == "salt":
            kwargs[name] = os.environ.get(SALT_VARIABLE)
            if not kwargs[name]:
                raise ValueError(f"{job.__name__} needs a secret in {SALT_VARIABLE}")
        elif name == "endpoint" and name in remaining:
            token = os.environ.get(TOKEN_VARIABLE)
            headers = {"Authorization": f"Bearer {token}"} if token else {}
            kwargs[name] = json_endpoint(remaining.pop(name), headers)
        elif name in remaining:
            kwargs[name] = _parse_setting_value(remaining.pop(name), param_type)
        elif parameter.default is parameter.empty:
            raise ValueError(f"{job.__name__} needs --set {name}=...")
    if remaining:
        raise ValueError(f"{job.__name__} does not take {', '.join(remaining)}")
    return kwargs


def _parse_setting_value(text: str, kind) -> object:
    if typing.get_origin(kind) is Sequence:
        return [
            _parse_setting_value(item, *typing.get_args(kind))
            for item in text.split(",")
            if item
        ]
    if kind is datetime:
        timestamp = datetime.fromisoformat(text)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    if kind is date:
        return date.fromisoformat(text)
    if kind is timedelta:
        return timedelta(seconds=float(text))
    if kind is bool and text in ("true", "false"):
        return text == "true"
    if kind in (int, float):
        return kind(text)
    if kind in (str, str | None):
        return text
    raise ValueError(f"cannot use {text!r} here")


def _parse_settings(options: argparse.Namespace) -> dict[str, str]:
    pairs = (setting.partition("=") for setting in options.set)
    settings = {name: value for name, _, value in pairs}
    return {**settings, "out_dir": options.out} if options.out else settings


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return discover_table_jobs()[options.job](spark, options.data, **options.parameters)


def _nightly(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return nightly.run_nightly(
        Lakehouse.at(spark, options.out),
        options.cards,
        options.transactions,
        read_table(spark, options.data, "feature_loads"),
        options.run_id,
        read_table(spark, options.data, "model_runs"),
        options.card_row_floor,
        discard_changes=options.discard_changes,
    )


def _replay_days(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    lake = Lakehouse.at(spark, options.out)
    gold_df = lake.read(TRANSACTION_GOLD)
    feature_store = inputs.feature_store(spark, options.data)
    results_table = layout.daily_results(spark, lake.root)
    replay.replay_days(
        gold_df, feature_store, results_table, options.first, options.last, options.redo
    )
    return reports.daily_decisions(results_table.read()).orderBy(
        "transaction_date", "decision"
    )


def _decide_bronze(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    feature_store = inputs.feature_store(spark, options.data)
    return reports.decision_share(
        replay.decide_bronze(Lakehouse.at(spark, options.out), feature_store)
    )


def _archive(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    lake = Lakehouse.at(spark, options.out)
    retention.archive_bronze(lake, options.as_of, options.hot_days)
    return retention.rows_by_tier(lake).groupBy("tier").count().orderBy("tier")


def _load_audit_log(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    events_df = audit.load_daily_folders(spark, options.log, options.out)
    return events_df.groupBy("log_date").count().orderBy("log_date")


def _compact_audit_log(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    weekly_table = layout.weekly_audit_log(spark, options.out)
    audit.compact_audit_log(options.log, weekly_table)
    return audit.weekly_summary(weekly_table).orderBy("week_start")


def _ingest_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = LandingIngest(Lakehouse.at(spark, options.out))
    job.start(options.landing, options.interval).awaitTermination()
    return job.daily_totals().orderBy("transaction_date")


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    Lakehouse.at(spark, options.out).attach()
    return spark.sql(options.statement)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the jobs that 'run' takes")

    def add_command(
        name: str, handler: Callable, description: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(perform=handler)
        subparser.add_argument(
            "--out", required=name != "run", help="folder for the job's tables"
        )
        subparser.add_argument(
            "--show", type=int, default=30, help="number of result rows to print"
        )
        subparser.add_argument(
            "--save", help="new Parquet folder for the result, instead of printing"
        )
        return subparser

    run_parser = add_command("run", _run, "run a job over a folder of input tables")
    run_parser.add_argument("job", choices=discover_table_jobs(), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of input tables")
    run_parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")

    nightly_parser = add_command(
        "nightly", _nightly, "build all layers, the baseline and the replay from CSV"
    )
    nightly_parser.add_argument(
        "--cards", required=True, help="card CSV file or folder"
    )
    nightly_parser.add_argument(
        "--transactions", required=True, help="transaction CSV file or folder"
    )
    nightly_parser.add_argument(
        "--data", required=True, help="folder with feature_loads and model_runs"
    )
    nightly_parser.add_argument(
        "--run-id", default=str(datetime.now(UTC).date()), help="repeat to resume"
    )
    nightly_parser.add_argument(
        "--card-row-floor", type=int, default=CARD_ROW_COUNT_THRESHOLD
    )
    nightly_parser.add_argument(
        "--discard-changes", action="store_true", help="reload an amended bronze"
    )

    decide_parser = add_command(
        "decide-bronze", _decide_bronze, "update gold and decide the stored bronze"
    )
    decide_parser.add_argument(
        "--data", required=True, help="folder with feature_loads"
    )

    archive_parser = add_command(
        "archive", _archive, "move old bronze transactions to the archive"
    )
    archive_parser.add_argument("--as-of", type=date.fromisoformat, required=True)
    archive_parser.add_argument("--hot-days", type=int, default=retention.HOT_DAYS)

    replay_parser = add_command(
        "replay-days", _replay_days, "decide the gold dates that are new or changed"
    )
    replay_parser.add_argument(
        "--data", required=True, help="folder with feature_loads"
    )
    replay_parser.add_argument("--first", type=date.fromisoformat)
    replay_parser.add_argument("--last", type=date.fromisoformat)
    replay_parser.add_argument(
        "--redo", action="store_true", help="also decide the dates that are done"
    )

    load_parser = add_command(
        "load-audit-log", _load_audit_log, "load daily log files into the events table"
    )
    load_parser.add_argument("--log", required=True, help="root of the daily folders")

    compact_parser = add_command(
        "compact-audit-log", _compact_audit_log, "copy daily log files into weeks"
    )
    compact_parser.add_argument(
        "--log", required=True, help="root of the daily folders"
    )

    ingest_parser = add_command(
        "ingest-stream", _ingest_stream, "load transaction CSV files as they land"
    )
    ingest_parser.add_argument(
        "--landing", required=True, help="folder in which the files land"
    )
    ingest_parser.add_argument(
        "--interval", help="keep running this often, such as '1 minute'"
    )

    sql_parser = add_command(
        "sql", _sql, "query the stored layers, such as gold.cc_features, with Spark SQL"
    )
    sql_parser.add_argument("statement")
    return parser
