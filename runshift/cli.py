"""Command-line interface. Run `python -m runshift ...` locally, or pass the same arguments through spark-submit."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from types import ModuleType
from typing import Any, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from runshift import jobs
from runshift.jobs import streams
from runshift.operators import reports, validation
from runshift.operators.selection import select_experiments
from runshift.plans.checks import verify_copies
from runshift.plans.follow_ups import select_all_except, find_existing_copies
from runshift.plans.migration import migrate_store
from runshift.policy import FULL_HISTORY, NESTED, STRICT, TOLERANT, Batch, Policy
from runshift.session import build_session
from runshift.sources.base import Store, StoreError
from runshift.sources.dump import Dump, take_dump
from runshift.sources.ledger import Ledger
from runshift.sources.uris import open_store
from runshift.workspace import exists

POLICIES = {
    "tolerant": TOLERANT,
    "strict": STRICT,
    "full-history": FULL_HISTORY,
    "nested": NESTED,
}
MAX_DISPLAY_ROWS = 20
# Exit code for a verification that completed but found differences.
EXIT_COPY_MISMATCH = 3

_TYPE_CONVERTERS = {
    int: int,
    float: float,
    bool: json.loads,
    datetime: datetime.fromisoformat,
    Batch: Batch,
    Sequence[str]: lambda text: text.split(","),
}


class CopiesDiffer(Exception):
    """Raised when copies recorded in the ledger are missing or differ from their sources."""


def main(argv: Sequence[str] | None = None) -> None:
    """Runs a CLI command. Invalid argument values and store errors exit with a message and status 1."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.command(options)
    except (StoreError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    except CopiesDiffer as error:
        parser.exit(EXIT_COPY_MISMATCH, f"{parser.prog}: {error}\n")


def get_dump_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Returns the batch jobs that run on a dump, keyed by name."""
    modules = [
        importlib.import_module(f"{jobs.__name__}.{name}") for name in jobs.__all__
    ]
    return {
        name: function
        for module in modules
        for name, function in _get_public_functions(module).items()
    }


def _get_public_functions(module: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="runshift", description="Moves experiment-tracking data between stores."
    )
    subparsers = parser.add_subparsers(required=True)

    migrate = subparsers.add_parser(
        "migrate", help="copy experiments, runs and files from one store to another"
    )
    migrate.set_defaults(command=_migrate)
    _add_store_arguments(migrate)
    _add_policy_arguments(migrate)
    migrate.add_argument(
        "--all-experiments",
        action="store_true",
        help="select every experiment, deleted ones too",
    )
    migrate.add_argument("--experiment-id", help="select one experiment by id")
    migrate.add_argument(
        "--experiment-name", help="select one experiment by its exact name"
    )
    migrate.add_argument(
        "--overwrite",
        action="store_true",
        help="reuse existing experiments without a notice",
    )
    migrate.add_argument(
        "--validate",
        action="store_true",
        help="fail the records that break the data model",
    )
    migrate.add_argument(
        "--batch", type=Batch, help="a name for this migration; give it again to resume"
    )
    migrate.add_argument("--ledger", metavar="FOLDER", help="log the copies there")
    migrate.add_argument(
        "--new-runs-only",
        action="store_true",
        help="skip the runs with a live copy in the ledger",
    )
    migrate.add_argument(
        "--report-dir", help="where the report goes; by default the checkpoint folder"
    )

    verify = subparsers.add_parser(
        "verify", help="compare the logged copies with their sources"
    )
    verify.set_defaults(command=_verify)
    _add_store_arguments(verify)
    _add_policy_arguments(verify)
    verify.add_argument("ledger", help="the folder in which the copies were logged")
    verify.add_argument(
        "--target-experiment-id",
        help="the one experiment that the runs were gathered into, if any",
    )
    verify.add_argument(
        "--report-dir", help="where the report goes; by default the checkpoint folder"
    )

    dump = subparsers.add_parser(
        "dump", help="take a snapshot of both stores, for the jobs to run on"
    )
    dump.set_defaults(command=_dump)
    _add_store_arguments(dump)
    dump.add_argument("data_dir", help="a new folder for the dump")
    dump.add_argument(
        "--ledger", metavar="FOLDER", help="include the copies logged there"
    )
    dump.add_argument(
        "--new-target",
        action="store_true",
        help="start the target if it does not exist yet",
    )

    job = subparsers.add_parser("job", help="run one job over a dump")
    job.set_defaults(command=_run_job)
    job.add_argument(
        "name", choices=get_dump_jobs(), metavar="name", help="as listed by 'jobs'"
    )
    job.add_argument("data_dir", help="the dump's folder")
    job.add_argument(
        "settings", nargs="*", metavar="KEY=VALUE", help="the job's keyword arguments"
    )
    job.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole report as Parquet, rather than show its top",
    )

    follow = subparsers.add_parser(
        "follow", help="run one streaming job on the files that arrive in a folder"
    )
    follow.set_defaults(command=_follow)
    follow.add_argument(
        "name",
        choices=_get_public_functions(streams),
        metavar="name",
        help="as listed by 'jobs'",
    )
    follow.add_argument("data_dir", help="the dump that has the job's fixed tables")
    follow.add_argument(
        "state_dir", help="where the job keeps its checkpoint and its result"
    )
    follow.add_argument(
        "inboxes",
        nargs="+",
        help="a folder of arriving Parquet files for each of the job's inputs",
    )
    follow.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, rather than stop once caught up",
    )

    subparsers.add_parser("jobs", help="list the jobs over a dump").set_defaults(
        command=_list_jobs
    )
    return parser


def _add_store_arguments(parser: argparse.ArgumentParser) -> None:
    for side in ("source", "target"):
        parser.add_argument(
            side,
            help=f"the {side} store: a folder, tree:FOLDER, json:FOLDER, a database or an API",
        )
        parser.add_argument(
            f"--{side}-token-variable",
            metavar="NAME",
            help="environment variable with its token",
        )
        parser.add_argument(
            f"--{side}-options",
            metavar="JSON",
            type=json.loads,
            default={},
            help="options such as artifact_root",
        )
    parser.add_argument("--only-runs", action="store_true", help="leave files alone")


def _add_policy_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--policy",
        choices=POLICIES,
        default="tolerant",
        help="what copies keep and what fails them",
    )
    parser.add_argument(
        "--reserved-prefix",
        help="the prefix of the source's own tags; by default it is found out",
    )
    parser.add_argument(
        "--drop-tag",
        metavar="KEY",
        action="append",
        default=[],
        help="one more tag to leave behind",
    )


def _migrate(options: argparse.Namespace) -> None:
    if options.new_runs_only and not options.ledger:
        raise ValueError("--new-runs-only needs a --ledger")
    spark = build_session()
    source = _open_store(spark, options, "source")
    tables = source.read_checked()
    selectors = {
        name: getattr(options, name)
        for name in ("all_experiments", "experiment_id", "experiment_name")
    }
    selected_experiments = select_experiments(tables.experiments, **selectors)
    target = _open_store(spark, options, "target", create=True)
    ledger = Ledger(spark, options.ledger) if options.ledger else None
    report = migrate_store(
        source,
        target,
        **selectors,
        only_runs=options.only_runs,
        overwrite=options.overwrite,
        choose_runs=(
            select_all_except(find_existing_copies(target, ledger))
            if options.new_runs_only
            else None
        ),
        policy=_policy(options),
        ledger=ledger,
        batch=options.batch,
        report_dir=options.report_dir,
        run_faults=validation.find_record_faults(tables) if options.validate else None,
        experiment_faults=(
            validation.find_naming_faults(tables.experiments)
            if options.validate
            else None
        ),
    )
    experiment_columns = [
        "experiment_name",
        "source_experiment_id",
        "target_experiment_id",
    ]
    report.results.select(*experiment_columns, reports.summary_line()).show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    reports.compute_job_totals(selected_experiments, report.results).show()
    issue_reports = {
        "Experiments that were left out": report.failed_experiments,
        "Runs that failed": report.failed_runs,
        "Runs that arrived without their files": report.runs_with_lost_files,
        "Metric points that the target holds with another value": report.altered_points,
    }
    for title, df in issue_reports.items():
        if df is not None and (count := df.count()):
            print(f"{title}: {count}")
            df.show(MAX_DISPLAY_ROWS, truncate=False)
    print(report.summary())
    print(f"The full report is in {report.folder}")


def _verify(options: argparse.Namespace) -> None:
    spark = build_session()
    source = _open_store(spark, options, "source")
    target = _open_store(spark, options, "target")
    settings = {
        name: getattr(options, name)
        for name in ("only_runs", "target_experiment_id", "report_dir")
    }
    report = verify_copies(
        source,
        target,
        _read_ledger(spark, options.ledger),
        policy=_policy(options),
        **settings,
    )
    report.copies.groupBy("verdict").count().show()
    print(f"The full report is in {report.folder}")
    if not report.copies.where("verdict IN ('different', 'target_gone')").isEmpty():
        raise CopiesDiffer("Some copies are missing or differ from their sources")


def _dump(options: argparse.Namespace) -> None:
    spark = build_session()
    logs = (
        {"copy_ledger": _read_ledger(spark, options.ledger)} if options.ledger else {}
    )
    source = _open_store(spark, options, "source")
    target = _open_store(spark, options, "target", create=options.new_target)
    take_dump(source, target, options.data_dir, only_runs=options.only_runs, **logs)


def _open_store(
    spark: SparkSession, options: argparse.Namespace, side: str, *, create: bool = False
) -> Store:
    """Opens the store for `side` ('source' or 'target') using that side's options and token."""
    store_options: dict[str, Any] = dict(getattr(options, f"{side}_options"))
    if token_env_var := getattr(options, f"{side}_token_variable"):
        if token_env_var not in os.environ:
            raise ValueError(f"The environment variable {token_env_var} is not set")
        store_options["token"] = os.environ[token_env_var]
    return open_store(spark, getattr(options, side), create=create, **store_options)


def _policy(options: argparse.Namespace) -> Policy:
    policy = POLICIES[options.policy]
    if options.reserved_prefix:
        policy = policy.with_reserved_prefix(options.reserved_prefix)
    return replace(policy, dropped_tags=(*policy.dropped_tags, *options.drop_tag))


def _read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    if not exists(spark, ledger_dir):
        raise ValueError(f"There is no ledger in {ledger_dir}")
    return Ledger(spark, ledger_dir).read()


def _run_job(options: argparse.Namespace) -> None:
    job = get_dump_jobs()[options.name]
    type_hints, settings = get_type_hints(job), {}
    for key, _, raw_value in (setting.partition("=") for setting in options.settings):
        if key not in _get_keyword_only_args(job):
            raise ValueError(
                f"{options.name} has no setting {key!r}; it has: {', '.join(_get_keyword_only_args(job)) or 'none'}"
            )
        settings[key] = _TYPE_CONVERTERS.get(type_hints[key], str)(raw_value)
    report = job(build_session(), options.data_dir, **settings)
    if options.save:
        report.write.parquet(options.save)
    else:
        report.show(MAX_DISPLAY_ROWS, truncate=60)


def _follow(options: argparse.Namespace) -> None:
    job = _get_public_functions(streams)[options.name](
        Dump(build_session(), options.data_dir), options.state_dir
    )
    job.follow(*options.inboxes, every=options.every).awaitTermination()
    job.result().show(MAX_DISPLAY_ROWS, truncate=60)


def _list_jobs(options: argparse.Namespace) -> None:
    for command, functions in (
        ("job", get_dump_jobs()),
        ("follow", _get_public_functions(streams)),
    ):
        for name, function in functions.items():
            print(
                " ".join(
                    [
                        command,
                        name,
                        *[f"[{key}=]" for key in _get_keyword_only_args(function)],
                    ]
                )
            )
            print(f"    {inspect.getdoc(function).splitlines()[0]}")


def _get_keyword_only_args(job: Callable[..., DataFrame]) -> list[str]:
    return inspect.getfullargspec(job).kwonlyargs
