"""Migrate experiments and runs from one store to another.

All selected experiments and runs are processed together, in a fixed number of Spark actions:

1. Check that both stores are readable.
2. Match experiments by name and persist the mapping, which must not change while the target is being written.
3. Copy artifact files, if the target stores them on a filesystem, and record any errors as faults.
4. Compute and persist each run's outcome.
5. Append experiments, tags, params, metrics and table-backed artifacts concurrently, then append the runs.
6. Commit the results to the report, and record the copies in the ledger if there is one.

Nothing is published for a failed run, and existing target rows are never modified.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import KW_ONLY, dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runshift.model import Tables
from runshift.operators import reports
from runshift.operators.experiments import assign_runs, experiment_location
from runshift.operators.outcomes import get_encountered_faults
from runshift.operators.selection import (
    experiment_by_id,
    filter_runs_by_experiments,
    select_experiments,
    exclude_failed_experiments,
)
from runshift.plans.attempts import MigrationAttempt, attempt_at
from runshift.policy import TOLERANT, Batch, Policy
from runshift.sources.base import Store
from runshift.sources.ledger import Ledger
from runshift.sources.uris import open_store
from runshift.workspace import write_tables_on_success

log = logging.getLogger(__name__)

RunSelector = Callable[[Tables], DataFrame]


@dataclass(frozen=True)
class MigrationReport:
    """The results of a migration. Each table is persisted in `folder` under its attribute name.

    Attributes:
        policy: The effective policy, including the source's reserved prefix if one was configured or detected.
        outcomes: Every attempted source run with its destination, its outcome and, if it is `ok`, its target_run_id.
        failed_experiments: Each selected experiment that was skipped, with its errors and run count.
        runs_with_lost_files: Each run copied without its files, with the cause and the files and bytes not copied.
            None if the policy fails such runs.
        altered_points: Copied metric points that the target's format coerced to a different `stored_value`.
            None if the target can represent every value.
        experiment_map: The source-to-target mapping of the migrated experiments.
        results: Total, successful and failed run counts per migrated experiment. Persisted only after all writes to
            the target have succeeded.
        failed_runs: Each failed run with the stage at which it failed and the error.

    The last three are None when runs were copied into a specified experiment.
    """

    batch: Batch
    folder: str
    policy: Policy
    outcomes: DataFrame
    failed_experiments: DataFrame
    runs_with_lost_files: DataFrame | None = None
    altered_points: DataFrame | None = None
    experiment_map: DataFrame | None = None
    results: DataFrame | None = None
    failed_runs: DataFrame | None = None

    def summary(self) -> str:
        """Return a human-readable summary line that includes every failure count, even if it is zero."""
        total, copied, without_files = self.outcomes.agg(
            F.count("*"), F.count_if("ok"), F.count_if("files_lost")
        ).first()
        return (
            f"Runs copied: {copied} of {total}, failed: {total - copied}, copied without their files: {without_files}. "
            f"Experiments that failed: {self.failed_experiments.count()}."
        )

    def run_map(self, *extra_cols: Column | str) -> DataFrame:
        """Return the source_run_id and target_run_id of each copy, plus `extra_cols` from `outcomes`."""
        return self.outcomes.where("ok").select(
            F.col("run_id").alias("source_run_id"), "target_run_id", *extra_cols
        )

    def faults(self) -> DataFrame:
        """Return run errors as a fault log. Jobs on a dump can use a dry run's log to predict the actual migration."""
        return get_encountered_faults(self.outcomes, self.batch)


@dataclass(frozen=True)
class Migration:
    """A source store, a target store and the settings for migrating between them.

    Attributes:
        policy: Controls what is copied and which errors fail a run.
        batch: Set this to make the migration resumable: rerunning a batch writes only what is missing from the target.
            If unset, each call starts a new batch and copies every run again.
        only_runs: Whether to skip artifact files. If True, no files are read or written and file faults are ignored.
        run_faults: Known errors from a dry run or `find_record_faults`, treated like errors hit during the migration.
        experiment_faults: Experiments to exclude.
        ledger: Records the copies for later audits, repairs and incremental migrations. It is written last; if the
            job stops before then, rerunning the same batch finds the existing copies and records them.
        report_dir: Parent directory for each call's new report folder. Defaults to shared storage.
    """

    source: Store
    target: Store
    _: KW_ONLY
    policy: Policy = TOLERANT
    batch: Batch | None = None
    only_runs: bool = False
    run_faults: DataFrame | None = None
    experiment_faults: DataFrame | None = None
    ledger: Ledger | None = None
    report_dir: str | None = None

    def copy_experiments(
        self,
        *,
        all_experiments: bool = False,
        experiment_id: str | None = None,
        experiment_name: str | None = None,
        among: DataFrame | None = None,
        choose_runs: RunSelector | None = None,
    ) -> MigrationReport:
        """Copy the selected experiments into target experiments of the same name, creating any that are missing.

        Args:
            among: Restricts the selection to the experiment_id values in this DataFrame, such as one migration wave.
            choose_runs: Selects runs from the source tables, whose runs are prefiltered to the migrated experiments.
                Defaults to all runs. Any columns it adds are included in the outcomes.
        """
        with attempt_at(self) as attempt:
            selected = select_experiments(
                attempt.source.experiments,
                all_experiments=all_experiments,
                experiment_id=experiment_id,
                experiment_name=experiment_name,
            )
            if among is not None:
                selected = selected.join(
                    among.select("experiment_id"), "experiment_id", "left_semi"
                )
            if among is not None or not all_experiments:
                attempt.narrow(selected)
            faults = self.experiment_faults
            valid_experiments = (
                selected
                if faults is None
                else exclude_failed_experiments(selected, faults)
            )
            experiment_map = attempt.record(
                "experiment_map", attempt.map_experiments(valid_experiments)
            )
            runs = attempt.source.runs
            if choose_runs:
                migrated_ids = experiment_map.select(
                    F.col("source_experiment_id").alias("experiment_id")
                )
                runs = choose_runs(
                    attempt.source.replace(
                        runs=filter_runs_by_experiments(runs, migrated_ids)
                    )
                )
            outcomes = attempt.record(
                "outcomes", attempt.decide(assign_runs(runs, experiment_map))
            )
            failed_experiments = reports.failed_experiments(
                selected, attempt.source.runs, faults, attempt.refused_experiments
            )
            return self._close(attempt, outcomes, failed_experiments, experiment_map)

    def copy_runs(
        self, target_experiment_id: str, *, choose_runs: RunSelector | None = None
    ) -> MigrationReport:
        """Copy runs from any source experiment into an existing target experiment.

        Raises:
            ValueError: If the target has no experiment with that ID.
        """
        with attempt_at(self) as attempt:
            experiment = experiment_by_id(
                attempt.existing.experiments, target_experiment_id
            ).first()
            experiment_id = F.lit(experiment.experiment_id)
            artifact_location = F.lit(experiment.artifact_location or "")
            target_cols = {
                "target_experiment_id": experiment_id,
                "target_location": experiment_location(
                    experiment_id, artifact_location, self.target.artifact_root or ""
                ),
            }
            runs = choose_runs(attempt.source) if choose_runs else attempt.source.runs
            outcomes = attempt.record(
                "outcomes", attempt.decide(runs.withColumns(target_cols))
            )
            # No experiments are migrated here, so the failed experiments report is empty.
            empty = Tables.of(self.source.spark)
            return self._close(
                attempt,
                outcomes,
                reports.failed_experiments(empty.experiments, empty.runs, None),
            )

    def _close(
        self,
        attempt: MigrationAttempt,
        outcomes: DataFrame,
        failed_experiments: DataFrame,
        experiment_map: DataFrame | None = None,
    ) -> MigrationReport:
        """Publish the copies while staging the final report tables, then record the copies in the ledger."""
        report_tables = {"failed_experiments": failed_experiments}
        if self.policy.tolerate_file_errors:
            report_tables["runs_with_lost_files"] = attempt.describe_lost_files(
                outcomes
            )
        if experiment_map is not None:
            report_tables["failed_runs"] = reports.failed_runs(experiment_map, outcomes)
            report_tables["results"] = reports.results_table(experiment_map, outcomes)
        publish = partial(attempt.publish, outcomes, experiment_map)
        tables = write_tables_on_success(
            self.source.spark, publish, report_tables, attempt.folder
        )
        tables |= {
            "altered_points": attempt.altered_points,
            "experiment_map": experiment_map,
        }
        report = MigrationReport(
            attempt.batch, attempt.folder, attempt.policy, outcomes, **tables
        )
        if self.ledger is not None:
            self.ledger.log(report.run_map(), report.batch)
        return report


def migrate_store(
    source: Store,
    target: Store,
    *,
    all_experiments: bool = False,
    experiment_id: str | None = None,
    experiment_name: str | None = None,
    only_runs: bool = False,
    overwrite: bool = False,
    choose_runs: RunSelector | None = None,
    **settings: Any,
) -> MigrationReport:
    """Copy experiments with their runs and files from `source` to `target` and return a migration report.

    Args:
        all_experiments: Selects all experiments, including deleted ones. Overrides an ID, which overrides a name.
        only_runs: Whether to skip artifact files.
        overwrite: Confirms that existing target experiments may be reused. They are reused regardless and keep their
            runs; use `replace_runs` to discard those runs.
        choose_runs: Selects runs from the source tables. Defaults to all runs.
        settings: Additional keyword arguments for `Migration`.

    Raises:
        StoreError: If a store cannot be read. Raised before any writes.
        ValueError: If no selector is given or it matches nothing. Raised before any writes.
    """
    if not overwrite:
        log.info(
            "Experiments that the target already has are reused, and their runs stay beside the copies"
        )
    return Migration(source, target, only_runs=only_runs, **settings).copy_experiments(
        all_experiments=all_experiments,
        experiment_id=experiment_id,
        experiment_name=experiment_name,
        choose_runs=choose_runs,
    )


def migrate_uris(
    spark: SparkSession,
    source_uri: str,
    target_uri: str,
    *,
    source_options: Mapping[str, Any] | None = None,
    target_options: Mapping[str, Any] | None = None,
    policy: Policy = TOLERANT,
    **settings: Any,
) -> MigrationReport:
    """Run `migrate_store` between two existing stores identified by URI.

    Each store's layout is detected from the contents of its URI, and the reserved tag prefix is inferred from the
    source runs. If no prefix is found and `policy` does not set one, no tags are treated as reserved.

    Args:
        source_options, target_options: Options for `open_store`, such as a token or an artifact root.
        settings: Keyword arguments for `migrate_store`, including the experiment selector.

    Raises:
        StoreError: If a URI is empty, unsupported or unreachable. Raised before any writes.
    """
    source = open_store(spark, source_uri, **(source_options or {}))
    target = open_store(spark, target_uri, create=False, **(target_options or {}))
    return migrate_store(
        source, target, policy=replace(policy, presume_prefix=False), **settings
    )
