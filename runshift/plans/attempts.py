"""Execute a single attempt of a batch. The strategy depends on whether the batch or a server assigns the new IDs."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import cached_property
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runshift.model import (
    FILE_LISTING_SCHEMA,
    RUN_FAULTS_SCHEMA,
    SCHEMAS,
    Tables,
    create_empty_df,
)
from runshift.operators import copies, reports
from runshift.operators.artifacts import get_file_sizes
from runshift.operators.entries import strip_tags, union_all
from runshift.operators.experiments import get_missing_experiments, resolve_experiments
from runshift.operators.outcomes import (
    FILE_STAGE,
    to_faults,
    find_file_faults,
    with_outcomes,
)
from runshift.operators.run_filter import RunFilter
from runshift.operators.skew import salted_join
from runshift.policy import STRICT, Batch, Policy
from runshift.sizes import is_broadcastable, is_known_empty
from runshift.sources.base import StoreError
from runshift.sources.file_trees import list_trees, read_trees
from runshift.sources.server import COPY_TAGS, WITHOUT_FILES, ServerStore
from runshift.sources.tree_copy import copy_trees
from runshift.workspace import (
    run_concurrently,
    get_or_store_number,
    generate_unique_path,
    scratch_space,
    get_checkpoint_root,
    stage,
    write_table,
)

if TYPE_CHECKING:
    from runshift.plans.migration import Migration

log = logging.getLogger(__name__)


@contextmanager
def attempt_at(migration: Migration) -> Iterator[MigrationAttempt]:
    """Yield a migration attempt after validating that the target supports the policy and both stores are readable.

    Staged data is cleaned up when the context exits, even on error; only the report is retained.
    """
    target = migration.target
    policy = migration.policy
    is_server = isinstance(target, ServerStore)
    if policy.keep_history and not target.keeps_history:
        raise StoreError(f"Cannot keep metric histories in {target}")
    if not is_server and target.artifact_root is None:
        raise StoreError(f"Cannot migrate into {target} without an artifact root")
    with scratch_space(target.spark):
        yield ServerAttempt(migration) if is_server else AppendAttempt(migration)


class MigrationAttempt(ABC):
    """Base class for migration steps that share one view of each store: `source`, and `existing` for the target."""

    def __init__(self, migration: Migration):
        self.migration = migration
        self.spark = migration.source.spark
        self.target = migration.target
        self.refused_experiments: DataFrame | None = None
        self.altered_points: DataFrame | None = None
        self.source, self.existing = run_concurrently(
            self.spark, migration.source.read_checked, self.target.read_checked
        )
        self._whole_source = self.source
        self._proposed_batch = (
            self.target.usable_batch(migration.batch, self.source)
            if migration.batch
            else Batch()
        )
        self.folder = generate_unique_path(
            self.spark, f"migration-{self._proposed_batch.id}", migration.report_dir
        )
        log.info("Batch %s reports to %s", self._proposed_batch.id, self.folder)

    @cached_property
    def policy(self) -> Policy:
        """The migration policy, with the reserved prefix inferred from the source tags.

        If the selected runs have no such prefix, inference falls back to the full store. Server sources skip the
        fallback to avoid paginating through the entire server.
        """
        if self.source is self._whole_source or isinstance(
            self.migration.source, ServerStore
        ):
            return self.migration.policy.fitted_to(self.source)
        return self.migration.policy.fitted_to(self.source, self._whole_source)

    @cached_property
    def batch(self) -> Batch:
        """The batch with its first attempt's timestamp, persisted in the target, report or checkpoint directory."""
        batch = self._proposed_batch
        folder = (
            self.target.path
            or self.migration.report_dir
            or get_checkpoint_root(self.spark)
        )
        return replace(
            batch,
            time_ms=get_or_store_number(
                self.spark, folder, f"batch-{batch.id}", batch.time_ms
            ),
        )

    def record(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table to the report directory."""
        return write_table(df, f"{self.folder}/{name}")

    def narrow(self, experiments: DataFrame) -> None:
        """Push the experiment filter down to the source so it can skip runs outside `experiments`."""
        self.source = self.migration.source.narrow(self.source, experiments)

    def map_experiments(self, experiments: DataFrame) -> DataFrame:
        """Map source experiments to target experiments using `resolve_experiments`.

        If the target validates experiments, missing ones are created immediately. Rejected experiments are excluded
        from the mapping and written to `refused_experiments` in the report directory.
        """
        mapping = resolve_experiments(
            experiments,
            self.existing.experiments,
            self.batch,
            self.target.artifact_root or "",
        )
        if not self.target.vets_experiments:
            return mapping
        mapping = stage(mapping)
        responses = self.target.create_experiments(get_missing_experiments(mapping))
        responses = responses.withColumnRenamed("name", "experiment_name")
        rejected = responses.where("error IS NOT NULL").drop("experiment_id")
        self.refused_experiments = self.record("refused_experiments", rejected)
        return (
            mapping.join(responses, "experiment_name", "left")
            .withColumn(
                "target_experiment_id", F.coalesce("matched_id", "experiment_id")
            )
            .where("target_experiment_id IS NOT NULL")
            .select(*mapping.columns)
        )

    def describe_lost_files(self, outcomes: DataFrame) -> DataFrame:
        """Build the `runs_with_lost_files` report. Files are listed for affected runs only, and never read."""
        source = self.migration.source
        affected_runs = outcomes.where("files_lost")
        if self.migration.only_runs:
            files = create_empty_df(self.spark, FILE_LISTING_SCHEMA)
        elif source.keeps_file_trees:
            files = list_trees(affected_runs, source.connect_files)
        else:
            files = get_file_sizes(
                RunFilter(affected_runs).passing(self.source.artifacts)
            )
        experiments = reports.as_source_experiments(self.source.experiments)
        return reports.runs_with_lost_files(
            experiments, affected_runs, files, self._known_faults()
        )

    @abstractmethod
    def decide(self, assigned_runs: DataFrame) -> DataFrame:
        """Execute the steps that can fail per run, and return the runs with their outcomes and target_run_id."""

    @abstractmethod
    def publish(
        self, outcomes: DataFrame, experiment_map: DataFrame | None = None
    ) -> None:
        """Write any remaining data for the new experiments and successful runs to the target."""

    def _known_faults(self) -> DataFrame:
        faults = self.migration.run_faults
        if faults is None:
            return create_empty_df(self.spark, RUN_FAULTS_SCHEMA)
        return (
            faults.where(F.col("stage") != FILE_STAGE)
            if self.migration.only_runs
            else faults
        )

    def _copy_trees(self, runs: DataFrame, faults: DataFrame) -> DataFrame:
        """Copy the files of each fault-free run to its `root`, and return any new faults."""
        source = self.migration.source
        valid_runs = stage(
            _exclude_faulted_runs(runs, faults).select("run_id", "artifact_uri", "root")
        )
        files = (
            list_trees(valid_runs, source.connect_files)
            if source.keeps_file_trees
            else self.source.artifacts
        )
        connections = source.connect_files, self.target.connect_files
        copy_results = copy_trees(
            files,
            valid_runs.drop("artifact_uri"),
            self.target.artifact_root,
            *connections,
        )
        return to_faults(
            copy_results.where("error IS NOT NULL"), FILE_STAGE, F.col("error")
        )

    def _entries(
        self, copied_runs: DataFrame, pending_runs: DataFrame
    ) -> dict[str, DataFrame]:
        """Build the tags, params and metrics to write for `pending_runs`, a subset of `copied_runs`."""
        source = (
            self.migration.source.with_history(self.source)
            if self.policy.keep_history
            else self.source
        )
        return {
            "tags": copies.copy_tags(
                source.tags, pending_runs, self.policy, self.batch, parents=copied_runs
            ),
            "params": copies.copy_params(source.params, pending_runs, self.batch),
            "metrics": copies.copy_metrics(
                source.metrics, pending_runs, self.policy, self.batch
            ),
        }


class AppendAttempt(MigrationAttempt):
    """Appends rows with preassigned IDs. Outcomes are determined first, so no rows are written for failed runs."""

    def decide(self, assigned_runs: DataFrame) -> DataFrame:
        faults = union_all(
            [self._known_faults(), *self.target.refusals(self._offered(assigned_runs))]
        )
        if not self.migration.only_runs:
            faults = faults.unionByName(self._file_faults(assigned_runs, faults))
        outcomes = with_outcomes(assigned_runs, faults, self.policy)
        return outcomes.withColumn(
            "target_run_id", F.when(F.col("ok"), self.batch.run_id("run_id"))
        )

    def publish(
        self, outcomes: DataFrame, experiment_map: DataFrame | None = None
    ) -> None:
        may_be_restart = self.migration.batch is not None
        copied_runs = outcomes.where("ok")
        pending_runs = self._unfinished(copied_runs) if may_be_restart else copied_runs
        tables = self._entries(copied_runs, pending_runs)
        if (altered := self.target.altered_points(tables["metrics"])) is not None:
            self.altered_points = self.record(
                "altered_points", altered.withColumnRenamed("run_id", "target_run_id")
            )
        if not (self.migration.only_runs or self.target.keeps_file_trees):
            runs_with_files = pending_runs.where("NOT files_lost")
            *chunks, tables["artifacts"] = copies.copy_artifacts(
                self.source.artifacts, runs_with_files, self.batch
            )
            for chunk in [
                self._unwritten("artifacts", df, pending_runs) if may_be_restart else df
                for df in chunks
            ]:
                self.target.append(artifacts=chunk)
        if may_be_restart:
            tables = {
                name: self._unwritten(name, df, pending_runs)
                for name, df in tables.items()
            }
        if experiment_map is not None and not self.target.vets_experiments:
            tables["experiments"] = get_missing_experiments(experiment_map)
        self.target.append(
            runs=copies.copy_runs(pending_runs, self.policy, self.batch), **tables
        )

    def _offered(self, assigned_runs: DataFrame) -> Tables:
        """Return the candidate records for the target to validate, still keyed by source run ID."""

        def build_table(name: str) -> DataFrame:
            if name == "runs":
                runs = copies.copy_runs(
                    assigned_runs,
                    self.policy,
                    self.batch,
                    F.col("run_id").alias("source_run_id"),
                )
                return runs.drop("run_id").withColumnRenamed("source_run_id", "run_id")
            return (
                strip_tags(self.source.tags, self.policy.dropped_tags)
                if name == "tags"
                else self.source[name]
            )

        return Tables(build_table)

    def _file_faults(self, assigned_runs: DataFrame, faults: DataFrame) -> DataFrame:
        if self.target.keeps_file_trees:
            return self._copy_trees(
                assigned_runs.withColumn(
                    "root", copies.target_artifact_uri(self.batch)
                ),
                faults,
            )
        if self.migration.source.keeps_file_trees:
            artifacts = read_trees(
                _exclude_faulted_runs(assigned_runs, faults),
                self.migration.source.connect_files,
            )
            self.source = self.source.replace(artifacts=stage(artifacts))
        return find_file_faults(self.source.artifacts)

    def _unfinished(self, runs: DataFrame) -> DataFrame:
        """Exclude runs already published by a previous attempt."""
        published = self.target.already_written("runs").select(
            F.col("run_id").alias("target_run_id")
        )
        return (
            runs
            if is_known_empty(published)
            else stage(runs.join(published, "target_run_id", "left_anti"))
        )

    def _unwritten(
        self, name: str, df: DataFrame, pending_runs: DataFrame
    ) -> DataFrame:
        """Exclude rows that an interrupted attempt already wrote to the target for `pending_runs`.

        Such rows are rare, so a large target is filtered to them first to avoid shuffling `df` in the anti join.
        """
        if name == "metrics" and self.policy.keep_history:
            join_keys = SCHEMAS[name].names
        else:
            join_keys = ["run_id", "path" if name == "artifacts" else "key"]
        written_keys = self.target.already_written(name).select(*join_keys)
        if is_known_empty(written_keys):
            return df
        if not is_broadcastable(written_keys):
            written_keys = stage(
                RunFilter(pending_runs, "target_run_id").members(written_keys)
            )
        return df.join(written_keys, join_keys, "left_anti")


class ServerAttempt(MigrationAttempt):
    """Writes runs to a server in several steps, any of which the server may reject.

    Each step completes for all runs before the next starts: create runs, send entries, copy files, then set statuses.
    A copy that fails partway is marked as deleted, and is resumed when the same batch is rerun. A rerun sends nothing
    for completed copies.
    """

    target: ServerStore

    def decide(self, assigned_runs: DataFrame) -> DataFrame:
        assigned_runs = stage(assigned_runs)
        faults = self._known_faults()
        eligible_runs = with_outcomes(assigned_runs, faults, self.policy).where("ok")
        runs = stage(
            copies.copy_runs(
                eligible_runs,
                self.policy,
                self.batch,
                F.col("run_id").alias("source_run_id"),
            )
        )
        responses = self.target.open_runs(runs)
        keyed_runs = runs.withColumnRenamed("run_id", "copy_key").withColumnRenamed(
            "source_run_id", "run_id"
        )
        create_results = stage(keyed_runs.join(responses, "copy_key"))
        created_runs = create_results.where("error IS NULL").drop("error")
        open_runs = created_runs.where("finished IS NULL")

        create_faults = to_faults(
            create_results.where("error IS NOT NULL"), "create", F.col("error")
        )
        runs_without_files = created_runs.where(F.col("finished") == WITHOUT_FILES)
        prior_file_faults = to_faults(
            runs_without_files, FILE_STAGE, F.lit("lost in an earlier attempt")
        )
        faults = union_all(
            [
                faults,
                create_faults,
                prior_file_faults,
                self._send_entries(created_runs, open_runs),
            ]
        )
        if not self.migration.only_runs:
            runs_with_roots = assigned_runs.join(
                open_runs.select("run_id", "root"), "run_id"
            )
            faults = faults.unionByName(self._copy_trees(runs_with_roots, faults))

        id_map = created_runs.select("run_id", "target_run_id")
        close_errors = self.target.close_runs(
            with_outcomes(open_runs, faults, self.policy)
        ).join(id_map, "target_run_id")
        faults = faults.unionByName(to_faults(close_errors, "status", F.col("error")))
        outcomes = with_outcomes(assigned_runs, faults, self.policy).join(
            id_map, "run_id", "left"
        )
        return outcomes.withColumn(
            "target_run_id", F.when(F.col("ok"), F.col("target_run_id"))
        )

    def publish(
        self, outcomes: DataFrame, experiment_map: DataFrame | None = None
    ) -> None:
        """No-op: on a server, outcomes are only known after writing, so `decide` has already written the runs."""

    def _send_entries(self, created_runs: DataFrame, open_runs: DataFrame) -> DataFrame:
        """Send tags, params and metrics for `open_runs`, a subset of `created_runs`, and return any new faults."""

        def with_server_ids(df: DataFrame, id_col: str) -> DataFrame:
            id_map = created_runs.select(
                F.col("copy_key").alias(id_col), "target_run_id"
            )
            joined = salted_join(df, id_map, id_col, spread_by=F.struct(*df.columns))
            return joined.withColumn(id_col, F.col("target_run_id")).select(*df.columns)

        entries = self._entries(created_runs, open_runs)
        entries["tags"] = tags = strip_tags(entries["tags"], COPY_TAGS)
        if self.policy.relink_parents:
            parent_tags = with_server_ids(
                tags.where(F.col("key") == self.policy.parent_tag), "value"
            )
            entries["tags"] = strip_tags(tags, [self.policy.parent_tag]).unionByName(
                parent_tags
            )
        payloads = {name: with_server_ids(df, "run_id") for name, df in entries.items()}
        rejected = self.target.log_entries(**payloads).withColumnRenamed(
            "run_id", "target_run_id"
        )
        return to_faults(
            rejected.join(open_runs, "target_run_id"), F.col("stage"), F.col("error")
        )


def _exclude_faulted_runs(runs: DataFrame, faults: DataFrame) -> DataFrame:
    return with_outcomes(runs, faults, STRICT).where("ok")
