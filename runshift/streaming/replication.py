"""Streaming replication from a live source to a target."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runshift.model import (
    DELIVERIES_SCHEMA,
    DOUBLE,
    ENTRY_KINDS,
    LONG,
    SCHEMAS,
    TEXT,
    TIMESTAMP,
    Tables,
    struct_of,
)
from runshift.operators import documents
from runshift.operators.copies import copy_runs
from runshift.operators.entries import flatten_runs, latest_points, strip_tags
from runshift.operators.experiments import (
    assign_runs,
    get_missing_experiments,
    resolve_experiments,
    with_experiment_name,
)
from runshift.operators.inventory import count_rows, with_counts
from runshift.policy import FULL_HISTORY, Batch, Policy
from runshift.streaming.job import StreamJob
from runshift.streaming.upserts import UpsertTable, latest_per_key
from runshift.workspace import run_concurrently, stage


class LatestMetrics(StreamJob):
    """Track the latest point per run and key from a stream of metric points, regardless of arrival order."""

    inputs = (SCHEMAS["metrics"],)

    def __init__(self, spark: SparkSession, folder: str):
        schema = struct_of(
            run_id=TEXT, key=TEXT, step=LONG, logged_time=LONG, value=DOUBLE
        )
        super().__init__(spark, folder, schema, latest_per_key("run_id", "key"))

    def changes(self, metrics: DataFrame) -> DataFrame:
        return latest_points(metrics)


class RunReplication(StreamJob):
    """Replicate the latest valid snapshot of each run from a stream of delivered documents, keeping one copy per run.

    Every stored row references its source snapshot. Reads return each run's latest snapshot and only the entries of
    that snapshot. As a result, late-arriving older snapshots have no effect, key deletions are propagated, and a
    micro-batch never reads the existing runs.

    Args:
        target_experiments: The target's initial experiments. Missing ones are created once per name.
        batch: Generates the new IDs. Must be the same across restarts.
        policy: What copies preserve. Defaults to both timestamps and the lifecycle stage, but not the store tags.
        source_runs: The known runs, used to distribute a large experiment's deliveries across tasks.
    """

    inputs = (DELIVERIES_SCHEMA,)
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        source_experiments: DataFrame,
        target_experiments: DataFrame,
        batch: Batch,
        policy: Policy = FULL_HISTORY,
        source_runs: DataFrame | None = None,
    ):
        def extend_schema(name: str, **fields) -> StructType:
            return StructType(SCHEMAS[name].fields + struct_of(**fields).fields)

        runs_schema = extend_schema(
            "runs", source_run_id=TEXT, exported_at=TIMESTAMP, delivery_id=LONG
        )
        super().__init__(
            spark, folder, runs_schema, latest_per_key("run_id", by=documents.version())
        )
        self._source_experiments = source_experiments
        self._source_runs = source_runs
        self._first_experiments = target_experiments
        self._batch = batch
        self._policy = policy
        self._created = UpsertTable(
            spark,
            f"{folder}/experiments",
            SCHEMAS["experiments"],
            latest_per_key("name"),
        )
        self._entries = {
            name: UpsertTable(
                spark,
                f"{folder}/{name}",
                extend_schema(name, delivery_id=LONG),
                self._current_entries,
            )
            for name in ENTRY_KINDS
        }
        quarantine_schema = struct_of(delivery_id=LONG, reason=TEXT, body=TEXT)
        self.quarantine = UpsertTable(
            spark,
            f"{folder}/quarantine",
            quarantine_schema,
            latest_per_key("delivery_id"),
        )

    def changes(self, deliveries: DataFrame) -> DataFrame:
        return documents.classify_deliveries(
            deliveries, self._source_experiments, self._source_runs
        )

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        classified_df = stage(rows)
        snapshots_df = documents.get_valid_snapshots(classified_df)
        experiment_map_df = stage(self._map_experiments(snapshots_df))
        assigned_df = assign_runs(
            documents.get_latest_snapshots(snapshots_df), experiment_map_df
        )
        passthrough_columns = [
            F.col("run_id").alias("source_run_id"),
            "exported_at",
            "delivery_id",
            *ENTRY_KINDS,
        ]
        copies_df = stage(
            copy_runs(assigned_df, self._policy, self._batch, *passthrough_columns)
        )

        flattened_tables = flatten_runs(copies_df, carry=["delivery_id"])
        flattened_tables["tags"] = strip_tags(
            flattened_tables["tags"], self._policy.dropped_tags
        )
        run_concurrently(
            self.spark,
            partial(
                self.quarantine.upsert,
                documents.get_rejected_deliveries(classified_df),
                batch_id,
            ),
            partial(
                self._created.upsert,
                get_missing_experiments(experiment_map_df),
                batch_id,
            ),
            *[
                partial(table.upsert, flattened_tables[name], batch_id)
                for name, table in self._entries.items()
            ],
        )
        self.table.upsert(copies_df, batch_id)

    def target(self) -> Tables:
        """Return the current state of the target tables."""
        entries = {
            name: table.read().drop("delivery_id")
            for name, table in self._entries.items()
        }
        runs_df = self.table.read().select(*SCHEMAS["runs"].names)
        return Tables.of(
            self.spark, experiments=self._experiments(), runs=runs_df, **entries
        )

    def result(self) -> DataFrame:
        """Return each replicated run's source and target IDs, delivery ID, experiment name, status and key counts."""
        target = self.target()
        runs_df = with_experiment_name(stage(self.table.read()), target.experiments)
        counts_df = count_rows(**{name: target[name] for name in ENTRY_KINDS})
        return with_counts(runs_df, counts_df).select(
            "source_run_id",
            F.col("run_id").alias("target_run_id"),
            "delivery_id",
            "experiment_name",
            "status",
            *ENTRY_KINDS,
        )

    def _experiments(self) -> DataFrame:
        return self._first_experiments.unionByName(self._created.read())

    def _map_experiments(self, snapshots: DataFrame) -> DataFrame:
        referenced_df = self._source_experiments.join(
            snapshots.select("experiment_id").distinct(), "experiment_id"
        )
        return resolve_experiments(
            referenced_df, self._experiments(), self._batch, f"{self.folder}/files"
        )

    def _current_entries(self, entries: DataFrame) -> DataFrame:
        current_df = entries.join(
            self.table.read(), ["run_id", "delivery_id"], "left_semi"
        )
        return current_df.dropDuplicates(["run_id", "delivery_id", "key"])
