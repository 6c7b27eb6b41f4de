"""Streaming monitors for migration throughput, progress, faults, lag and unfinished runs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runshift.model import (
    DELIVERIES_SCHEMA,
    LEDGER_SCHEMA,
    LONG,
    RUN_FAULTS_SCHEMA,
    SCHEMAS,
    TEXT,
    TIMESTAMP,
    Tables,
    struct_of,
)
from runshift.operators.documents import classify_deliveries, get_valid_snapshots
from runshift.operators.inventory import sum_per_experiment
from runshift.operators.skew import salted_join
from runshift.streaming.job import StreamJob, with_first_seen_flag
from runshift.streaming.upserts import latest_per_key
from runshift.workspace import stage


class CopyThroughput(StreamJob):
    """Aggregate a stream of ledger entries into copy counts and durations per batch and UTC hour."""

    inputs = (LEDGER_SCHEMA,)

    def __init__(self, spark: SparkSession, folder: str):
        schema = struct_of(
            batch_id=TEXT,
            hour_start=TIMESTAMP,
            copies=LONG,
            timed_copies=LONG,
            total_ms=LONG,
            slowest_ms=LONG,
        )
        super().__init__(
            spark, folder, schema, latest_per_key("batch_id", "hour_start")
        )

    def changes(self, ledger: DataFrame) -> DataFrame:
        return (
            ledger.dropDuplicates(["target_run_id"])
            .groupBy(
                "batch_id",
                _window_start("copied_at", timedelta(hours=1)).alias("hour_start"),
            )
            .agg(
                F.count("*").alias("copies"),
                F.count("duration_ms").alias("timed_copies"),
                F.sum("duration_ms").alias("total_ms"),
                F.max("duration_ms").alias("slowest_ms"),
            )
        )


class MigrationProgress(StreamJob):
    """Count copied and remaining runs per experiment of a static `source`, from a stream of ledger entries.

    Entries are aggregated to one row per run before any join, however often a run was copied. Each micro-batch then
    adds only its newly seen runs to the stored counts, which avoids a full recount.
    """

    inputs = (LEDGER_SCHEMA,)

    def __init__(self, spark: SparkSession, folder: str, source: Tables):
        schema = struct_of(
            experiment_id=TEXT,
            total_runs=LONG,
            copied_runs=LONG,
            remaining_runs=LONG,
            last_copied_at=TIMESTAMP,
        )
        super().__init__(spark, folder, schema, latest_per_key("experiment_id"))
        self._source = source

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        experiments_df = self._source.experiments.select("experiment_id")
        totals_df = sum_per_experiment(
            experiments_df, self._source.runs, total_runs=F.lit(1), copied_runs=F.lit(0)
        )
        self._store(
            totals_df.withColumn("last_copied_at", F.lit(None).cast("timestamp")),
            batch_id=-1,
        )
        return super().start(*streams, every=every)

    def changes(self, ledger: DataFrame) -> DataFrame:
        # In a streaming query, current_timestamp() is the micro-batch timestamp, which is stable across retries.
        return (
            ledger.withColumn("read_at", F.current_timestamp())
            .groupBy(F.col("source_run_id").alias("run_id"))
            .agg(
                F.max("copied_at").alias("copied_at"),
                (F.min("read_at") == F.max("read_at")).alias("is_new"),
            )
        )

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        deltas_df = (
            _with_experiment_id(rows, self._source.runs)
            .groupBy("experiment_id")
            .agg(
                F.count_if("is_new").alias("new_runs"),
                F.max("copied_at").alias("copied_at"),
            )
        )
        updates = {
            "copied_runs": F.col("copied_runs") + F.col("new_runs"),
            "last_copied_at": F.greatest("last_copied_at", "copied_at"),
        }
        self._store(
            self.table.read(before=batch_id)
            .join(deltas_df, "experiment_id")
            .withColumns(updates),
            batch_id,
        )

    def _store(self, counts: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            counts.withColumn(
                "remaining_runs", F.col("total_runs") - F.col("copied_runs")
            ),
            batch_id,
        )


class FaultBursts(StreamJob):
    """Sessionize a stream of run faults into bursts per experiment. A burst ends after more than `gap` without a fault.

    A session window would put an experiment's entire outage in one task and needs a watermark, which drops late rows.
    Instead, each run's faults are counted in tumbling windows of length `gap`. All faults in a window belong to one
    burst, so bursts are built by merging windows, whose number is bounded by the time range rather than data volume.
    """

    inputs = (RUN_FAULTS_SCHEMA,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        runs: DataFrame,
        gap: timedelta = timedelta(minutes=10),
    ):
        schema = struct_of(
            experiment_id=TEXT,
            period=TIMESTAMP,
            run_id=TEXT,
            first_at=TIMESTAMP,
            last_at=TIMESTAMP,
            faults=LONG,
        )
        super().__init__(
            spark, folder, schema, latest_per_key("experiment_id", "period", "run_id")
        )
        self._runs = runs
        self._gap = gap

    def changes(self, faults: DataFrame) -> DataFrame:
        time_bounds = [
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
        ]
        period = _window_start("logged_at", self._gap).alias("period")
        return (
            faults.dropDuplicates()
            .groupBy("run_id", period)
            .agg(*time_bounds, F.count("*").alias("faults"))
        )

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        self.table.upsert(_with_experiment_id(rows, self._runs), batch_id)

    def result(self) -> DataFrame:
        """Return experiment_id, first_at, last_at, the fault count and the distinct run count for each burst."""
        counts_df = self.table.read()
        period_key = ["experiment_id", "period"]
        time_bounds = [
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        ]
        window = Window.partitionBy("experiment_id").orderBy("period")
        is_new_burst = F.unix_micros("first_at") - F.unix_micros(
            F.lag("last_at").over(window)
        ) > _to_microseconds(self._gap)
        bursts_df = (
            counts_df.groupBy(*period_key)
            .agg(*time_bounds)
            .withColumn("opens_burst", is_new_burst)
            .select(*period_key, F.count_if("opens_burst").over(window).alias("burst"))
        )
        return (
            salted_join(counts_df, bursts_df, period_key, spread_by="run_id")
            .groupBy("experiment_id", "burst")
            .agg(
                *time_bounds,
                F.sum("faults").alias("faults"),
                F.count_distinct("run_id").alias("runs"),
            )
            .drop("burst")
        )


class CopyLag(StreamJob):
    """Join streams of source runs and ledger entries to find each ended run's earliest copy within `deadline`.

    Args:
        num_salts: Number of salt buckets for a run's copies. Each run is replicated this many times in the join state.
    """

    inputs = (SCHEMAS["runs"], LEDGER_SCHEMA)
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        deadline: timedelta = timedelta(days=90),
        num_salts: int = 4,
    ):
        schema = struct_of(
            run_id=TEXT,
            experiment_id=TEXT,
            copied_at=TIMESTAMP,
            target_run_id=TEXT,
            lag_ms=LONG,
        )
        super().__init__(spark, folder, schema, _get_earliest_copies)
        self._deadline_ms = deadline // timedelta(milliseconds=1)
        self._salts = num_salts

    def changes(self, runs: DataFrame, ledger: DataFrame) -> DataFrame:
        """Emit one row when a run ends, and one for each of its copies made within the deadline."""
        ended_runs_df = runs.where("end_time IS NOT NULL").select(
            "run_id", "experiment_id", "end_time"
        )
        salt = F.pmod(F.hash("target_run_id"), F.lit(self._salts)).alias("salt")
        copies_df = ledger.select(
            F.col("source_run_id").alias("run_id"), "target_run_id", "copied_at", salt
        )
        within_deadline_df = (
            ended_runs_df.withColumn("salt", F.explode(F.lit(list(range(self._salts)))))
            .join(copies_df, ["run_id", "salt"])
            .withColumn(
                "lag_ms", F.try_subtract(F.unix_millis("copied_at"), "end_time")
            )
            .where(F.col("lag_ms").between(0, self._deadline_ms))
        )
        return within_deadline_df.unionByName(ended_runs_df, allowMissingColumns=True)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        self.table.upsert(_get_earliest_copies(rows), batch_id)

    def result(self) -> DataFrame:
        """Return run_id, experiment_id, target_run_id and lag_ms. The last two are null if no copy met the deadline."""
        return self.table.read().drop("copied_at")


class UnfinishedRuns(StreamJob):
    """Track runs whose latest snapshot is 'RUNNING', from a stream of delivered documents.

    A run is `stalled` if its latest snapshot is more than `stall_timeout` older than the latest snapshot of any run.
    The known `runs` determine how many tasks a large experiment's deliveries are distributed across.
    """

    inputs = (DELIVERIES_SCHEMA,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        experiments: DataFrame,
        stall_timeout: timedelta = timedelta(hours=24),
        runs: DataFrame | None = None,
    ):
        schema = struct_of(
            run_id=TEXT,
            experiment_id=TEXT,
            status=TEXT,
            snapshots=LONG,
            last_seen=TIMESTAMP,
        )
        super().__init__(spark, folder, schema, latest_per_key("run_id"))
        self._experiments = experiments
        self._patience = stall_timeout
        self._runs = runs

    def changes(self, deliveries: DataFrame) -> DataFrame:
        state_columns = ["exported_at", "delivery_id", "experiment_id", "status"]
        classified_df = classify_deliveries(deliveries, self._experiments, self._runs)
        snapshots_df = get_valid_snapshots(classified_df).select(
            "run_id", *state_columns
        )
        return (
            with_first_seen_flag(snapshots_df, "run_id", "exported_at")
            .groupBy("run_id")
            .agg(
                F.max(F.struct(*state_columns)).alias("newest"),
                F.count_if("is_first").alias("snapshots"),
            )
            .select("run_id", "newest.*", "snapshots")
            .withColumnRenamed("exported_at", "last_seen")
        )

    def result(self) -> DataFrame:
        """Return run_id, experiment_id, the number of distinct `snapshots`, last_seen and stalled."""
        runs_df = self.table.read()
        idle_micros = runs_df.agg(
            F.unix_micros(F.max("last_seen"))
        ).scalar() - F.unix_micros("last_seen")
        return (
            runs_df.where("status = 'RUNNING'")
            .drop("status")
            .withColumn("stalled", idle_micros > _to_microseconds(self._patience))
        )


def _with_experiment_id(batch_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Add experiment_id by joining to `runs`, dropping rows of unknown runs.

    The batch is staged first so Spark can broadcast it when it is small and avoid shuffling `runs`.
    """
    return stage(batch_df).join(runs.select("run_id", "experiment_id"), "run_id")


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _window_start(time_column: str, duration: timedelta) -> Column:
    """Return the start of a timestamp's epoch-aligned tumbling window, independent of the session time zone."""
    micros = F.unix_micros(time_column)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(_to_microseconds(duration)))
    )


def _get_earliest_copies(rows: DataFrame) -> DataFrame:
    value_struct = F.struct(
        *[name for name in rows.columns if name not in ("run_id", "experiment_id")]
    )
    earliest_copy = F.min_by(
        value_struct, F.struct(F.isnull("copied_at"), "copied_at", "target_run_id")
    ).alias("copy")
    return (
        rows.groupBy("run_id", "experiment_id")
        .agg(earliest_copy)
        .select("run_id", "experiment_id", "copy.*")
    )
