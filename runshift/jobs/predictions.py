"""Prediction jobs trained on a dump's logs. Each job trains on earlier data and holds out the rest for testing."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runshift.learning import durations, failures, linkage
from runshift.operators.inventory import with_counts
from runshift.sources.dump import Dump
from runshift.workspace import run_concurrently, stage

RUN_TRAINING_CUTOFF = datetime(2025, 4, 1, tzinfo=UTC)
COPY_TRAINING_CUTOFF = datetime(2025, 6, 1, tzinfo=UTC)


def predict_copy_failure(
    spark: SparkSession, data_dir: str, *, train_before: datetime = RUN_TRAINING_CUTOFF
) -> DataFrame:
    """Predicts each run's fault risk, training on trial migration results for runs started before `train_before`.

    Returns:
        One row per source run: run_id, the `faulty` label, whether it was `held_out` of training, and a `risk` score
        from 0 to 1.
    """
    dump = Dump(spark, data_dir)
    faulty_runs = dump.run_faults.select(
        "run_id", F.lit(True).alias("faulty")
    ).distinct()
    is_held_out = F.coalesce(
        F.col("start_time") >= F.unix_millis(F.lit(train_before)), F.lit(True)
    )
    labels = dump.source.runs.join(faulty_runs, "run_id", "left").select(
        "run_id", F.isnotnull("faulty").alias("faulty"), is_held_out.alias("held_out")
    )
    features = stage(failures.build_risk_features(dump.source))
    model = failures.fit_risk_model(features, labels.where("NOT held_out"))
    return labels.join(
        features.select("run_id", failures.risk(model).alias("risk")), "run_id"
    )


def estimate_copy_duration(
    spark: SparkSession, data_dir: str, *, train_before: datetime = COPY_TRAINING_CUTOFF
) -> DataFrame:
    """Predicts each run's copy duration, training on copies made before `train_before`.

    Returns:
        One row per source run: run_id, test_examples (the number of its copies held out of training) and predicted_ms.
    """
    dump = Dump(spark, data_dir)
    features = stage(durations.build_workload_features(dump.source))
    timed_copies = durations.timed_copies(dump.ledger)
    is_train = F.col("copied_at") < train_before
    model = durations.fit_duration_model(
        stage(timed_copies.where(is_train).join(features, "run_id"))
    )
    test_counts = (
        timed_copies.where(~is_train)
        .groupBy("run_id")
        .agg(F.count("*").alias("test_examples"))
    )
    return with_counts(features, test_counts).select(
        "run_id", "test_examples", model.predict().alias("predicted_ms")
    )


def link_copies_to_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: datetime = COPY_TRAINING_CUTOFF,
    reserved_prefix: str | None = None,
) -> DataFrame:
    """Links each target run to its most likely source run, training on copies logged before `train_before`.

    Returns:
        One row per target run: target_run_id, whether its logged source was `held_out` of training, source_run_id and
        a match `score` from 0 to 1. The last two are null if the run is not predicted to be a copy.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    policy = dump.policy()
    sources, targets = run_concurrently(
        spark,
        lambda: stage(linkage.build_match_fields(dump.source, policy=policy)),
        lambda: stage(linkage.build_match_fields(dump.target, policy=policy)),
    )
    pairs = stage(linkage.build_labeled_pairs(dump.ledger, sources, targets))
    is_train = F.col("copied_at") < train_before
    model = linkage.fit_linkage_model(pairs.where(is_train), sources, targets)
    return (
        dump.target_runs.select("run_id")
        .join(pairs.select("run_id", (~is_train).alias("held_out")), "run_id", "left")
        .fillna(False, ["held_out"])
        .join(linkage.link_runs(model, sources, targets), "run_id", "left")
        .withColumnRenamed("run_id", "target_run_id")
    )
