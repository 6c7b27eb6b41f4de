"""Test that the ML jobs are accurate on held-out data and that this data does not leak into training."""

import random
import shutil

import pandas as pd
import pytest

from runshift.jobs import predictions
from runshift.learning import durations, linkage
from runshift.learning.linear import LinearModel
from tests.support import assert_rows_equal, make_df, get_sample_dump_path, make_tables


def read_ledger(data_dir):
    return pd.read_parquet(f"{data_dir}/copy_ledger.parquet").drop_duplicates()


def copy_dump_with_table(data_dir, output_dir, table_name, table_pdf):
    shutil.copytree(
        data_dir,
        output_dir,
        ignore=shutil.ignore_patterns(f"{table_name}.*"),
        dirs_exist_ok=True,
    )
    output_dir.chmod(0o700)
    table_pdf.to_parquet(output_dir / f"{table_name}.parquet", index=False)
    return str(output_dir)


def test_failure_risk_auc_on_held_out_runs(spark):
    runs = predictions.predict_copy_failure(
        spark, get_sample_dump_path("sf0.1")
    ).toPandas()
    assert runs.risk.between(0, 1).all()
    test_set = runs[runs.held_out]
    num_positives = test_set.faulty.sum()
    auc = (test_set.risk.rank()[test_set.faulty].mean() - (num_positives + 1) / 2) / (
        len(test_set) - num_positives
    )
    assert auc > 0.75


def test_held_out_faults_do_not_affect_risk_scores(spark, tmp_path):
    data_dir = get_sample_dump_path("sf0.01")
    runs = predictions.predict_copy_failure(spark, data_dir)
    held_out_ids = {row.run_id for row in runs.where("held_out").collect()}
    faults = pd.read_parquet(f"{data_dir}/run_faults.parquet")
    modified_dir = copy_dump_with_table(
        data_dir, tmp_path, "run_faults", faults[~faults.run_id.isin(held_out_ids)]
    )
    assert_rows_equal(
        predictions.predict_copy_failure(spark, modified_dir).drop("faulty"),
        runs.drop("faulty"),
    )


def test_duration_model_outperforms_median_baseline(spark):
    data_dir = get_sample_dump_path("sf0.1")
    runs = predictions.estimate_copy_duration(spark, data_dir).toPandas()
    examples = (
        read_ledger(data_dir)
        .query("duration_ms > 0")
        .merge(runs, left_on="source_run_id", right_on="run_id")
    )
    is_training = examples.copied_at < predictions.COPY_TRAINING_CUTOFF
    test_set = examples[~is_training]

    def median_relative_error(predicted):
        return (
            (predicted - test_set.duration_ms).abs() / test_set.duration_ms
        ).median()

    assert median_relative_error(test_set.predicted_ms) < 0.35 * median_relative_error(
        examples[is_training].duration_ms.median()
    )
    test_counts = runs.query("test_examples > 0").set_index("run_id").test_examples
    assert test_counts.to_dict() == test_set.run_id.value_counts().to_dict()


def test_duration_model_is_robust_to_outliers(spark):
    rows = [
        (params, 4, files, 0, 200 + 40 * params + 250 * files)
        for params in range(20)
        for files in range(5)
    ]
    rows += [(3, 4, 1, 0, 900_000), (19, 4, 4, 0, 1)]
    examples = make_df(
        spark,
        "params long, metrics long, files long, bytes long, duration_ms long",
        rows,
    )
    model = durations.fit_duration_model(examples)
    assert model.costs.weights["params"] == pytest.approx(40, rel=0.05)
    assert model.costs.weights["files"] == pytest.approx(250, rel=0.05)


def test_linkage_accuracy_on_held_out_copies(spark):
    data_dir = get_sample_dump_path("sf0.1")
    links = predictions.link_copies_to_sources(spark, data_dir).toPandas()
    assert (links.score.between(0, 1) == links.source_run_id.notna()).all()
    test_set = links[links.held_out].merge(
        read_ledger(data_dir), on="target_run_id", suffixes=("", "_logged")
    )
    assert len(test_set) > 100
    assert (test_set.source_run_id == test_set.source_run_id_logged).mean() > 0.99


def test_ledger_entries_after_cutoff_do_not_affect_links(spark, tmp_path):
    data_dir = get_sample_dump_path("sf0.01")
    ledger = read_ledger(data_dir).astype({"duration_ms": "Int64"})
    training_entries = ledger[ledger.copied_at < predictions.COPY_TRAINING_CUTOFF]
    modified_dir = copy_dump_with_table(
        data_dir, tmp_path, "copy_ledger", training_entries
    )
    expected, actual = [
        predictions.link_copies_to_sources(spark, folder)
        for folder in (data_dir, modified_dir)
    ]
    assert_rows_equal(actual.drop("held_out"), expected.drop("held_out"))


def test_tied_candidates_split_score_and_unmatched_runs_are_not_linked(spark):
    def make_match_fields(*runs):
        rows = [(run_id, "1", "FINISHED", start_time) for run_id, start_time, _ in runs]
        params = [(run_id, "seed", seed) for run_id, _, seed in runs]
        return linkage.build_match_fields(
            make_tables(spark, experiments=[("1", "e")], runs=rows, params=params)
        )

    sources = make_match_fields(("twin a", 1, "7"), ("twin b", 2, "7"))
    targets = make_match_fields(
        ("timed", 2, "7"), ("untimed", None, "7"), ("own", 3, "8")
    )
    model = LinearModel(-10, dict.fromkeys(linkage.MATCH_FIELDS, 20) | {"status": 1})
    links = linkage.link_runs(model, sources, targets).selectExpr(
        "run_id", "source_run_id", "round(score, 2)"
    )
    assert_rows_equal(links, [("timed", "twin b", 1.0), ("untimed", "twin a", 0.5)])


def test_links_match_brute_force(spark):
    rng = random.Random(0)
    model = LinearModel(-20.5, dict(zip(linkage.MATCH_FIELDS, (32, 1, 16, 2, 8, 4))))
    sources, targets = [
        [
            (
                f"{side}{i}",
                rng.choice("ab"),
                *[rng.choice([None, *range(n)]) for n in (90, 2, 30, 3, 9, 40)],
            )
            for i in range(100)
        ]
        for side in "st"
    ]

    def log_odds(source, target):
        matching_fields = [
            field
            for field, a, b in zip(linkage.MATCH_FIELDS, source[2:], target[2:])
            if a is not None and a == b
        ]
        return (
            model.intercept + sum(map(model.weights.get, matching_fields))
            if source[1] == target[1]
            else -1
        )

    best_matches = {
        target[0]: min((-log_odds(source, target), source[0]) for source in sources)
        for target in targets
    }
    schema = ", ".join(
        [
            "run_id string",
            "experiment_name string",
            *[f"{field} long" for field in linkage.MATCH_FIELDS],
        ]
    )
    links = linkage.link_runs(
        model, make_df(spark, schema, sources), make_df(spark, schema, targets)
    )
    assert_rows_equal(
        links.drop("score"),
        [
            (run_id, source)
            for run_id, (neg_log_odds, source) in best_matches.items()
            if neg_log_odds < 0
        ],
    )


def test_edge_case_rows_produce_valid_predictions(spark, odd_dump):
    assert (
        predictions.predict_copy_failure(spark, odd_dump)
        .where("risk BETWEEN 0 AND 1")
        .count()
        == 120
    )
    assert (
        predictions.estimate_copy_duration(spark, odd_dump)
        .where("predicted_ms BETWEEN 1 AND 1e9")
        .count()
        == 120
    )
    links = predictions.link_copies_to_sources(spark, odd_dump)
    assert_rows_equal(
        links.select("target_run_id"),
        spark.read.parquet(f"{odd_dump}/tgt_runs.parquet").select("run_id"),
    )
