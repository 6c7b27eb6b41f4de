"""Validate jobs that return documents, digests, samples or estimates against exact results and invariants."""

import json
import math
from collections import Counter

import pytest

from runshift.jobs import audit, intake, sizing
from runshift.jobs.common import prepend_shared_ctes
from runshift.model import ENTRY_KINDS, RUN_COLUMNS
from tests.support import assert_rows_equal, to_multiset, run_sql, get_sample_dump_path


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_dump):
    return get_sample_dump_path("sf0.1") if request.param == "sample" else odd_dump


@pytest.fixture
def sql(data_dir):
    return lambda statement: list(
        to_multiset(run_sql(prepend_shared_ctes(statement), data_dir)).elements()
    )


def test_exported_documents_round_trip(spark, data_dir, sql, tmp_path):
    def reject_non_json_constant(constant):
        raise AssertionError(f"{constant} is not JSON")

    runs, entries = [], []
    for row in (
        intake.export_run_documents(spark, data_dir, output_dir=str(tmp_path))
        .toArrow()
        .to_pylist()
    ):
        document = json.loads(row["document"], parse_constant=reject_non_json_constant)
        runs.append(tuple(map(document["info"].get, RUN_COLUMNS)))
        assert runs[-1][:2] == (row["run_id"], row["experiment_id"])
        for name, kind in ENTRY_KINDS.items():
            assert len(document["data"][name]) == row[name]
            for key, value in document["data"][name].items():
                values = (None, float(value)) if kind == "metric" else (value, None)
                entries.append((row["run_id"], kind, key, *values))
    assert_rows_equal(runs, sql("SELECT * FROM src_runs"))
    assert_rows_equal(
        entries,
        sql(
            "SELECT * EXCLUDE is_store_tag FROM source_entries SEMI JOIN src_runs USING (run_id)"
        ),
    )
    lines = [
        line
        for file in (tmp_path / "experiments").glob("*.json")
        for line in file.read_bytes().splitlines()
    ]
    assert_rows_equal(
        [(json.loads(line)["name"],) for line in lines],
        sql("SELECT name FROM src_experiments"),
    )


def test_fingerprints_match_iff_content_sets_match(spark, data_dir, sql):
    def get_content_sets(prefix, entries_table):
        content_sets = {
            name: set() for (name,) in sql(f"SELECT name FROM {prefix}_experiments")
        }
        for name, _, content in sql(f"""
            SELECT name, run_id, list(struct_pack(kind, key, text_value, metric_value)) FILTER (NOT is_store_tag)
            FROM {prefix}_experiments JOIN {prefix}_runs USING (experiment_id) LEFT JOIN {entries_table} USING (run_id)
            GROUP BY ALL
        """):
            content_sets[name].add(frozenset(content or ()))
        return content_sets

    source = get_content_sets("src", "source_entries")
    target = get_content_sets("tgt", "target_entries")
    rows = audit.compare_store_fingerprints(spark, data_dir).collect()
    assert_rows_equal(
        [row[:4] for row in rows],
        [
            (name, len(source[name]), len(target[name]), source[name] == target[name])
            for name in source.keys() & target
        ],
    )
    digests = {(frozenset(source[row.name]), row.source_digest) for row in rows}
    digests |= {(frozenset(target[row.name]), row.target_digest) for row in rows}
    assert len(digests) == len(dict(digests)) == len({digest for _, digest in digests})


def test_audit_sample_has_exact_size_per_stratum(spark, data_dir, sql):
    population = sql("""
        SELECT target_run_id, source_run_id, batch_id, experiment_id,
               count(*) OVER (PARTITION BY batch_id, experiment_id)
        FROM live_copies JOIN tgt_runs ON run_id = target_run_id
    """)
    sample = to_multiset(audit.sample_copies_for_audit(spark, data_dir))
    assert sample <= Counter(population)
    assert Counter(row[2:] for row in sample) == {
        row[2:]: math.ceil(row[4] / 20) for row in population
    }
    assert sample != to_multiset(audit.sample_copies_for_audit(spark, data_dir, seed=1))


def test_wave_imbalance_is_bounded_by_largest_experiment(spark, data_dir):
    rows = sizing.plan_migration_waves(spark, data_dir).collect()
    loads = [sum(row.work for row in rows if row.wave == wave) for wave in range(1, 9)]
    assert max(loads) - min(loads) <= max(row.work for row in rows)


def test_key_profile_is_within_five_percent(spark, data_dir, sql):
    exact = sql("""
        SELECT kind, key, count(DISTINCT run_id), count(DISTINCT text_value), max(length(text_value))
        FROM source_entries WHERE kind <> 'metric' GROUP BY ALL
    """)
    profile = {
        row[:2]: row for row in sizing.approx_key_profile(spark, data_dir).collect()
    }
    assert len(profile) == len(exact)
    for kind, key, run_count, value_count, max_length in exact:
        assert profile[kind, key][2:4] == pytest.approx(
            (run_count, value_count), rel=0.05, abs=2
        )
        assert profile[kind, key].longest_value == max_length


def test_file_size_quantiles_are_within_rank_error(spark, data_dir, sql):
    statement = """
        SELECT experiment_id, list(size ORDER BY size) FROM run_files JOIN src_runs USING (run_id)
        WHERE size IS NOT NULL GROUP BY 1
    """
    exact = dict(sql(statement))
    rows = sizing.approx_file_size_quantiles(spark, data_dir).collect()
    assert len(rows) == len(exact)
    for row in rows:
        sizes = exact[row.experiment_id]
        assert (row.files, row.largest) == (len(sizes), sizes[-1])
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            rank_errors = [
                abs(rank - quantile * len(sizes))
                for rank, size in enumerate(sizes, start=1)
                if size == value
            ]
            assert min(rank_errors) <= 0.005 * len(sizes) + 1


def test_heavy_hitters_include_frequent_runs_and_exclude_rare_runs(
    spark, data_dir, sql
):
    point_counts = dict(sql("SELECT run_id, count(*) FROM src_metrics GROUP BY 1"))
    total = sum(point_counts.values())
    heavy_hitters = dict(sizing.approx_heavy_runs(spark, data_dir).collect())
    assert {
        run_id for run_id, count in point_counts.items() if count >= 0.001 * total
    } <= heavy_hitters.keys()
    for run_id, estimate in heavy_hitters.items():
        assert point_counts[run_id] >= 0.0005 * total
        assert abs(estimate - point_counts[run_id]) <= 0.0005 * total + 1


def test_store_overlap_is_within_three_percent(spark, data_dir, sql):
    signatures_query = """
        SELECT name, start_time FROM {0}_runs JOIN {0}_experiments USING (experiment_id) WHERE start_time IS NOT NULL
    """
    source = set(sql(signatures_query.format("src")))
    target = set(sql(signatures_query.format("tgt")))
    [estimate] = sizing.approx_store_overlap(spark, data_dir).collect()
    exact = tuple(map(len, (source, target, source | target, source & target)))
    assert tuple(estimate) == pytest.approx(exact, rel=0.03, abs=2)
