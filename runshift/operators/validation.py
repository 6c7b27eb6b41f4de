"""Data quality checks that find invalid records in a store before migration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runshift.functions.paths import is_unsafe_path
from runshift.model import Tables
from runshift.operators.entries import union_all
from runshift.operators.outcomes import to_faults
from runshift.operators.run_filter import RunFilter
from runshift.operators.skew import salted_join

# For each table, the column that together with run_id identifies a record in a finding.
ITEM_COLUMNS = {
    "runs": "experiment_id",
    "tags": "key",
    "params": "key",
    "metrics": "key",
    "artifacts": "path",
}


def find_problems(tables: Tables) -> DataFrame:
    """Return one row per record and problem: table_name, run_id, item, problem and the number of `occurrences`.

    Runs are checked for 'unknown_experiment' and 'ends_before_start'. Child records are checked for 'unknown_run' and,
    except for metrics, for duplicates ('repeated'). Files are also checked for 'unsafe_path' and 'unreadable'.
    """
    known_experiments = tables.experiments.select(
        "experiment_id", F.lit(True).alias("known")
    )
    run_findings = salted_join(
        tables.runs, known_experiments, "experiment_id", "left", spread_by="run_id"
    ).select(
        F.lit("runs").alias("table_name"),
        "run_id",
        F.col("experiment_id").alias("item"),
        _explode_problems(
            unknown_experiment=F.isnull("known"),
            ends_before_start=F.col("end_time") < F.col("start_time"),
        ),
    )

    def normalize_records(name: str) -> DataFrame:
        is_unreadable = F.isnull("content") if name == "artifacts" else F.lit(False)
        item = F.col(ITEM_COLUMNS[name]).alias("item")
        return tables[name].select(
            F.lit(name).alias("table_name"),
            "run_id",
            item,
            is_unreadable.alias("unreadable"),
        )

    table_name = F.col("table_name")
    row_count = F.col("rows")
    child_findings = (
        union_all([normalize_records(name) for name in ITEM_COLUMNS if name != "runs"])
        .groupBy("table_name", "run_id", "item")
        .agg(F.count("*").alias("rows"), F.count_if("unreadable").alias("unreadable"))
        .join(
            tables.runs.select("run_id", F.lit(True).alias("known")), "run_id", "left"
        )
        .select(
            "table_name",
            "run_id",
            "item",
            _explode_problems(
                unknown_run=F.when(F.isnull("known"), row_count),
                repeated=F.when((table_name != "metrics") & (row_count > 1), row_count),
                unsafe_path=F.when(
                    (table_name == "artifacts") & is_unsafe_path("item"), row_count
                ),
                unreadable=F.col("unreadable"),
            ),
        )
    )
    return run_findings.unionByName(child_findings).where("occurrences > 0")


def get_invalid_rows(tables: Tables, findings: DataFrame, name: str) -> DataFrame:
    """Return the rows of table `name` that match `findings`, once per `problem`."""
    item_column = ITEM_COLUMNS[name]
    problems = findings.where(F.col("table_name") == name).select(
        "run_id", F.col("item").alias(item_column), "problem"
    )
    return (
        RunFilter(problems)
        .passing(tables[name])
        .join(problems, ["run_id", item_column])
    )


def find_record_faults(tables: Tables) -> DataFrame:
    """Return faults for runs that any store would reject. Intended for sources that do not enforce the data model.

    A run is invalid if it has a null status, a null key, a null param or metric value, or conflicting values for a tag
    or param key.
    """

    def find_violations(
        name: str, stage: str, condition: Column, error: str
    ) -> DataFrame:
        return to_faults(
            tables[name].where(condition), stage, F.lit(f"invalid: {error}")
        )

    def find_conflicts(name: str, stage: str) -> DataFrame:
        conflicts = (
            tables[name].distinct().groupBy("run_id", "key").count().where("count > 1")
        )
        return to_faults(
            conflicts,
            stage,
            F.concat_ws(" ", F.lit("invalid: several values for"), "key"),
        )

    is_incomplete = F.isnull("key") | F.isnull("value")
    return union_all(
        [
            find_violations("runs", "create", F.isnull("status"), "no status"),
            find_violations("tags", "create", F.isnull("key"), "tag without a key"),
            find_violations(
                "params", "params", is_incomplete, "param without a key or value"
            ),
            find_violations(
                "metrics", "metrics", is_incomplete, "metric without a key or value"
            ),
            find_conflicts("tags", "create"),
            find_conflicts("params", "params"),
        ]
    )


def find_naming_faults(experiments: DataFrame) -> DataFrame:
    """Return faults for experiments whose name is null, empty or duplicated."""
    valid_names = (
        experiments.where("name != ''").groupBy("name").count().where("count = 1")
    )
    invalid = salted_join(
        experiments,
        valid_names.select("name"),
        "name",
        "left_anti",
        spread_by="experiment_id",
    )
    return invalid.select(
        "experiment_id", F.lit("invalid: missing or ambiguous name").alias("error")
    )


def _explode_problems(**occurrences: Column) -> Column:
    """Generate one (problem, occurrences) row per argument. Boolean conditions are cast to 0 or 1."""
    structs = [
        F.struct(
            F.lit(problem).alias("problem"), count.cast("long").alias("occurrences")
        )
        for problem, count in occurrences.items()
    ]
    return F.inline(F.array(*structs))
