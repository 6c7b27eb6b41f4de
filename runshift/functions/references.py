"""Column expressions for param values of the form `runs:/ID/PATH`, which reference another run's artifact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_SCHEME = "runs:/"


def referenced_run(value: Column) -> Column:
    """Extracts the run id from a `runs:/ID[/PATH]` value. Returns null if the value is not a run reference."""
    run_id = F.substring_index(F.substr(value, F.lit(len(RUN_SCHEME) + 1)), "/", 1)
    return F.when(value.startswith(RUN_SCHEME) & (run_id != ""), run_id)


def replace_reference_run_id(value: Column, run_id: Column) -> Column:
    """Replaces the id in a run reference with `run_id`, preserving the path."""
    path_suffix = F.substr(value, F.length(referenced_run(value)) + len(RUN_SCHEME) + 1)
    return F.concat(F.lit(RUN_SCHEME), run_id, path_suffix)
