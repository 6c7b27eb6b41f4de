"""Parse delivered run documents into runs. Each delivery has a delivery_id, exported_at and a JSON `body`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runshift.functions.documents import (
    is_blank,
    matches_serialized_document,
    is_well_formed,
    parse_document,
    serialize_document,
)
from runshift.functions.long_documents import (
    may_exceed_parser_limits,
    with_long_document_fallback,
)
from runshift.model import ENTRY_KINDS, RUN_COLUMNS, Tables
from runshift.operators.entries import nest_runs
from runshift.operators.skew import evenly_salted_join
from runshift.workspace import stage

SNAPSHOT_COLUMNS = [*RUN_COLUMNS, *ENTRY_KINDS, "exported_at", "delivery_id"]


def version() -> Column:
    """Return the sort key for a run's snapshots. The highest value is the latest, regardless of arrival order."""
    return F.struct("exported_at", "delivery_id")


def nested_run_columns(document: Column) -> list[Column]:
    """Extract the nested run columns from a parsed document. A missing map becomes a null array."""
    info_columns = [document["info"][name].alias(name) for name in RUN_COLUMNS]
    return info_columns + [
        F.map_entries(document["data"][name]).alias(name) for name in ENTRY_KINDS
    ]


def with_parsed_document(df: DataFrame, body: Column) -> DataFrame:
    """Parse a `body` of any length into a `document` column, which is null if the body is malformed."""

    def evaluate_once(value: Column, name: str) -> Column:
        # Filters and projections are not pushed through a generator, so each body is validated and parsed once.
        return F.inline(F.array(F.struct(value.alias(name))))

    unvalidated = F.col("_unchecked")
    validated = F.when(
        matches_serialized_document(body, unvalidated), unvalidated
    ).when(is_well_formed(body), unvalidated)
    parsed = df.select("*", evaluate_once(parse_document(body), "_unchecked"))
    parsed = parsed.select("*", evaluate_once(validated, "document")).drop("_unchecked")
    if not df.isStreaming and df.where(may_exceed_parser_limits(body)).isEmpty():
        return parsed
    return parsed.withColumn(
        "document", with_long_document_fallback(F.col("document"), body)
    )


def classify_deliveries(
    deliveries: DataFrame, experiments: DataFrame, runs: DataFrame | None = None
) -> DataFrame:
    """Parse batch or streaming deliveries into nested runs, with a rejection `reason` for invalid ones.

    The reason is the first match among 'empty', 'malformed', 'no_run_id' and 'unknown_experiment'. Only invalid
    deliveries keep their `body`.

    Args:
        runs: Existing runs, used to estimate skew. Deliveries cannot be counted until they are received and parsed, so
            each experiment's deliveries are salted in proportion to its run count.
    """
    body = F.col("body")
    parsed = with_parsed_document(deliveries, body).select(
        "*", *nested_run_columns(F.col("document"))
    )
    parse_error = (
        F.when(is_blank(body), "empty")
        .when(F.isnull("document"), "malformed")
        .when(F.coalesce("run_id", F.lit("")) == "", "no_run_id")
    )
    known_ids = experiments.select("experiment_id", F.lit(True).alias("known"))
    validated = parsed.select(*SNAPSHOT_COLUMNS, body, parse_error.alias("defect"))
    counts = None if runs is None else runs.groupBy("experiment_id").count()
    if counts is not None and deliveries.isStreaming:
        counts = stage(counts)
    joined = evenly_salted_join(
        validated,
        known_ids,
        "experiment_id",
        "left",
        spread_by="delivery_id",
        counts=counts,
    )
    reason = F.coalesce("defect", F.when(F.isnull("known"), "unknown_experiment"))
    return joined.select(
        *SNAPSHOT_COLUMNS,
        reason.alias("reason"),
        F.when(reason.isNotNull(), body).alias("body"),
    )


def get_rejected_deliveries(classified: DataFrame) -> DataFrame:
    """Return the delivery_id, reason and raw body of each invalid delivery."""
    return classified.where("reason IS NOT NULL").select(
        "delivery_id", "reason", "body"
    )


def get_valid_snapshots(classified: DataFrame) -> DataFrame:
    """Return the valid deliveries as nested runs with exported_at and delivery_id."""
    return classified.where("reason IS NULL").drop("reason", "body")


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot of each run. Partial aggregation drops older snapshots before the shuffle."""
    value_columns = [name for name in snapshots.columns if name != "run_id"]
    latest = snapshots.groupBy("run_id").agg(
        F.max_by(F.struct(*value_columns), version()).alias("snapshot")
    )
    return latest.select("run_id", "snapshot.*")


def run_documents(tables: Tables) -> DataFrame:
    """Return a store's nested runs, each serialized as a JSON line in the `document` column."""
    return nest_runs(tables).withColumn("document", serialize_document())
