"""A store backed by JSON Lines, the format used to exchange runs with a remote server."""

from __future__ import annotations

import re
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runshift.functions.documents import is_blank
from runshift.model import SCHEMAS, TEXT, Tables, create_empty_df, struct_of
from runshift.operators.documents import (
    nested_run_columns,
    run_documents,
    with_parsed_document,
)
from runshift.operators.entries import flatten_runs
from runshift.sources.base import Store, StoreError
from runshift.sources.file_trees import read_trees
from runshift.workspace import (
    create_append_writer,
    iter_child_names,
    exists,
    qualify_path,
    stage,
)


class DocumentStore(Store):
    """A store with one JSON line per experiment in `experiments/` and per run in `runs/`, and one value per metric.

    Args:
        create: Whether to allow a missing directory, e.g. for a new target.
        artifact_root: The root location for the artifacts of new experiments. Defaults to `files/` under `path`.
    """

    keeps_file_trees = True
    keeps_history = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        create: bool = False,
        artifact_root: str | None = None,
    ):
        self.path = qualify_path(spark, path)
        if not create and not exists(spark, self.path):
            raise StoreError(f"Cannot read {self}: the folder does not exist")
        super().__init__(spark, artifact_root or f"{self.path}/files")

    def read(self) -> Tables:
        """Return the store's tables. Documents are parsed once; a malformed one raises instead of being dropped."""
        get_flat_tables = cache(lambda: flatten_runs(stage(self._nested_runs())))

        def load_table(name: str) -> DataFrame:
            if name == "experiments":
                return self._experiments()
            return (
                read_trees(get_flat_tables()["runs"])
                if name == "artifacts"
                else get_flat_tables()[name]
            )

        return Tables(load_table)

    def read_documents(self) -> DataFrame:
        """Read the raw JSON lines into a `document` column."""
        folder = f"{self.path}/runs"
        if not exists(self.spark, folder):
            return create_empty_df(self.spark, struct_of(document=TEXT))
        return self.spark.read.text(folder).toDF("document")

    def append(self, **tables: DataFrame) -> None:
        if "experiments" in tables:
            create_append_writer(tables["experiments"].to(SCHEMAS["experiments"])).json(
                f"{self.path}/experiments"
            )
        if "runs" in tables:
            documents = run_documents(Tables.of(self.spark, **tables))
            create_append_writer(documents.select("document")).text(f"{self.path}/runs")

    def _experiments(self) -> DataFrame:
        folder = f"{self.path}/experiments"
        schema = SCHEMAS["experiments"]
        if not exists(self.spark, folder):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).json(folder, mode="FAILFAST")

    def _nested_runs(self) -> DataFrame:
        line = F.col("line")
        parse_error = F.raise_error(
            F.concat(F.lit(f"Damaged document in {self}: "), line)
        )
        documents = with_parsed_document(
            self.read_documents().toDF("line").where(~is_blank(line)), line
        )
        return documents.select(
            *nested_run_columns(F.coalesce("document", parse_error))
        )

    def __str__(self) -> str:
        return f"the document store {self.path}"


def is_document_store(spark: SparkSession, path: str) -> bool:
    """Return whether `path` holds a document store. A table's files share one format, so only the first is checked."""
    first_filenames = (
        next(iter_child_names(spark, f"{path}/{table}"), "")
        for table in ("experiments", "runs")
    )
    return any(
        re.fullmatch(r"[^=]+\.(?:jsonl?|txt)(?:\.\w+)?", name)
        for name in first_filenames
    )
