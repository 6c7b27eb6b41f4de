"""A store backed by a live tracking server. Spark distributes requests across a configurable number of connections."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from itertools import groupby, islice
from operator import itemgetter
from urllib.error import HTTPError
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from runshift.model import (
    DELETED,
    ENTRY_KINDS,
    RUN_COLUMNS,
    SCHEMAS,
    TEXT,
    Tables,
    struct_of,
)
from runshift.operators.entries import union_all
from runshift.operators.outcomes import TABLE_STAGES
from runshift.sources.base import Store, StoreError
from runshift.sources.file_trees import read_trees
from runshift.sources.http import (
    ServerFileClient,
    ServerClient,
    paginate,
    call_with_retries,
)
from runshift.sources.tasks import map_rows
from runshift.workspace import stage

# Per-request limits on page size and batch size.
PAGE_SIZE = 1_000
POINTS_PER_PAGE = 25_000
ENTRIES_PER_REQUEST = {"tags": 100, "params": 100, "metrics": 1_000}

# The server assigns its own run IDs, so this tag stores each copy's batch-generated ID as an idempotency key.
COPY_KEY_TAG = "runshift.copyKey"
# Completion marker, set last to one of the values below. A resumed batch skips copies that have it.
FINISHED_TAG = "runshift.copyFinished"
WHOLE, WITHOUT_FILES = "whole", "without files"
COPY_TAGS = (COPY_KEY_TAG, FINISHED_TAG)

# Servers encode 64-bit numbers as either JSON numbers or strings, so all fields are parsed as strings first.
_API_ENTRIES_SCHEMA = ArrayType(
    struct_of(key=TEXT, value=TEXT, step=TEXT, timestamp=TEXT)
)
_API_RUN_SCHEMA = struct_of(
    info=struct_of(**dict.fromkeys(RUN_COLUMNS, TEXT)),
    data=struct_of(**dict.fromkeys(ENTRY_KINDS, _API_ENTRIES_SCHEMA)),
)


class ServerStore(Store):
    """A store accessed through a REST API.

    A retried task reuses the runs it already created. Concurrent attempts might not, so disable speculative execution.

    Args:
        connections: The number of tasks that call the server concurrently.
    """

    keeps_file_trees = True
    keeps_null_tags = False
    vets_experiments = True

    def __init__(
        self,
        spark: SparkSession,
        server: ServerClient,
        *,
        connections: int = 8,
        page_size: int = PAGE_SIZE,
    ):
        super().__init__(spark, artifact_root=None)
        self.connect_files = partial(ServerFileClient, server)
        self._server = server
        self._connections = connections
        self._page_size = page_size

    def read(self) -> Tables:
        return self._tables(cache(self._read_experiments))

    def narrow(self, tables: Tables, experiments: DataFrame) -> Tables:
        return self._tables(lambda: experiments).replace(experiments=tables.experiments)

    def with_history(self, tables: Tables) -> Tables:
        """Fetch each metric's paginated history separately, so one run's metrics are spread across all connections."""
        metric_keys = tables.metrics.select("run_id", "key")
        return tables.replace(
            metrics=self._request(metric_keys, _read_history, SCHEMAS["metrics"])
        )

    def append(self, **tables: DataFrame) -> None:
        raise StoreError(
            f"Cannot append rows with given ids to {self}; migrate into it instead"
        )

    def create_experiments(self, experiments: DataFrame) -> DataFrame:
        """Get or create experiments. Only names are sent; the server assigns IDs and artifact locations."""
        schema = struct_of(name=TEXT, experiment_id=TEXT, error=TEXT)
        return self._request(experiments.select("name"), _create_experiment, schema)

    def open_runs(self, runs: DataFrame) -> DataFrame:
        """Get or create an active run for each row, using its run_id as the copy key.

        Returns:
            copy_key with either the server's target_run_id and artifact `root`, or an `error`. A copy completed by a
            previous attempt is left unchanged, and `finished` contains the value of its `FINISHED_TAG`.
        """
        schema = struct_of(
            copy_key=TEXT, target_run_id=TEXT, root=TEXT, finished=TEXT, error=TEXT
        )
        return self._request(
            runs.select("run_id", "experiment_id", "start_time", "lifecycle_stage"),
            _get_or_create_run,
            schema,
        )

    def log_entries(self, **tables: DataFrame) -> DataFrame:
        """Log tags, params and metrics under the server's run IDs. Return run_id, stage and error for failed requests.

        Entries are range-partitioned and sorted, so a small run needs one request per table and a large run is split
        across connections.
        """

        def serialize_entries(name: str, rows: DataFrame) -> DataFrame:
            metric_columns = (
                ["step", F.col("logged_time").alias("timestamp")]
                if name == "metrics"
                else []
            )
            entry = F.to_json(F.struct("key", "value", *metric_columns))
            return rows.select(
                "run_id", F.lit(name).alias("table"), entry.alias("entry")
            )

        entries = stage(
            union_all([serialize_entries(name, rows) for name, rows in tables.items()])
        )
        repartitioned = entries.repartitionByRange(
            self._connections, *entries.columns
        ).sortWithinPartitions(*entries.columns)
        schema = struct_of(run_id=TEXT, stage=TEXT, error=TEXT)
        return stage(
            map_rows(repartitioned, partial(_log_entries, self._server), schema)
        )

    def close_runs(self, runs: DataFrame) -> DataFrame:
        """Set each target run's status, end time and lifecycle stage, or delete it if not `ok`. Return any errors."""
        columns = [
            "target_run_id",
            "status",
            "end_time",
            "lifecycle_stage",
            "ok",
            "files_lost",
        ]
        return self._request(
            runs.select(*columns),
            _finalize_run,
            struct_of(target_run_id=TEXT, error=TEXT),
        )

    def _request(
        self,
        rows: DataFrame,
        request_fn: Callable[..., Iterable[tuple]],
        schema: StructType,
    ) -> DataFrame:
        return stage(self._responses(rows, request_fn, schema))

    def _responses(
        self,
        rows: DataFrame,
        request_fn: Callable[..., Iterable[tuple]],
        schema: StructType,
    ) -> DataFrame:
        server = self._server
        repartitioned = rows.repartition(self._connections, *rows.columns[:2])
        return map_rows(
            repartitioned,
            lambda partition: (
                result for row in partition for result in request_fn(server, *row)
            ),
            schema,
        )

    def _read_experiments(self) -> DataFrame:
        """Fetch all experiments. Page tokens are opaque, so pages must be requested sequentially."""
        request = self.spark.range(1).select(F.lit(self._page_size).alias("page_size"))
        return self._request(request, _list_experiments, SCHEMAS["experiments"])

    def _read_runs(self, experiments: DataFrame) -> DataFrame:
        """Fetch runs in parallel across experiments, paginating each experiment sequentially within one task.

        No search filter can split an experiment into ranges guaranteed to cover all runs for arbitrary IDs and
        timestamps, so only the server's page tokens are used.
        """
        requests = experiments.select(
            "experiment_id", F.lit(self._page_size).alias("page_size")
        )
        raw_runs = self._responses(requests, _search_runs, struct_of(run=TEXT))
        return stage(
            raw_runs.select(
                F.from_json("run", _API_RUN_SCHEMA, {"mode": "FAILFAST"}).alias("run")
            )
        )

    def _tables(self, get_experiments: Callable[[], DataFrame]) -> Tables:
        get_runs = cache(lambda: self._read_runs(get_experiments()))

        def load_table(name: str) -> DataFrame:
            if name == "experiments":
                return get_experiments()
            if name == "artifacts":
                return read_trees(load_table("runs"), self.connect_files)
            if name == "runs":
                df = get_runs().select("run.info.*")
            else:
                df = get_runs().select("run.info.run_id", F.inline(f"run.data.{name}"))
                df = df.withColumnRenamed("timestamp", "logged_time").fillna(
                    "0", ["step", "logged_time"]
                )
            return df.select(
                *[F.col(field.name).cast(field.dataType) for field in SCHEMAS[name]]
            )

        return Tables(load_table)

    def __str__(self) -> str:
        return f"the server {urlsplit(self._server.api_url).hostname}"


def _list_experiments(server: ServerClient, page_size: int) -> Iterator[tuple]:
    for page in paginate(
        server.post, "experiments/search", view_type="ALL", max_results=page_size
    ):
        yield from (
            tuple(map(row.get, SCHEMAS["experiments"].names))
            for row in page.get("experiments", [])
        )


def _search_runs(
    server: ServerClient, experiment_id: str, page_size: int
) -> Iterator[tuple]:
    for page in _paginate_runs(server, experiment_id, "", page_size):
        yield from ((json.dumps(run),) for run in page.get("runs", []))


def _paginate_runs(
    server: ServerClient, experiment_id: str, filter_string: str, page_size: int
) -> Iterator[dict]:
    payload = {
        "experiment_ids": [experiment_id],
        "filter": filter_string,
        "run_view_type": "ALL",
        "max_results": page_size,
    }
    return paginate(server.post, "runs/search", **payload)


def _read_history(server: ServerClient, run_id: str, key: str) -> Iterator[tuple]:
    for page in paginate(
        server.get,
        "metrics/get-history",
        run_id=run_id,
        metric_key=key,
        max_results=POINTS_PER_PAGE,
    ):
        for point in page.get("metrics", []):
            yield run_id, key, float(point["value"]), int(point.get("step", 0)), int(
                point.get("timestamp", 0)
            )


def _create_experiment(server: ServerClient, name: str) -> Iterator[tuple]:
    def get_or_create() -> str:
        try:
            response = server.get("experiments/get-by-name", experiment_name=name)
        except HTTPError as error:
            if error.code != 404:
                raise
            return server.post_once("experiments/create", name=name)["experiment_id"]
        return response["experiment"]["experiment_id"]

    try:
        yield name, call_with_retries(get_or_create), None
    except OSError as error:
        yield name, None, str(error)


def _get_or_create_run(
    server: ServerClient,
    key: str,
    experiment_id: str,
    start_time: int | None,
    lifecycle_stage: str,
) -> Iterator[tuple]:
    def get_or_create() -> dict:
        for page in _paginate_runs(
            server, experiment_id, f"tags.`{COPY_KEY_TAG}` = '{key}'", 1
        ):
            for run in page.get("runs", []):
                return run
        tags = [{"key": COPY_KEY_TAG, "value": key}]
        return server.post_once(
            "runs/create", experiment_id=experiment_id, start_time=start_time, tags=tags
        )["run"]

    try:
        run = call_with_retries(get_or_create)
        info = run["info"]
        tags = {
            tag["key"]: tag.get("value") for tag in run.get("data", {}).get("tags", [])
        }
        is_deleted = info.get("lifecycle_stage") == DELETED
        # Deleted runs cannot be tagged, so a deleted run's copy is tagged first and is complete only once deleted too.
        finished = (
            tags.get(FINISHED_TAG) if is_deleted or lifecycle_stage != DELETED else None
        )
        if is_deleted and not finished:
            server.post("runs/restore", run_id=info["run_id"])
        yield key, info["run_id"], info.get("artifact_uri"), finished, None
    except OSError as error:
        yield key, None, None, None, str(error)


def _log_entries(server: ServerClient, rows: Iterator[tuple]) -> Iterator[tuple]:
    for (run_id, table), group in groupby(rows, itemgetter(0, 1)):
        try:
            while entries := [
                json.loads(entry)
                for _, _, entry in islice(group, ENTRIES_PER_REQUEST[table])
            ]:
                server.post("runs/log-batch", run_id=run_id, **{table: entries})
        except OSError as error:
            yield run_id, TABLE_STAGES[table], str(error)


def _finalize_run(
    server: ServerClient,
    run_id: str,
    status: str,
    end_time: int | None,
    lifecycle_stage: str,
    ok: bool,
    files_lost: bool,
) -> Iterator[tuple]:
    try:
        if ok:
            server.post("runs/update", run_id=run_id, status=status, end_time=end_time)
            server.post(
                "runs/set-tag",
                run_id=run_id,
                key=FINISHED_TAG,
                value=WITHOUT_FILES if files_lost else WHOLE,
            )
            if lifecycle_stage != DELETED:
                return
    except OSError as error:
        yield run_id, str(error)
    try:
        server.post("runs/delete", run_id=run_id)
    except OSError as error:
        yield run_id, str(error)
