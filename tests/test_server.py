"""Tests for migrating to and from a server. HTTP requests go to stub handlers, so no port is opened."""

import io
import json
import math
import sys
from urllib.error import HTTPError

import pytest
from pyspark import cloudpickle

from runshift import FULL_HISTORY, NESTED, STRICT, Batch, StoreError, migrate_store
from runshift.sources import http
from runshift.sources.base import ReadOnlyStore
from runshift.sources.folder import FolderStore
from runshift.sources.http import ServerClient
from runshift.sources.server import (
    COPY_KEY_TAG,
    FINISHED_TAG,
    WHOLE,
    WITHOUT_FILES,
    ServerStore,
)
from tests.support import assert_rows_equal, new_run_id, make_tables

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Dummy token for tests.
TOKEN = "not-a-real-token"
BATCH = Batch("b1", time_ms=9_000)


def raise_http_error(status):
    raise HTTPError("https://tracking.test", status, "Refused", None, None)


@pytest.fixture
def serve(spark, tmp_path, monkeypatch):
    """Return a factory that builds a store backed by `handler(path, payload)` and a function listing its requests."""
    monkeypatch.setattr(http, "RETRY_DELAYS_SECONDS", (0, 0))
    request_log = tmp_path / "requests"

    def make_store(handler, connections=2, **options):
        def send(request):
            assert request.unredirected_hdrs["Authorization"] == f"Bearer {TOKEN}"
            path = request.full_url.removeprefix("https://tracking.test/")
            payload = (
                json.loads(request.data)
                if request.method == "POST"
                else b"".join(request.data or ()).decode()
            )
            with request_log.open("ab", buffering=0) as file:
                file.write(json.dumps([path, payload]).encode() + b"\n")
            response = handler(path, payload)
            return io.BytesIO(
                response
                if isinstance(response, bytes)
                else json.dumps(response or {}).encode()
            )

        def get_requests(prefix):
            requests = map(json.loads, request_log.read_text().splitlines())
            return [payload for path, payload in requests if path.startswith(prefix)]

        client = ServerClient(
            "https://tracking.test/api",
            TOKEN,
            "served",
            "https://tracking.test/files",
            send,
        )
        return (
            ServerStore(spark, client, connections=connections, **options),
            get_requests,
        )

    return make_store


def accepting(path, payload):
    """Simulate an empty server that uses each run's copy key as its run ID."""
    if path.startswith("api/experiments/get-by-name"):
        raise_http_error(404)
    if path == "api/experiments/create":
        return {"experiment_id": f"id of {payload['name']}"}
    if path == "api/runs/create":
        run_id = payload["tags"][-1]["value"]
        return {
            "run": {
                "info": {"run_id": run_id, "artifact_uri": f"served://host/{run_id}"}
            }
        }
    return None


def logged(get_requests, table):
    """Return the entries for `table` from each log-batch request that includes it."""
    return [
        request[table]
        for request in get_requests("api/runs/log-batch")
        if table in request
    ]


def make_source_store(spark, *run_ids, **tables):
    experiments = tables.pop("experiments", [("1", "name", None, "active")])
    runs = [(run_id, "1", "KILLED", 5, 6, "deleted") for run_id in run_ids]
    return ReadOnlyStore(
        spark, make_tables(spark, experiments=experiments, runs=runs, **tables)
    )


def test_reads_all_pages_of_selected_experiment(spark, serve, tmp_path):
    run_ids = ["00", "01", "0a", "0f", "7c", "f0"]

    def handle_request(path, payload):
        if path == "api/experiments/search":
            index = int(payload.get("page_token", 1))
            page = {
                "experiments": [
                    {
                        "experiment_id": str(index),
                        "name": f"e{index}",
                        "lifecycle_stage": "deleted",
                    }
                ]
            }
            return page | ({"next_page_token": "2"} if index == 1 else {})
        if path == "api/runs/search":
            start = int(payload.get("page_token", 0))
            remaining = run_ids[start:]
            data = {
                "metrics": [
                    {"key": "loss", "value": "NaN", "step": "3", "timestamp": 4}
                ]
            }
            info = {"experiment_id": "2", "status": "FAILED", "start_time": "5"}
            runs = [
                {
                    "info": info | {"run_id": run, "artifact_uri": f"served:/{run}"},
                    "data": data,
                }
                for run in remaining
            ]
            return {"runs": runs[:2]} | (
                {"next_page_token": str(start + 2)} if runs[2:] else {}
            )
        listings = {
            "7c": [{"path": "a b", "is_dir": True}],
            "7c%2Fa+b": [{"path": "%.bin", "file_size": "2"}],
        }
        return (
            b"\x00\xff"
            if path == "files/7c/a%20b/%25.bin"
            else {"files": listings.get(path.partition("=")[2], [])}
        )

    source, get_requests = serve(handle_request, page_size=2)
    target = FolderStore(spark, f"{tmp_path}/new", create=True)
    report = migrate_store(source, target, experiment_name="e2")

    assert_rows_equal(report.run_map().select("source_run_id"), zip(run_ids))
    assert {
        (*search["experiment_ids"], search["run_view_type"])
        for search in get_requests("api/runs")
    } == {("2", "ALL")}
    assert_rows_equal(
        target.read().metrics.select("key", "value"), [("loss", math.nan)] * 6
    )
    assert_rows_equal(
        target.read().artifacts.drop("run_id"), [("a b/%.bin", b"\x00\xff")]
    )


def test_reads_all_runs_with_non_hex_ids(spark, serve):
    def handle_request(path, payload):
        if path == "api/experiments/search":
            return {"experiments": [{"experiment_id": "1", "name": "e"}]}
        assert not payload["filter"]
        index = int(payload.get("page_token", 0))
        return {
            "runs": [{"info": {"run_id": f"0-run-{index}"}}],
            "next_page_token": ["1", "2", ""][index],
        }

    source, _ = serve(handle_request, page_size=1)
    assert_rows_equal(
        source.read().runs.select("run_id"), [("0-run-0",), ("0-run-1",), ("0-run-2",)]
    )


@pytest.mark.parametrize(
    "run_ids",
    [
        list(map(str, range(1, 20_001))),
        [f"{n:032x}" for n in range(1_000)] + [f"run-{n}" for n in range(500)],
    ],
    ids=["short numbers", "hex, then others"],
)
def test_reads_all_runs_of_large_experiment_regardless_of_id_format(
    spark, serve, run_ids
):
    def handle_request(path, payload):
        if path == "api/experiments/search":
            return {"experiments": [{"experiment_id": "1", "name": "e"}]}
        prefix = payload["filter"].partition("'")[2].rstrip("%'")
        start = int(payload.get("page_token", 0))
        matches = [
            {"info": {"run_id": run_id}}
            for run_id in run_ids
            if run_id.startswith(prefix)
        ]
        end = start + payload["max_results"]
        return {
            "runs": matches[start:end],
            "next_page_token": str(end) if matches[end:] else "",
        }

    assert_rows_equal(
        serve(handle_request)[0].read().runs.select("run_id"), zip(run_ids)
    )


def test_resumed_batch_skips_writes_for_finished_copies(spark, serve):
    markers = {
        new_run_id(BATCH, "whole"): WHOLE,
        new_run_id(BATCH, "bare"): WITHOUT_FILES,
    }
    tables = {
        "params": [("whole", "p", "1")],
        "artifacts": [("whole", "f", b"x"), ("bare", "f", None)],
    }
    source = make_source_store(spark, "whole", "bare", **tables)
    target, get_requests = serve(accepting)
    first_report = migrate_store(source, target, all_experiments=True, batch=BATCH)
    assert {
        (tag["run_id"], tag["value"]) for tag in get_requests("api/runs/set-tag")
    } == markers.items()

    def handle_request(path, payload):
        if path == "api/experiments/search":
            return {"experiments": [{"experiment_id": "id of name", "name": "name"}]}
        if path != "api/runs/search":
            raise_http_error(400)
        key = payload["filter"].split("'")[1]
        return {
            "runs": [
                {
                    "info": {"run_id": key},
                    "data": {"tags": [{"key": FINISHED_TAG, "value": markers[key]}]},
                }
            ]
        }

    def count_writes():
        return len(get_requests("")) - len(
            get_requests(("api/runs/search", "api/experiments/search"))
        )

    writes_before = count_writes()
    resumed_report = migrate_store(
        source, serve(handle_request)[0], all_experiments=True, batch=BATCH
    )
    assert count_writes() == writes_before
    assert_rows_equal(
        resumed_report.run_map("files_lost"), first_report.run_map("files_lost")
    )


def test_run_is_created_logged_in_batches_and_finalized(spark, serve):
    source = make_source_store(
        spark,
        "r",
        tags=[("r", "sys.user", "someone"), ("r", "note", "x")],
        params=[("r", f"p{i}", "1") for i in range(150)],
        metrics=[("r", "loss", 1.0, 0, 1), ("r", "loss", -math.inf, 1, 2)],
        artifacts=[("r", "m/w 1", b"weights")],
    )
    target, get_requests = serve(accepting, connections=1)
    report = migrate_store(source, target, all_experiments=True, batch=BATCH)

    key = new_run_id(BATCH, "r")
    assert_rows_equal(report.results, [("1", "name", True, "id of name", 1, 1, 0)])
    tags = [{"key": COPY_KEY_TAG, "value": key}]
    assert get_requests("api/runs/create") == [
        {"experiment_id": "id of name", "start_time": 5, "tags": tags}
    ]
    assert logged(get_requests, "tags") == [[{"key": "note", "value": "x"}]]
    assert [len(params) for params in logged(get_requests, "params")] == [100, 50]
    point = {"key": "loss", "value": "-Infinity", "timestamp": 9_000, "step": 0}
    assert logged(get_requests, "metrics") == [[point]]
    assert get_requests(f"files/{key}/m/w%201") == ["weights"]
    assert get_requests("api/runs/update") == [{"run_id": key, "status": "KILLED"}]


def test_rejected_request_fails_only_its_run_and_deletes_partial_copy(spark, serve):
    stages = {
        "create": "runs/create",
        "params": "log-batch",
        "artifacts": "files/",
        "status": "runs/update",
    }
    keys = {stage: new_run_id(BATCH, stage) for stage in stages}

    def handle_request(path, payload):
        if payload == {"name": "banned"} or any(
            stages[s] in path and keys[s] in f"{path}{payload}" for s in stages
        ):
            raise_http_error(400)
        return accepting(path, payload)

    run_ids = [*stages, "fine"]
    source = make_source_store(
        spark,
        *run_ids,
        experiments=[("1", "name", None, "active"), ("2", "banned", None, "active")],
        params=[(run_id, "p", "1") for run_id in run_ids],
        artifacts=[(run_id, "f", b"x") for run_id in run_ids],
    )
    target, get_requests = serve(handle_request)
    report = migrate_store(
        source, target, all_experiments=True, policy=STRICT, batch=BATCH
    )

    assert_rows_equal(
        report.results.select("experiment_name", "successful_runs", "failed_runs"),
        [("name", 1, 4)],
    )
    assert_rows_equal(
        report.failed_runs.select("failed_run_id", "stage"), zip(stages, stages)
    )
    assert {request["run_id"] for request in get_requests("api/runs/delete")} == set(
        keys.values()
    ) - {keys["create"]}
    assert_rows_equal(
        spark.read.parquet(f"{report.folder}/refused_experiments").select(
            "experiment_name"
        ),
        [("banned",)],
    )


def test_create_timeout_finds_existing_run_without_duplicating_it(
    spark, serve, tmp_path
):
    created_marker = tmp_path / "created"

    def handle_request(path, payload):
        if path == "api/runs/create":
            created_marker.touch()
            raise_http_error(504)
        if path == "api/runs/search" and created_marker.exists():
            return {"runs": [{"info": {"run_id": "first try"}}]}
        return accepting(path, payload)

    target, get_requests = serve(handle_request)
    report = migrate_store(
        make_source_store(spark, "r"),
        target,
        all_experiments=True,
        only_runs=True,
        batch=BATCH,
    )
    assert_rows_equal(report.run_map(), [("r", "first try")])
    assert len(get_requests("api/runs/create")) == 1


def test_deleted_copy_is_restored_and_reused(spark, serve):
    def handle_request(path, payload):
        search_response = {
            "runs": [
                {"info": {"run_id": "failed before", "lifecycle_stage": "deleted"}}
            ]
        }
        return (
            search_response if path == "api/runs/search" else accepting(path, payload)
        )

    target, get_requests = serve(handle_request)
    report = migrate_store(
        make_source_store(spark, "r"),
        target,
        all_experiments=True,
        only_runs=True,
        batch=BATCH,
    )
    assert_rows_equal(report.run_map(), [("r", "failed before")])
    assert get_requests("api/runs/restore") == [
        {"run_id": "failed before"}
    ] and not get_requests("api/runs/create")


def test_long_metric_history_is_split_across_connections_and_final_state_is_preserved(
    spark, serve
):
    source = make_source_store(
        spark, "r", metrics=[("r", "loss", step / 8, step, 7) for step in range(900)]
    )
    target, get_requests = serve(accepting)
    migrate_store(
        source,
        target,
        all_experiments=True,
        only_runs=True,
        policy=FULL_HISTORY,
        batch=BATCH,
    )

    first_batch, second_batch = logged(get_requests, "metrics")
    assert_rows_equal(
        first_batch + second_batch, [("loss", step / 8, step, 7) for step in range(900)]
    )
    assert get_requests("api/runs/update") == [
        {"run_id": new_run_id(BATCH, "r"), "status": "KILLED", "end_time": 6}
    ]
    assert get_requests("api/runs/delete") == [{"run_id": new_run_id(BATCH, "r")}]


def test_reads_all_pages_of_metric_history(spark, serve, tmp_path):
    def handle_request(path, payload):
        if path == "api/experiments/search":
            return {"experiments": [{"experiment_id": "1", "name": "e"}]}
        latest_metrics = [{"key": "a/b", "value": "NaN", "step": "1", "timestamp": "8"}]
        if path == "api/runs/search":
            return {
                "runs": [
                    {
                        "info": {"run_id": "r", "experiment_id": "1"},
                        "data": {"metrics": latest_metrics},
                    }
                ]
            }
        assert path.startswith("api/metrics/get-history?run_id=r&metric_key=a%2Fb&")
        first_page = {
            "metrics": [{"key": "a/b", "value": 0.5, "timestamp": 7}],
            "next_page_token": "more",
        }
        return (
            {"metrics": latest_metrics}
            if path.endswith("page_token=more")
            else first_page
        )

    target = FolderStore(spark, f"{tmp_path}/new", create=True)
    migrate_store(
        serve(handle_request)[0],
        target,
        all_experiments=True,
        only_runs=True,
        policy=FULL_HISTORY,
    )
    assert_rows_equal(
        target.read().metrics.drop("run_id"),
        [("a/b", 0.5, 0, 7), ("a/b", math.nan, 1, 8)],
    )


def test_parent_tag_uses_server_assigned_run_id(spark, serve):
    def handle_request(path, payload):
        if path == "api/runs/create":
            return {
                "run": {"info": {"run_id": f"given to {payload['tags'][0]['value']}"}}
            }
        return accepting(path, payload)

    tags = [
        ("child", "sys.parentRunId", "parent"),
        ("parent", "sys.parentRunId", "lost"),
    ]
    target, get_requests = serve(handle_request)
    settings = {
        "all_experiments": True,
        "only_runs": True,
        "policy": NESTED,
        "batch": BATCH,
    }
    migrate_store(
        make_source_store(spark, "parent", "child", tags=tags), target, **settings
    )

    parent, child = [
        f"given to {new_run_id(BATCH, run_id)}" for run_id in ("parent", "child")
    ]
    assert get_requests("api/runs/log-batch") == [
        {"run_id": child, "tags": [{"key": "sys.parentRunId", "value": parent}]}
    ]


def test_unreadable_server_raises_store_error_before_any_write(spark, serve):
    target, get_requests = serve(lambda path, payload: raise_http_error(401))
    with pytest.raises(StoreError, match="Cannot read the server tracking.test"):
        migrate_store(make_source_store(spark, "r"), target, all_experiments=True)
    assert get_requests("") == get_requests("api/experiments/search")


def test_client_repr_omits_token():
    assert TOKEN not in repr(ServerClient("https://tracking.test/api", TOKEN))
