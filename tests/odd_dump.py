"""Generate a small dump of edge-case rows. All data, including the malformed documents, is synthetic.

Values are sampled from short lists so that ties, duplicates, near matches and confusable values are common.
"""

from __future__ import annotations

import hashlib
import json
import math
import random

from runshift.model import RUN_COLUMNS
from runshift.policy import PARENT_TAG, RUN_NAME_TAG, RUN_URL_TAG, USER_TAG
from tests.support import timestamp_at

SOURCE_EXPERIMENTS = [
    ("0", "Default", None, "active"),
    ("1", "large", "old/1", "active"),
    ("2", "/Shared/forecast/demand", "old/2/", "active"),
    ("5", "café", "old/5", "deleted"),
    ("05", " CAFÉ ", "old/05", "active"),
    ("a=b/c %", 'it\'s "quoted"\n', "old/x", "Active"),
    ("", "", "", "active"),
    ("10", "without runs", None, "active"),
    ("13", "faulted", "old/13", "active"),
]
TARGET_EXPERIMENTS = [
    ("3", "large", None, "active"),
    ("1", "/Shared/forecast/demand", "new/1/", "active"),
    ("2", "café", "new/2", "deleted"),
    ("7", "Café", "new/7", "active"),
    ("007", "faulted", "new/007", "active"),
    ("8", "without runs", "new/8", "active"),
]
KEYS = [
    "a",
    "A",
    "a ",
    "a/b",
    "a/b/c",
    "",
    ".",
    "..",
    "_x",
    "%41",
    "é",
    "\U0001f600",
    "～",
    "k" * 450,
    "x\ny",
]
TAG_KEYS = [USER_TAG, RUN_URL_TAG, "sys.user.team", "SYS.USER", "sys.user ", "review"]
TEXTS = [
    "",
    " ",
    "007",
    "1e-3",
    "drop",
    "adam",
    "Adam",
    "a\r\nb\n",
    'q"\\',
    "測\U0001f600",
    "x" * 40_000,
]
NUMBERS = [
    0.0,
    -0.0,
    0.1 + 0.2,
    0.25,
    0.5,
    -1.5,
    1.7e308,
    5e-324,
    math.nan,
    math.inf,
    -math.inf,
]
PATHS = [
    "a.txt",
    "A.txt",
    ".env",
    "_SUCCESS",
    "m/d/part 1.txt",
    "m/w.gz",
    "k=v/[1]{a,b}%20+:?#",
    "図/é",
    "...",
]
UNSAFE_PATHS = ["", "/x", "../x", "m//x", "m/./x", "x/"]
FILE_CONTENTS = [b"", b"\x00\xff", b"same", b"same", b"w" * 400_000]
STATUSES = [
    "FINISHED",
    "FINISHED",
    "FINISHED",
    "RUNNING",
    "FAILED",
    "KILLED",
    "SCHEDULED",
]
STAGES = [
    "create",
    "params",
    "metrics",
    "artifacts",
    "artifacts",
    "status",
    "unheard of",
]
ERRORS = [
    None,
    "",
    " ",
    ":x",
    "timeout: 60 s",
    "TIMEOUT",
    "Throttled: wait",
    " Denied : a: b",
    "denied\nagain",
    "*",
]
NOON_MS = int(timestamp_at(720).timestamp() * 1000)
TIMESTAMPS_MS = [
    None,
    NOON_MS,
    NOON_MS,
    NOON_MS + 1,
    NOON_MS - 90 * 86_400_000,
    NOON_MS - 90 * 86_400_000 - 1,
    -5,
]
MALFORMED_BODIES = [
    None,
    "",
    " \t\r\n",
    "null",
    "[]",
    '"text"',
    "<h1>busy</h1>",
    "{}",
    '{"info": null}',
    '{"info": []}',
    '{"info": {"run_id": "", "experiment_id": "1"}}',
    '{"info": {"run_id": "x"}}',
    '{"info": {"run_id": "x", "experiment_id": "01"}}',
    '{"info": {"run_id": "x", "experiment_id": 1}}',
    '{"info": {"run_id": 7, "experiment_id": "1"}}',
    '{"info": {"run_id": "x", "experiment_id": "1"',
    '{"info": {"run_id": "x", "experiment_id": "1"}} trailing',
    '{"info": {"run_id": "x", "experiment_id": "1"}}]',
    '{"info": {"run_id": "x", "experiment_id": "1"}}, {}',
    '[{"info": {"run_id": "x", "experiment_id": "1"}}]',
    "{'info': {'run_id': 'x', 'experiment_id': '1'}}",
    '{"info": {"run_id": "x", "experiment_id": "1", "start_time": "5"}}',
    '{"info": {"run_id": "x", "experiment_id": "1", "end_time": 1.5}}',
    '{"info": {"run_id": "x", "experiment_id": "1", "status": true}}',
    '{"info": {"run_id": "x", "experiment_id": "1"}, "data": ""}',
    '{"info": {"run_id": "x", "experiment_id": "1"}, "data": {"tags": []}}',
    '{"info": {"run_id": "x", "experiment_id": "1"}, "data": {"tags": {"a": {}}}}',
    '{"info": {"run_id": "x", "experiment_id": "1"}, "data": {"params": {"a": 1}}}',
    '{"info": {"run_id": "x", "experiment_id": "1"}, "data": {"metrics": {"a": "0.5"}}}',
    '{"info": {"run_id": "x", "experiment_id": "1"}, "data": {"metrics": {"a": "INF"}}}',
    '{"info": {"run_id": "x", "experiment_id": "1"}, "data": {"metrics": {"a": NaN}}}',
]


def generate_edge_case_rows(seed: int, run_count: int = 120) -> dict[str, list[tuple]]:
    """Generate rows for every dump table, keyed by table name."""
    rng = random.Random(seed)
    run_ids = [f"r{index}" for index in range(run_count - 4)] + [
        "007",
        "7",
        "R/../1",
        "é",
    ]
    all_run_ids = [*run_ids, "ghost"]
    experiment_ids = ["1"] * 5 + [
        "2",
        "2",
        "0",
        "5",
        "05",
        "a=b/c %",
        "",
        "13",
        "unknown",
    ]
    runs = [
        _generate_run(rng, run_id, rng.choice(experiment_ids)) for run_id in run_ids
    ]
    data_by_run = {
        run_id: _generate_run_data(rng, run_id, all_run_ids) for run_id in all_run_ids
    }
    target_runs, ledger = _generate_existing_copies(rng, runs, data_by_run)

    def build_child_rows(name: str) -> list[tuple]:
        return _add_duplicates(
            rng,
            [
                (run_id, *row)
                for run_id in all_run_ids
                for row in data_by_run[run_id][name]
            ],
        )

    minutes = [0, 5, 10, 20, 30.001, 60, 69]
    faults = [
        (
            rng.choice(all_run_ids[::3]),
            rng.choice(STAGES),
            rng.choice(ERRORS),
            timestamp_at(rng.choice(minutes)),
        )
        for _ in range(run_count // 2)
    ]
    return {
        "src_experiments": SOURCE_EXPERIMENTS,
        "src_runs": runs,
        "src_tags": build_child_rows("tags"),
        "src_params": build_child_rows("params"),
        "src_metrics": build_child_rows("points"),
        "src_artifacts": build_child_rows("files"),
        "tgt_experiments": TARGET_EXPERIMENTS,
        "tgt_runs": target_runs,
        "copy_ledger": _add_duplicates(rng, ledger),
        "run_faults": _add_duplicates(rng, faults),
        "experiment_faults": [
            ("13", None),
            ("13", None),
            ("13", "denied"),
            ("nowhere", "denied"),
        ],
        "run_documents": _generate_deliveries(
            rng, run_ids[:12] + ["new1", "new2", "new3"], experiment_ids
        ),
    }


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _sample_subset(rng: random.Random, choices: list, max_size: int) -> list:
    return rng.sample(choices, rng.randint(0, min(max_size, len(choices))))


def _generate_run(rng: random.Random, run_id: str, experiment_id: str) -> tuple:
    stage = rng.choice(["active", "active", "deleted"])
    uri = rng.choice([None, "", f"old/{run_id}", f"old/{run_id}//"])
    return (
        run_id,
        experiment_id,
        rng.choice(STATUSES),
        rng.choice(TIMESTAMPS_MS),
        rng.choice(TIMESTAMPS_MS),
        stage,
        uri,
    )


def _generate_run_data(
    rng: random.Random, run_id: str, all_run_ids: list[str]
) -> dict[str, list[tuple]]:
    if rng.random() < 0.1:
        return {
            "tags": _sample_subset(rng, [(RUN_NAME_TAG, "twin")], 1),
            "params": [],
            "points": [],
            "files": [],
        }
    previous_id = all_run_ids[all_run_ids.index(run_id) - 1]
    parent_id = rng.choice(
        [previous_id] * 6
        + ["r1", "r1", run_id, rng.choice(all_run_ids), "lost", "", None]
    )
    other_id = rng.choice(all_run_ids)
    run_uri = rng.choice(
        [
            f"runs:/{other_id}",
            f"runs:/{other_id}/m/{other_id}",
            "runs:/",
            "runs://x",
            f"RUNS:/{other_id}",
        ]
    )
    tags = [
        (key, rng.choice([None, *TEXTS]))
        for key in _sample_subset(rng, KEYS + TAG_KEYS, 4)
    ]
    tags += _sample_subset(
        rng,
        [(PARENT_TAG, parent_id), (RUN_NAME_TAG, rng.choice(["twin", run_id, None]))],
        2,
    )
    params = [(key, rng.choice(TEXTS)) for key in _sample_subset(rng, KEYS, 2)]
    params += _sample_subset(rng, [("optimizer", "adam"), ("init_from", run_uri)], 2)
    points = [
        (key, rng.choice(NUMBERS), rng.choice([-1, 0, 2]), rng.choice([5, 6]))
        for key in _sample_subset(rng, KEYS, 1)
        + _sample_subset(rng, ["val_loss", "val_loss", "Val_loss"], 3)
        for _ in range(rng.randint(1, 4))
    ]
    files = [
        (path, rng.choice(FILE_CONTENTS)) for path in _sample_subset(rng, PATHS, 4)
    ]
    if rng.random() < 0.15:
        files.append(
            rng.choice(
                [
                    (rng.choice(UNSAFE_PATHS), rng.choice([b"x", None])),
                    ("unreadable.bin", None),
                ]
            )
        )
    return {"tags": tags, "params": params, "points": points, "files": files}


def _generate_existing_copies(
    rng: random.Random, runs: list[tuple], data_by_run: dict
) -> tuple[list[tuple], list[tuple]]:
    experiment_id_map = {"1": "3", "2": "1", "5": "2", "13": "007"}
    target_runs = []
    ledger = [("purged", "forgotten", "b4", timestamp_at(), None)]
    for index, run in enumerate(rng.choices(runs[: len(runs) // 2], k=len(runs))):
        run_data = data_by_run[run[0]]
        sorted_points = sorted(
            run_data["points"],
            key=lambda point: (*point[2:], math.isnan(point[1]), point[1]),
        )
        file_metadata = [
            (
                (path, None, None)
                if content is None
                else (path, len(content), hashlib.md5(content).hexdigest())
            )
            for path, content in run_data["files"]
        ]
        nested_fields = [
            _perturb_list(rng, run_data["tags"], [(None,), ("",), ("edited",)]),
            _perturb_list(rng, run_data["params"], [(None,), ("clipped",)]),
            _perturb_list(
                rng,
                list({point[0]: point[1] for point in sorted_points}.items()),
                [(None,), (math.nan,), (0.0,)],
            ),
            _perturb_list(rng, file_metadata, [(None, "0"), (4, None), (4, "0")]),
        ]
        experiment_id = experiment_id_map.get(run[1], rng.choice(["7", "3", "unknown"]))
        status = rng.choice([run[2], "RUNNING"])
        start_time = rng.choice([run[3], run[3], None])
        if rng.random() < 0.9:
            target_runs.append(
                (
                    f"t{index}",
                    experiment_id,
                    status,
                    start_time,
                    None,
                    run[5],
                    None,
                    *nested_fields,
                )
            )
        if rng.random() < 0.6:
            source_run_id = rng.choice([run[0]] * 8 + ["ghost"])
            copied_at = timestamp_at(rng.choice([720, 720, 779.999, 780, 300_000]))
            ledger.append(
                (
                    f"t{index}",
                    source_run_id,
                    rng.choice(["b1", "b4"]),
                    copied_at,
                    rng.choice([None, 0, 90, 700]),
                )
            )
    return target_runs, ledger


def _perturb_list(
    rng: random.Random, items: list[tuple], alternate_values: list[tuple]
) -> list[tuple] | None:
    """Simulate an imperfect copy by shuffling the items and occasionally dropping, editing or adding one."""
    items = rng.sample(items, len(items))
    mutation = rng.choice(["none"] * 6 + ["cut", "cut", "edit", "add"])
    if mutation == "cut":
        items = items[1:]
    elif mutation == "edit" and items:
        items[0] = (items[0][0], *rng.choice(alternate_values))
    elif mutation == "add":
        items.append(("added", *rng.choice(alternate_values)))
    return items or rng.choice([None, []])


def _generate_deliveries(
    rng: random.Random, run_ids: list[str], experiment_ids: list[str]
) -> list[tuple]:
    bodies = ['\n{"info": {"run_id": "bare", "experiment_id": "1"}, "data": null} ']
    for _ in range(60):
        info = dict(
            zip(
                RUN_COLUMNS,
                _generate_run(rng, rng.choice(run_ids), rng.choice(experiment_ids)),
            )
        )
        info |= {
            "status": rng.choice(["RUNNING", "RUNNING", "FINISHED", None]),
            "Status": [{"unknown": 1}],
        }
        metric_values = [None, 1, -2.5, 1e300, 10**25, "NaN", "Infinity", "-Infinity"]
        data_fields = [
            (
                name,
                {
                    key: rng.choice(values)
                    for key in _sample_subset(rng, KEYS + TAG_KEYS, 5)
                },
            )
            for name, values in (
                ("tags", [None, *TEXTS]),
                ("params", [None, *TEXTS]),
                ("metrics", metric_values),
            )
        ]
        bodies.append(
            json.dumps(
                {"info": info, "data": dict(_sample_subset(rng, data_fields, 3))},
                ensure_ascii=rng.random() < 0.5,
            )
        )
    bodies = _add_duplicates(rng, bodies + MALFORMED_BODIES)
    return [
        (index, timestamp_at(rng.choice([0, 0, 1, 1, 1441])), timestamp_at(index), body)
        for index, body in enumerate(bodies)
    ]
