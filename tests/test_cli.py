import pytest

from runshift import Dump, open_store
from runshift.cli import EXIT_COPY_MISMATCH, get_dump_jobs, main
from tests.support import assert_rows_equal, read_file_tree, make_tables


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[1] for line in lines if line.startswith("job ")] == list(
        get_dump_jobs()
    )
    assert "follow copy_lag" in lines
    assert all(line.endswith(".") for line in lines[1::2])


def test_job_accepts_typed_settings_and_saves_report(spark, odd_dump, tmp_path):
    main(
        [
            "job",
            "plan_migration_waves",
            odd_dump,
            "waves=2",
            "--save",
            f"{tmp_path}/waves",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/waves").select("wave").distinct(), [(1,), (2,)]
    )


def test_streaming_job_processes_available_data_and_prints_result(
    spark, odd_dump, tmp_path, capsys
):
    points = [("r", "loss", 0.5, 0, 1), ("r", "loss", 0.25, 1, 2)]
    make_tables(spark, metrics=points).metrics.write.parquet(f"{tmp_path}/in")
    main(["follow", "latest_metrics", odd_dump, f"{tmp_path}/state", f"{tmp_path}/in"])
    stdout = capsys.readouterr().out
    assert "0.25" in stdout and "0.5" not in stdout


def test_migrate_prints_summary(spark, tmp_path, capsys):
    source_tables = make_tables(
        spark,
        experiments=[("1", "name", None, "active")],
        runs=[("fine", "1", "FINISHED"), ("broken", "1", None)],
        tags=[
            ("fine", "theirs.user", "someone"),
            ("fine", "note", "x"),
            ("fine", "link", "y"),
        ],
    )
    open_store(spark, f"{tmp_path}/old", create=True).append(**source_tables.records())
    options = [
        "--experiment-name",
        "name",
        "--validate",
        "--reserved-prefix",
        "theirs.",
        "--drop-tag",
        "link",
    ]
    main(["migrate", f"{tmp_path}/old", f"json:{tmp_path}/new", *options])

    stdout = capsys.readouterr().out
    assert (
        "1/2 successful" in stdout
        and "invalid: no status" in stdout
        and "some_failed" in stdout
    )
    assert_rows_equal(
        open_store(spark, f"json:{tmp_path}/new").read().tags.select("key"), [("note",)]
    )


def test_incremental_migration_then_verify_and_dump(spark, tmp_path, capsys):
    source_dir, target_dir, ledger_dir = [
        f"{tmp_path}/{name}" for name in ("old", "new", "ledger")
    ]
    source = open_store(spark, source_dir, create=True)
    source.append(
        **make_tables(spark, experiments=[("1", "name", None, "active")]).open(
            "experiments"
        )
    )
    main(["dump", source_dir, target_dir, f"{tmp_path}/before", "--new-target"])
    assert Dump(spark, f"{tmp_path}/before").target_runs.isEmpty()
    for run_id in ("first", "second"):
        source.append(
            **make_tables(spark, runs=[(run_id, "1", "FINISHED")]).open("runs")
        )
        main(
            [
                "migrate",
                source_dir,
                target_dir,
                "--all-experiments",
                "--ledger",
                ledger_dir,
                "--new-runs-only",
            ]
        )
    assert open_store(spark, target_dir).read().runs.count() == 2

    main(["verify", source_dir, target_dir, ledger_dir])
    assert "|faithful|    2|" in capsys.readouterr().out
    source.append(**make_tables(spark, params=[("first", "late", "1")]).open("params"))
    with pytest.raises(SystemExit, match=str(EXIT_COPY_MISMATCH)):
        main(["verify", source_dir, target_dir, ledger_dir, "--only-runs"])

    main(
        [
            "dump",
            source_dir,
            target_dir,
            f"{tmp_path}/dump",
            "--ledger",
            ledger_dir,
            "--only-runs",
        ]
    )
    main(["job", "verify_copied_values", f"{tmp_path}/dump"])
    assert "first|param|late|missing" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (
            ["migrate", "ftp://host/old", "{}/new", "--all-experiments"],
            "Unsupported kind of store",
        ),
        (["migrate", "{}", "{}/new"], "Choose what to migrate"),
        (
            [
                "migrate",
                "https://host.test",
                "{}/new",
                "--source-token-variable",
                "NOT_SET_ANYWHERE",
            ],
            "is not set",
        ),
        (
            ["migrate", "{}", "{}/new", "--all-experiments", "--new-runs-only"],
            "needs a --ledger",
        ),
        (["verify", "{}", "{}", "{}/ledger"], "no ledger"),
        (["job", "run_counts", "{}", "waves=2"], "has no setting"),
        (["follow", "copy_lag", "{}", "{}/state", "{}"], "follows 2 folder"),
    ],
)
def test_invalid_arguments_print_error_and_write_nothing(
    spark, tmp_path, capsys, arguments, message
):
    with pytest.raises(SystemExit, match="1"):
        main([argument.format(tmp_path) for argument in arguments])
    assert message in capsys.readouterr().err
    assert not read_file_tree(tmp_path)
