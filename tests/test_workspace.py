from types import SimpleNamespace

import pytest

from runshift import workspace
from runshift.model import Tables
from tests.support import read_file_tree, write_file_tree


def test_stage_writes_to_configured_checkpoint_dir(spark):
    files = workspace.stage(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_staging_folder_cleans_up_only_its_own_files_on_error(spark, tmp_path):
    write_file_tree(tmp_path, {"precious": b"stays"})
    with pytest.raises(InterruptedError), workspace.staging_folder(
        spark, str(tmp_path)
    ) as staging_dir:
        workspace.touch(spark, f"{staging_dir}/left over")
        raise InterruptedError
    assert read_file_tree(tmp_path) == {"precious": b"stays"}


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_scratch_space_cleans_up_its_staged_data_from_any_thread(spark):
    def input_files_exist(df):
        return all(workspace.exists(spark, file) for file in df.inputFiles())

    outer_tables = Tables(lambda name: workspace.stage(spark.range(1)))
    with workspace.scratch_space(spark):
        [scratch_df] = workspace.run_concurrently(
            spark, lambda: workspace.stage(spark.range(2))
        )
        lazily_loaded_df = outer_tables.runs
        assert input_files_exist(scratch_df)
    assert not input_files_exist(scratch_df)
    assert input_files_exist(lazily_loaded_df) and input_files_exist(
        workspace.stage(spark.range(3))
    )


@pytest.mark.parametrize(
    ("master", "chosen", "tasks"),
    [
        ("local[4]", None, 4),
        ("local[4]", "64", 64),
        ("yarn", None, 200),
        ("yarn", "2", 4),
    ],
)
def test_parallelism_follows_shuffle_partitions_unless_unset_in_local_mode(
    master, chosen, tasks
):
    conf = SimpleNamespace(get=lambda key, default="200": chosen or default)
    session = SimpleNamespace(
        conf=conf, sparkContext=SimpleNamespace(master=master, defaultParallelism=4)
    )
    assert workspace.get_parallelism(session) == tasks
