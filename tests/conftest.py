import pytest

from runshift.session import build_session
from tests.odd_dump import generate_edge_case_rows
from tests.support import write_dump

# Allow a retry so that tests can inject a failure partway through a task.
TASK_ATTEMPTS = 2


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        f"local[*,{TASK_ATTEMPTS}]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def odd_dump(tmp_path_factory):
    return write_dump(tmp_path_factory.mktemp("odd"), **generate_edge_case_rows(seed=1))


@pytest.fixture(scope="session")
def empty_dump(tmp_path_factory):
    return write_dump(tmp_path_factory.mktemp("empty"))
