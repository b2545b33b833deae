import os
from pathlib import Path

import pytest

from stampwatch import build_session, init_state
from stampwatch.state.folders import Folder
from tests.awkward_export import write_edge_case_export, write_empty_export
from tests.support import Dataset


@pytest.fixture(scope="session")
def spark():
    """A session with task retries and a non-UTC time zone, since results must not depend on it."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample(spark):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the example exports")
    return Dataset(spark, Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return Dataset(
        spark, write_edge_case_export(tmp_path_factory.mktemp("awkward"), seed=1)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return Dataset(spark, write_empty_export(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="session")
def datasets(request, awkward, empty):
    """The generated datasets, plus the sample dataset if `TEST_DATA_DIR` is set."""
    samples = (
        [request.getfixturevalue("sample")] if "TEST_DATA_DIR" in os.environ else []
    )
    return [*samples, awkward, empty]


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def state(spark, folder):
    return init_state(spark, (folder / "state").path)
