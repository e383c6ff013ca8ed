"""The shared session and tables. TEST_DATA_DIR names the folder that holds sf0.001 and sf0.01."""

import os

import pytest

from tabwright import build_session
from tests.odd_tables import write_edge_case_tables


def get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_tables() -> str:
    """Return the directory of a sample large enough for accuracy assertions."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tables, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(tables, output_dir)
    return str(output_dir)


@pytest.fixture(params=["tables", "odd_tables"])
def any_tables(request) -> str:
    return request.getfixturevalue(request.param)
