import os

import pytest

from drawhouse.session import build_session
from tests import building


@pytest.fixture(scope="session")
def spark():
    """Local Spark session that retries failed tasks once and rejects implicit cross joins."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[4,2]", settings)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of a few hundred generated contests with typical data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of hand-built tables covering edge cases."""
    return building.write_tables(
        tmp_path_factory.mktemp("awkward"), **building.make_edge_case_tables()
    )
