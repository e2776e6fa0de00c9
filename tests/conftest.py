import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from litsieve.session import session_builder
from tests import odd_tables
from tests.support import write_tables

# Each example runs Spark jobs, so use a few large, deterministic examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    builder = (
        session_builder().master("local[*]").config("spark.sql.shuffle.partitions", "8")
    )
    local_conf = {
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return builder.config(map=local_conf).getOrCreate()


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session", params=["sf0.01", "odd rows"])
def data_dir(request, test_data) -> str:
    """Return a directory of all input tables, parametrized over the shared dataset and a small edge-case dataset."""
    return (
        request.getfixturevalue("odd_dir")
        if request.param == "odd rows"
        else str(test_data / request.param)
    )
