import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import generate_edge_case_tables, write_data_dir
from tickertone.session import build_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so the tests use an unusual one.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Retry failed tasks once to mimic task retries on a cluster.
    with build_session("tickertone-tests", "local[*,2]", spark_conf) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[tuple]]:
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_rows) -> Path:
    return write_data_dir(tmp_path_factory.mktemp("awkward"), awkward_rows)
