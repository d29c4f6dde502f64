import os
from collections.abc import Iterator
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from pulseloom.runtime import get_session
from pulseloom.sources.files import Folder
from pulseloom.sources.store import Store
from tests.awkward_data import generate_edge_case_tables
from tests.building import write_tables
from tests.stopping import publish_or_stop


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use a large, fractional-hour UTC offset to verify that results don't depend on the session time zone.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def stoppable_tables() -> Iterator[None]:
    with patch.object(Folder, "publish_text", publish_or_stop):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_tables(
        generate_edge_case_tables(seed=1), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))
