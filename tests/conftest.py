import os

import pytest

from feedgauge.session import build_session
from tests import building

# The suite runs thousands of tiny queries and writes, so fixed overhead dominates the runtime.
LOW_OVERHEAD_SETTINGS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession whose session and JVM time zones differ, one observing DST.

    Results must not depend on either time zone.
    """
    temp_dir = tmp_path_factory.mktemp("spark")
    jvm_options = f"-Dderby.system.home={temp_dir} -Duser.timezone=Asia/Tokyo"
    session = build_session(
        "local[*]",
        {
            **LOW_OVERHEAD_SETTINGS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": jvm_options,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_tables_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_tables():
    return get_sample_tables_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return get_sample_tables_path("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return get_sample_tables_path("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return building.odd_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return building.append_rows(tmp_path_factory.mktemp("empty"))
