import os
import sys
import tempfile
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="staffwise-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[8]")
        .appName("staffwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("staffwise.storage.dir", os.path.join(scratch, "storage"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
