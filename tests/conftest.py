import os

import pytest

from tests.support import FileStreamSource, session_settings
from wickline.operators.skew import MIN_SPLIT_ROWS
from wickline.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "wickline-tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # Neither UTC nor the exchange's zone, to catch any reliance on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the test tables", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def split_series(spark):
    """Treat even short series as hot keys, and force Arrow batch boundaries inside them."""
    settings = {
        MIN_SPLIT_ROWS: "8",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["whole", "split"])
def either_plan(request):
    """Run a test twice: with one block per series, and with long series split into blocks."""
    if request.param == "split":
        request.getfixturevalue("split_series")


@pytest.fixture
def feed(spark, tmp_path):
    """Return a factory for appendable file stream sources with an input table's schema."""
    return lambda table_name: FileStreamSource(spark, tmp_path / table_name, table_name)
