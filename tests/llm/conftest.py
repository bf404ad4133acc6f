import pytest

from tests.support import session_settings
from wickline.llm.tables import BROADCAST_BYTES_KEY


@pytest.fixture
def at_scale(spark):
    """Force the plan for large inputs: no broadcast joins, and multiple Arrow batches per task."""
    settings = {
        BROADCAST_BYTES_KEY: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"
