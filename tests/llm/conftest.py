import pytest

from hazecast.llm.frames import MAX_BROADCAST_BYTES
from tests.support.frames import settings


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins so small inputs exercise the join strategy for large lookup tables."""
    with settings(
        spark, {MAX_BROADCAST_BYTES: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield
