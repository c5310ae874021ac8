import os
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from hazecast.models import block_boosting
from hazecast.operators.series import MAX_SERIES_ROWS
from hazecast.operators.stations import MAX_BROADCAST_STATIONS
from hazecast.session import configure
from hazecast.storage.workspace import Workspace
from tests.support.frames import settings
from tests.support.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with a half-hour offset and DST to expose computations that are not done in UTC.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure(session)


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def large_data_plans(spark):
    """Lower the size thresholds so small inputs exercise the code paths for long series and large station networks."""
    with settings(spark, {MAX_SERIES_ROWS: 20, MAX_BROADCAST_STATIONS: 0}):
        yield


@pytest.fixture(params=["whole", "split"])
def either_layout(request):
    if request.param == "split":
        request.getfixturevalue("large_data_plans")


@pytest.fixture
def fits_per_pass():
    """Yield a callable that returns the number of model fits in each pass over the packed rows so far."""
    with mock.patch.object(
        block_boosting, "_grow_level", wraps=block_boosting._grow_level
    ) as grow_level_spy:
        yield lambda: [len(call.args[1]) for call in grow_level_spy.call_args_list]
