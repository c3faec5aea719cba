import os
from pathlib import Path

import pytest

from kpiwatch.runtime import build_session
from kpiwatch.sinks.delivery import Destination
from tests import odd_tables, small_logs
from tests.helpers import write_logs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a zone with a half-hour offset and DST to expose time zone dependence."""
    spark_conf = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    odd_tables.write(folder)
    return str(folder)


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request):
    """Parametrize a test over the standard and edge-case data folders."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def logs(tmp_path):
    return write_logs(tmp_path, small_logs.FEED, small_logs.MESSAGES)


@pytest.fixture
def destination(tmp_path):
    return Destination(str(tmp_path / "out"), channel="team")
