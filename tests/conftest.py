import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import write_landing
from wardhouse.operators.joins import ROWS_PER_SALT_SETTING
from wardhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
        # The tests run thousands of tiny tasks, so large buffers and full JIT only add overhead.
        "spark.buffer.pageSize": "1m",
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    session = build_session("wardhouse-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Return a session with auto-broadcast disabled and a low threshold for salting hot keys.

    Its time zone has a one-hour DST gap at midnight on 2018-11-04, which must not affect results.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    session.conf.set(ROWS_PER_SALT_SETTING, "10")
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def either_spark(request):
    """Parametrize a test over both sessions to cover small-input and large-input query plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return a landing directory populated by `generate_edge_case_tables`."""
    return write_landing(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )
