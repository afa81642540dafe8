import os
from pathlib import Path

import pytest

from skyledger.session import build_session
from skyledger.sources.warehouse import Warehouse
from tests.support.awkward import write_edge_case_snapshot


def pytest_addoption(parser):
    parser.addoption(
        "--snapshot",
        action="append",
        help="compare the queries on this folder of TEST_DATA_DIR, or on 'awkward[-SEED]', which the tests build",
    )


def pytest_generate_tests(metafunc):
    if "snapshot" in metafunc.fixturenames:
        metafunc.parametrize(
            "snapshot",
            metafunc.config.getoption("snapshot") or ["awkward"],
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone that is far from the networks' and has a DST gap on 2024-03-10.

    Results must not depend on the session time zone. Failed tasks are retried, as they are on a cluster.
    """
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Disable the optimising JIT compiler, which isn't worth its overhead on tiny inputs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def snapshot(request, tmp_path_factory, sample_data) -> str:
    kind, _, seed = request.param.partition("-")
    if kind == "awkward":
        return str(
            write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"), int(seed or 0))
        )
    return str(sample_data / request.param)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.fresh(spark)
