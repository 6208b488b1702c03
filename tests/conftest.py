"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from skyledger.gold.catalog import Catalog
from skyledger.plans.lake import Lake
from skyledger.schemas import BRONZE
from skyledger.session import build_session, unless_configured
from tests.awkward_data import generate_edge_case_tables
from tests.builders import create_data_dir, flight, write_parquet


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Test queries are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return create_data_dir(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return create_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["small_data", "awkward_data", "empty_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def bulky_data(spark, tmp_path):
    """Provide three 5 MB files of 500 flights each, which Spark would read in a single task."""
    rng, data_dir = Random(0), tmp_path / "bulky"
    for part in range(3):
        # The tail numbers are synthetic random padding.
        flights = [
            flight(flight_number=500 * part + n, tail_number=rng.randbytes(5_000).hex())
            for n in range(500)
        ]
        write_parquet(
            data_dir / "flights_raw.parquet" / f"{part}.parquet", flights, BRONZE
        )
    with unless_configured(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield str(data_dir)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Create an empty lake. For speed, gold has only the airline KPI and monthly trend tables."""
    standard_sql = Catalog.standard().sql
    definitions_dir = str(tmp_path / "definitions")
    tables = ("airline_monthly_kpi", "monthly_trend")
    Catalog({name: standard_sql[name] for name in tables}).save(spark, definitions_dir)
    return Lake(spark, str(tmp_path / "lake"), definitions=definitions_dir)


@pytest.fixture
def stopped_at():
    """Make calls to `owner.name` fail if their arguments satisfy `when`, and expect the block to raise."""

    @contextmanager
    def inject_failure(owner, name, when=lambda *args: True):
        original = getattr(owner, name)

        def failing_wrapper(*args, **kwargs):
            if when(*args):
                raise RuntimeError("planned stop")
            return original(*args, **kwargs)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(owner, name, failing_wrapper)
            with pytest.raises(
                (RuntimeError, StreamingQueryException), match="planned stop"
            ):
                yield

    return inject_failure
