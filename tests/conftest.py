from __future__ import annotations

from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck
from hypothesis import settings as hypothesis_settings
from pyspark.sql import SparkSession

from orderloom.runtime.session import local_session
from orderloom.sources.feeds import Feeds, read_feeds
from orderloom.sources.warehouse import Warehouse
from tests.shops import (
    EXTREME_SHOP,
    SMALL_SHOP,
    TINY_SHOP,
    DirtyShop,
    with_late_arrivals,
    write_landing,
    write_tables,
)
from tests.support import CLUSTER_LIKE_SETTINGS, session_with_settings

hypothesis_settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
hypothesis_settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
    }
    session = local_session(8, settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster(spark) -> SparkSession:
    """Return a session configured so that small inputs exercise the code paths used for large datasets."""
    return session_with_settings(spark, CLUSTER_LIKE_SETTINGS)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.fresh(spark)


@pytest.fixture(scope="session")
def small_landing(tmp_path_factory) -> str:
    return write_landing(tmp_path_factory.mktemp("landing"), SMALL_SHOP)


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), with_late_arrivals(DirtyShop().tables())
    )


@pytest.fixture(scope="session")
def extreme_shop(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("extreme"), with_late_arrivals(EXTREME_SHOP)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def feeds(spark, tmp_path_factory) -> Feeds:
    return read_feeds(spark, write_tables(tmp_path_factory.mktemp("tiny"), TINY_SHOP))
