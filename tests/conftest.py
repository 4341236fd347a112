"""Shared fixtures, including the Spark session and the datasets used by query tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyhouse.ledger.book import Ledger
from tallyhouse.ledger.schema import INSTRUMENTS, TRADES
from tallyhouse.storage.scratch import Scratch
from tallyhouse.tables.catalog import Namespace
from tests import small_ledger
from tests.awkward_rows import write_with_edge_case_rows
from tests.helpers import get_data_dir, create_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session that retries failed tasks once and uses a DST time zone to expose timestamp shifts."""
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = (
        SparkSession.builder.master("local[*,2]").config(map=spark_conf).getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the smallest datasets with edge-case rows appended."""
    temp_dir = tmp_path_factory.mktemp("datasets")
    write_with_edge_case_rows(get_data_dir("sf0.001"), temp_dir)
    return str(temp_dir)


@pytest.fixture
def namespace(spark: SparkSession) -> Namespace:
    """Return an empty temporary namespace."""
    return Namespace.temporary(spark)


@pytest.fixture
def scratch(spark: SparkSession) -> Iterator[Scratch]:
    """Yield scratch storage for a single test."""
    with Scratch(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def ledger(spark: SparkSession, namespace: Namespace) -> Ledger:
    """Return a persisted ledger populated with the ``small_ledger`` data."""
    trades_df = create_df(spark, TRADES.columns, small_ledger.TRADES)
    return Ledger.restore(
        namespace,
        trades_df,
        create_df(spark, INSTRUMENTS.columns, small_ledger.INSTRUMENTS),
    )
