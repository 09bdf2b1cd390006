from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from landfall import tuning
from landfall.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.site import FeedEnvironment, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            # The suite runs many short jobs, which are faster with only the C1 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory, data_root: Path) -> str:
    return write_edge_case_tables(
        tmp_path_factory.mktemp("odd"), like=data_root / "sf0.001", seed=1
    )


@pytest.fixture
def site(spark: SparkSession, tmp_path: Path) -> FeedEnvironment:
    return FeedEnvironment(spark, tmp_path)


@pytest.fixture(params=["small plans", "large plans"])
def both_plans(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with the default thresholds, and with thresholds low enough to force the large-data plans."""
    broadcast_limits = (
        tuning.MAX_BROADCAST_KEYS,
        tuning.MAX_BROADCAST_FEEDS,
        tuning.MAX_BROADCAST_BYTES,
        tuning.MAX_LITERAL_NAMES,
    )
    limits = {**dict.fromkeys(broadcast_limits, 0), tuning.ROWS_PER_BLOCK: 7}
    large_plan_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        **{limit.key: value for limit, value in limits.items()},
    }
    with session_settings(
        spark, large_plan_conf if request.param == "large plans" else {}
    ):
        yield
