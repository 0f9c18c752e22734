"""Shared Spark fixtures for the test suite."""

import pytest
from pyspark.sql import SparkSession

from footfall.plans import joins
from tests.support import settings

_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # This time zone has a DST transition in the report period, which must not affect results.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        # Test inputs are tiny, so tune for low startup overhead.
        .config("spark.sql.shuffle.partitions", 4)
        .config("spark.buffer.pageSize", "1m")
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config("spark.driver.memory", "2g")
        .config("spark.driver.extraJavaOptions", _FAST_JIT_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate large inputs: lower hot-key thresholds, disable broadcasts and AQE coalescing."""
    monkeypatch.setattr(joins, "HOT_PARTITIONS", 0.25)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 3)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf_overrides):
        yield
