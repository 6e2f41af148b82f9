import os

import pytest
from pyspark.sql import SparkSession

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("flowwarden-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Tests run many short-lived code paths, so the optimizing JIT costs more than it saves.
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a zone with a half-hour offset and DST to catch any time zone dependence.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    overridden_keys = []

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            overridden_keys.append(key)
            spark.conf.set(key, value)

    yield apply_settings
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to a dataset of 10,000 labelled flows and the related tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    """Return the path to a dataset one tenth the size of `data_dir`."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
