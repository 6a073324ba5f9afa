import os
import threading
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from riskloom.operators.skew import HOT_KEY_SETTING
from riskloom.session import build_session
from tests.support import ReferenceSqlRunner, scans, session_settings, shuffles

# On small test inputs, the overhead of the optimizing JIT compiler and the default garbage
# collector outweighs their benefit.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a non-UTC time zone to catch time-zone-dependent results."""
    session = build_session(
        "riskloom-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def plain(data_dir) -> ReferenceSqlRunner:
    return ReferenceSqlRunner(data_dir)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def write_shuffles(monkeypatch) -> list[tuple[str, int]]:
    """Return a list that records the ``shuffles`` of every Parquet write."""
    return _measure_writes(monkeypatch, shuffles)


@pytest.fixture
def write_scans(monkeypatch) -> list[tuple[str, int]]:
    """Return a list that records the ``scans`` of every Parquet write."""
    return _measure_writes(monkeypatch, scans)


def _measure_writes(monkeypatch, measure) -> list[tuple[str, int]]:
    measurements = []

    def instrument(write):
        def wrapper(writer, *args, **kwargs):
            measurements.extend(measure(writer._df))
            write(writer, *args, **kwargs)

        return wrapper

    for name in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, name, instrument(getattr(DataFrameWriter, name))
        )
    return measurements


@pytest.fixture(params=["light keys", "heavy keys"])
def either_weight(request, spark):
    """Run a test twice: with defaults, and treating keys with more than five rows as hot keys."""
    settings = {HOT_KEY_SETTING: "5"} if request.param == "heavy keys" else {}
    with session_settings(spark, settings):
        yield


@pytest.fixture
def forgetful(spark):
    """Yield the session while periodically dropping all shuffle output and cached data."""
    jsc = spark.sparkContext._jsc
    block_manager = jsc.env().blockManager()
    map_output_tracker = jsc.env().mapOutputTracker()
    stop_event = threading.Event()

    def simulate_executor_loss():
        while not stop_event.wait(2):
            map_output_tracker.removeOutputsOnExecutor(block_manager.executorId())
            for rdd_id in list(jsc.getPersistentRDDs()):
                block_manager.removeRdd(rdd_id)

    fault_injector = threading.Thread(target=simulate_executor_loss)
    fault_injector.start()
    yield spark
    assert fault_injector.is_alive()
    stop_event.set()
    fault_injector.join()
