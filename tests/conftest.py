import json
import os
import threading
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from downrange.session import build_session, session_settings
from downrange.sources.warehouse import Warehouse
from tests.odd_tables import make_edge_case_tables
from tests.support import CLUSTER_LIKE_SETTINGS, write_tables

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def like_a_cluster(spark):
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture
def shuffled_by(spark, tmp_path_factory):
    """Run an action and read its shuffle write metrics (`rows`, `bytes`) from an event log."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")

    def measure_shuffle(action) -> Counter:
        log_dir = tmp_path_factory.mktemp("events")
        log_uri = jvm.java.net.URI(log_dir.as_uri())
        hadoop_conf = sc.hadoopConfiguration()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), log_uri, log_conf, hadoop_conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        totals = Counter()
        for event in map(json.loads, (log_dir / "log").read_text().splitlines()):
            if metrics := event.get("Task Metrics", {}).get("Shuffle Write Metrics"):
                totals["rows"] += metrics["Shuffle Records Written"]
                totals["bytes"] += metrics["Shuffle Bytes Written"]
        return totals

    return measure_shuffle


@pytest.fixture
def losing_executors(spark, like_a_cluster):
    """Simulate executor loss by repeatedly unregistering shuffle output to force stage retries."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_output():
        interval = 0.3
        while not stop_event.wait(interval):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            interval *= 1.05

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    yield
    stop_event.set()
    thread.join()
