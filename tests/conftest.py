import os

import pytest
from pyspark.sql import SparkSession

from rollmatch.skew import hot_keys, prefilter
from tests.awkward import make_edge_case_tables
from tests.helpers import explain_plan, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local session in a time zone with daylight saving time. Results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Dderby.system.home={tmp_path_factory.mktemp('derby')}",
        )
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.artifact.isolation.enabled", False)
        .config("spark.sql.codegen.cache.maxEntries", 5000)
        .config("spark.sql.shuffle.partitions", 4)
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def eager_splitting(monkeypatch):
    """Detect hot keys without sampling or a minimum row count, so that tiny tables exercise the skew handling."""
    monkeypatch.setattr(hot_keys, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(hot_keys, "MIN_HOT_ROWS", 0)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that joins shuffle, as they would on large inputs."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the query plan of every DataFrame written, since a job's materialized result no longer shows them."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def capture_plan_and_get_writer(df):
        plans.append(explain_plan(df, "simple"))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(capture_plan_and_get_writer))
    return plans


def _sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_sample_dir():
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _sample_folder("sf0.1")


@pytest.fixture
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def awkward_dir(tmp_path_factory, monkeypatch, eager_splitting, no_broadcasts):
    """Directory of edge-case tables, with shuffle joins forced everywhere except in the prefilter."""
    monkeypatch.setattr(prefilter, "_broadcast_bytes", lambda _: 1 << 20)
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    """Parametrize a test over the realistic, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
