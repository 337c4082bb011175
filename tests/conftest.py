import os
from pathlib import Path

import pytest

from lotwatch.session import build_session
from lotwatch.skew import hot_keys
from tests import builders

pytest.register_assert_rewrite("tests.comparing")

# Tests run thousands of tiny stages, too short to benefit from the JVM's optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
    }
    session = build_session("lotwatch tests", "local[*]", spark_conf)
    yield session
    session.stop()


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(f"set TEST_DATA_DIR to the folder that holds {name}", returncode=2)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_sample():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def unruly(tmp_path_factory):
    tables = builders.generate_edge_case_tables(seed=1)
    return builders.write_folder(tmp_path_factory.mktemp("unruly"), **tables)


@pytest.fixture(scope="session")
def no_rows(tmp_path_factory):
    return builders.write_folder(tmp_path_factory.mktemp("no_rows"))


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def split_hot_keys(settings):
    """Treat every key with more than six rows as a hot key, regardless of input size."""
    settings(
        {
            hot_keys.MIN_HOT_ROWS: 6,
            hot_keys.MAX_GROUP_ROWS: 6,
            hot_keys.SMALL_INPUT_BYTES: 0,
        }
    )
