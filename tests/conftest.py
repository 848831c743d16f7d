import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spinmart.session import STARTUP_SETTINGS
from spinmart.warehouse.store import Warehouse
from tests import datasets

JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
if sys.platform == "linux":
    # Without its native library, Hadoop starts a process for every local file that it creates.
    JVM_OPTIONS += " -Djdk.lang.Process.launchMechanism=VFORK"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone far from UTC and with daylight saving to expose time zone dependencies.
    session = (
        SparkSession.builder.master("local[8, 2]")
        .appName("spinmart-tests")
        .config(map=STARTUP_SETTINGS)
        .config("spark.driver.memory", "4g")
        # On inputs this small, the JVM's optimizing JIT compiler costs more time than it saves.
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark):
    return Warehouse.temporary(spark)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return datasets.write(
        tmp_path_factory.mktemp("awkward"),
        **datasets.generate_edge_case_tables(seed=11),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
